"""Rental price models: metric brute force on rows built here, and the laws the model jobs must keep."""

from __future__ import annotations

import math

import numpy as np

from tabsight.operators import linear


def test_lasso_takes_few_steps_with_regressors_that_are_nearly_alike():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 6))
    x[:, 1] = x[:, 0] + 1e-3 * rng.normal(size=400)  # nearly alike
    x[:, 3] = x[:, 2] + x[:, 4]  # explained by others
    y = 50 * x[:, 0] - 49 * x[:, 1] + 3 * x[:, 2] + rng.normal(size=400)
    full = np.column_stack([np.ones(400), x])
    sums = linear.Gram([linear.INTERCEPT, *"abcdef"], full.T @ full, full.T @ y, float(y @ y))
    for lam in (1e-5, 0.05, 0.5):
        fit = linear.lasso_from_gram(sums, lam, max_iter=50)
        slope = ((x - x.mean(0)) / x.std(0, ddof=1)).T @ (y - fit.intercept - x @ fit.beta) / 400
        assert np.abs(slope).max() <= lam + 1e-8
        assert np.allclose(slope[fit.beta_std != 0], lam * np.sign(fit.beta_std[fit.beta_std != 0]), rtol=0, atol=1e-8)
