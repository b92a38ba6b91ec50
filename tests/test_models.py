"""Wide-design Gram sums, L1 logit, forest curves and ARMA likelihood against direct computations on made-up data."""

from __future__ import annotations

import math
import random

import numpy as np

from tabsight.functions import arma
from tabsight.operators import classification as C
from tabsight.operators import linear as lin


def test_gram_blocks_match_numpy(spark):
    rng = np.random.default_rng(3)
    n, p = 400, 12
    x = rng.normal(size=(n, p))
    x[:, 5] = (x[:, 5] > 0).astype(float)
    y = 2 + x @ rng.normal(size=p) + rng.normal(size=n)
    groups = rng.integers(0, 4, size=n)
    cols = [f"x{i}" for i in range(p)]
    rows = [(int(g), float(v), *map(float, r)) for g, v, r in zip(groups, y, x)]
    rows.append((1, None, *[0.0] * p))  # an incomplete row is skipped
    df = spark.createDataFrame(rows, ", ".join(["g int", "y double"] + [f"{c} double" for c in cols])).repartition(5)
    grams = lin.gram_by_blocks(df, "y", cols, "g")
    for g in range(4):
        sel = groups == g
        xd = np.column_stack([np.ones(sel.sum()), x[sel]])
        assert np.allclose(grams[g].xtx, xd.T @ xd)
        assert np.allclose(grams[g].xty, xd.T @ y[sel])
    total = grams[0] + grams[1] + grams[2] + grams[3]
    fit = lin.solve_ols(total)
    xd = np.column_stack([np.ones(n), x])
    assert np.allclose(fit.coef, np.linalg.lstsq(xd, y, rcond=None)[0], atol=1e-8)


def _logit_objective(x, y, b, lam):
    eta = b[0] + x @ b[1:]
    ll = np.sum(y * eta - np.logaddexp(0, eta))
    return -ll / len(y) + lam * np.abs(b[1:]).sum()


def _prox_gradient(x, y, lam, iters=20000):
    n, p = x.shape
    b = np.zeros(p + 1)
    xd = np.column_stack([np.ones(n), x])
    step = 4.0 * n / np.linalg.norm(xd, 2) ** 2
    for _ in range(iters):
        prob = 1 / (1 + np.exp(-(xd @ b)))
        z = b - step * (xd.T @ (prob - y) / n)
        b = np.concatenate([[z[0]], np.sign(z[1:]) * np.maximum(np.abs(z[1:]) - step * lam, 0)])
    return b


def test_l1_logit_reaches_the_optimum(spark):
    rng = np.random.default_rng(8)
    n, p = 500, 6
    x = rng.normal(size=(n, p))
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.5 + 1.5 * x[:, 0] - x[:, 1])))).astype(float)
    cols = [f"x{i}" for i in range(p)]
    fold = np.arange(n) % 3 + 1
    df = spark.createDataFrame([(float(v), int(k), *map(float, r)) for v, k, r in zip(y, fold, x)], ", ".join(["_y double, fold int"] + [f"{c} double" for c in cols]))
    fits = C.fit_l1_logits(df, cols, [0.1, 0.01, 0.001], [1, 2, 3])
    assert len(fits) == 12
    for (lam, k), fit in fits.items():
        xk, yk = x[fold != k], y[fold != k]
        assert fit.objective <= _logit_objective(xk, yk, _prox_gradient(xk, yk, lam), lam) * (1 + 1e-6)
        assert math.isclose(fit.objective, _logit_objective(xk, yk, fit.coef, lam), rel_tol=1e-9)
        prob = 1 / (1 + np.exp(-(fit.coef[0] + x[fold == k] @ fit.coef[1:])))
        assert math.isclose(fit.held_out_error, np.mean((prob - y[fold == k]) ** 2), rel_tol=1e-9) if k else math.isnan(fit.held_out_error)
    assert np.count_nonzero(fits[0.1, 0].coef[1:]) < p  # a large penalty zeroes some slopes
    one = C.fit_l1_logits(df.where("_y = 0"), cols, [0.01], [1])
    assert all(fit.coef[0] < -20 and not fit.coef[1:].any() for fit in one.values())
    few = np.column_stack([x[:5], x[:5] ** 2, x[:5] ** 3])  # more terms than rows
    wide = [f"w{i}" for i in range(few.shape[1])]
    rows = spark.createDataFrame([(float(i % 2), *map(float, r)) for i, r in enumerate(few)], ", ".join(["_y double"] + [f"{c} double" for c in wide]))
    for (lam, _), fit in C.fit_l1_logits(rows, wide, [0.1, 0.001]).items():
        assert fit.objective <= _logit_objective(few, np.arange(5) % 2, _prox_gradient(few, np.arange(5) % 2, lam), lam) * (1 + 1e-6)
    assert not C.fit_l1_logits(df.where("fold > 3"), cols, [0.01])[0.01, 0].coef.any()


def test_l1_logit_ends_although_sums_differ_in_their_last_digits(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(float(rng.random() < 0.3), k % 3 + 1, *rng.normal(size=4).tolist()) for k in range(600)]  # made up; nothing explains the class
    df = spark.createDataFrame(rows, "_y double, fold int, a double, b double, c double, d double")
    passes, exact = [], C._l1_sums

    def rounded(*args):
        passes.append(1)
        return [(n, loglik * (1 + len(passes) * 1e-14), *rest) for n, loglik, *rest in exact(*args)]

    monkeypatch.setattr(C, "_l1_sums", rounded)
    C.fit_l1_logits(df, ["a", "b", "c", "d"], [0.1, 0.01, 0.001], [1, 2, 3])
    assert len(passes) <= 12


def test_arma_profile_likelihood_matches_dense_gaussian():
    rng = random.Random(4)
    y = np.array([rng.gauss(0, 1) for _ in range(40)])
    phi, theta = 0.5, -0.3
    # Autocovariances of ARMA(1,1) with unit noise.
    g0 = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    g1 = (1 + phi * theta) * (phi + theta) / (1 - phi**2)
    n = len(y)
    cov = np.array([[g0 if i == j else g1 * phi ** (abs(i - j) - 1) for j in range(n)] for i in range(n)])
    sigma2 = float(y @ np.linalg.solve(cov, y)) / n
    _, logdet = np.linalg.slogdet(cov)
    dense = -0.5 * n * (math.log(2 * math.pi) + 1 + math.log(sigma2)) - 0.5 * logdet
    ll, s2 = arma.profile_loglik(y, phi, theta)
    assert math.isclose(ll, dense, rel_tol=1e-9)
    assert math.isclose(s2, sigma2, rel_tol=1e-9)


def test_arma_fit_recovers_parameters():
    rng = np.random.default_rng(12)
    e = rng.normal(size=3001)
    w = np.zeros(3001)
    for t in range(1, 3001):
        w[t] = 0.6 * w[t - 1] + e[t] + 0.3 * e[t - 1]
    r = arma.fit_arma11(w[1:])
    assert abs(r["ar1"] - 0.6) < 0.06 and abs(r["ma1"] - 0.3) < 0.07 and abs(r["sigma2"] - 1) < 0.08
    grid = max(arma.profile_loglik(w[1:], a, b)[0] for a in np.linspace(0.5, 0.7, 21) for b in np.linspace(0.2, 0.4, 21))
    assert r["loglik"] >= grid - 1e-6


def test_joint_fold_logits_equal_separate_fits(spark):
    rng = np.random.default_rng(21)
    n = 600
    x = rng.normal(size=(n, 3))
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.3 + x[:, 0] - 0.7 * x[:, 2])))).astype(float)
    fold = rng.integers(1, 6, size=n)
    df = spark.createDataFrame(
        [(float(v), int(f), *map(float, r)) for v, f, r in zip(y, fold, x)], "y double, fold int, a double, b double, c double"
    )
    joint = C.fit_logits_by_fold(df, "y", ["a", "b", "c"], [1, 2, 3, 4, 5])
    for k in range(6):
        part = df if k == 0 else df.where(df.fold != k)
        alone = C.fit_logit(part, "y", ["a", "b", "c"]).coef
        assert np.allclose(joint[k], alone, atol=1e-7)
