"""Exact Gaussian likelihood of an ARMA(1,1) series and its maximisation.

The likelihood comes from a Kalman filter on the state-space form
``a[t+1] = T a[t] + R e[t+1]``, ``y[t] = a[t][0]`` with ``T = [[phi, 1], [0, 0]]``
and ``R = [1, theta]``, started from the stationary covariance. The noise
variance is profiled out, so the search runs over (phi, theta) only, inside
the stationary and invertible region. These routines work on one short
series (a site's monthly totals) inside a Spark task.
"""

from __future__ import annotations

import math

import numpy as np


def profile_loglik(y: np.ndarray, phi: float, theta: float) -> tuple[float, float]:
    """(log-likelihood with sigma^2 at its maximum, that sigma^2) of a zero-mean ARMA(1,1)."""
    t_mat = np.array([[phi, 1.0], [0.0, 0.0]])
    r = np.array([1.0, theta])
    q = np.outer(r, r)
    p = np.linalg.solve(np.eye(4) - np.kron(t_mat, t_mat), q.ravel()).reshape(2, 2)
    a = np.zeros(2)
    n = len(y)
    sum_sq, sum_logf = 0.0, 0.0
    for t in range(n):
        f = p[0, 0]
        v = y[t] - a[0]
        sum_sq += v * v / f
        sum_logf += math.log(f)
        k = p[:, 0] / f
        a = t_mat @ (a + k * v)
        p = t_mat @ (p - np.outer(k, p[0, :])) @ t_mat.T + q
    sigma2 = sum_sq / n
    ll = -0.5 * n * (math.log(2 * math.pi) + 1 + math.log(sigma2)) - 0.5 * sum_logf
    return ll, sigma2


def nelder_mead(fun, x0: np.ndarray, step: float = 0.3, tol: float = 1e-12, max_iter: int = 4000) -> np.ndarray:
    """Minimise ``fun`` from ``x0`` by the Nelder-Mead simplex (standard coefficients)."""
    n = len(x0)
    pts = [np.asarray(x0, dtype=float)] + [np.asarray(x0, dtype=float) + step * np.eye(n)[i] for i in range(n)]
    vals = [fun(x) for x in pts]
    for _ in range(max_iter):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol) and max(np.max(np.abs(p - pts[0])) for p in pts) < 1e-9:
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = fun(xr)
        if fr < vals[0]:
            xe = centroid + 2 * (centroid - pts[-1])
            fe = fun(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = fun(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [fun(p) for p in pts[1:]]
    return pts[int(np.argmin(vals))]


def fit_arma11(y: np.ndarray) -> dict:
    """Maximum-likelihood ARMA(1,1) without mean: estimates, standard errors, sigma^2 and log-likelihood.

    The search runs over atanh-transformed coefficients from several starts;
    standard errors come from the numerical Hessian of the profile
    log-likelihood at the optimum.
    """
    def neg(z):
        phi, theta = math.tanh(z[0]), math.tanh(z[1])
        try:
            return -profile_loglik(y, phi, theta)[0]
        except (np.linalg.LinAlgError, ValueError, ZeroDivisionError):
            return math.inf

    best = None
    for start in ((0.0, 0.0), (0.8, -0.8), (-0.8, 0.8), (1.2, 0.4), (-0.4, -1.2)):
        z = nelder_mead(neg, np.array(start))
        v = neg(z)
        if best is None or v < best[1]:
            best = (z, v)
    z = nelder_mead(neg, best[0], step=0.05)
    phi, theta = math.tanh(z[0]), math.tanh(z[1])
    ll, sigma2 = profile_loglik(y, phi, theta)

    def f(x):
        return profile_loglik(y, x[0], x[1])[0]

    x = np.array([phi, theta])
    h = 1e-4
    hess = np.zeros((2, 2))
    for i in range(2):
        for j in range(2):
            ei, ej = np.eye(2)[i] * h, np.eye(2)[j] * h
            hess[i, j] = (f(x + ei + ej) - f(x + ei - ej) - f(x - ei + ej) + f(x - ei - ej)) / (4 * h * h)
    try:
        cov = np.linalg.inv(-hess)
        se = [math.sqrt(v) if v > 0 else math.nan for v in np.diag(cov)]
    except np.linalg.LinAlgError:
        se = [math.nan, math.nan]
    return {"ar1": phi, "ma1": theta, "se_ar1": se[0], "se_ma1": se[1], "sigma2": sigma2, "loglik": ll}
