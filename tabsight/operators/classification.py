"""Logistic regression by iteratively reweighted least squares on Spark aggregates.

Each Newton step is one aggregate over the rows: with p the current fitted
probability, it sums X'WX (W = p(1 - p)), X'(y - p) and the log-likelihood.
The p x p system is solved on the driver; the row data never leaves the
executors. Standard errors come from the inverse information at convergence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions import dist

INTERCEPT = "intercept"


@dataclass
class LogitFit:
    names: list[str]
    coef: np.ndarray
    cov: np.ndarray
    loglik: float
    n: float
    iterations: int
    separating: np.ndarray  # terms without a finite estimate, as they tell some rows' class for certain

    @property
    def deviance(self) -> float:
        return -2.0 * self.loglik

    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.cov))

    def linear_predictor(self, coef: np.ndarray | None = None) -> Column:
        b = self.coef if coef is None else coef
        expr = F.lit(float(b[0]))
        for name, v in zip(self.names[1:], b[1:]):
            expr = expr + F.lit(float(v)) * F.col(name).cast("double")
        return expr

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear_predictor()))


def _eta(names: Sequence[str], b: np.ndarray) -> Column:
    expr = F.lit(float(b[0]))
    for name, v in zip(names, b[1:]):
        expr = expr + F.lit(float(v)) * F.col(name).cast("double")
    return expr


def _logit_sums(rows: DataFrame, xs: Sequence[str], b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, float]:
    """One pass: n, gradient X'(y - p), information X'WX and log-likelihood at ``b``.

    Each partition reduces its Arrow batches to p + p^2 + 2 numbers with NumPy;
    only those partial sums reach the driver.
    """
    p = len(xs) + 1
    coef = np.asarray(b, dtype=float)
    cols = list(xs)

    def partial(batches):
        import pandas as pd

        n = 0.0
        grad = np.zeros(p)
        info = np.zeros((p, p))
        ll = 0.0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in cols])
            y = pdf["_y"].to_numpy(dtype=float)
            eta = x @ coef
            prob = 0.5 * (1.0 + np.tanh(0.5 * eta))
            w = prob * (1 - prob)
            n += len(pdf)
            grad += x.T @ (y - prob)
            info += (x * w[:, None]).T @ x
            ll += float(np.sum(y * eta - (np.maximum(eta, 0) + np.log1p(np.exp(-np.abs(eta))))))
        yield pd.DataFrame({"s": [np.concatenate([[n], grad, info.ravel(), [ll]]).tolist()]})

    parts = rows.mapInPandas(partial, "s array<double>").collect()
    total = np.sum([np.array(r["s"]) for r in parts], axis=0)
    n = float(total[0])
    grad = total[1 : 1 + p]
    info = total[1 + p : 1 + p + p * p].reshape(p, p)
    return n, grad, info, float(total[-1])


def separating_terms(info: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Terms whose estimates run off to infinity: the information about them is gone, compared with that at the start."""
    scale = np.sqrt(np.where(np.diag(start) > 0, np.diag(start), 1.0))
    values, vectors = np.linalg.eigh(info / np.outer(scale, scale))
    lost = np.abs(vectors[:, values < 1e-7])
    return (lost > 1e-3).any(1)


def fit_logit(
    df: DataFrame, y: str, xs: Sequence[str], tol: float = 1e-10, max_iter: int = 50
) -> LogitFit:
    """Maximum-likelihood logit of 0/1 ``y`` on ``xs`` with an intercept; incomplete rows are dropped.

    Newton-Raphson (IRLS); each step is one distributed pass over the cached rows.
    """
    rows = df.dropna(subset=[y, *xs]).select(F.col(y).cast("double").alias("_y"), *[F.col(c).cast("double").alias(c) for c in xs])
    rows = rows.cache()
    p = len(xs) + 1
    b = np.zeros(p)
    loglik = -math.inf
    it = 0
    for it in range(1, max_iter + 1):
        n, grad, info, new_ll = _logit_sums(rows, xs, b)
        start = info if it == 1 else start
        try:
            step = np.linalg.solve(info, grad)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(info, grad, rcond=None)[0]
        b = b + step
        done = abs(new_ll - loglik) < tol * (1 + abs(new_ll)) and np.max(np.abs(step)) < 1e-8
        loglik = new_ll
        if done:
            break
    n, grad, info, loglik = _logit_sums(rows, xs, b)
    rows.unpersist()
    separating = separating_terms(info, start)
    cov = np.full((p, p), np.nan)
    sound = np.flatnonzero(~separating)
    cov[np.ix_(sound, sound)] = np.linalg.pinv(info[np.ix_(sound, sound)])
    return LogitFit([INTERCEPT, *xs], b, cov, loglik, n, it, separating)


def coefficient_rows(fit: LogitFit) -> list[tuple]:
    """(term, estimate, std_error, z, p) per coefficient; all null for a term without a finite estimate."""
    se = fit.std_errors()
    out = []
    for name, b, s, gone in zip(fit.names, fit.coef, se, fit.separating):
        if gone:
            out.append((name, None, None, None, None))
            continue
        z = b / s
        out.append((name, float(b), float(s), float(z), dist.norm_two_sided_p(z)))
    return out


def average_marginal_effects(
    df: DataFrame, fit: LogitFit, numeric: Sequence[str], dummy_groups: dict[str, list[str]]
) -> dict[str, float]:
    """Average marginal effects in one aggregate.

    Numbers: mean of beta_j p (1 - p). A dummy level: mean change in probability
    between the row with that level switched on and with its category at the
    base level, other values held.
    """
    names = fit.names[1:]
    rows = df.dropna(subset=list(names))
    eta = fit.linear_predictor()
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    coef = dict(zip(fit.names, fit.coef))
    aggs = [F.avg(F.lit(float(coef[c])) * p * (1 - p)).alias(c) for c in numeric]
    for _, levels in dummy_groups.items():
        own = F.lit(0.0)
        for lv in levels:
            own = own + F.lit(float(coef[lv])) * F.col(lv).cast("double")
        base_eta = eta - own
        p0 = F.lit(1.0) / (F.lit(1.0) + F.exp(-base_eta))
        for lv in levels:
            p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-(base_eta + F.lit(float(coef[lv])))))
            aggs.append(F.avg(p1 - p0).alias(lv))
    r = rows.agg(*aggs).collect()[0]
    return {k: float(r[k]) for k in r.asDict()}


def standardise_columns(df: DataFrame, xs: Sequence[str]) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Replace each regressor by (x - mean) / sample sd over ``df`` (one aggregate); constant columns become 0."""
    row = df.agg(*[F.avg(x).alias(f"m_{i}") for i, x in enumerate(xs)], *[F.stddev_samp(x).alias(f"s_{i}") for i, x in enumerate(xs)]).first()
    means = np.array([float(row[f"m_{i}"] or 0.0) for i in range(len(xs))])
    sds = np.array([float(row[f"s_{i}"] or 0.0) for i in range(len(xs))])
    cols = {
        x: ((F.col(x).cast("double") - F.lit(means[i])) / F.lit(sds[i])) if sds[i] > 0 else F.lit(0.0)
        for i, x in enumerate(xs)
    }
    return df.withColumns(cols), means, sds


@dataclass
class L1Fit:
    coef: np.ndarray
    objective: float  # -loglik / n + penalty * sum|b_j|
    held_out_error: float  # mean squared error of the probabilities in the fold left out; NaN if none was


def _solved(b: np.ndarray, grad: np.ndarray, info: np.ndarray, lam: float, guess: np.ndarray) -> np.ndarray | None:
    """The exact minimum if ``guess`` has the right terms and signs, else None."""
    used = np.append(0, 1 + np.flatnonzero(guess[1:]))
    sign = np.append(0, np.sign(guess[used[1:]]))
    target = grad + info @ b
    out = np.zeros(len(b))
    try:
        out[used] = np.linalg.solve(info[np.ix_(used, used)], target[used] - lam * sign)
    except np.linalg.LinAlgError:
        return None
    pull = np.abs(target - info @ out)
    return out if (sign * out[used] >= 0).all() and (np.delete(pull, used) <= lam * (1 + 1e-9)).all() else None


def _shrunk_steps(b: np.ndarray, grad: np.ndarray, info: np.ndarray, lam: np.ndarray, tol: float) -> np.ndarray:
    """Minimise each model's quadratic approximation at ``b`` plus its penalty.

    Coordinate descent over all models at once finds which terms a model uses; one linear system then gives their values.
    Terms without information stay where they are. Where terms outnumber rows there may be no single minimum; the descent
    then ends after some sweeps, and the next pass goes on from there.
    """
    beta = b.copy()
    known = np.einsum("mjj->mj", info) > 0
    open_ = np.arange(len(b))
    for sweep in range(1, 201):
        last = beta[open_]
        now, rows, start = last.copy(), info[open_], b[open_]
        for j in np.flatnonzero(known[open_].any(0)):
            on = known[open_, j]
            a = np.where(on, rows[:, j, j], 1.0)
            u = now[:, j] + (grad[open_, j] - np.einsum("mk,mk->m", rows[:, j], now - start)) / a
            new = u if j == 0 else np.sign(u) * np.maximum(np.abs(u) - lam[open_] / a, 0)
            now[:, j] = np.where(on, new, now[:, j])
        beta[open_] = now
        left = np.abs(now - last).max(1) >= tol
        if sweep % 10 == 0:
            for k in np.flatnonzero(left):
                terms = np.flatnonzero(known[open_[k]])
                exact = _solved(start[k, terms], grad[open_[k], terms], rows[k][np.ix_(terms, terms)], lam[open_[k]], now[k, terms])
                if exact is not None:
                    beta[open_[k], terms], left[k] = exact, False
        open_ = open_[left]
        if not len(open_):
            break
    return beta


def fit_l1_logits(
    rows: DataFrame, xs: Sequence[str], penalties: Sequence[float], folds: Sequence[int] = (), tol: float = 1e-9, max_passes: int = 500,
) -> dict[tuple[float, int], L1Fit]:
    """L1-penalised logits for every penalty, on all rows (fold 0) and without each of ``folds``.

    ``rows`` has ``_y``, ``xs`` and, if folds are left out, ``fold``. All models minimise -loglik/n + penalty * sum|b_j|
    (intercept free) together by Newton steps: one pass over the rows returns the gradient of each model, and the
    information about those terms only that are non-zero in it or could become so. A model whose objective would rise
    halves its step and tries again in the next pass; sums differ in their last digits from pass to pass, so a rise below
    a trillionth is none. Where one class only occurs, the intercept grows until the
    probabilities are all but certain. Without rows there is no fit, and coefficients are 0.
    """
    keys = [(float(lam), k) for lam in penalties for k in (0, *folds)]
    lam = np.array([k[0] for k in keys])
    left_out = np.array([k[1] for k in keys])
    m, p = len(keys), len(xs) + 1
    b, aim, step = np.zeros((m, p)), np.zeros((m, p)), np.ones(m)
    objective, gained, error = np.full(m, np.inf), np.full(m, np.inf), np.full(m, np.nan)
    grad, info = np.zeros((m, p)), np.zeros((m, p, p))
    terms = [np.array([0]) for _ in keys]
    open_ = np.arange(m)
    data = rows.select("_y", F.col("fold").cast("int") if folds else F.lit(-1).alias("fold"), F.array(*[F.col(x).cast("double") for x in xs]).alias("x")).cache()
    for _ in range(max_passes):
        tried = b + step[:, None] * (aim - b)
        sums = _l1_sums(data, tried[open_], left_out[open_], [terms[i] for i in open_])
        if sums is None:
            break
        for i, (n, loglik, n_out, squares, g, h) in zip(open_, sums):
            new = -loglik / n + lam[i] * np.abs(tried[i, 1:]).sum()
            if new > objective[i] + 1e-12 * max(1.0, abs(objective[i])) and step[i] >= 1e-6:
                step[i] /= 2
                continue
            gained[i] = objective[i] - new if step[i] == 1 else np.inf
            b[i], objective[i], step[i] = tried[i], new, 1.0
            error[i] = squares / n_out if n_out else np.nan
            grad[i], info[i] = g / n, 0.0
            info[i][np.ix_(terms[i], terms[i])] = h / n
        ready = open_[step[open_] == 1]
        if len(ready):
            aim[ready] = _shrunk_steps(b[ready], grad[ready], info[ready], lam[ready], tol / 10)
        done = []
        for i in ready:
            wanted = np.union1d(terms[i], 1 + np.flatnonzero(np.abs(grad[i, 1:]) > lam[i]))
            settled = len(wanted) == len(terms[i]) and (np.abs(aim[i] - b[i]).max() < tol or gained[i] < 1e-11 * objective[i])
            if settled or objective[i] < 1e-12:
                done.append(i)
            terms[i] = wanted
        open_ = np.setdiff1d(open_, done)
        if not len(open_):
            break
    data.unpersist()
    return {key: L1Fit(b[i], float(objective[i]), float(error[i])) for i, key in enumerate(keys)}


def _l1_sums(data: DataFrame, coef: np.ndarray, left_out: np.ndarray, terms: list[np.ndarray]) -> list[tuple] | None:
    """Per model: rows, log-likelihood, rows left out and their squared errors, gradient, and information about ``terms``."""
    m, p = coef.shape
    sizes = [len(t) ** 2 for t in terms]

    def partial(batches):
        import pandas as pd

        head, grad, info = np.zeros((4, m)), np.zeros((p, m)), [np.zeros((len(t), len(t))) for t in terms]
        for pdf in batches:
            if not len(pdf):
                continue
            x = np.column_stack([np.ones(len(pdf)), np.stack(pdf["x"])])
            y = pdf["_y"].to_numpy(float)[:, None]
            used = pdf["fold"].to_numpy()[:, None] != left_out
            eta = x @ coef.T
            prob = 0.5 * (1.0 + np.tanh(0.5 * eta))
            head += [used.sum(0), np.where(used, y * eta - np.logaddexp(0, eta), 0).sum(0), (~used).sum(0), np.where(used, 0, (y - prob) ** 2).sum(0)]
            grad += x.T @ np.where(used, y - prob, 0)
            weight = np.where(used, prob * (1 - prob), 0)
            for i, t in enumerate(terms):
                info[i] += (x[:, t] * weight[:, i : i + 1]).T @ x[:, t]
        yield pd.DataFrame({"s": [np.concatenate([head.ravel(), grad.T.ravel(), *[h.ravel() for h in info]]).tolist()]})

    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    total = data.mapInPandas(partial, "s array<double>").agg(Summarizer.sum(array_to_vector("s")).alias("s")).first()["s"].toArray()
    head, grad, info = np.split(total, [4 * m, 4 * m + m * p])
    if not len(total) or not head[:m].all():
        return None
    head, grad, info = head.reshape(4, m), grad.reshape(m, p), np.split(info, np.cumsum(sizes)[:-1])
    return [(*head[:, i], grad[i], info[i].reshape(len(t), len(t))) for i, t in enumerate(terms)]


def logit_probability(names: Sequence[str], coef: np.ndarray) -> Column:
    """Predicted probability 1 / (1 + exp(-eta)) for coefficients on ``names`` (intercept first)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_eta(names, coef)))


def fit_logits_by_fold(
    rows: DataFrame, y: str, xs: Sequence[str], folds: Sequence[int], tol: float = 1e-10, max_iter: int = 50, ridge: float = 0.0,
) -> dict[int, np.ndarray]:
    """Logit coefficients for every leave-one-fold-out model and the all-folds model (key 0), jointly.

    Rows carry an integer ``fold``. Each Newton iteration is one distributed
    pass in which every partition returns the gradient, information and
    log-likelihood of all K+1 models at their current coefficients, so K+1
    fits cost the passes of one. A small ``ridge`` (a penalty of ridge / 2 times
    the squared slopes) keeps the estimates finite where terms separate the classes.
    """
    cols = list(xs)
    p = len(cols) + 1
    keys = [0, *folds]
    m = len(keys)
    data = rows.dropna(subset=[y, *cols]).select(
        F.col(y).cast("double").alias("_y"), F.col("fold").cast("int").alias("_fold"), *[F.col(c).cast("double").alias(c) for c in cols]
    ).cache()
    coefs = np.zeros((m, p))
    done = np.zeros(m, dtype=bool)
    last_ll = np.full(m, -math.inf)
    for _ in range(max_iter):
        current = coefs.copy()

        def partial(batches):
            import pandas as pd

            acc = np.zeros(m * (p + p * p + 1))
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in cols])
                yy = pdf["_y"].to_numpy(dtype=float)
                fold = pdf["_fold"].to_numpy()
                for i, key in enumerate(keys):
                    sel = np.ones(len(pdf), dtype=bool) if key == 0 else fold != key
                    xs_, ys_ = x[sel], yy[sel]
                    eta = xs_ @ current[i]
                    prob = 0.5 * (1.0 + np.tanh(0.5 * eta))
                    w = prob * (1 - prob)
                    base = i * (p + p * p + 1)
                    acc[base : base + p] += xs_.T @ (ys_ - prob)
                    acc[base + p : base + p + p * p] += ((xs_ * w[:, None]).T @ xs_).ravel()
                    acc[base + p + p * p] += float(np.sum(ys_ * eta - np.logaddexp(0.0, eta)))
            yield pd.DataFrame({"s": [acc.tolist()]})

        from pyspark.ml.functions import array_to_vector
        from pyspark.ml.stat import Summarizer

        total = data.mapInPandas(partial, "s array<double>").agg(Summarizer.sum(array_to_vector("s")).alias("s")).first()["s"].toArray()
        for i in range(m):
            if done[i]:
                continue
            base = i * (p + p * p + 1)
            grad = total[base : base + p]
            info = total[base + p : base + p + p * p].reshape(p, p)
            ll = total[base + p + p * p]
            if ridge:
                slopes = np.append(0.0, coefs[i, 1:])
                grad, info, ll = grad - ridge * slopes, info + ridge * np.eye(p), ll - ridge * slopes @ slopes / 2
            try:
                step = np.linalg.solve(info, grad)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(info, grad, rcond=None)[0]
            coefs[i] = coefs[i] + step
            if abs(ll - last_ll[i]) < tol * (1 + abs(ll)) and np.max(np.abs(step)) < 1e-8:
                done[i] = True
            last_ll[i] = ll
        if done.all():
            break
    data.unpersist()
    return {key: coefs[i] for i, key in enumerate(keys)}
