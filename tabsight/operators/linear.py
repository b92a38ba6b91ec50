"""Linear models from distributed Gram sums.

One aggregate over the rows gives n, X'X, X'y and y'y (per group or fold when
asked). Everything else is algebra on those p x p sums on the driver, whose
size does not depend on the row count:

- OLS with aliased terms detected in term order (later duplicates are NULL);
- cross-validation: a training fold's sums are the total minus the fold's,
  and its test error follows from the fold's own sums, so k folds cost one
  pass;
- nested models are sub-matrices of the largest model's sums;
- LASSO on standardised regressors by coordinate descent on the Gram matrix,
  which is exact for the squared-error objective.

Robust (sandwich) covariances need one more pass with the coefficients
broadcast as literals; leverage x'Bx is a Column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions import dist
from tabsight.operators.ranking import as_list

INTERCEPT = "intercept"


@dataclass
class Gram:
    """Sums of an intercept-augmented design: names[0] is the intercept."""

    names: list[str]
    xtx: np.ndarray
    xty: np.ndarray
    yty: float

    @property
    def n(self) -> float:
        return float(self.xtx[0, 0])

    def sub(self, names: Sequence[str]) -> Gram:
        idx = [self.names.index(c) for c in names]
        return Gram(list(names), self.xtx[np.ix_(idx, idx)], self.xty[idx], self.yty)

    def __sub__(self, other: Gram) -> Gram:
        return Gram(self.names, self.xtx - other.xtx, self.xty - other.xty, self.yty - other.yty)

    def __add__(self, other: Gram) -> Gram:
        return Gram(self.names, self.xtx + other.xtx, self.xty + other.xty, self.yty + other.yty)


def _sum_exprs(y: str, xs: Sequence[str]) -> list[Column]:
    cols = [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]
    out = []
    p = len(cols)
    for i in range(p):
        for j in range(i, p):
            out.append(F.sum(cols[i] * cols[j]).alias(f"g_{i}_{j}"))
        out.append(F.sum(cols[i] * F.col(y).cast("double")).alias(f"gy_{i}"))
    out.append(F.sum(F.col(y).cast("double") * F.col(y).cast("double")).alias("gyy"))
    return out


def _to_gram(row, xs: Sequence[str]) -> Gram:
    p = len(xs) + 1
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            v = row[f"g_{i}_{j}"] or 0.0
            xtx[i, j] = xtx[j, i] = v
        xty[i] = row[f"gy_{i}"] or 0.0
    return Gram([INTERCEPT] + list(xs), xtx, xty, float(row["gyy"] or 0.0))


def complete_rows(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Rows where the target and every regressor are known (incomplete rows are dropped)."""
    return df.dropna(subset=[y, *xs])


def gram(df: DataFrame, y: str, xs: Sequence[str]) -> Gram:
    """Gram sums over complete rows of ``df`` (one aggregate)."""
    row = complete_rows(df, y, xs).agg(*_sum_exprs(y, xs)).collect()[0]
    return _to_gram(row, xs)


def gram_by(df: DataFrame, y: str, xs: Sequence[str], by: str) -> dict:
    """Gram sums per value of ``by`` (e.g. a fold); the number of groups must be small."""
    rows = complete_rows(df, y, xs).groupBy(by).agg(*_sum_exprs(y, xs)).collect()
    return {r[by]: _to_gram(r, xs) for r in rows}


@dataclass
class OLSFit:
    names: list[str]
    coef: np.ndarray  # NaN for aliased terms
    kept: list[int]
    xtx_inv: np.ndarray  # over kept terms
    n: float
    rss: float
    tss: float
    extra: dict = field(default_factory=dict)

    @property
    def rank(self) -> int:
        return len(self.kept)

    @property
    def df_resid(self) -> float:
        return self.n - self.rank

    @property
    def sigma2(self) -> float:
        return self.rss / self.df_resid if self.df_resid > 0 else float("nan")

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    @property
    def rmse(self) -> float:
        return math.sqrt(max(self.rss, 0.0) / self.n)

    @property
    def bic(self) -> float:
        ll = self.n * (math.log(2 * math.pi * max(self.rss, 1e-300) / self.n) + 1)
        return ll + (self.rank + 1) * math.log(self.n)

    @property
    def aic(self) -> float:
        ll = self.n * (math.log(2 * math.pi * max(self.rss, 1e-300) / self.n) + 1)
        return ll + 2 * (self.rank + 1)

    def classical_se(self) -> np.ndarray:
        se = np.full(len(self.names), np.nan)
        se[self.kept] = np.sqrt(np.diag(self.xtx_inv) * self.sigma2)
        return se

    def coef_kept(self) -> np.ndarray:
        return self.coef[self.kept]

    def linear_predictor(self) -> Column:
        """Fitted value as a Column expression over the regressor columns."""
        terms = []
        for i in self.kept:
            name = self.names[i]
            terms.append(F.lit(float(self.coef[i])) if name == INTERCEPT else F.lit(float(self.coef[i])) * F.col(name).cast("double"))
        return balanced_sum(terms)

    def leverage(self) -> Column:
        """x' (X'X)^-1 x as a Column expression, as |L'x|^2 with (X'X)^-1 = L L'."""
        cols = [F.lit(1.0) if self.names[i] == INTERCEPT else F.col(self.names[i]).cast("double") for i in self.kept]
        b = self.xtx_inv
        try:
            low = np.linalg.cholesky((b + b.T) / 2)
        except np.linalg.LinAlgError:
            w, v = np.linalg.eigh((b + b.T) / 2)
            low = v * np.sqrt(np.maximum(w, 0.0))
        squares = []
        for k in range(low.shape[1]):
            z = balanced_sum([F.lit(float(low[j, k])) * cols[j] for j in range(len(cols)) if low[j, k] != 0.0])
            squares.append(z * z)
        return balanced_sum(squares)


def balanced_sum(terms: list[Column]) -> Column:
    """Sum of Column terms as a balanced tree, so wide designs do not nest deeply."""
    if not terms:
        return F.lit(0.0)
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return terms[0]


def _kept_terms(xtx: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Indices of terms not aliased with earlier terms (sequential Gram-Schmidt on the Gram)."""
    kept: list[int] = []
    for j in range(xtx.shape[0]):
        if xtx[j, j] <= 0:
            continue
        if not kept:
            kept.append(j)
            continue
        a = xtx[np.ix_(kept, kept)]
        b = xtx[kept, j]
        try:
            sol = np.linalg.solve(a, b)
        except np.linalg.LinAlgError:
            sol = np.linalg.lstsq(a, b, rcond=None)[0]
        resid = xtx[j, j] - b @ sol
        if resid > tol * xtx[j, j]:
            kept.append(j)
    return kept


def solve_ols(g: Gram) -> OLSFit:
    """Least squares from Gram sums; aliased terms get NaN coefficients."""
    kept = _kept_terms(g.xtx)
    a = g.xtx[np.ix_(kept, kept)]
    d = np.sqrt(np.diag(a))
    scaled = a / np.outer(d, d)
    inv_scaled = np.linalg.inv(scaled)
    inv = inv_scaled / np.outer(d, d)
    beta = inv @ g.xty[kept]
    coef = np.full(len(g.names), np.nan)
    coef[kept] = beta
    rss = float(g.yty - 2 * beta @ g.xty[kept] + beta @ a @ beta)
    mean_y = g.xty[0] / g.n
    tss = float(g.yty - g.n * mean_y * mean_y)
    return OLSFit(list(g.names), coef, kept, inv, g.n, max(rss, 0.0), tss)


def rss_of(beta_full: np.ndarray, kept: list[int], g: Gram) -> float:
    """Residual sum of squares of fixed coefficients over the rows summarised by ``g``."""
    b = beta_full[kept]
    a = g.xtx[np.ix_(kept, kept)]
    return float(g.yty - 2 * b @ g.xty[kept] + b @ a @ b)


def fit_ols(df: DataFrame, y: str, xs: Sequence[str]) -> OLSFit:
    return solve_ols(gram(df, y, xs))


def cv_rmse(fold_grams: dict, names: Sequence[str]) -> tuple[float, list[float]]:
    """Mean test RMSE over folds, each fold's model trained on the other folds' sums."""
    total = None
    for g in fold_grams.values():
        total = g if total is None else total + g
    errs = []
    for key in sorted(fold_grams):
        test = fold_grams[key].sub([INTERCEPT, *names])
        train = total.sub([INTERCEPT, *names]) - test
        fit = solve_ols(train)
        errs.append(math.sqrt(max(rss_of(fit.coef, fit.kept, test), 0.0) / test.n))
    return float(np.mean(errs)), errs


def sandwich(df: DataFrame, y: str, fit: OLSFit) -> dict:
    """Robust covariance matrices (HC0, HC1, HC2) and auxiliary sums for one fit.

    One aggregate computes, with e the residual and h the leverage:
    sum e^2 x x', sum e^2/(1-h) x x', sum e^2 x and sum e^4. The last two give
    the Breusch-Pagan auxiliary regression of e^2 on x.
    """
    xs = [fit.names[i] for i in fit.kept if fit.names[i] != INTERCEPT]
    rows = complete_rows(df, y, xs)
    e = F.col(y).cast("double") - fit.linear_predictor()
    h = fit.leverage()
    staged = rows.select(*[F.col(c).cast("double").alias(c) for c in xs], e.alias("_e"), h.alias("_h"))
    cols = [F.lit(1.0)] + [F.col(c) for c in xs]
    p = len(cols)
    e2 = F.col("_e") * F.col("_e")
    aggs = []
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(e2 * cols[i] * cols[j]).alias(f"m0_{i}_{j}"))
            aggs.append(F.sum(e2 / (1 - F.col("_h")) * cols[i] * cols[j]).alias(f"m2_{i}_{j}"))
        aggs.append(F.sum(e2 * cols[i]).alias(f"xe2_{i}"))
    aggs.append(F.sum(e2 * e2).alias("e4"))
    r = staged.agg(*aggs).collect()[0]
    m0 = np.zeros((p, p))
    m2 = np.zeros((p, p))
    xe2 = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            m0[i, j] = m0[j, i] = r[f"m0_{i}_{j}"]
            m2[i, j] = m2[j, i] = r[f"m2_{i}_{j}"]
        xe2[i] = r[f"xe2_{i}"]
    b = fit.xtx_inv
    n, k = fit.n, fit.rank
    hc0 = b @ m0 @ b
    return {
        "hc0": hc0,
        "hc1": hc0 * n / (n - k),
        "hc2": b @ m2 @ b,
        "xe2": xe2,
        "e4": float(r["e4"]),
    }


def breusch_pagan(fit: OLSFit, sw: dict) -> tuple[float, float]:
    """Studentised Breusch-Pagan statistic n R^2 of e^2 on the regressors, and its chi-square p."""
    kept = fit.kept
    gamma = fit.xtx_inv @ sw["xe2"]
    mean_e2 = sw["xe2"][0] / fit.n
    tss = sw["e4"] - fit.n * mean_e2 * mean_e2
    rss = sw["e4"] - gamma @ sw["xe2"]
    r2 = 1 - rss / tss if tss > 0 else float("nan")
    q = len(kept) - 1
    stat = fit.n * r2
    return stat, dist.chi2_sf(stat, q)


def wald_all_slopes(fit: OLSFit, cov: np.ndarray) -> tuple[float, float, int]:
    """F test that every slope is zero with the given covariance; returns (F, p, q)."""
    slopes = [i for i, j in enumerate(fit.kept) if fit.names[j] != INTERCEPT]
    b = fit.coef_kept()[slopes]
    v = cov[np.ix_(slopes, slopes)]
    q = len(slopes)
    f = float(b @ np.linalg.solve(v, b) / q)
    return f, dist.f_sf(f, q, fit.df_resid), q


@dataclass
class LassoFit:
    names: list[str]  # slopes only
    beta_std: np.ndarray
    intercept: float
    beta: np.ndarray  # original scale
    means: np.ndarray
    sds: np.ndarray
    objective: float
    rss: float
    tss: float
    n: float


def standardised(g: Gram) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float, float]:
    """Covariance form of a Gram: (Z'Z/n, Z'yc/n, means, sample sds, mean y, yc'yc/n)."""
    n = g.n
    mx = g.xtx[0, 1:] / n
    my = g.xty[0] / n
    cxx = g.xtx[1:, 1:] / n - np.outer(mx, mx)
    cxy = g.xty[1:] / n - mx * my
    cyy = g.yty / n - my * my
    var = np.diag(cxx) * n / (n - 1)
    sd = np.sqrt(np.maximum(var, 0.0))
    safe = np.where(sd > 0, sd, 1.0)
    zz = cxx / np.outer(safe, safe)
    zy = cxy / safe
    return zz, zy, mx, sd, my, cyy


def lasso_from_gram(g: Gram, lam: float, tol: float = 1e-12, max_iter: int = 100000, warm: np.ndarray | None = None) -> LassoFit:
    """Minimise RSS/(2n) + lam * sum|beta_j| over standardised regressors (sample sd).

    The intercept is unpenalised. While no coefficient changes its sign, the minimum is the solution of linear equations in
    the non-zero ones. So each step goes there at once, or to the first coefficient that reaches zero on the way; at the
    minimum, the regressor with the steepest slope above ``lam`` joins. That takes few steps however alike regressors are.
    ``tol`` is the slope, in sds of the target, that counts as rounding.
    """
    zz, zy, mx, sd, my, cyy = standardised(g)
    active = sd > 0
    usable = active & (np.diag(zz) > 0)
    beta = np.where(usable, 0.0 if warm is None else warm, 0.0)
    sign, slack = np.sign(beta), tol * math.sqrt(max(cyy, 0.0))
    for _ in range(max_iter):
        on = np.flatnonzero(sign)
        if len(on):
            spread, axes = np.linalg.eigh(zz[np.ix_(on, on)])
            pull = axes.T @ (zy[on] - lam * sign[on] - zz[on] @ beta)
            flat = spread < 1e-10 * spread[-1]  # regressors that explain each other: only the penalty changes this way
            endless = np.abs(pull[flat]).max(initial=0.0) > slack + 1e-9 * lam
            step = axes[:, flat] @ pull[flat] if endless else axes[:, ~flat] @ (pull[~flat] / spread[~flat])
            back = sign[on] * step < 0
            reach = np.where(back, -beta[on] / np.where(back, step, 1.0), np.inf)
            first = reach.argmin()
            if endless or reach[first] <= 1:
                if not back.any():
                    break
                beta[on] += reach[first] * step
                beta[on[first]] = sign[on[first]] = 0.0
                continue
            beta[on] += step
        slope = np.where(usable & (sign == 0), zy - zz @ beta, 0.0)
        if np.abs(slope).max(initial=0.0) <= lam * (1 + 1e-9) + slack:
            break
        joins = np.abs(slope).argmax()
        sign[joins] = np.sign(slope[joins])
    half_rss_n = 0.5 * (cyy - 2 * beta @ zy + beta @ zz @ beta)
    obj = half_rss_n + lam * np.abs(beta).sum()
    safe = np.where(sd > 0, sd, 1.0)
    b_orig = np.where(active, beta / safe, 0.0)
    intercept = my - b_orig @ mx
    n = g.n
    rss = 2 * half_rss_n * n
    return LassoFit(list(g.names[1:]), beta, float(intercept), b_orig, mx, sd, float(obj), float(rss), float(cyy * n), n)


def lasso_rss(fit: LassoFit, g: Gram) -> float:
    """RSS of a LASSO fit (original scale) over rows summarised by ``g``."""
    b = np.concatenate([[fit.intercept], fit.beta])
    return float(g.yty - 2 * b @ g.xty + b @ g.xtx @ b)


def t_interval(fit: OLSFit, x: dict[str, float], level: float) -> dict[str, float]:
    """Fit and confidence / prediction bounds at a new point ``x`` (missing terms are 0)."""
    vec = np.array([1.0 if fit.names[i] == INTERCEPT else float(x.get(fit.names[i], 0.0)) for i in fit.kept])
    pred = float(vec @ fit.coef_kept())
    s = math.sqrt(fit.sigma2)
    lev = float(vec @ fit.xtx_inv @ vec)
    t = dist.t_quantile(0.5 + level / 2, fit.df_resid)
    conf = t * s * math.sqrt(lev)
    pi = t * s * math.sqrt(1 + lev)
    return {"fit": pred, "conf_lo": pred - conf, "conf_hi": pred + conf, "pred_lo": pred - pi, "pred_hi": pred + pi}


def grouped_ols(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str] | str, min_rows: int = 1) -> DataFrame:
    """Separate OLS per group: estimate, classical std_error, n, r2, rmse per group and term.

    Gram sums are aggregated per group on Spark; each group's small system is
    then solved on the executors with ``mapInPandas``, so the number of groups
    is not limited by the driver. A group with collinear regressors has null estimates.
    """
    by = as_list(by)
    sums = complete_rows(df, y, xs).groupBy(*by).agg(*_sum_exprs(y, xs))
    terms = [INTERCEPT] + list(xs)

    def solve(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                g = _to_gram(row, xs)
                if g.n < min_rows:
                    continue
                fit = solve_ols(g)
                if fit.rank < len(terms):  # collinear: no single set of estimates
                    fit.coef[:] = np.nan
                se = fit.classical_se() if fit.df_resid > 0 else np.full(len(terms), np.nan)
                for i, t in enumerate(terms):
                    rec = {c: row[c] for c in by}
                    est = fit.coef[i]
                    rec.update(
                        term=t,
                        estimate=None if np.isnan(est) else float(est),
                        std_error=None if (np.isnan(est) or np.isnan(se[i])) else float(se[i]),
                        n=int(round(g.n)),
                        r2=None if np.isnan(fit.r2) else float(fit.r2),
                        rmse=float(fit.rmse),
                    )
                    out.append(rec)
            cols = by + ["term", "estimate", "std_error", "n", "r2", "rmse"]
            yield pd.DataFrame(out, columns=cols)

    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in by)
    schema = f"{key_schema}, term string, estimate double, std_error double, n bigint, r2 double, rmse double"
    return sums.mapInPandas(solve, schema)


def gram_by_blocks(df: DataFrame, y: str, xs: Sequence[str], by: str) -> dict:
    """Gram sums per value of ``by`` for wide designs (many dummy columns).

    Each partition reduces its Arrow batches to one X'X, X'y, y'y block per
    group with NumPy; the blocks are summed per group by Spark's vector
    ``Summarizer`` (partial aggregation, no per-cell shuffle), so the driver
    receives one (p+1)^2 vector per group whatever the row count.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    cols = list(xs)
    p = len(cols) + 1
    rows = complete_rows(df, y, cols).select(
        F.col(by).alias("_by"), F.col(y).cast("double").alias("_y"), *[F.col(c).cast("double").alias(c) for c in cols]
    )
    by_type = rows.schema["_by"].dataType.simpleString()

    def partial(batches):
        import pandas as pd

        acc: dict = {}
        for pdf in batches:
            for key, part in pdf.groupby("_by", dropna=False):
                x = np.column_stack([np.ones(len(part))] + [part[c].to_numpy(dtype=float) for c in cols])
                yv = part["_y"].to_numpy(dtype=float)
                block = np.concatenate([(x.T @ x).ravel(), x.T @ yv, [yv @ yv]])
                acc[key] = acc.get(key, 0.0) + block
        if acc:
            yield pd.DataFrame({"_by": list(acc.keys()), "s": [v.tolist() for v in acc.values()]})

    sums = (
        rows.mapInPandas(partial, f"_by {by_type}, s array<double>")
        .groupBy("_by")
        .agg(Summarizer.sum(array_to_vector("s")).alias("s"))
        .collect()
    )
    out = {}
    for r in sums:
        v = r["s"].toArray()
        xtx = v[: p * p].reshape(p, p)
        out[r["_by"]] = Gram([INTERCEPT] + cols, xtx, v[p * p : p * p + p], float(v[-1]))
    return out
