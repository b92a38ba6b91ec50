"""Used-car jobs: sample rules against SQL, models against NumPy least squares."""

from __future__ import annotations

import math

import numpy as np
import pytest

from row_compare import assert_same_rows
from tabsight.plans import cars as C

SQL_CASES = [
    (C.car_ads_clean, C.CAR_ADS_CLEAN_SQL),
    (C.car_ads_rejects, C.CAR_ADS_REJECTS_SQL),
    (C.price_normal_range, C.PRICE_NORMAL_RANGE_SQL),
    (C.price_density, C.PRICE_DENSITY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_car_job_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


def test_clean_and_rejects_partition_ads(spark, data_root):
    odd = f"{data_root}/odd"
    clean = {r.ad_id for r in C.car_ads_clean(spark, odd).collect()}
    rejects = [r.ad_id for r in C.car_ads_rejects(spark, odd).collect()]
    assert not clean & set(rejects)
    assert len(rejects) == len(set(rejects))
    raw = {r.ad_id for r in spark.read.parquet(f"{odd}/car_ads.parquet").select("ad_id").collect()}
    assert clean | set(rejects) == raw


@pytest.fixture(scope="module")
def sample(spark, mid_dir):
    return C.model_frame(C.car_ads_clean(spark, mid_dir)).toPandas()


def _design(pdf, terms):
    x = np.column_stack([np.ones(len(pdf))] + [pdf[t].to_numpy(float) for t in terms])
    return x, pdf["price"].to_numpy(float)


def test_models_match_numpy(spark, mid_dir, sample):
    out = {r.model: r for r in C.resale_price_models(spark, mid_dir).collect()}
    for m, terms in C.MODEL_TERMS.items():
        x, y = _design(sample, terms)
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        rss = float(((y - x @ beta) ** 2).sum())
        n, k = x.shape
        assert out[m].n == n
        assert math.isclose(out[m].rmse, math.sqrt(rss / n), rel_tol=1e-6)
        bic = n * (math.log(2 * math.pi * rss / n) + 1) + (k + 1) * math.log(n)
        assert math.isclose(out[m].bic, bic, rel_tol=1e-6)
        assert out[m].cv_rmse > 0


def test_robust_errors_match_numpy(spark, mid_dir, sample):
    terms = C.MODEL_TERMS[3]
    x, y = _design(sample, terms)
    n, k = x.shape
    b = np.linalg.inv(x.T @ x)
    beta = b @ x.T @ y
    e = y - x @ beta
    h = np.einsum("ij,jk,ik->i", x, b, x)
    hc0 = b @ (x.T * e**2) @ x @ b
    hc2 = b @ (x.T * (e**2 / (1 - h))) @ x @ b
    got = {r.term: r for r in C.resale_ols_robust(spark, mid_dir).collect()}
    names = ["intercept", *terms]
    for i, t in enumerate(names):
        assert math.isclose(got[t].estimate, beta[i], rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(got[t].se_hc0, math.sqrt(hc0[i, i]), rel_tol=1e-6)
        assert math.isclose(got[t].se_hc1, math.sqrt(hc0[i, i] * n / (n - k)), rel_tol=1e-6)
        assert math.isclose(got[t].se_hc2, math.sqrt(hc2[i, i]), rel_tol=1e-6)
        classic = math.sqrt(b[i, i] * (e @ e) / (n - k))
        assert math.isclose(got[t].se_classic, classic, rel_tol=1e-6)


def test_model_tests_match_numpy(spark, mid_dir, sample):
    got = {r.model: r for r in C.resale_model_tests(spark, mid_dir).collect()}
    for m, terms in C.MODEL_TERMS.items():
        x, y = _design(sample, terms)
        n, k = x.shape
        b = np.linalg.inv(x.T @ x)
        beta = b @ x.T @ y
        e = y - x @ beta
        v = b @ (x.T * e**2) @ x @ b * n / (n - k)
        s = beta[1:]
        f = s @ np.linalg.solve(v[1:, 1:], s) / (k - 1)
        assert math.isclose(got[m].wald_f, f, rel_tol=1e-5)
        e2 = e**2
        g = np.linalg.lstsq(x, e2, rcond=None)[0]
        r2 = 1 - ((e2 - x @ g) ** 2).sum() / ((e2 - e2.mean()) ** 2).sum()
        assert math.isclose(got[m].bp_stat, n * r2, rel_tol=1e-5)
        assert 0 <= got[m].wald_p <= 1 and 0 <= got[m].bp_p <= 1


def test_intervals_bracket_fit(spark, mid_dir):
    rows = C.resale_price_intervals(spark, mid_dir).collect()
    assert len(rows) == 4
    for r in rows:
        assert r.pred_lo < r.conf_lo < r.fit < r.conf_hi < r.pred_hi
    by = {(r.model, r.level): r for r in rows}
    assert by[(1, 0.95)].pred_hi - by[(1, 0.95)].pred_lo > by[(1, 0.8)].pred_hi - by[(1, 0.8)].pred_lo


def test_lasso_satisfies_optimality(spark, mid_dir, sample):
    got = {r.term: r for r in C.resale_coefficient_table(spark, mid_dir).collect()}
    terms = C.MODEL_TERMS[5]
    x = np.column_stack([sample[t].to_numpy(float) for t in terms])
    y = sample["price"].to_numpy(float)
    sd = x.std(axis=0, ddof=1)
    z = (x - x.mean(axis=0)) / sd
    beta = np.array([got[t].lasso for t in terms]) * sd
    r = y - y.mean() - z @ beta
    grad = z.T @ r / len(y)
    for j in range(len(terms)):
        if beta[j] != 0:
            assert abs(grad[j] - np.sign(beta[j])) < 1e-4 * max(1, abs(grad[j]))
        else:
            assert abs(grad[j]) <= 1 + 1e-6
    assert got["_n"].ols == len(y)
