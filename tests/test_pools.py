"""Pool sale jobs against reference SQL, and per-site statistics against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from row_compare import assert_same_rows
from tabsight.plans import pools as P

SQL_CASES = [
    (P.pool_daily_tickets, P.POOL_DAILY_TICKETS_SQL),
    (P.pool_ticket_type_mix, P.POOL_TICKET_TYPE_MIX_SQL),
    (P.pool_late_arrivals, P.POOL_LATE_ARRIVALS_SQL),
    (P.pool_month_weekday_means, P.POOL_MONTH_WEEKDAY_MEANS_SQL),
    (P.pool_calendar_features, P.POOL_CALENDAR_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_pool_job_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


def test_newey_west_matches_manual():
    rng = np.random.default_rng(3)
    x = np.column_stack([np.ones(50), rng.normal(size=50)])
    y = x @ np.array([1.0, 2.0]) + rng.normal(size=50)
    b, se = P.newey_west_ols(y, x, 0)
    e = y - x @ b
    bread = np.linalg.inv(x.T @ x)
    hc0 = bread @ (x.T * e**2) @ x @ bread
    assert np.allclose(se, np.sqrt(np.diag(hc0)))


def test_unit_root_rejects_stationary_noise():
    rng = np.random.default_rng(5)
    n, lags, z = P.phillips_perron(rng.normal(size=400), trend=False)
    assert n == 399 and lags == math.floor(4 * (399 / 100) ** 0.25)
    assert z < -10
    walk = np.cumsum(rng.normal(size=400))
    assert P.phillips_perron(walk, trend=False)[2] > -2.86


def test_demand_forecast_months(spark, small_dir):
    rows = P.pool_demand_forecast(spark, small_dir).collect()
    assert sorted(r.month for r in rows) == list(range(1, 13))
    assert all(r.rmse >= 0 for r in rows)


def calendar_columns(days: list[dict], products: bool) -> np.ndarray:
    """Intercept, trend and written-out dummies of the calendar models, from the calendar features."""
    out = []
    for d in days:
        month, weekday = [float(d["month"] == m) for m in range(1, 13)], [float(d["weekday"] == w) for w in range(1, 8)]
        off = [d["school_off"] * w for w in weekday]
        out.append([1.0, d["trend"], *month, *weekday, d["holiday"], *off, *([d["weekend"] * m for m in month] if products else [])])
    return np.array(out, float)


def test_forecasts_match_regressions_on_written_out_columns(spark, mid_dir):
    days: dict = {}
    for r in P.pool_calendar_features(spark, mid_dir).collect():
        day = days.setdefault(r["sale_date"], r.asDict() | {"quantity": 0})
        day["quantity"] += r["quantity"]
    train, test = ([d for _, d in sorted(days.items()) if (d["year"] < 2016) == early] for early in (True, False))
    log = np.log([max(d["quantity"], 1) for d in train])
    coef = np.linalg.lstsq(calendar_columns(train, False), log, rcond=None)[0]
    spread = np.mean((log - calendar_columns(train, False) @ coef) ** 2)
    fitted = calendar_columns(test, False) @ coef
    got = sorted(P.pool_log_demand_forecast(spark, mid_dir).collect())
    assert [(r["sale_date"], r["quantity"]) for r in got] == [(d["sale_date"], d["quantity"]) for d in test] and len(got) == 366
    assert np.allclose([r["fit_ln"] for r in got], fitted) and np.allclose([r["forecast"] for r in got], np.exp(fitted + spread / 2))

    coef = np.linalg.lstsq(calendar_columns(train, True), np.array([d["quantity"] for d in train], float), rcond=None)[0]
    error = np.array([d["quantity"] for d in test]) - calendar_columns(test, True) @ coef
    worst = np.argsort(-np.abs(error), kind="stable")[:10]
    got = sorted(P.pool_forecast_misses(spark, mid_dir).collect())
    assert [r["rank"] for r in got] == list(range(1, 11)) and [r["sale_date"] for r in got] == [test[k]["sale_date"] for k in worst]
    assert np.allclose([r["error"] for r in got], error[worst])
