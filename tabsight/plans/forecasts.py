"""Pool demand forecasting: per-site ARIMA, an additive forecaster and its rolling backtest.

Every model here is fitted per site (and per cutoff in the backtest) on the
aggregated daily or monthly series, whose length is set by the calendar, not
by the number of sales. The additive forecaster is a linear model with a
piecewise-linear trend (a hinge at each year start), yearly Fourier terms,
weekday effects and a holiday effect; its Gram sums are aggregated per group
by Spark and each group's small system is solved on the executors.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.arma import fit_arma11
from tabsight.operators import linear as lin
from tabsight.operators.ranking import materialize
from tabsight.plans.pools import FIRST_DAY, holiday_dates, monthly_tickets, pool_daily_tickets

FOURIER_ORDER = 10
YEAR_DAYS = 365.25
FORECAST_CUTOFF = dt.date(2015, 12, 31)
BACKTEST_CUTOFFS = [dt.date(2012, 12, 31), dt.date(2013, 12, 31), dt.date(2014, 12, 31), dt.date(2015, 12, 31)]
HORIZON = 365


def pool_arima(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARIMA(1,1,1) without constant per site on monthly ticket totals, by exact maximum likelihood."""
    monthly = monthly_tickets(spark, base_dir)

    def fit(pdf):
        import pandas as pd

        pdf = pdf.sort_values("month")
        y = np.diff(pdf["quantity"].to_numpy(dtype=float))
        site = pdf["site_code"].iloc[0]
        r = fit_arma11(y)
        aic = -2 * r["loglik"] + 2 * 3
        rows = [
            (site, "ar1", r["ar1"], r["se_ar1"], r["loglik"], aic),
            (site, "ma1", r["ma1"], r["se_ma1"], r["loglik"], aic),
            (site, "sigma2", r["sigma2"], None, r["loglik"], aic),
        ]
        return pd.DataFrame(rows, columns=["site_code", "term", "estimate", "std_error", "loglik", "aic"])

    schema = "site_code string, term string, estimate double, std_error double, loglik double, aic double"
    return monthly.groupBy("site_code").applyInPandas(fit, schema)


def additive_terms(dates: DataFrame, holidays: DataFrame, hinge_years: list[int]) -> tuple[DataFrame, list[str]]:
    """Design columns of the additive forecaster for a table with a ``sale_date`` column."""
    t = F.datediff("sale_date", F.lit(FIRST_DAY)).cast("double") / F.lit(YEAR_DAYS)
    cols = {"trend": t}
    for y in hinge_years:
        start = (dt.date(y, 1, 1) - FIRST_DAY).days / YEAR_DAYS
        cols[f"hinge_{y}"] = F.greatest(t - F.lit(start), F.lit(0.0))
    doy = F.datediff("sale_date", F.lit(FIRST_DAY)).cast("double")
    for k in range(1, FOURIER_ORDER + 1):
        cols[f"sin{k}"] = F.sin(F.lit(2 * math.pi * k / YEAR_DAYS) * doy)
        cols[f"cos{k}"] = F.cos(F.lit(2 * math.pi * k / YEAR_DAYS) * doy)
    wd = F.weekday("sale_date")
    for d in range(1, 7):
        cols[f"wd{d}"] = (wd == d).cast("double")
    flagged = dates.join(F.broadcast(holidays.withColumn("_hol", F.lit(1.0))), "sale_date", "left")
    cols["holiday"] = F.coalesce(F.col("_hol"), F.lit(0.0))
    return flagged.withColumns(cols).drop("_hol"), list(cols)


def _fit_and_forecast(train: DataFrame, future: DataFrame, terms: list[str], by: list[str]) -> DataFrame:
    """Per-group OLS on ``train`` and its predictions for the ``future`` rows of the same groups.

    The design columns are written once before the Gram aggregate, so the
    aggregate reads plain columns instead of re-deriving every term per sum.
    """
    train = materialize(train.select(*by, "quantity", *terms))
    coefs = lin.grouped_ols(train, "quantity", terms, by).where(F.col("estimate").isNotNull())
    wide = coefs.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("term", "estimate"))).alias("_b"))
    pred = F.coalesce(F.col("_b")[lin.INTERCEPT], F.lit(0.0))
    parts = [F.coalesce(F.col("_b")[t], F.lit(0.0)) * F.col(t) for t in terms]
    return future.join(wide, by).withColumn("forecast", pred + lin.balanced_sum(parts)).drop("_b")


def pool_additive_forecast(spark: SparkSession, base_dir: str, cutoff: dt.date = FORECAST_CUTOFF) -> DataFrame:
    """Daily tickets per site for the 365 days after the cutoff, with the actual value where known."""
    daily = pool_daily_tickets(spark, base_dir)
    holidays = holiday_dates(spark, base_dir)
    hinges = list(range(FIRST_DAY.year + 1, cutoff.year + 1))
    staged, terms = additive_terms(daily, holidays, hinges)
    staged = staged.withColumn("quantity", F.col("quantity").cast("double"))
    train = staged.where(F.col("sale_date") <= F.lit(cutoff))
    sites = daily.select("site_code").distinct()
    days = sites.select("site_code", F.explode(F.sequence(F.lit(cutoff + dt.timedelta(days=1)), F.lit(cutoff + dt.timedelta(days=HORIZON)))).alias("sale_date"))
    future, _ = additive_terms(days, holidays, hinges)
    out = _fit_and_forecast(train, future, terms, ["site_code"])
    actual = daily.select("site_code", "sale_date", F.col("quantity").cast("double").alias("actual"))
    return out.join(actual, ["site_code", "sale_date"], "left").select(
        "site_code", "sale_date", (F.datediff("sale_date", F.lit(cutoff))).alias("horizon"), "forecast", "actual"
    )


def pool_forecast_backtest(spark: SparkSession, base_dir: str, cutoffs: list[dt.date] = BACKTEST_CUTOFFS) -> DataFrame:
    """Rolling-origin backtest: each cutoff's model forecasts the next 365 days; errors by horizon.

    Training rows are replicated once per cutoff they precede, so all cutoffs
    and sites are fitted in one grouped pass. Returns, per horizon day, the
    number of (site, cutoff) forecasts with a known actual, MAE, RMSE and the
    mean actual.
    """
    daily = pool_daily_tickets(spark, base_dir)
    holidays = holiday_dates(spark, base_dir)
    hinges = list(range(FIRST_DAY.year + 1, max(cutoffs).year + 1))
    staged, terms = additive_terms(daily, holidays, hinges)
    staged = staged.withColumn("quantity", F.col("quantity").cast("double"))
    cut = F.array(*[F.lit(c) for c in cutoffs])
    per_cut = staged.withColumn("cutoff", F.explode(cut))
    train = per_cut.where(F.col("sale_date") <= F.col("cutoff"))
    # A hinge after the cutoff has no training support; it stays zero in training and gets no coefficient.
    test = per_cut.where(
        (F.col("sale_date") > F.col("cutoff")) & (F.col("sale_date") <= F.date_add(F.col("cutoff"), HORIZON))
    )
    out = _fit_and_forecast(train, test, terms, ["cutoff", "site_code"])
    err = F.col("forecast") - F.col("quantity")
    return out.groupBy(F.datediff("sale_date", "cutoff").alias("horizon")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg("quantity").alias("mean_actual"),
    )
