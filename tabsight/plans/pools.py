"""Public pool ticket sales: daily series, calendar features, forecasts and series tests.

Sale events are de-duplicated by sale_id and summed per site and day on Spark;
the zero-filled daily grid is generated per site with ``explode(sequence)``.
Per-site time-series statistics (Newey-West regressions, unit-root tests) run
with ``applyInPandas`` on the aggregated series, whose length is bounded by the
calendar (days or months), not by the number of sales.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.functions.scalars import season_flag
from tabsight.operators import linear as lin
from tabsight.operators.ranking import materialize
from tabsight.operators.relational import result_frame
from tabsight.sources.files import save_table
from tabsight.sources.tables import read_table
from tabsight.sources.workspace import new_run_dir

FIRST_DAY, LAST_DAY = dt.date(2010, 1, 1), dt.date(2016, 12, 31)
HOLIDAY_CALENDARS = ("exchange", "both")


def unique_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale events with repeated deliveries of a sale_id removed (they are exact copies)."""
    return read_table(spark, base_dir, "pool_sales").dropDuplicates(["sale_id"]).withColumn(
        "sale_date", F.to_date("sold_at")
    )


def daily_tickets(sales: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Quantity, revenue and sales per site and day over every day of [first, last], zeros filled."""
    daily = sales.groupBy("site_code", "sale_date").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.count(F.lit(1)).alias("n_sales"),
    )
    grid = sales.select("site_code").distinct().select(
        "site_code", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("sale_date")
    )
    return grid.join(daily, ["site_code", "sale_date"], "left").select(
        "site_code", "sale_date",
        F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("n_sales", F.lit(0)).cast("long").alias("n_sales"),
    )


def pool_daily_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily ticket series per site, 2010-2016, from de-duplicated sales with zero-filled days."""
    return daily_tickets(unique_sales(spark, base_dir))


def pool_ticket_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and tickets per site, year and normalised ticket type, with the share of the site-year."""
    sales = unique_sales(spark, base_dir).withColumn("ticket_type", F.upper(F.regexp_replace("ticket_type", r"^\s+|\s+$", "")))
    mix = sales.groupBy("site_code", F.year("sold_at").alias("year"), "ticket_type").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("quantity").cast("long").alias("tickets")
    )
    totals = mix.groupBy("site_code", "year").agg(F.sum("tickets").alias("_total"))
    return mix.join(totals, ["site_code", "year"]).select(
        "site_code", F.col("year").cast("int"), "ticket_type", "n_sales", "tickets",
        F.when(F.col("_total") != 0, F.col("tickets") / F.col("_total")).alias("share_of_site_year"),
    )


def pool_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales ingested more than 24 hours after the end of their sale day, per site and day."""
    sales = unique_sales(spark, base_dir)
    day_end = F.date_add("sale_date", 1).cast("timestamp_ntz")
    delay_s = F.unix_timestamp(F.col("ingested_at").cast("timestamp")) - F.unix_timestamp(day_end.cast("timestamp"))
    late = sales.where(F.col("ingested_at") > F.date_add("sale_date", 2).cast("timestamp_ntz"))
    return late.groupBy("site_code", "sale_date").agg(
        F.count(F.lit(1)).alias("late_sales"),
        F.sum("quantity").cast("long").alias("late_quantity"),
        F.max(F.floor(delay_s / 86400)).cast("int").alias("max_delay_days"),
    )


def pool_month_weekday_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sd of daily tickets per site, month and weekday (Monday = 1), zero days included."""
    daily = pool_daily_tickets(spark, base_dir)
    return daily.groupBy(
        "site_code", F.month("sale_date").alias("month"), (F.weekday("sale_date") + 1).alias("weekday")
    ).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("quantity").alias("mean_quantity"),
        F.stddev_samp("quantity").alias("_sd"),
    ).select(
        "site_code", "month", "weekday", "n_days", "mean_quantity",
        F.when(F.col("n_days") > 1, F.col("_sd")).alias("sd_quantity"),
    )


def holiday_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct holiday dates of the exchange calendar (including dates in both calendars)."""
    hol = read_table(spark, base_dir, "public_holidays")
    return hol.where(F.col("calendar").isin(*HOLIDAY_CALENDARS)).select(F.col("holiday_date").alias("sale_date")).distinct()


def calendar_features(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Trend, calendar parts, school-break and holiday flags for a daily series."""
    flagged = daily.join(F.broadcast(holidays.withColumn("holiday", F.lit(1))), "sale_date", "left")
    weekday = F.weekday("sale_date") + 1
    return flagged.select(
        *daily.columns,
        (F.datediff("sale_date", F.lit(FIRST_DAY)) + 1).alias("trend"),
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), weekday.alias("weekday"),
        F.when(weekday >= 6, 1).otherwise(0).alias("weekend"),
        season_flag("sale_date").alias("school_off"),
        F.coalesce("holiday", F.lit(0)).alias("holiday"),
    )


def pool_calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's daily series with trend, calendar parts, school-break and holiday flags."""
    feats = calendar_features(pool_daily_tickets(spark, base_dir), holiday_dates(spark, base_dir))
    return feats.select(
        "site_code", "sale_date", "quantity", "trend", "year", "month", "weekday", "weekend", "school_off", "holiday"
    )


def demand_design(feats: DataFrame) -> tuple[DataFrame, dict[int, list[str]]]:
    """Model columns of the five nested calendar models and their term lists."""
    months = [f"m{m}" for m in range(2, 13)]
    dows = [f"d{d}" for d in range(2, 8)]
    cols = {f"m{m}": (F.col("month") == m).cast("double") for m in range(2, 13)}
    cols.update({f"d{d}": (F.col("weekday") == d).cast("double") for d in range(2, 8)})
    cols.update({f"so_d{d}": F.col("school_off").cast("double") * (F.col("weekday") == d).cast("double") for d in range(2, 8)})
    cols.update({f"we_m{m}": F.col("weekend").cast("double") * (F.col("month") == m).cast("double") for m in range(2, 13)})
    staged = feats.withColumns(cols).withColumns(
        {c: F.col(c).cast("double") for c in ("trend", "holiday", "school_off", "weekend", "quantity")}
    )
    terms = {1: ["trend", *months]}
    terms[2] = terms[1] + dows
    terms[3] = terms[2] + ["holiday"]
    terms[4] = terms[3] + ["school_off"] + [f"so_d{d}" for d in range(2, 8)]
    terms[5] = terms[4] + ["weekend"] + [f"we_m{m}" for m in range(2, 13)]
    return staged, terms


def pool_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly 2016 holdout error of the chosen calendar model, after yearly cross-validation.

    Gram sums per year come from one aggregate; each fold's training sums are
    the 2010-2015 total minus that year. The CV RMSE table per model and fold
    is written to the run folder.
    """
    daily = pool_daily_tickets(spark, base_dir)
    total = daily.groupBy("sale_date").agg(F.sum("quantity").alias("quantity"))
    feats = calendar_features(total, holiday_dates(spark, base_dir))
    staged, terms = demand_design(feats)
    grams = lin.gram_by(staged, "quantity", terms[5], "year")
    cv_years = {y: g for y, g in grams.items() if 2010 <= y <= 2015}
    cv_rows = []
    for m, t in terms.items():
        mean_rmse, per_fold = lin.cv_rmse(cv_years, t)
        for year, e in zip(sorted(cv_years), per_fold):
            cv_rows.append((m, int(year), float(e)))
    save_table(result_frame(spark, cv_rows, "model int, fold_year int, rmse double"), f"{new_run_dir(spark, 'pool_forecast')}/cv_rmse")
    train = None
    for g in cv_years.values():
        train = g if train is None else train + g
    fit = lin.solve_ols(train.sub([lin.INTERCEPT, *terms[5]]))
    hold = staged.where(F.col("year") == 2016).withColumn("_pred", fit.linear_predictor())
    err = F.col("quantity") - F.col("_pred")
    return hold.groupBy("month").agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg("quantity").alias("mean_quantity")
    ).select(F.col("month").cast("int"), "rmse", "mean_quantity", (F.col("rmse") / F.col("mean_quantity")).alias("rel_rmse"))


def total_demand(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[int, list[str]]]:
    """Daily tickets over all sites with the columns of the calendar models (:func:`demand_design`); a few thousand rows."""
    total = pool_daily_tickets(spark, base_dir).groupBy("sale_date").agg(F.sum("quantity").alias("quantity"))
    staged, terms = demand_design(calendar_features(total, holiday_dates(spark, base_dir)))
    return materialize(staged), terms


def trained(grams: dict[int, lin.Gram], terms: list[str], without: int | None = None) -> lin.OLSFit:
    """The model of all years before 2016, or of all of them but one."""
    years = [g for year, g in grams.items() if year < 2016 and year != without]
    return lin.solve_ols(sum(years[1:], start=years[0]).sub([lin.INTERCEPT, *terms]))


def pool_log_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily tickets of 2016 from a calendar model in logs, in which seasons and weekdays multiply.

    The exponential of a forecast in logs is too low on average; half the mean squared residual corrects this. Writes the
    error in tickets of every earlier year, when it is held out.
    """
    days, terms = total_demand(spark, base_dir)
    days = days.withColumn("q_ln", F.log(F.greatest("quantity", F.lit(1.0))))
    grams = lin.gram_by(days, "q_ln", terms[4], "year")

    def forecast(fit: lin.OLSFit) -> Column:
        return F.exp(fit.linear_predictor() + F.lit(fit.rss / fit.n / 2))

    held_out = F.lit(None).cast("double")
    for year in sorted(y for y in grams if y < 2016):
        held_out = F.when(F.col("year") == year, forecast(trained(grams, terms[4], year))).otherwise(held_out)
    errors = days.where("year < 2016").groupBy("year").agg(F.sqrt(F.avg((F.col("quantity") - held_out) ** 2)).alias("rmse"))
    save_table(errors, f"{new_run_dir(spark, 'pool_log_forecast')}/cv_rmse")
    fit = trained(grams, terms[4])
    return days.where("year = 2016").select("sale_date", F.col("quantity").cast("long"), fit.linear_predictor().alias("fit_ln"), forecast(fit).alias("forecast"))


def pool_forecast_misses(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The days of 2016 that the calendar model missed most, with their calendar flags."""
    days, terms = total_demand(spark, base_dir)
    fit = trained(lin.gram_by(days.where("year < 2016"), "quantity", terms[5], "year"), terms[5])
    days = days.where("year = 2016").withColumn("forecast", fit.linear_predictor())
    days = days.withColumn("error", F.col("quantity") - F.col("forecast"))
    worst = days.orderBy(F.abs("error").desc(), "sale_date").limit(n)
    rank = F.row_number().over(Window.orderBy(F.abs("error").desc(), "sale_date"))  # over the listed days only
    return worst.select(
        rank.alias("rank"), "sale_date", F.col("quantity").cast("long"), "forecast", "error", "weekday", F.col("school_off").cast("int"), F.col("holiday").cast("int")
    )


def monthly_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = pool_daily_tickets(spark, base_dir)
    return daily.groupBy("site_code", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("quantity").cast("double").alias("quantity")
    )


def newey_west_ols(y: np.ndarray, x: np.ndarray, max_lag: int) -> tuple[np.ndarray, np.ndarray]:
    """OLS coefficients and Newey-West (Bartlett, no prewhitening, no small-sample scaling) standard errors."""
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    e = y - x @ b
    s = x * e[:, None]
    meat = s.T @ s
    for lag in range(1, max_lag + 1):
        w = 1 - lag / (max_lag + 1)
        g = s[lag:].T @ s[:-lag]
        meat += w * (g + g.T)
    bread = np.linalg.inv(x.T @ x)
    cov = bread @ meat @ bread
    return b, np.sqrt(np.diag(cov))


def pool_demand_newey_west(spark: SparkSession, base_dir: str, max_lag: int = 3) -> DataFrame:
    """Monthly ticket change on its two lags per site, with Newey-West standard errors."""
    monthly = monthly_tickets(spark, base_dir)

    def per_site(pdf):
        import pandas as pd

        pdf = pdf.sort_values("month")
        q = pdf["quantity"].to_numpy(float)
        dq = np.concatenate([[np.nan], np.diff(q)])
        lag1 = np.concatenate([[np.nan], dq[:-1]])
        lag2 = np.concatenate([[np.nan, np.nan], dq[:-2]])
        ok = ~(np.isnan(dq) | np.isnan(lag1) | np.isnan(lag2))
        x = np.column_stack([np.ones(ok.sum()), lag1[ok], lag2[ok]])
        b, se = newey_west_ols(dq[ok], x, max_lag)
        site = pdf["site_code"].iloc[0]
        return pd.DataFrame({
            "site_code": [site] * 3, "term": ["intercept", "lag1", "lag2"], "estimate": b, "nw_se": se,
            "t": b / se, "n": [int(ok.sum())] * 3,
        })

    return monthly.groupBy("site_code").applyInPandas(
        per_site, "site_code string, term string, estimate double, nw_se double, t double, n bigint"
    )


def phillips_perron(y: np.ndarray, trend: bool) -> tuple[int, int, float]:
    """Phillips-Perron Z-tau of y_t on 1, y_(t-1) (and t); Bartlett long-run variance."""
    yt, ylag = y[1:], y[:-1]
    n = len(yt)
    cols = [np.ones(n), ylag] + ([np.arange(1, n + 1, dtype=float)] if trend else [])
    x = np.column_stack(cols)
    xtx_inv = np.linalg.inv(x.T @ x)
    b = xtx_inv @ x.T @ yt
    u = yt - x @ b
    k = x.shape[1]
    s2 = u @ u / (n - k)
    se_rho = math.sqrt(s2 * xtx_inv[1, 1])
    t_rho = (b[1] - 1) / se_rho
    gamma0 = u @ u / n
    lags = int(math.floor(4 * (n / 100) ** 0.25))
    lrv = gamma0
    for j in range(1, lags + 1):
        lrv += 2 * (1 - j / (lags + 1)) * (u[j:] @ u[:-j]) / n
    z_tau = math.sqrt(gamma0 / lrv) * t_rho - 0.5 * (lrv - gamma0) * n * se_rho / (math.sqrt(lrv) * math.sqrt(s2))
    return n, lags, z_tau


# 5% critical values of the Dickey-Fuller tau distribution (large samples).
CRITICAL_5PCT = {"constant": -2.86, "trend": -3.41}


def pool_unit_root(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phillips-Perron Z-tau per site's daily series, with constant and with trend."""
    daily = pool_daily_tickets(spark, base_dir).select("site_code", "sale_date", F.col("quantity").cast("double"))

    def per_site(pdf):
        import pandas as pd

        y = pdf.sort_values("sale_date")["quantity"].to_numpy(float)
        rows = []
        for model in ("constant", "trend"):
            n, lags, z = phillips_perron(y, model == "trend")
            rows.append((pdf["site_code"].iloc[0], model, n, lags, z, CRITICAL_5PCT[model], bool(z < CRITICAL_5PCT[model])))
        return pd.DataFrame(rows, columns=["site_code", "model", "n", "lags", "z_tau", "critical_5pct", "reject"])

    return daily.groupBy("site_code").applyInPandas(
        per_site, "site_code string, model string, n bigint, lags int, z_tau double, critical_5pct double, reject boolean"
    )


# Reference SQL (DuckDB dialect) for the tests.
DAILY_CTE = r"""
sales AS (SELECT DISTINCT ON (sale_id) *, CAST(sold_at AS DATE) AS sale_date FROM pool_sales),
agg AS (
    SELECT site_code, sale_date, CAST(sum(quantity) AS BIGINT) AS quantity, sum(quantity * unit_price) AS revenue,
        count(*) AS n_sales
    FROM sales GROUP BY ALL
),
grid AS (
    SELECT s.site_code, CAST(d AS DATE) AS sale_date
    FROM (SELECT DISTINCT site_code FROM sales) s,
         unnest(generate_series(DATE '2010-01-01', DATE '2016-12-31', INTERVAL 1 DAY)) t(d)
),
daily AS (
    SELECT g.site_code, g.sale_date, coalesce(a.quantity, 0) AS quantity, coalesce(a.revenue, 0.0) AS revenue,
        coalesce(a.n_sales, 0) AS n_sales
    FROM grid g LEFT JOIN agg a ON a.site_code = g.site_code AND a.sale_date = g.sale_date
)
"""

POOL_DAILY_TICKETS_SQL = "WITH " + DAILY_CTE + "SELECT * FROM daily"

POOL_TICKET_TYPE_MIX_SQL = r"""
WITH sales AS (SELECT DISTINCT ON (sale_id) * FROM pool_sales),
mix AS (
    SELECT site_code, CAST(year(sold_at) AS INTEGER) AS year, upper(regexp_replace(ticket_type, '^\s+|\s+$', '', 'g')) AS ticket_type,
        count(*) AS n_sales, CAST(sum(quantity) AS BIGINT) AS tickets
    FROM sales GROUP BY ALL
)
SELECT *, CASE WHEN sum(tickets) OVER w <> 0 THEN tickets / sum(tickets) OVER w END AS share_of_site_year
FROM mix WINDOW w AS (PARTITION BY site_code, year)"""

POOL_LATE_ARRIVALS_SQL = """
WITH sales AS (SELECT DISTINCT ON (sale_id) *, CAST(sold_at AS DATE) AS sale_date FROM pool_sales)
SELECT site_code, sale_date, count(*) AS late_sales, CAST(sum(quantity) AS BIGINT) AS late_quantity,
    CAST(max(floor(epoch(ingested_at - CAST(sale_date + 1 AS TIMESTAMP)) / 86400)) AS INTEGER) AS max_delay_days
FROM sales WHERE ingested_at > CAST(sale_date + 2 AS TIMESTAMP)
GROUP BY ALL"""

POOL_MONTH_WEEKDAY_MEANS_SQL = "WITH " + DAILY_CTE + """
SELECT site_code, CAST(month(sale_date) AS INTEGER) AS month, CAST(isodow(sale_date) AS INTEGER) AS weekday,
    count(*) AS n_days, avg(quantity) AS mean_quantity,
    CASE WHEN count(*) > 1 THEN stddev_samp(quantity) END AS sd_quantity
FROM daily GROUP BY ALL"""

POOL_CALENDAR_FEATURES_SQL = "WITH " + DAILY_CTE + """,
hol AS (SELECT DISTINCT holiday_date FROM public_holidays WHERE calendar IN ('exchange', 'both'))
SELECT site_code, sale_date, quantity, CAST(sale_date - DATE '2010-01-01' + 1 AS INTEGER) AS trend,
    CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
    CAST(isodow(sale_date) AS INTEGER) AS weekday, CASE WHEN isodow(sale_date) >= 6 THEN 1 ELSE 0 END AS weekend,
    CASE WHEN (month(sale_date) * 100 + day(sale_date)) BETWEEN 516 AND 530
           OR (month(sale_date) * 100 + day(sale_date)) BETWEEN 601 AND 731
           OR (month(sale_date) * 100 + day(sale_date)) BETWEEN 801 AND 814
           OR (month(sale_date) * 100 + day(sale_date)) BETWEEN 1221 AND 1231 THEN 1 ELSE 0 END AS school_off,
    CASE WHEN hol.holiday_date IS NULL THEN 0 ELSE 1 END AS holiday
FROM daily LEFT JOIN hol ON hol.holiday_date = daily.sale_date"""
