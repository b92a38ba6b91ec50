"""Firm accounts: merged filings, completed panel, exit and growth labels, ratio features.

Filings arrive more than once per firm and year (restatements, exact copies).
:func:`merge_filings` upserts them into a table with one row per firm and year,
and :func:`latest_filings` reads the same rows off a whole batch. Panel windows are partitioned by firm; a
firm holds at most one row per year, so each window partition is bounded by
the number of years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.operators.profile import missing_counts, pairwise_correlations
from tabsight.operators.ranking import null_safe_join, quantiles
from tabsight.operators.relational import with_scalars
from tabsight.sources.files import save_table
from tabsight.sources.tables import read_table
from tabsight.sources.workspace import new_run_dir
from tabsight.streaming.sink import apply_batch, read_current

FIRST_YEAR, LAST_YEAR = 2005, 2016
KEY = ["comp_id", "year"]
BALANCE_ITEMS = [
    "intang_assets", "curr_assets", "fixed_assets", "liq_assets", "tang_assets", "curr_liab", "share_eq",
    "subscribed_cap",
]


def merge_filings(table: DataFrame | None, filings: DataFrame) -> DataFrame:
    """Upsert filings into a firm-year table: the latest filing of a firm and year wins.

    The table remembers when each of its filings was made (column ``filings``), so applying filings again, in any order
    and any number of times, changes nothing, and ``n_filings`` counts each of them once.
    """
    rows = filings.withColumn("filings", F.array("filed_at"))
    rows = rows if table is None else table.drop("n_filings").unionByName(rows)
    values = F.struct(*[F.col(c) for c in rows.columns if c not in (*KEY, "filings")])
    merged = rows.groupBy(*KEY).agg(F.max_by(values, F.col("filed_at")).alias("r"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("filings")))).alias("filings"))
    return merged.select(*KEY, "r.*", F.size("filings").alias("n_filings"), "filings")


def latest_filings(log: DataFrame) -> DataFrame:
    """One row per (comp_id, year): the filing with the latest filed_at, and the count of distinct filings.

    The log is hash-partitioned by (comp_id, year) once; the de-duplication and
    the per-key choice both reuse that partitioning.
    """
    payload = F.struct(*[F.col(c) for c in log.columns if c not in KEY])
    merged = log.repartition(*KEY).dropDuplicates([*KEY, "filed_at"]).groupBy(*KEY).agg(
        F.max_by(payload, F.col("filed_at")).alias("r"), F.count(F.lit(1)).cast("int").alias("n_filings")
    )
    return merged.select(*KEY, "r.*", "n_filings")


def latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_filings(read_table(spark, base_dir, "firm_financials"))


def firm_filings_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The firm-year table: filings upserted by firm and year into a written table, the latest filing of each kept."""
    table = f"{new_run_dir(spark, 'firm_years')}/table"
    apply_batch(table, merge_filings, read_table(spark, base_dir, "firm_financials"), "filings", 0)
    return read_current(spark, table).select(
        "comp_id", "year", "sales", "filed_at", "n_filings", "curr_assets", "fixed_assets", "intang_assets",
        "founded_year", "ind2",
    )


def complete_panel(firm_years: DataFrame) -> DataFrame:
    """Every observed firm with every observed year; added rows are NULL elsewhere.

    Years are few (a bounded list), so each firm's rows are generated with an
    ``explode`` instead of a cross join.
    """
    years = sorted(r[0] for r in firm_years.select("year").distinct().collect())
    grid = firm_years.select("comp_id").distinct().select(
        "comp_id", F.explode(F.array(*[F.lit(y) for y in years])).alias("year")
    )
    return grid.join(firm_years, KEY, "left")


def total_assets(prefix: str = "") -> tuple[Column, Column]:
    """Total of intangible, current and fixed assets with negatives set to 0, and the negative-asset flag."""
    parts = [F.col(f"{prefix}{c}") for c in ("intang_assets", "curr_assets", "fixed_assets")]
    floored = [F.when(p < 0, F.lit(0.0)).otherwise(p) for p in parts]
    total = floored[0] + floored[1] + floored[2]
    flag = ((parts[0] < 0) | (parts[1] < 0) | (parts[2] < 0)).cast("int")
    return total, flag


def panel_features(panel: DataFrame) -> DataFrame:
    """Alive flag, exit label, log sales and its change, age and asset features on a completed panel."""
    w = Window.partitionBy("comp_id").orderBy("year")
    alive = F.coalesce(F.col("sales") > 0, F.lit(False))
    staged = panel.withColumn("_alive", alive).withColumn(
        "ln_sales", F.when(F.col("sales") > 0, F.log("sales"))
    )
    lead2_year = F.lead("year", 2).over(w)
    lead2_alive = F.lead("_alive", 2).over(w)
    lag1_year = F.lag("year", 1).over(w)
    lag1_ln = F.lag("ln_sales", 1).over(w)
    ta, flag = total_assets()
    return staged.select(
        "*",
        F.when(
            F.col("_alive"),
            F.when((lead2_year == F.col("year") + 2) & lead2_alive, 0).otherwise(1),
        ).alias("exit"),
        F.when(lag1_year == F.col("year") - 1, F.col("ln_sales") - lag1_ln).alias("d1_ln_sales"),
        F.when(
            F.col("founded_year").isNotNull(),
            F.greatest(F.col("year") - F.col("founded_year"), F.lit(0)),
        ).cast("int").alias("age"),
        ta.alias("total_assets"),
        flag.alias("flag_asset_problem"),
    ).withColumn(
        "share_eq_bs", F.when(F.col("total_assets") == 0, F.lit(0.0)).otherwise(F.try_divide("share_eq", "total_assets"))
    )


def exit_panel_rows(spark: SparkSession, base_dir: str, year: int = 2012, write: bool = False) -> DataFrame:
    """Firms alive in ``year`` with their exit label and features (all panel columns kept)."""
    panel = complete_panel(latest(spark, base_dir))
    if write:
        run = new_run_dir(spark, "firm_panel")
        save_table(panel, f"{run}/completed_panel")
        panel = spark.read.parquet(f"{run}/completed_panel")
    feats = panel_features(panel)
    return feats.where((F.col("year") == year) & F.col("_alive")).drop("_alive")


EXIT_PANEL_COLUMNS = [
    "comp_id", "exit", "sales", "ln_sales", "d1_ln_sales", "age", "total_assets", "flag_asset_problem", "share_eq_bs",
]


def firm_exit_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """2012 firms alive that year with exit label, age, growth and ratio features; the completed panel is written."""
    rows = exit_panel_rows(spark, base_dir, write=True)
    return rows.select(*EXIT_PANEL_COLUMNS).withColumn("exit", F.col("exit").cast("int"))


def firm_sales_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagged and differenced log sales per firm over the completed panel."""
    panel = complete_panel(latest(spark, base_dir))
    w = Window.partitionBy("comp_id").orderBy("year")
    ln = F.when(F.col("sales") > 0, F.log("sales"))
    staged = panel.select("comp_id", "year", "sales", ln.alias("ln_sales"))
    lag1 = F.when(F.lag("year", 1).over(w) == F.col("year") - 1, F.lag("ln_sales", 1).over(w))
    lag2 = F.when(F.lag("year", 2).over(w) == F.col("year") - 2, F.lag("ln_sales", 2).over(w))
    lead2 = F.when(F.lead("year", 2).over(w) == F.col("year") + 2, F.lead("sales", 2).over(w))
    out = staged.select("comp_id", "year", "ln_sales", lag1.alias("lag1"), lag2.alias("lag2"), lead2.alias("_s2"))
    out = with_scalars(out, _max_year=F.max("year"))
    return out.select(
        "comp_id", "year", "ln_sales", "lag1", "lag2", (F.col("ln_sales") - F.col("lag1")).alias("d1"),
        F.when(F.col("year") + 2 <= F.col("_max_year"), F.when(F.col("_s2") > 0, 1).otherwise(0)).alias("lead2_alive"),
    )


def firm_sales_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales widened to one row per firm and one column per year 2005-2016, with the count of known years."""
    years = list(range(FIRST_YEAR, LAST_YEAR + 1))
    wide = latest(spark, base_dir).groupBy("comp_id").pivot("year", years).agg(F.first("sales"))
    known = F.lit(0)
    for y in years:
        known = known + F.when(F.col(str(y)).isNotNull(), 1).otherwise(0)
    return wide.select(
        "comp_id", known.cast("int").alias("n_years"), *[F.col(str(y)).alias(f"sales_{y}") for y in years]
    )


def firm_balance_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance-sheet items lengthened to one row per firm, year and item (NULLs kept)."""
    src = latest(spark, base_dir).select(*KEY, *BALANCE_ITEMS)
    return src.unpivot(KEY, BALANCE_ITEMS, "item", "value")


def firm_missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) per column of the firm-year table; only columns with any."""
    return missing_counts(latest(spark, base_dir))


def firm_owner_changes(spark: SparkSession, base_dir: str, start: int = 2012, end: int = 2014) -> DataFrame:
    """Whether origin, gender mix or CEO count changed between ``start`` and ``end`` (one aggregate per firm)."""
    src = latest(spark, base_dir).where(F.col("year").isin(start, end))
    aggs = [F.max(F.when(F.col("year") == start, 1)).alias("_has_s"), F.max(F.when(F.col("year") == end, 1)).alias("_has_e")]
    cols = ["origin", "gender", "ceo_count"]
    for c in cols:
        aggs.append(F.max(F.when(F.col("year") == start, F.col(c))).alias(f"_s_{c}"))
        aggs.append(F.max(F.when(F.col("year") == end, F.col(c))).alias(f"_e_{c}"))
    per_firm = src.groupBy("comp_id").agg(*aggs)
    both = F.col("_has_s").isNotNull() & F.col("_has_e").isNotNull()
    return per_firm.select(
        "comp_id",
        *[
            F.when(both & (F.col(f"_s_{c}") != F.col(f"_e_{c}")), 1).otherwise(0).alias(f"{c}_changed")
            for c in cols
        ],
    )


# Ratio features: income items are divided by sales, balance items by total assets.
PL_ITEMS = [
    "extra_exp", "extra_inc", "inventories", "material_exp", "personnel_exp", "extra_profit_loss", "inc_bef_tax",
    "profit_loss_year",
]
BS_ITEMS = ["curr_liab", "fixed_assets", "liq_assets", "curr_assets", "subscribed_cap", "intang_assets", "share_eq"]
# Ratios that may be negative: clamped to [-1, 1] with low, high and zero flags.
SIGNED_RATIOS = ["extra_profit_loss_pl", "inc_bef_tax_pl", "profit_loss_year_pl", "share_eq_bs"]


def industry_group(ind2: Column) -> Column:
    """Industry groups by rules applied in turn: >56 to 60, <26 to 20, 35-55 (strict) to 40, 31 to 30, NULL to 99."""
    x = F.when(ind2 > 56, 60).otherwise(ind2)
    x = F.when(x < 26, 20).otherwise(x)
    x = F.when((x > 35) & (x < 55), 40).otherwise(x)
    x = F.when(x == 31, 30).otherwise(x)
    return F.coalesce(x, F.lit(99)).cast("int")


def ratio_features(firm_years: DataFrame) -> DataFrame:
    """Financial ratios with clamped tails and flags, industry group and CEO age for each firm-year."""
    ta, flag = total_assets()
    staged = firm_years.withColumn("total_assets", ta).withColumn("flag_asset_problem", flag)
    cols: dict[str, Column] = {}
    for c in PL_ITEMS:
        cols[f"{c}_pl"] = F.when(F.col("sales") != 0, F.try_divide(F.col(c), F.col("sales")))
    for c in BS_ITEMS:
        cols[f"{c}_bs"] = F.when(F.col("total_assets") == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(c), F.col("total_assets")))
    staged = staged.withColumns(cols)
    flags: dict[str, Column] = {}
    clamped: dict[str, Column] = {}
    for name in cols:
        v = F.col(name)
        if name in SIGNED_RATIOS:
            flags[f"{name}_flag_low"] = F.when(v.isNotNull(), (v < -1).cast("int"))
            flags[f"{name}_flag_high"] = F.when(v.isNotNull(), (v > 1).cast("int"))
            flags[f"{name}_flag_zero"] = F.when(v.isNotNull(), (v == 0).cast("int"))
            clamped[name] = F.when(v < -1, -1.0).when(v > 1, 1.0).otherwise(v)
        else:
            flags[f"{name}_flag_high"] = F.when(v.isNotNull(), (v > 1).cast("int"))
            flags[f"{name}_flag_error"] = F.when(v.isNotNull(), (v < 0).cast("int"))
            clamped[name] = F.when(v < 0, 0.0).when(v > 1, 1.0).otherwise(v)
    staged = staged.withColumns(flags).withColumns(clamped)
    age = (F.col("year") - F.col("birth_year")).cast("double")
    return staged.withColumns(
        {
            "ind2_cat": industry_group(F.col("ind2")),
            "ceo_age": F.when(age < 25, 25.0).when(age > 75, 75.0).otherwise(age),
        }
    )


def firm_ratio_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratio features per firm-year (a sample of the columns; :func:`ratio_features` has them all)."""
    return ratio_features(latest(spark, base_dir)).select(
        "comp_id", "year", "ind2_cat", "share_eq_bs", "share_eq_bs_flag_low", "share_eq_bs_flag_high", "curr_liab_bs",
        "curr_liab_bs_flag_high", "curr_liab_bs_flag_error", "profit_loss_year_pl", "ceo_age",
    )


def firm_flag_variation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag columns of the feature table with their known count, sample variance and whether to drop them."""
    feats = ratio_features(latest(spark, base_dir))
    flag_cols = [c for c in feats.columns if "flag" in c]
    long = feats.select([F.col(c).cast("double").alias(c) for c in flag_cols]).unpivot([], flag_cols, "column", "v")
    st = long.groupBy("column").agg(F.count("v").alias("n_known"), F.var_samp("v").alias("_var"))
    var = F.when(F.col("n_known") >= 2, F.col("_var"))
    return st.select("column", "n_known", var.alias("variance"), F.coalesce(var == 0, F.lit(False)).alias("dropped"))


CORRELATION_COLUMNS = ["sales", "ln_sales", "d1_ln_sales", "age", "total_assets", "share_eq_bs", "exit"]


def firm_ratio_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the exit panel's numeric columns."""
    return pairwise_correlations(exit_panel_rows(spark, base_dir), CORRELATION_COLUMNS)


def growth_panel(firm_years: DataFrame, start: int = 2012, end: int = 2014) -> DataFrame:
    """Balanced start..end panel with CAGR, sales difference and the fast-growth label."""
    years = list(range(start, end + 1))
    known = firm_years.where(F.col("year").isin(years) & F.col("sales").isNotNull())
    per_firm = known.groupBy("comp_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("year") == start, F.col("sales"))).alias(f"sales_{start}"),
        F.max(F.when(F.col("year") == end, F.col("sales"))).alias(f"sales_{end}"),
        F.max(F.when(F.col("year") == start, F.col("ind2"))).alias("ind2"),
        F.max(F.when(F.col("year") == start, F.col("founded_year"))).alias("founded_year"),
    ).where(F.col("_n") == len(years)).drop("_n")
    ratio = F.try_divide(F.col(f"sales_{end}"), F.col(f"sales_{start}"))
    raw = F.pow(ratio, F.lit(1.0 / (end - start))) - 1
    finite = raw.isNotNull() & ~F.isnan(raw) & (F.abs(raw) != F.lit(float("inf")))
    staged = per_firm.withColumn("cagr", F.when(finite, raw).otherwise(F.lit(0.0))).withColumn(
        "diff", F.col(f"sales_{end}") - F.col(f"sales_{start}")
    )
    q = quantiles(staged, "diff", {"_q75": 0.75}).drop("n")
    staged = null_safe_join(with_scalars(staged, _mean_cagr=F.avg("cagr")), F.broadcast(q), [])
    label = ((F.col("cagr") > F.col("_mean_cagr")) & (F.col("diff") > F.col("_q75"))).cast("int")
    return staged.withColumn("fast_growth", F.coalesce(label, F.lit(0))).drop("_mean_cagr", "_q75")


def fast_growth_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fast-growth label from a balanced 2012-2014 panel with base-year features."""
    return growth_panel(latest(spark, base_dir)).select(
        "comp_id", "sales_2012", "sales_2014", "cagr", "diff", "fast_growth", "ind2", "founded_year"
    )


# Reference SQL (DuckDB dialect) for the tests.
LATEST_CTE = r"""
dedup AS (SELECT DISTINCT ON (comp_id, year, filed_at) * FROM firm_financials),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY comp_id, year ORDER BY filed_at DESC) AS rn,
        count(*) OVER (PARTITION BY comp_id, year) AS n_filings
    FROM dedup
),
latest AS (SELECT * EXCLUDE (rn) REPLACE (CAST(n_filings AS INTEGER) AS n_filings) FROM ranked WHERE rn = 1)
"""

PANEL_CTE = LATEST_CTE + r""",
firms AS (SELECT DISTINCT comp_id FROM latest),
yrs AS (SELECT DISTINCT year FROM latest),
panel AS (SELECT f.comp_id, y.year, l.* EXCLUDE (comp_id, year) FROM firms f CROSS JOIN yrs y
          LEFT JOIN latest l ON l.comp_id = f.comp_id AND l.year = y.year),
feat AS (
    SELECT *, coalesce(sales > 0, false) AS alive, CASE WHEN sales > 0 THEN ln(sales) END AS ln_sales,
        (CASE WHEN intang_assets < 0 THEN 0 ELSE intang_assets END) + (CASE WHEN curr_assets < 0 THEN 0 ELSE curr_assets END)
          + (CASE WHEN fixed_assets < 0 THEN 0 ELSE fixed_assets END) AS total_assets,
        CAST(intang_assets < 0 OR curr_assets < 0 OR fixed_assets < 0 AS INTEGER) AS flag_asset_problem
    FROM panel
),
feat2 AS (
    SELECT *,
        CASE WHEN alive THEN CASE WHEN lead(year, 2) OVER w = year + 2 AND lead(alive, 2) OVER w THEN 0 ELSE 1 END END AS exit,
        CASE WHEN lag(year) OVER w = year - 1 THEN ln_sales - lag(ln_sales) OVER w END AS d1_ln_sales,
        CAST(CASE WHEN founded_year IS NOT NULL THEN greatest(year - founded_year, 0) END AS INTEGER) AS age,
        CASE WHEN total_assets = 0 THEN 0.0 ELSE share_eq / total_assets END AS share_eq_bs
    FROM feat WINDOW w AS (PARTITION BY comp_id ORDER BY year)
)
"""

FIRM_FILINGS_LATEST_SQL = "WITH " + LATEST_CTE + """
SELECT comp_id, year, sales, filed_at, n_filings, curr_assets, fixed_assets, intang_assets, founded_year, ind2
FROM latest"""

FIRM_EXIT_PANEL_SQL = "WITH " + PANEL_CTE + """
SELECT comp_id, CAST(exit AS INTEGER) AS exit, sales, ln_sales, d1_ln_sales, age, total_assets, flag_asset_problem,
    share_eq_bs
FROM feat2 WHERE year = 2012 AND alive"""

FIRM_SALES_LAGS_SQL = "WITH " + PANEL_CTE + """
SELECT comp_id, year, ln_sales,
    CASE WHEN lag(year, 1) OVER w = year - 1 THEN lag(ln_sales, 1) OVER w END AS lag1,
    CASE WHEN lag(year, 2) OVER w = year - 2 THEN lag(ln_sales, 2) OVER w END AS lag2,
    ln_sales - CASE WHEN lag(year, 1) OVER w = year - 1 THEN lag(ln_sales, 1) OVER w END AS d1,
    CASE WHEN year + 2 <= (SELECT max(year) FROM panel) THEN
        CASE WHEN lead(year, 2) OVER w = year + 2 AND lead(sales, 2) OVER w > 0 THEN 1 ELSE 0 END END AS lead2_alive
FROM feat WINDOW w AS (PARTITION BY comp_id ORDER BY year)"""

FIRM_SALES_WIDE_SQL = "WITH " + LATEST_CTE + """
SELECT comp_id, CAST(count(sales) AS INTEGER) AS n_years,
""" + ",\n".join(f"    max(CASE WHEN year = {y} THEN sales END) AS sales_{y}" for y in range(FIRST_YEAR, LAST_YEAR + 1)) + """
FROM latest GROUP BY comp_id"""

FIRM_BALANCE_LONG_SQL = "WITH " + LATEST_CTE + """
SELECT comp_id, year, item, value FROM (
""" + "\n    UNION ALL ".join(f"SELECT comp_id, year, '{c}' AS item, {c} AS value FROM latest" for c in BALANCE_ITEMS) + """
)"""

FIRM_OWNER_CHANGES_SQL = "WITH " + LATEST_CTE + """,
s AS (SELECT * FROM latest WHERE year = 2012), e AS (SELECT * FROM latest WHERE year = 2014),
ids AS (SELECT comp_id FROM s UNION SELECT comp_id FROM e)
SELECT ids.comp_id,
    CASE WHEN s.origin <> e.origin THEN 1 ELSE 0 END AS origin_changed,
    CASE WHEN s.gender <> e.gender THEN 1 ELSE 0 END AS gender_changed,
    CASE WHEN s.ceo_count <> e.ceo_count THEN 1 ELSE 0 END AS ceo_count_changed
FROM ids LEFT JOIN s ON s.comp_id = ids.comp_id LEFT JOIN e ON e.comp_id = ids.comp_id"""

FAST_GROWTH_PANEL_SQL = "WITH " + LATEST_CTE + """,
k AS (SELECT * FROM latest WHERE year IN (2012, 2013, 2014) AND sales IS NOT NULL),
f AS (
    SELECT comp_id, max(CASE WHEN year = 2012 THEN sales END) AS sales_2012,
        max(CASE WHEN year = 2014 THEN sales END) AS sales_2014,
        max(CASE WHEN year = 2012 THEN ind2 END) AS ind2, max(CASE WHEN year = 2012 THEN founded_year END) AS founded_year
    FROM k GROUP BY comp_id HAVING count(*) = 3
),
g AS (
    SELECT *, CASE WHEN sales_2012 <> 0 AND sales_2014 / sales_2012 >= 0
                   AND isfinite(pow(sales_2014 / sales_2012, 0.5)) THEN pow(sales_2014 / sales_2012, 0.5) - 1
                   ELSE 0.0 END AS cagr,
        sales_2014 - sales_2012 AS diff
    FROM f
)
SELECT comp_id, sales_2012, sales_2014, cagr, diff,
    CASE WHEN cagr > (SELECT avg(cagr) FROM g) AND diff > (SELECT quantile_cont(diff, 0.75) FROM g) THEN 1 ELSE 0 END
        AS fast_growth, ind2, founded_year
FROM g"""
