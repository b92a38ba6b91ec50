"""Firm exit models on growth and ratio features: yearly growth, choice among logits, scores of live firms, voting forest."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.operators import metrics
from tabsight.operators.categories import categorize, drop_unused_levels, level_code
from tabsight.operators.classification import fit_logit, fit_logits_by_fold, logit_probability
from tabsight.operators.designs import category_levels, dummies
from tabsight.operators.ranking import column_medians, materialize
from tabsight.operators.relational import result_frame, with_scalars
from tabsight.plans.exit_models import FOREST_SEED, FOREST_TREES, complete_exit_rows, forest_scores
from tabsight.plans.firms import BS_ITEMS, LATEST_CTE, PL_ITEMS, latest_filings, ratio_features
from tabsight.plans.scoring import FN_COST, FP_COST, cv_threshold, split_rows
from tabsight.sources.files import save_table
from tabsight.sources.tables import read_table
from tabsight.sources.workspace import new_run_dir

LEARN_YEAR, LIVE_YEAR = 2012, 2016
GROWTH_BOUND = 1.5
# Penalty that keeps logits with many terms finite; it is too small to matter where the data decide.
RIDGE = 0.01
GROWTH_COLUMNS = [
    "comp_id", "year", "sales_mil_log", "age", "new", "d1_sales_mil_log", "flag_low", "flag_high", "d1_sales_mil_log_mod",
    "d1_sales_mil_log_mod_sq",
]


def known_numbers(df: DataFrame) -> DataFrame:
    """NaN in any double column becomes null."""
    return df.withColumns({n: F.when(~F.isnan(n), F.col(n)) for n, kind in df.dtypes if kind == "double"})


def growth_features(firm_years: DataFrame) -> DataFrame:
    """Add log sales, yearly growth and the new-firm flag to firm-years; a firm has one row per year.

    New firms are those up to a year old, with a balance sheet over part of the year, or whose age or growth is unknown.
    Their growth counts as 0. Growth is clamped to 1.5 either way for models, with a flag for each side.
    """
    firm = Window.partitionBy("comp_id").orderBy("year")
    sales = F.when(F.col("sales") < 0, 1.0).otherwise(F.col("sales"))
    before = F.when(F.lag("year").over(firm) == F.col("year") - 1, F.lag("sales_mil_log").over(firm))
    rows = firm_years.withColumn("sales_mil_log", F.when(sales == 0, 0.0).when(sales > 0, F.log(sales / 1_000_000)))
    rows = rows.withColumns({"growth": F.col("sales_mil_log") - before, "age": F.greatest(F.col("year") - F.col("founded_year"), F.when(F.col("founded_year").isNotNull(), 0)).cast("int")})
    young = (F.col("age") <= 1) | (F.col("balsheet_notfullyear") == 1) | F.col("age").isNull() | F.col("growth").isNull()
    rows = rows.withColumn("new", F.coalesce(young, F.lit(False)).cast("int"))
    rows = rows.withColumn("d1_sales_mil_log", F.when(F.col("new") == 1, 0.0).otherwise(F.col("growth"))).drop("growth")
    change = F.col("d1_sales_mil_log")
    clamped = F.greatest(F.least(change, F.lit(GROWTH_BOUND)), F.lit(-GROWTH_BOUND))
    return rows.withColumns(
        {
            "flag_low": (change < -GROWTH_BOUND).cast("int"), "flag_high": (change > GROWTH_BOUND).cast("int"),
            "d1_sales_mil_log_mod": clamped, "d1_sales_mil_log_mod_sq": clamped * clamped,
        }
    )


def firm_growth_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly sales growth of every firm, with clamped tails and a flag for new firms."""
    return growth_features(known_numbers(latest_filings(read_table(spark, base_dir, "firm_financials")))).select(*GROWTH_COLUMNS)


# Exit logit on growth features -------------------------------------------------------

REGRESSORS = ["sales_mil_log", "sales_mil_log_sq", "d1_sales_mil_log_mod", "new", "age", "share_eq_bs"]


def featured(filings: DataFrame) -> DataFrame:
    """Growth and ratio features of the latest filing per firm and year."""
    rows = growth_features(ratio_features(known_numbers(latest_filings(filings))))
    return rows.withColumn("sales_mil_log_sq", F.col("sales_mil_log") * F.col("sales_mil_log"))


def with_exit(firm_years: DataFrame, year: int) -> DataFrame:
    """Firms alive (with sales) in ``year``, with ``exit`` 1 if they are not alive two years later, else 0."""
    later = firm_years.where((F.col("year") == year + 2) & (F.col("sales") > 0)).select("comp_id", F.lit(0).alias("exit"))
    return firm_years.where((F.col("year") == year) & (F.col("sales") > 0)).join(later, "comp_id", "left").fillna(1, ["exit"])


def exit_scores(learn: DataFrame, live: DataFrame) -> DataFrame:
    """``live`` with ``exit_prob`` from the logit of ``exit`` learned on ``learn``; null where a regressor is unknown."""
    return live.withColumn("exit_prob", fit_logit(learn, "exit", REGRESSORS).probability())


def exit_score_live_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a firm alive in 2016 has no sales two years later, learned from the firms of 2012."""
    rows = materialize(featured(read_table(spark, base_dir, "firm_financials")).select("comp_id", "year", "sales", *REGRESSORS))
    live = rows.where((F.col("year") == LIVE_YEAR) & (F.col("sales") > 0))
    return exit_scores(with_exit(rows, LEARN_YEAR), live).select("comp_id", "sales", "exit_prob")


def yearly_backtest(filings: DataFrame, years: range) -> tuple[DataFrame, DataFrame]:
    """Replay the exit model at the end of each year with the filings known by then: (results, all scores).

    At the end of year c, the model learns from firms alive in c - 3 and scores those alive in c - 1. Whether they were
    alive in c + 1 comes from all filings.
    """
    spark = filings.sparkSession
    truth = latest_filings(filings).where(F.col("sales") > 0).where(~F.isnan("sales")).select("comp_id", "year")
    scored, learned = None, []
    for year in years:
        known = filings.where(F.col("filed_at") < F.lit(datetime.datetime(year + 1, 1, 1)).cast("timestamp_ntz"))
        rows = materialize(featured(known).where(F.col("year").isin(year - 3, year - 1)).select("comp_id", "year", "sales", *REGRESSORS))
        learn = materialize(with_exit(rows.where(F.col("year") == year - 3).unionByName(rows.where(F.col("year") == year - 1)), year - 3).dropna(subset=REGRESSORS))
        n = learn.count()
        learned.append((year, n))
        live = rows.where((F.col("year") == year - 1) & (F.col("sales") > 0))
        part = exit_scores(learn, live) if n else live.withColumn("exit_prob", F.lit(None).cast("double"))
        gone = part.join(truth.where(F.col("year") == year + 1).select("comp_id", F.lit(0).alias("exited")), "comp_id", "left").fillna(1, ["exited"])
        gone = gone.select(F.lit(year).alias("decision_year"), "comp_id", "year", "exit_prob", "exited")
        scored = gone if scored is None else scored.unionByName(gone)
    scored = materialize(scored)
    known_score = F.col("exit_prob").isNotNull()
    off = F.when(known_score, F.col("exit_prob") - F.col("exited"))
    errors = scored.groupBy("decision_year").agg(
        F.count_if(known_score).alias("n_scored"), F.count_if(~known_score).alias("n_unscored"), F.avg(F.when(known_score, F.col("exited"))).alias("exit_rate"),
        F.avg("exit_prob").alias("mean_prob"), F.sqrt(F.avg(off * off)).alias("rmse"),
    )
    ranked = metrics.auc(scored, ["decision_year"], "exited", "exit_prob").select("decision_year", "auc")
    out = result_frame(spark, learned, "decision_year int, n_train long").join(errors, "decision_year", "left").join(ranked, "decision_year", "left")
    return out.fillna(0, ["n_scored", "n_unscored"]).select("decision_year", "n_train", "n_scored", "n_unscored", "exit_rate", "mean_prob", "rmse", "auc"), scored


def exit_yearly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exit risks as they would have been predicted each year, against what happened; every score is written."""
    out, scored = yearly_backtest(read_table(spark, base_dir, "firm_financials"), range(2009, 2016))
    save_table(scored, f"{new_run_dir(spark, 'exit_backtest')}/scores")
    return out


# Model table with categories ---------------------------------------------------------

SALES_BOUNDS = (1_000.0, 10_000_000.0)
REQUIRED = ["age", "foreign", "ind", "region_m", "liq_assets_bs", "material_exp_pl"]
CATEGORIES = {"gender": ["female", "male", "mix"], "region_m": ["Central", "East", "West"], "urban_m": [1, 2, 3]}
EXIT_TABLE_COLUMNS = [
    "comp_id", "exit", "sales_mil_log", "d1_sales_mil_log_mod", "age", "ceo_age", "flag_miss_ceo_age", "labor_avg_mod",
    "flag_miss_labor_avg", "foreign_management", "liq_assets_bs", "material_exp_pl", "gender", "gender_code", "region_m",
    "region_m_code", "urban_m", "urban_m_code", "ind2_cat", "ind2_cat_code",
]


def exit_table(firms: DataFrame) -> DataFrame:
    """Study sample of firms with exit labels and features: gaps filled and flagged, categories with ordered levels."""
    rows = firms.where(F.col("sales").between(*SALES_BOUNDS))
    rows = with_scalars(rows, mean_ceo_age=F.avg("ceo_age"), mean_labor=F.avg("labor_avg")).withColumns(
        {
            "flag_miss_ceo_age": F.col("ceo_age").isNull().cast("int"), "flag_miss_labor_avg": F.col("labor_avg").isNull().cast("int"),
            "ceo_age": F.coalesce("ceo_age", "mean_ceo_age"), "labor_avg_mod": F.coalesce("labor_avg", "mean_labor"),
            "foreign_management": (F.col("foreign") >= 0.5).cast("int"),
        }
    ).drop("mean_ceo_age", "mean_labor")
    for column, levels in (CATEGORIES | {"ind2_cat": sorted(r[0] for r in rows.select("ind2_cat").distinct().collect())}).items():
        rows = categorize(rows, column, levels)
    rows = drop_unused_levels(materialize(rows.dropna(subset=REQUIRED)), [*CATEGORIES, "ind2_cat"])
    return rows.withColumns({f"{c}_code": level_code(rows, c) for c in [*CATEGORIES, "ind2_cat"]})


def exit_model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table that exit models start from; it is written with all features, but without flags that never vary."""
    rows = materialize(featured(read_table(spark, base_dir, "firm_financials")).where(F.col("year").isin(LEARN_YEAR, LEARN_YEAR + 2)))
    table = exit_table(with_exit(rows, LEARN_YEAR))
    flags = [c for c in table.columns if "flag" in c and c not in EXIT_TABLE_COLUMNS]
    varies = table.agg(*[(F.min(c) < F.max(c)).alias(c) for c in flags]).first()
    path = f"{new_run_dir(spark, 'exit_model_table')}/table"
    save_table(table.drop(*[c for c in flags if not varies[c]]), path)
    return spark.read.parquet(path).select(*EXIT_TABLE_COLUMNS)


# Choice among nested logits ----------------------------------------------------------


def evaluate(scored: DataFrame, by: list[str], measures: dict[str, Column]) -> DataFrame:
    """Any aggregates of the caller's own, such as ``F.avg(F.abs(F.col("prob") - F.col("y")))``, per group."""
    return scored.groupBy(*by).agg(F.count("*").alias("n"), *[m.cast("double").alias(name) for name, m in measures.items()])


def selection_design(rows: DataFrame) -> tuple[DataFrame, dict[int, list[str]]]:
    """Regressors of five nested exit logits, from few numbers to industry interactions; no value is unknown."""
    ratios = [*(f"{c}_pl" for c in PL_ITEMS), *(f"{c}_bs" for c in BS_ITEMS)]
    flags = {r: [c for c in rows.columns if c.startswith(f"{r}_flag_")] for r in ratios}
    main = ["profit_loss_year_pl", "fixed_assets_bs", "share_eq_bs", "curr_liab_bs"]
    others = [r for r in ratios if r not in main]
    rows = rows.withColumn("foreign_management", (F.col("foreign") >= 0.5).cast("double"))
    numbers = ["sales_mil_log", "sales_mil_log_sq", "d1_sales_mil_log_mod", *ratios, *(f for fs in flags.values() for f in fs)]
    numbers += ["age", "foreign_management", "new", "ceo_age", "female", "ceo_count", "balsheet_notfullyear"]
    medians = column_medians(rows, numbers)
    rows = rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c] or 0.0)) for c in numbers})
    made = {}
    for column in ("ind2_cat", "region_m", "urban_m"):
        rows = rows.withColumn(column, F.coalesce(F.col(column).cast("string"), F.lit("")))  # unknown is a level
        rows, made[column] = dummies(rows, column, category_levels(rows, column))
    products = {f"{d}_{c}": F.col(d) * F.col(c) for d in made["ind2_cat"] for c in ("age", "sales_mil_log", "ceo_age", "female")}
    rows = rows.withColumns(products) if products else rows
    terms = {1: ["sales_mil_log", "sales_mil_log_sq", "d1_sales_mil_log_mod", "profit_loss_year_pl", *made["ind2_cat"]]}
    terms[2] = [*terms[1], *main[1:], *flags["curr_liab_bs"], "age", "foreign_management"]
    terms[3] = [*terms[2], *others, "new", *made["region_m"], *made["urban_m"]]
    rest = [f for r, fs in flags.items() if r != "curr_liab_bs" for f in fs]
    terms[4] = [*terms[3], *rest, "ceo_age", "female", "ceo_count", "balsheet_notfullyear"]
    terms[5] = [*terms[4], *products]
    return materialize(rows.select("comp_id", F.col("exit").alias("y"), *terms[5])), terms


def logit_selection(rows: DataFrame, measures: dict[str, Column] | None = None) -> DataFrame:
    """Error and ranking quality of the nested logits per fold, and their means over folds (fold null).

    ``measures`` adds aggregates over the columns y and prob, each under its own name.
    """
    measures = {"rmse": F.sqrt(F.avg((F.col("prob") - F.col("y")) ** 2)), **(measures or {})}
    design, terms = selection_design(rows)
    folds = materialize(split_rows(design).where(F.col("fold").isNotNull()))
    scored = None
    for model, names in terms.items():
        fits = fit_logits_by_fold(folds, "y", names, [1, 2, 3, 4, 5], tol=1e-6, max_iter=25, ridge=RIDGE)
        prob = F.lit(None).cast("double")
        for k in range(1, 6):
            prob = F.when(F.col("fold") == k, logit_probability(names, fits[k])).otherwise(prob)
        part = folds.select(F.lit(model).alias("model"), "fold", "y", prob.alias("prob"))
        scored = part if scored is None else scored.unionByName(part)
    scored = materialize(scored)
    per_fold = evaluate(scored, ["model", "fold"], measures).join(metrics.auc(scored, ["model", "fold"]).drop("n"), ["model", "fold"], "left")
    per_fold = materialize(per_fold.select("model", "fold", "n", "rmse", "auc", *[m for m in measures if m != "rmse"]))
    means = per_fold.groupBy("model").agg(F.lit(None).cast("int").alias("fold"), F.sum("n").alias("n"), *[F.avg(c).alias(c) for c in per_fold.columns[3:]])
    return per_fold.unionByName(means)


def exit_logit_selection(spark: SparkSession, base_dir: str, measures: dict[str, Column] | None = None) -> DataFrame:
    """Compare five nested logits of firm exit in each cross-validation fold."""
    rows = materialize(featured(read_table(spark, base_dir, "firm_financials")).where(F.col("year").isin(LEARN_YEAR, LEARN_YEAR + 2)))
    return logit_selection(with_exit(rows, LEARN_YEAR), measures)


# Votes or probabilities --------------------------------------------------------------


def exit_vote_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout errors and cost of exit decisions by majority vote, and by probability at the cost-based threshold."""
    rows, terms = complete_exit_rows(spark, base_dir)
    scores = materialize(forest_scores(rows, terms))
    threshold = cv_threshold(scores).first()["cv_threshold"]
    votes = forest_scores(rows, terms, FOREST_SEED + 1, [0]).where(F.col("fold").isNull())
    decided = votes.select(F.lit("vote").alias("method"), "y", (2 * F.col("votes") > FOREST_TREES).alias("exit"))
    decided = decided.unionByName(scores.where(F.col("fold").isNull()).select(F.lit("probability").alias("method"), "y", (F.col("prob") >= threshold).alias("exit")))
    gone = F.col("y") == 1
    counts = decided.groupBy("method").agg(
        F.count_if(F.col("exit") & gone).alias("tp"), F.count_if(F.col("exit") & ~gone).alias("fp"), F.count_if(~F.col("exit") & ~gone).alias("tn"), F.count_if(~F.col("exit") & gone).alias("fn"),
    )
    return counts.withColumn("loss", (FP_COST * F.col("fp") + FN_COST * F.col("fn")) / (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")))


# Reference SQL (DuckDB dialect) for the tests.
FIRM_GROWTH_FEATURES_SQL = "WITH " + LATEST_CTE + """,
s AS (SELECT *, CASE WHEN isnan(sales) THEN NULL WHEN sales < 0 THEN 1 ELSE sales END AS s FROM latest),
l AS (SELECT *, CASE WHEN s = 0 THEN 0 ELSE ln(s / 1e6) END AS sales_mil_log, CASE WHEN founded_year IS NOT NULL THEN greatest(year - founded_year, 0) END AS age FROM s),
g AS (SELECT l.*, l.sales_mil_log - b.sales_mil_log AS growth FROM l LEFT JOIN l b ON b.comp_id = l.comp_id AND b.year = l.year - 1),
n AS (SELECT *, CASE WHEN age <= 1 OR balsheet_notfullyear = 1 OR age IS NULL OR growth IS NULL THEN 1 ELSE 0 END AS new FROM g),
d AS (SELECT *, CASE WHEN new = 1 THEN 0 ELSE growth END AS d1, greatest(least(d1, 1.5), -1.5) AS m FROM n)
SELECT comp_id, year, sales_mil_log, age, new, d1 AS d1_sales_mil_log, CAST(d1 < -1.5 AS INTEGER) AS flag_low,
    CAST(d1 > 1.5 AS INTEGER) AS flag_high, m AS d1_sales_mil_log_mod, m * m AS d1_sales_mil_log_mod_sq
FROM d"""
