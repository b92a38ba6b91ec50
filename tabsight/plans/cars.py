"""Used-car resale prices: study sample, nested price models, intervals and trees.

The sample rules select petrol, non-hybrid, automatic, non-truck ads with a
plausible price and mileage. Five nested OLS price models are compared by fit
statistics and 4-fold cross-validation from one Gram pass over the sample.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.operators import linear as lin
from tabsight.operators.profile import kernel_density, normal_range
from tabsight.operators.relational import first_failed_rule, result_frame
from tabsight.operators.sampling import assign_folds
from tabsight.sources.files import save_table
from tabsight.sources.tables import read_table
from tabsight.sources.workspace import new_run_dir

STUDY_YEAR = 2018
FOLD_SEED = 20180401

CLEAN_COLUMNS = [
    "ad_id", "area", "price", "lnprice", "age", "odometer", "le", "xle", "se", "condition", "cylinders",
    "drive", "dealer",
]


def _word(name: str, word: str):
    return F.when(F.col(name).rlike(rf"(?i)\b{word}\b"), 1).otherwise(0)


def _staged(raw: DataFrame) -> DataFrame:
    return raw.distinct().select(
        "*",
        (F.lit(STUDY_YEAR) - F.col("year")).cast("int").alias("age"),
        F.when(F.col("price") > 0, F.log("price")).alias("lnprice"),
        _word("name", "hybrid").alias("hybrid"),
        _word("name", "LE").alias("le"),
        _word("name", "XLE").alias("xle"),
        _word("name", "SE").alias("se"),
    )


def sample_rules(df: DataFrame) -> list:
    """The study's sample rules in order, as (name, passes) pairs; NULL means unknown."""
    price = F.col("price")
    return [
        ("hybrid", F.col("hybrid") == 0),
        ("fuel", F.col("fuel") == "gas"),
        ("condition", F.col("condition").isNull() | ~F.col("condition").isin("new", "fair")),
        ("price_range", (price == F.floor(price)) & price.between(500, 25000)),
        ("odometer", F.col("odometer") <= 100),
        ("transmission", F.col("transmission") != "manual"),
        ("type", F.col("type") != "truck"),
        ("cheap_recent", ~((price < 1000) & ((F.col("condition") == "like new") | (F.col("age") < 8)))),
    ]


def screen_ads(raw: DataFrame) -> DataFrame:
    """Distinct ads with the first failed sample rule in ``reason`` (NULL when all pass)."""
    staged = _staged(raw)
    return staged.withColumn("reason", first_failed_rule(sample_rules(staged)))


def clean_ads(raw: DataFrame) -> DataFrame:
    return screen_ads(raw).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def car_ads_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated ads passing the study's sample rules, with age, log price and trim flags."""
    return clean_ads(read_table(spark, base_dir, "car_ads"))


def car_ads_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ads excluded from the sample with the first rule each fails, written to a quarantine table."""
    rejects = screen_ads(read_table(spark, base_dir, "car_ads")).where(F.col("reason").isNotNull())
    run = new_run_dir(spark, "car_ads_rejects")
    save_table(rejects.drop("hybrid", "le", "xle", "se", "age", "lnprice"), f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine").select("ad_id", "reason")


def price_normal_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean +- 1.96 sd against the 5th and 95th percentiles of price, by area."""
    return normal_range(car_ads_clean(spark, base_dir), "price", ["area"])


def price_density(spark: SparkSession, base_dir: str, grid: int = 512) -> DataFrame:
    """Gaussian kernel density of log price on a 512-point grid, by dealer."""
    dens = kernel_density(car_ads_clean(spark, base_dir), "lnprice", ["dealer"], grid)
    return dens.select("dealer", F.col("grid_index").cast("int"), "x", "density")


# Terms of the five nested price models.
BASE_TERMS = {
    1: ["age", "agesq"],
    2: ["age", "agesq", "odometer"],
    3: ["age", "agesq", "odometer", "odometersq", "le", "cond_excellent", "cond_good", "dealer"],
    4: ["age", "agesq", "odometer", "odometersq", "le", "cond_excellent", "cond_good", "dealer",
        "xle", "se", "cond_likenew", "cylind6"],
}
AGE_INTERACTIONS = ["le", "xle", "se", "cond_likenew", "cond_excellent", "cond_good", "cylind6", "odometer", "dealer"]
MODEL_TERMS = dict(BASE_TERMS)
MODEL_TERMS[5] = BASE_TERMS[4] + ["agecu"] + [f"age_{t}" for t in AGE_INTERACTIONS]


def model_frame(clean: DataFrame) -> DataFrame:
    """The cleaned sample with every model term as a double column."""
    cond = F.col("condition")
    base = clean.select(
        "ad_id", F.col("price").cast("double").alias("price"),
        F.col("age").cast("double").alias("age"), "odometer",
        (F.col("age") * F.col("age")).cast("double").alias("agesq"),
        F.pow(F.col("age").cast("double"), 3).alias("agecu"),
        (F.col("odometer") * F.col("odometer")).alias("odometersq"),
        F.col("le").cast("double").alias("le"), F.col("xle").cast("double").alias("xle"),
        F.col("se").cast("double").alias("se"), F.col("dealer").cast("double").alias("dealer"),
        F.when(cond == "like new", 1.0).otherwise(0.0).alias("cond_likenew"),
        F.when(cond == "excellent", 1.0).otherwise(0.0).alias("cond_excellent"),
        F.when(cond == "good", 1.0).otherwise(0.0).alias("cond_good"),
        F.when(F.col("cylinders") == "6 cylinders", 1.0).otherwise(0.0).alias("cylind6"),
    )
    return base.select("*", *[(F.col("age") * F.col(t)).alias(f"age_{t}") for t in AGE_INTERACTIONS])


def _model_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_frame(car_ads_clean(spark, base_dir))


def resale_price_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five nested OLS price models: n, coefficients, R², RMSE, BIC and 4-fold CV RMSE.

    One aggregate pass gives the Gram sums of the largest model for each fold;
    the smaller models and every training fold are read from those sums. The
    coefficient table of all five models is written to the run folder.
    """
    frame = _model_sample(spark, base_dir)
    folded = assign_folds(frame, "ad_id", 4, FOLD_SEED)
    fold_grams = lin.gram_by(folded, "price", MODEL_TERMS[5], "fold")
    total = None
    for g in fold_grams.values():
        total = g if total is None else total + g
    rows, coefs = [], []
    for m, terms in MODEL_TERMS.items():
        fit = lin.solve_ols(total.sub([lin.INTERCEPT, *terms]))
        cv, _ = lin.cv_rmse(fold_grams, terms)
        rows.append((m, int(round(fit.n)), fit.rank, float(fit.r2), fit.rmse, fit.bic, cv))
        se = fit.classical_se()
        for i, name in enumerate(fit.names):
            est = fit.coef[i]
            coefs.append((m, name, None if math.isnan(est) else float(est), None if math.isnan(se[i]) else float(se[i])))
    table = result_frame(spark, coefs, "model int, term string, estimate double, std_error double")
    save_table(table, f"{new_run_dir(spark, 'resale_models')}/coefficients")
    return result_frame(
        spark, rows, "model int, n bigint, n_coef int, r2 double, rmse double, bic double, cv_rmse double"
    )


def resale_ols_robust(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model (3) coefficients with classical, HC0, HC1 and HC2 standard errors (t and p from HC1)."""
    from tabsight.functions import dist

    frame = _model_sample(spark, base_dir)
    terms = MODEL_TERMS[3]
    fit = lin.fit_ols(frame, "price", terms)
    sw = lin.sandwich(frame, "price", fit)
    classic = fit.classical_se()
    rows = []
    for a, i in enumerate(fit.kept):
        se1 = math.sqrt(sw["hc1"][a, a])
        t = fit.coef[i] / se1
        rows.append((
            fit.names[i], float(fit.coef[i]), float(classic[i]), math.sqrt(sw["hc0"][a, a]), se1,
            math.sqrt(sw["hc2"][a, a]), float(t), dist.t_two_sided_p(t, fit.df_resid),
        ))
    return result_frame(
        spark, rows,
        "term string, estimate double, se_classic double, se_hc0 double, se_hc1 double, se_hc2 double, "
        "t_hc1 double, p_hc1 double",
    )


def resale_model_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """HC1 Wald F test of all slopes and the Breusch-Pagan test for each nested model."""
    frame = _model_sample(spark, base_dir).cache()
    rows = []
    for m, terms in MODEL_TERMS.items():
        fit = lin.fit_ols(frame, "price", terms)
        sw = lin.sandwich(frame, "price", fit)
        f, fp, q = lin.wald_all_slopes(fit, sw["hc1"])
        bp, bpp = lin.breusch_pagan(fit, sw)
        rows.append((m, int(round(fit.n)), q, f, fp, float(bp), float(bpp)))
    frame.unpersist()
    return result_frame(
        spark, rows, "model int, n bigint, q int, wald_f double, wald_p double, bp_stat double, bp_p double"
    )


# The described car whose price the interval job predicts.
NEW_CAR = {"age": 10.0, "odometer": 12.0, "le": 1.0, "cond_excellent": 1.0, "cond_good": 0.0, "dealer": 0.0}


def resale_price_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """80% and 95% confidence and prediction intervals for a described car under models (1) and (3)."""
    frame = _model_sample(spark, base_dir)
    point = dict(NEW_CAR)
    point["agesq"] = point["age"] ** 2
    point["odometersq"] = point["odometer"] ** 2
    g = lin.gram(frame, "price", MODEL_TERMS[3])
    rows = []
    for m in (1, 3):
        fit = lin.solve_ols(g.sub([lin.INTERCEPT, *MODEL_TERMS[m]]))
        for level in (0.80, 0.95):
            iv = lin.t_interval(fit, point, level)
            rows.append((m, level, iv["fit"], iv["conf_lo"], iv["conf_hi"], iv["pred_lo"], iv["pred_hi"]))
    return result_frame(
        spark, rows, "model int, level double, fit double, conf_lo double, conf_hi double, pred_lo double, pred_hi double"
    )


def resale_coefficient_table(spark: SparkSession, base_dir: str, lam: float = 1.0) -> DataFrame:
    """OLS and LASSO (lambda = 1 on standardised regressors) coefficients of model (5), side by side."""
    frame = _model_sample(spark, base_dir)
    terms = MODEL_TERMS[5]
    g = lin.gram(frame, "price", terms)
    ols = lin.solve_ols(g)
    las = lin.lasso_from_gram(g, lam)
    rows = []
    for i, name in enumerate(ols.names):
        o = ols.coef[i]
        l_val = las.intercept if name == lin.INTERCEPT else float(las.beta[i - 1])
        rows.append((name, None if math.isnan(o) else float(o), l_val))
    nonzero_l = int((las.beta != 0).sum())
    nonzero_o = int(sum(1 for i in ols.kept if ols.names[i] != lin.INTERCEPT and ols.coef[i] != 0))
    rows.append(("_n", float(ols.n), float(las.n)))
    rows.append(("_r2", float(ols.r2), float(1 - las.rss / las.tss)))
    rows.append(("_nonzero", float(nonzero_o), float(nonzero_l)))
    return result_frame(spark, rows, "term string, ols double, lasso double")


# Reference SQL (DuckDB dialect) for the tests.
SCREEN_ADS_CTE = r"""
ads AS (SELECT DISTINCT * FROM car_ads),
staged AS (
    SELECT *, CAST(2018 - year AS INTEGER) AS age,
        CASE WHEN price > 0 THEN ln(price) END AS lnprice,
        CASE WHEN regexp_matches(name, '\bhybrid\b', 'i') THEN 1 ELSE 0 END AS hybrid,
        CASE WHEN regexp_matches(name, '\bLE\b', 'i') THEN 1 ELSE 0 END AS le,
        CASE WHEN regexp_matches(name, '\bXLE\b', 'i') THEN 1 ELSE 0 END AS xle,
        CASE WHEN regexp_matches(name, '\bSE\b', 'i') THEN 1 ELSE 0 END AS se
    FROM ads
),
screened AS (
    SELECT *, CASE
        WHEN NOT coalesce(hybrid = 0, false) THEN 'hybrid'
        WHEN NOT coalesce(fuel = 'gas', false) THEN 'fuel'
        WHEN NOT coalesce(condition IS NULL OR condition NOT IN ('new', 'fair'), false) THEN 'condition'
        WHEN NOT coalesce(price = floor(price) AND price BETWEEN 500 AND 25000, false) THEN 'price_range'
        WHEN NOT coalesce(odometer <= 100, false) THEN 'odometer'
        WHEN NOT coalesce(transmission <> 'manual', false) THEN 'transmission'
        WHEN NOT coalesce(type <> 'truck', false) THEN 'type'
        WHEN NOT coalesce(NOT (price < 1000 AND (condition = 'like new' OR age < 8)), false) THEN 'cheap_recent'
    END AS reason
    FROM staged
)
"""

CAR_ADS_CLEAN_SQL = "WITH " + SCREEN_ADS_CTE + """
SELECT ad_id, area, price, lnprice, age, odometer, le, xle, se, condition, cylinders, drive, dealer
FROM screened WHERE reason IS NULL"""

CAR_ADS_REJECTS_SQL = "WITH " + SCREEN_ADS_CTE + """
SELECT ad_id, reason FROM screened WHERE reason IS NOT NULL"""

PRICE_NORMAL_RANGE_SQL = "WITH " + SCREEN_ADS_CTE + """,
clean AS (SELECT * FROM screened WHERE reason IS NULL),
st AS (
    SELECT area, count(*) AS n, avg(price) AS mean,
        CASE WHEN count(*) > 1 THEN stddev_samp(price) END AS sd,
        quantile_cont(price, 0.05) AS p05, quantile_cont(price, 0.95) AS p95
    FROM clean GROUP BY area
)
SELECT st.area, n, mean, sd, mean - 1.96 * sd AS lower, mean + 1.96 * sd AS upper, p05, p95,
    (SELECT avg(CASE WHEN c.price BETWEEN st.mean - 1.96 * st.sd AND st.mean + 1.96 * st.sd THEN 1.0 ELSE 0.0 END)
     FROM clean c WHERE c.area = st.area) AS share_inside
FROM st"""

PRICE_DENSITY_SQL = "WITH " + SCREEN_ADS_CTE + """,
clean AS (SELECT * FROM screened WHERE reason IS NULL),
st AS (
    SELECT dealer, count(*) AS n, min(lnprice) AS mn, max(lnprice) AS mx,
        0.9 * least(stddev_samp(lnprice), (quantile_cont(lnprice, 0.75) - quantile_cont(lnprice, 0.25)) / 1.34)
            * pow(count(*), -0.2) AS bw
    FROM clean GROUP BY dealer
),
grid AS (
    SELECT dealer, n, bw, CAST(i AS INTEGER) AS grid_index,
        mn - 3 * bw + (i - 1) * (mx - mn + 6 * bw) / 511 AS x
    FROM st, range(1, 513) t(i)
)
SELECT g.dealer, g.grid_index, g.x,
    sum(exp(-0.5 * pow((g.x - c.lnprice) / g.bw, 2)) / (g.bw * sqrt(2 * pi()))) / g.n AS density
FROM grid g JOIN clean c ON c.dealer = g.dealer
GROUP BY g.dealer, g.grid_index, g.x, g.n"""


# Regression trees -------------------------------------------------------------------

TREE_TERMS = ["age", "odometer"]


def resale_tree_by_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact least-squares trees of price on age and odometer at depths 1-3: leaves and training RMSE."""
    from tabsight.operators import trees

    frame = _model_sample(spark, base_dir)
    big = trees.grow_tree(frame, "price", TREE_TERMS, max_depth=3, min_split=20, min_bucket=7)
    rows = []
    for depth in (1, 2, 3):
        # A depth-limited tree is the depth-3 tree cut at that level: growth is greedy and level-wise.
        cut = [nd for nd in big if nd.depth <= depth]
        leaf_nodes = [nd for nd in cut if nd.feature is None or nd.depth == depth]
        n = sum(nd.n for nd in leaf_nodes)
        rmse = math.sqrt(sum(nd.sse for nd in leaf_nodes) / n)
        for i, nd in enumerate(sorted(leaf_nodes, key=lambda x: x.node_id), start=1):
            rows.append((depth, i, " & ".join(nd.rule) if nd.rule else "(all)", nd.n, nd.mean, rmse))
    return result_frame(spark, rows, "depth int, leaf int, rule string, n bigint, mean_price double, rmse double")


def resale_tree_pruning(spark: SparkSession, base_dir: str, cp: float = 0.0001) -> DataFrame:
    """Weakest-link pruning table of a large price tree on the model (4) regressors."""
    from tabsight.operators import trees

    frame = _model_sample(spark, base_dir)
    big = trees.grow_tree(frame, "price", MODEL_TERMS[4], max_depth=30, min_split=20, min_bucket=7, cp=cp)
    rows = trees.prune_sequence(big, cp)
    return result_frame(spark, [(float(c), int(s), float(r)) for c, s, r in rows], "cp double, n_splits int, rel_error double")
