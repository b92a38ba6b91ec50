"""Profiles and the tables behind exploratory charts.

Each summary is one or two aggregates over the data. Per-column work runs in
long form (one row per column and value), so the number of columns never
multiplies the number of passes, and quantiles come from the exact,
skew-safe order statistics of :mod:`tabsight.operators.ranking`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.operators.ranking import (
    as_list,
    dense_order_rank,
    null_safe_join,
    quantiles,
    value_counts_with_rank,
)

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC)


def profile_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: counts, distinct values, moments and quartiles or the top level.

    Numbers get mean, sample sd, min, type-7 quartiles and max; every other type
    is profiled as text (its string form) with the most frequent value, ties
    going to the lowest value in binary order.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    num_cols = [c for c in cols if _is_numeric(types[c])]
    txt_cols = [c for c in cols if not _is_numeric(types[c])]
    parts = []
    if num_cols:
        long_num = df.select([F.col(c).cast("double").alias(c) for c in num_cols]).unpivot(
            [], num_cols, "column", "value"
        )
        basic = long_num.groupBy("column").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("sd"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        distinct = long_num.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.lit(1).alias("_x"))
        n_distinct = distinct.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
        q = quantiles(long_num, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by=["column"]).drop("n")
        num = basic.join(n_distinct, "column", "left").join(q, "column", "left")
        parts.append(
            num.select(
                "column",
                F.lit("number").alias("kind"),
                "n",
                "n_missing",
                F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                "mean",
                "sd",
                "min",
                "p25",
                "p50",
                "p75",
                "max",
                F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("long").alias("top_count"),
            )
        )
    if txt_cols:
        long_txt = df.select([F.col(c).cast("string").alias(c) for c in txt_cols]).unpivot(
            [], txt_cols, "column", "value"
        )
        counts = long_txt.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
        txt = counts.groupBy("column").agg(
            F.sum("cnt").alias("n"),
            F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(0)).alias("n_missing"),
            F.count("value").alias("n_distinct"),
            F.min_by(
                F.when(F.col("value").isNotNull(), F.struct("value", "cnt")),
                F.when(F.col("value").isNotNull(), F.struct((-F.col("cnt")).alias("k"), F.col("value").alias("v"))),
            ).alias("_top"),
        )
        parts.append(
            txt.select(
                "column",
                F.lit("text").alias("kind"),
                F.col("n").cast("long").alias("n"),
                F.col("n_missing").cast("long").alias("n_missing"),
                F.col("n_distinct").cast("long").alias("n_distinct"),
                *[F.lit(None).cast("double").alias(c) for c in ("mean", "sd", "min", "p25", "p50", "p75", "max")],
                F.col("_top.value").alias("top"),
                F.col("_top.cnt").cast("long").alias("top_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (NULL, and NaN in floating columns); only columns with any."""
    cols = list(cols) if cols is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond).alias(c)

    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(c) for c in cols])
    long = wide.unpivot(["_rows"], cols, "column", "n_missing")
    return long.where(F.col("n_missing") > 0).select(
        "column",
        F.col("n_missing").cast("long").alias("n_missing"),
        (F.col("n_missing") / F.col("_rows")).alias("share"),
    )


def describe_value(df: DataFrame, value: str, tail: int = 5) -> DataFrame:
    """Detailed description of one numeric column, one row.

    n, missing, distinct, mean, Gini mean difference, quantiles 5-95% and the
    ``tail`` lowest and highest distinct values. The Gini mean difference uses
    sorted ranks: for a value holding ranks a..b, its weight is
    count * (a + b - n - 1), so no pairs are formed.
    """
    base = df.agg(
        F.count(value).alias("n"),
        F.count_if(F.col(value).isNull()).alias("missing"),
        F.avg(value).alias("mean"),
    )
    probs = {"p05": 0.05, "p10": 0.10, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.90, "p95": 0.95}
    q = quantiles(df, value, probs).drop("n")
    vc = value_counts_with_rank(df, value)
    gmd_sum = vc.agg(
        F.sum(F.col(value) * F.col("_cnt") * (2 * F.col("_cum") - F.col("_cnt") + 1)).alias("_s1"),
        F.sum(F.col("_cnt")).alias("_n"),
        F.sum(F.col(value) * F.col("_cnt")).alias("_s0"),
        F.count(F.lit(1)).alias("distinct"),
    )
    gmd = gmd_sum.select(
        "distinct",
        F.when(
            F.col("_n") > 1,
            F.lit(2.0) * (F.col("_s1") - (F.col("_n") + 1) * F.col("_s0")) / (F.col("_n") * (F.col("_n") - 1)),
        ).alias("gmd"),
    )
    distinct_vals = vc.select(value)
    ranked = dense_order_rank(distinct_vals, [F.col(value)], F.col(value).cast("double"), out="_r")
    nd = distinct_vals.agg(F.count(F.lit(1)).alias("_nd"))
    tails = null_safe_join(ranked, nd, []).agg(
        F.array_sort(F.collect_list(F.when(F.col("_r") <= tail, F.col(value)))).alias("lowest"),
        F.array_sort(F.collect_list(F.when(F.col("_r") > F.col("_nd") - tail, F.col(value)))).alias("highest"),
    )
    out = null_safe_join(null_safe_join(null_safe_join(base, gmd, []), q, []), tails, [])
    return out.select(
        F.col("n").cast("long"),
        F.col("missing").cast("long"),
        F.col("distinct").cast("long"),
        "mean",
        "gmd",
        *probs.keys(),
        F.col("lowest").cast("array<double>"),
        F.col("highest").cast("array<double>"),
    )


def histogram(df: DataFrame, value: str, width: float, boundary: float = 0.0) -> DataFrame:
    """Counts and shares in right-closed bins (a, a + width], the lowest also closed on the left.

    Every bin between the one holding the minimum and the one holding the
    maximum appears, empty ones with ``n`` 0.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_x"))
    w, b = float(width), float(boundary)
    rng = vals.agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"), F.count(F.lit(1)).alias("_total"))
    rng = rng.select(
        "_total",
        (F.floor((F.col("_min") - b) / w) + 1).cast("long").alias("_k0"),
        F.ceil((F.col("_max") - b) / w).cast("long").alias("_k1"),
    )
    binned = null_safe_join(vals, F.broadcast(rng), []).withColumn(
        "_k", F.greatest(F.ceil((F.col("_x") - b) / w).cast("long"), F.col("_k0"))
    )
    counts = binned.groupBy("_k").agg(F.count(F.lit(1)).alias("n"))
    bins = rng.select("_total", F.explode(F.sequence("_k0", F.greatest("_k0", "_k1"))).alias("_k"))
    out = bins.join(counts, "_k", "left")
    return out.select(
        (F.lit(b) + (F.col("_k") - 1) * F.lit(w)).alias("lower"),
        (F.lit(b) + F.col("_k") * F.lit(w)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        (F.coalesce(F.col("n"), F.lit(0)) / F.col("_total")).alias("share"),
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str] | str, coef: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (last values within coef x IQR of the box, or the box's edge) and outlier counts per group."""
    by = as_list(by)
    q = quantiles(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=by)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = null_safe_join(df.where(F.col(value).isNotNull()).select(*by, value), q.select(*by, "q1", "q3", "iqr"), by)
    lo = F.col("q1") - coef * F.col("iqr")
    hi = F.col("q3") + coef * F.col("iqr")
    ext = j.groupBy(*by).agg(
        F.least(F.min(F.when(F.col(value) >= lo, F.col(value))), F.first("q1")).alias("lower_whisker"),
        F.greatest(F.max(F.when(F.col(value) <= hi, F.col(value))), F.first("q3")).alias("upper_whisker"),
        F.count_if((F.col(value) < lo) | (F.col(value) > hi)).alias("n_outliers"),
    )
    out = null_safe_join(q, ext, by)
    return out.select(
        *by, F.col("n").cast("long"), "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.col("n_outliers").cast("long"),
    )


def kernel_density(df: DataFrame, value: str, by: Sequence[str] | str, grid: int = 512) -> DataFrame:
    """Gaussian kernel density on an equally spaced grid per group.

    Bandwidth 0.9 min(sd, IQR/1.34) n^(-1/5); grid from min - 3 bw to
    max + 3 bw. Work is over distinct values with counts: each contributes to
    every grid point through an exploded index, and partial aggregation sums
    the contributions before the shuffle.
    """
    by = as_list(by)
    stats = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp(value).alias("_sd"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    q = quantiles(df, value, {"_q1": 0.25, "_q3": 0.75}, by=by).drop("n")
    st = null_safe_join(stats, q, by)
    bw = F.lit(0.9) * F.least(F.col("_sd"), (F.col("_q3") - F.col("_q1")) / 1.34) * F.pow(F.col("_n"), -0.2)
    st = st.withColumn("_bw", bw).withColumn("_lo", F.col("_min") - 3 * F.col("_bw")).withColumn(
        "_step", (F.col("_max") - F.col("_min") + 6 * F.col("_bw")) / (grid - 1)
    )
    vc = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    j = null_safe_join(vc, st.select(*by, "_n", "_bw", "_lo", "_step"), by)
    exploded = j.select(
        *by, "_n", "_bw", "_c", F.col(value).alias("_v"), "_lo", "_step",
        F.explode(F.sequence(F.lit(1), F.lit(grid))).alias("grid_index"),
    ).withColumn("x", F.col("_lo") + (F.col("grid_index") - 1) * F.col("_step"))
    z = (F.col("x") - F.col("_v")) / F.col("_bw")
    contrib = F.col("_c") * F.exp(-0.5 * z * z) / (F.col("_bw") * F.lit(math.sqrt(2 * math.pi)))
    return exploded.groupBy(*by, "grid_index").agg(
        F.first("x").alias("x"), (F.sum(contrib) / F.first("_n")).alias("density")
    )


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of each pair of columns over rows where both are known.

    One aggregate computes every pair. A constant column gives NULL.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            tag = f"{i}_{len(pairs)}"
            aggs += [
                F.count_if(both).alias(f"n_{tag}"),
                F.covar_samp(xa, xb).alias(f"c_{tag}"),
                F.stddev_samp(xa).alias(f"sa_{tag}"),
                F.stddev_samp(xb).alias(f"sb_{tag}"),
            ]
            pairs.append((a, b, tag))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("col_a"),
            F.lit(b).alias("col_b"),
            F.col(f"n_{t}").cast("long").alias("n_pairs"),
            F.try_divide(F.col(f"c_{t}"), F.col(f"sa_{t}") * F.col(f"sb_{t}")).alias("corr"),
        )
        for a, b, t in pairs
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*").withColumn(
        "corr", F.when(F.col("corr").isNotNull() & ~F.isnan("corr"), F.col("corr"))
    )


def normal_range(df: DataFrame, value: str, by: Sequence[str] | str, z: float = 1.96) -> DataFrame:
    """Mean +- z sd beside the 5th and 95th percentiles, with the share of rows inside the range."""
    by = as_list(by)
    st = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd")
    )
    st = st.withColumn("sd", F.when(F.col("n") > 1, F.col("sd")))
    st = st.withColumn("lower", F.col("mean") - z * F.col("sd")).withColumn("upper", F.col("mean") + z * F.col("sd"))
    q = quantiles(df, value, {"p05": 0.05, "p95": 0.95}, by=by).drop("n")
    j = null_safe_join(df.where(F.col(value).isNotNull()).select(*by, value), st.select(*by, "lower", "upper"), by)
    inside = j.groupBy(*by).agg(
        F.avg(F.when(F.col(value).between(F.col("lower"), F.col("upper")), 1.0).otherwise(0.0)).alias("share_inside")
    )
    out = null_safe_join(null_safe_join(st, q, by), inside, by)
    return out.select(*by, F.col("n").cast("long"), "mean", "sd", "lower", "upper", "p05", "p95", "share_inside")


def mean_ci(df: DataFrame, value: str, by: Sequence[str], z: float = 1.96) -> DataFrame:
    """Mean with a normal interval mean +- z sd / sqrt(n) per group; sd and bounds NULL when n is 1."""
    by = as_list(by)
    st = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd")
    )
    sd = F.when(F.col("n") > 1, F.col("sd"))
    half = F.lit(z) * sd / F.sqrt(F.col("n"))
    return st.select(*by, F.col("n").cast("long"), "mean", sd.alias("sd"), (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))
