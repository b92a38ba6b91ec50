"""Ranks, running totals and exact order statistics that scale with skew.

A window partitioned only by a group key sends the whole group to one task; an
unpartitioned window sends the whole table. Neither survives a key that holds a
third of the rows. Every helper here splits each group into ordered buckets
first:

1. a bucket key that is monotone in the sort order (a hash prefix, an
   approximate-quantile cut of the value, or a byte prefix of a string);
2. totals per (group, bucket), a table of at most ``groups x buckets`` rows,
   whose running sum gives each bucket's offset;
3. a window partitioned by (group, bucket), so each task sees one slice.

Exact quantiles are then read off the running counts of distinct values, so
only distinct values (with their counts) are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.functions.hashing import HASH_BITS
from tabsight.sources.workspace import ensure_checkpoint_dir

ALL = "_all_rows"


def as_list(cols: str | Sequence[str] | None) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL keys match each other (a NULL group is a group)."""
    on = as_list(on)
    if not on:
        left = left.withColumn("_join_one", F.lit(1))
        right = right.withColumn("_join_one", F.lit(1))
        return left.join(right, "_join_one", how).drop("_join_one")
    renamed = right.select([F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in on])
    out = left.join(renamed, cond, how)
    if how in ("right", "right_outer"):
        out = out.select(
            [F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) if c in on else F.col(c) for c in left.columns]
            + [F.col(c) for c in renamed.columns if not c.startswith("_r_")]
        )
    elif how in ("full", "outer", "full_outer"):
        out = out.select(
            [F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) if c in on else F.col(c) for c in left.columns]
            + [F.col(c) for c in renamed.columns if not c.startswith("_r_")]
        )
    return out.drop(*[f"_r_{c}" for c in on])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    Steps that join an aggregate back to its own input reference that input
    twice; chaining several of them would grow the query plan exponentially.
    Checkpointing the (small) aggregated table cuts the lineage once, and the
    written copy also survives the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def binary_prefix_key(c: Column | str) -> Column:
    """A long that never decreases as strings rise in binary (UTF-8 byte) order.

    It is the first seven bytes of the string, right-padded with zero bytes; two
    strings sharing those bytes get the same key and sort within one bucket.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.conv(F.rpad(F.hex(F.substring(F.encode(col, "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("long")


def add_quantile_bucket(
    df: DataFrame, by: Sequence[str], key: Column | str, n_buckets: int = 64, out: str = "_bucket"
) -> DataFrame:
    """Bucket rows of each group by approximate quantiles of a numeric ``key``.

    The bucket index never decreases as ``key`` rises, and rows with equal keys
    share a bucket. Boundaries come from ``percentile_approx``, whose memory is
    bounded whatever the group size.
    """
    by = as_list(by)
    keyed = df.withColumn("_bkey", F.col(key) if isinstance(key, str) else key)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = keyed.groupBy(*by).agg(F.percentile_approx("_bkey", probs, 10000).alias("_bounds"))
    joined = null_safe_join(keyed, bounds, by)
    return joined.withColumn(out, F.size(F.filter("_bounds", lambda b: b < F.col("_bkey")))).drop("_bounds", "_bkey")


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    weights: dict[str, Column | str],
    bucket: str,
    previous: dict[str, str] | None = None,
) -> DataFrame:
    """Running sums within each group in ``order`` (inclusive of the row), one per entry of ``weights``.

    ``bucket`` must never decrease along ``order`` within a group. Ties in
    ``order`` are broken arbitrarily, so callers pass a unique order when they
    need row numbers. ``previous`` maps an output name to a column that rises
    along ``order``; the output is that column's value on the row before.
    """
    by = as_list(by)
    previous = previous or {}
    staged = df.withColumns({f"_w_{o}": F.col(w) if isinstance(w, str) else w for o, w in weights.items()})
    totals = staged.groupBy(*by, bucket).agg(
        *[F.sum(f"_w_{o}").alias(f"_t_{o}") for o in weights], *[F.max(c).alias(f"_t_{o}") for o, c in previous.items()]
    )
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, bucket,
        *[F.coalesce(F.sum(f"_t_{o}").over(before), F.lit(0)).alias(f"_b_{o}") for o in weights],
        *[F.max(f"_t_{o}").over(before).alias(f"_b_{o}") for o in previous],
    )
    joined = null_safe_join(staged, offsets, by + [bucket])
    within = Window.partitionBy(*by, bucket).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *df.columns,
        *[(F.col(f"_b_{o}") + F.sum(f"_w_{o}").over(upto)).alias(o) for o in weights],
        *[F.coalesce(F.lag(c).over(within), F.col(f"_b_{o}")).alias(o) for o, c in previous.items()],
    )


def hash_row_number(
    df: DataFrame, by: Sequence[str], hash_col: str, tiebreak: Sequence[str], bits: int = 10, out: str = "rn"
) -> DataFrame:
    """Row number within each group in order of a 60-bit hash (then ``tiebreak``).

    Hashes are uniform, so the top ``bits`` bits make equal-sized buckets with
    no sampling pass.
    """
    staged = df.withColumn("_hb", F.shiftright(F.col(hash_col), HASH_BITS - bits))
    ranked = running_totals(staged, by, [F.col(hash_col)] + [F.col(c) for c in tiebreak], {out: F.lit(1)}, "_hb")
    return ranked.drop("_hb")


def value_counts_with_rank(
    df: DataFrame, value: str, by: Sequence[str] = (), n_buckets: int = 64, weight: str | None = None
) -> DataFrame:
    """Distinct non-null values per group with ``_cnt`` and inclusive running count ``_cum``.

    Rows with ranks ``_cum - _cnt + 1`` to ``_cum`` (1-based, ascending) hold the value.
    With ``weight``, each input row stands for that many rows (pre-aggregated input).
    """
    by = as_list(by)
    w = F.col(weight) if weight else F.lit(1)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.sum(w).cast("long").alias("_cnt"))
    counts = materialize(counts)
    bucketed = add_quantile_bucket(counts, by, F.col(value).cast("double"), n_buckets)
    return running_totals(bucketed, by, [F.col(value)], {"_cum": "_cnt"}, "_bucket").drop("_bucket")


def order_statistics(
    df: DataFrame,
    value: str,
    ranks: dict[str, Callable[[Column], Column]],
    by: Sequence[str] = (),
    n_buckets: int = 64,
    weight: str | None = None,
) -> DataFrame:
    """Values at given 1-based ranks of the sorted non-null ``value`` in each group.

    ``ranks`` maps an output name to a function of the group's count ``n``
    returning the rank. One row per group with ``n`` and each named value; a group without values has no row, but
    without ``by`` there always is one, with ``n`` 0 and null values if need be.
    """
    by = as_list(by)
    key_by = by if by else [ALL]
    src = df if by else df.withColumn(ALL, F.lit(0))
    vc = value_counts_with_rank(src, value, key_by, n_buckets, weight)
    if by:
        n = vc.groupBy(*key_by).agg(F.sum("_cnt").alias("n"))
    else:  # one row, also for a column without values
        n = vc.agg(F.coalesce(F.sum("_cnt"), F.lit(0)).alias("n")).withColumn(ALL, F.lit(0))
    need = n.select(
        *key_by,
        F.array(*[F.struct(F.lit(name).alias("name"), fn(F.col("n")).cast("long").alias("k")) for name, fn in ranks.items()]).alias("_need"),
    )
    hits = null_safe_join(vc, need, key_by).select(
        *key_by,
        F.col(value),
        F.explode(
            F.filter("_need", lambda s: (s["k"] > F.col("_cum") - F.col("_cnt")) & (s["k"] <= F.col("_cum")))
        ).alias("_hit"),
    )
    got = hits.groupBy(*key_by).agg(
        *[F.max(F.when(F.col("_hit.name") == F.lit(name), F.col(value))).alias(name) for name in ranks]
    )
    out = null_safe_join(n, got, key_by, how="left")
    return out.drop(ALL) if not by else out


def quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    by: Sequence[str] = (),
    n_buckets: int = 64,
) -> DataFrame:
    """Exact type-7 quantiles (linear between order statistics) per group.

    For sorted x1..xn the position is h = (n - 1)p + 1 and the quantile is
    x[floor h] + (h - floor h)(x[ceil h] - x[floor h]). One row per group with
    ``n`` and one column per entry of ``probs``.
    """
    ranks: dict[str, Callable[[Column], Column]] = {}
    for name, p in probs.items():
        ranks[f"_lo_{name}"] = lambda n, p=p: F.floor((n - 1) * F.lit(p) + 1)
        ranks[f"_hi_{name}"] = lambda n, p=p: F.ceil((n - 1) * F.lit(p) + 1)
    st = order_statistics(df, value, ranks, by, n_buckets)
    cols = []
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(p) + 1
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        cols.append((lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    return st.select(*as_list(by), "n", *cols)


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column (the mean of the middle two for an even count), all in one pass; None without values."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], list(columns), "column", "value")
    found = {r["column"]: r["median"] for r in quantiles(long, "value", {"median": 0.5}, ["column"]).collect()}
    return {c: found.get(c) for c in columns}


def tukey_hinges(df: DataFrame, value: str, by: Sequence[str] = (), n_buckets: int = 64) -> DataFrame:
    """Lower and upper hinges: medians of the lower and upper halves (each with the median when n is odd)."""
    def d_lo(n: Column) -> Column:
        return F.floor((n + 3) / 2) / 2

    ranks = {
        "_a": lambda n: F.floor(d_lo(n)),
        "_b": lambda n: F.ceil(d_lo(n)),
        "_c": lambda n: F.floor(n + 1 - d_lo(n)),
        "_d": lambda n: F.ceil(n + 1 - d_lo(n)),
    }
    st = order_statistics(df, value, ranks, by, n_buckets)
    return st.select(
        *as_list(by),
        "n",
        ((F.col("_a") + F.col("_b")) / 2).alias("lower_hinge"),
        ((F.col("_c") + F.col("_d")) / 2).alias("upper_hinge"),
    )


def min_rank_within(df: DataFrame, value: str, by: Sequence[str] = (), n_buckets: int = 64) -> DataFrame:
    """Attach ``rank`` = 1 + number of rows in the group with a smaller ``value`` (ties share it)."""
    by = as_list(by)
    key_by = by if by else [ALL]
    src = df if by else df.withColumn(ALL, F.lit(0))
    vc = value_counts_with_rank(src, value, key_by, n_buckets).select(
        *key_by, value, (F.col("_cum") - F.col("_cnt") + 1).alias("rank")
    )
    out = null_safe_join(src, vc, key_by + [value], how="left")
    return out.drop(ALL) if not by else out


def dense_order_rank(
    df: DataFrame,
    order: Sequence[Column],
    bucket_key: Column,
    by: Sequence[str] = (),
    n_buckets: int = 64,
    out: str = "rank",
) -> DataFrame:
    """Row number of each row of ``df`` in ``order`` (which must be unique per group).

    ``bucket_key`` is a numeric key that never decreases along ``order``.
    """
    by = as_list(by)
    key_by = by if by else [ALL]
    src = df if by else df.withColumn(ALL, F.lit(0))
    bucketed = add_quantile_bucket(src, key_by, bucket_key, n_buckets)
    ranked = running_totals(bucketed, key_by, order, {out: F.lit(1)}, "_bucket").drop("_bucket")
    ranked = ranked.withColumn(out, F.col(out).cast("int"))
    return ranked.drop(ALL) if not by else ranked
