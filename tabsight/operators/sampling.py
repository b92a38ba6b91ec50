"""Seeded splits and folds of exact size.

Membership is decided by a seeded hash of the row key, ranked within each
stratum through hash buckets (no stratum is sorted in one task). The same rows
are chosen however the input is partitioned, and a lost task recomputes the
same assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.functions.hashing import seeded_hash
from tabsight.operators.ranking import as_list, hash_row_number, null_safe_join


def assign_folds(df: DataFrame, key: str, k: int, seed: int, out: str = "fold") -> DataFrame:
    """Fold 1..k; sizes differ by at most one and lower-numbered folds are the larger."""
    staged = df.withColumn("_h", seeded_hash(seed, key)).withColumn("_g", F.lit(0))
    ranked = hash_row_number(staged, ["_g"], "_h", [key], out="_rn")
    return ranked.withColumn(out, ((F.col("_rn") - 1) % k + 1).cast("int")).drop("_h", "_g", "_rn")


def exact_split(
    df: DataFrame, key: str, share: float, seed: int, by: Sequence[str] | str = (), out: str = "part",
    first: str = "train", second: str = "holdout",
) -> DataFrame:
    """Mark exactly ceil(share * n) rows of each group as ``first``, the rest as ``second``."""
    by = as_list(by)
    key_by = by if by else ["_g"]
    staged = df.withColumn("_h", seeded_hash(seed, key))
    if not by:
        staged = staged.withColumn("_g", F.lit(0))
    ranked = hash_row_number(staged, key_by, "_h", [key], out="_rn")
    sizes = ranked.groupBy(*key_by).agg(F.count(F.lit(1)).alias("_n"))
    joined = null_safe_join(ranked, sizes, key_by)
    # Exact decimal arithmetic, so ceil(0.7 * 10) is 7 and not 8.
    n_first = F.ceil(F.lit(share).cast("decimal(12,9)") * F.col("_n").cast("decimal(20,0)"))
    marked = joined.withColumn(out, F.when(F.col("_rn") <= n_first, first).otherwise(second))
    drop = ["_h", "_rn", "_n"] + ([] if by else ["_g"])
    return marked.drop(*drop)
