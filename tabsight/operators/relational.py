"""Relational helpers: scalar attachment, first failed rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.operators.ranking import as_list, null_safe_join

def with_scalars(df: DataFrame, **aggs: Column) -> DataFrame:
    """Attach whole-table aggregates (a one-row table, broadcast) to every row."""
    one = df.agg(*[a.alias(n) for n, a in aggs.items()]).withColumn("_scalar_key", F.lit(1))
    return df.withColumn("_scalar_key", F.lit(1)).join(F.broadcast(one), "_scalar_key").drop("_scalar_key")


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose pass test is not TRUE (FALSE or unknown), else NULL."""
    out = None
    for name, passes in reversed(list(rules)):
        failed = ~F.coalesce(passes, F.lit(False))
        out = F.when(failed, F.lit(name)) if out is None else F.when(failed, F.lit(name)).otherwise(out)
    return out


def result_frame(spark, rows, schema: str) -> DataFrame:
    """A DataFrame from a bounded list of result rows computed on the driver.

    NumPy scalars become Python numbers and NaN becomes NULL.
    """
    import math

    def clean(v):
        if v is None:
            return None
        if hasattr(v, "item") and not isinstance(v, (str, bytes)):
            v = v.item()
        if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
            return None
        return v

    return spark.createDataFrame([tuple(clean(v) for v in r) for r in rows], schema)
