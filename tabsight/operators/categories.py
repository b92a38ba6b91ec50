"""Categories with ordered levels, which are kept in the column's metadata.

Spark carries the metadata of a column through selections, filters and joins, and Parquet files store it, so a category
keeps its levels and their order wherever it goes. Levels are written as text, whatever the column's type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = "levels"


def _with_levels(df: DataFrame, column: str, levels: Sequence) -> DataFrame:
    return df.withMetadata(column, {**df.schema[column].metadata, LEVELS: [str(v) for v in levels]})


def categorize(df: DataFrame, column: str, levels: Sequence) -> DataFrame:
    """Give ``column`` these levels, in this order. Values must match a level exactly; others become null."""
    known = F.when(F.col(column).isin(list(levels)), F.col(column)) if levels else F.lit(None).cast(df.schema[column].dataType)
    return _with_levels(df.withColumn(column, known), column, levels)


def levels_of(df: DataFrame, column: str) -> list[str]:
    """The ordered levels of a category."""
    return list(df.schema[column].metadata[LEVELS])


def drop_unused_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only the levels that some row has, in their order; one pass for all columns."""
    used = df.agg(*[F.collect_set(F.col(c).cast("string")).alias(c) for c in columns]).first()  # at most all levels
    for c in columns:
        df = _with_levels(df, c, [v for v in levels_of(df, c) if v in used[c]])
    return df


def level_code(df: DataFrame, column: str) -> Column:
    """Position of the value among the category's levels, from 1; null for null."""
    levels = levels_of(df, column)
    code = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(column).cast("string")) if levels else F.lit(None)
    return code.cast("int")
