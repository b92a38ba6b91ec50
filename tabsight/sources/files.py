"""CSV and Parquet work files.

CSV follows the convention downstream statistical tools expect: one header
line, ``NA`` for a missing value, ISO dates, ``TRUE``/``FALSE`` for booleans,
and RFC-4180 quoting (a field is quoted when it holds a comma, quote or line
break; quotes inside are doubled). Parquet work files keep types, and column
metadata such as the level list of a category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NA = "NA"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header CSV files with ``NA`` for missing values; spaces around text are kept.

    A text value ``NA`` looks the same as a missing one, and is read back as missing.
    """
    out = df.select(
        [
            F.when(F.col(f.name), F.lit("TRUE"))
            .when(~F.col(f.name), F.lit("FALSE"))
            .alias(f.name)
            if isinstance(f.dataType, T.BooleanType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    (
        out.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NA)
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    multiline: bool = False,
) -> DataFrame:
    """Read header CSV files written by :func:`write_csv` (or any tool using ``NA``).

    ``multiline`` is needed only when a quoted field may hold a line break; it
    stops Spark from splitting a file between tasks, so it is opt-in.
    """
    struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType) else f.dataType, True)
            for f in struct.fields
        ]
    )
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("nullValue", NA)
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("mode", "FAILFAST")
        .option("multiLine", multiline)
        .csv(path)
    )
    return raw.select(
        [
            F.when(F.upper(F.col(f.name)) == "TRUE", F.lit(True))
            .when(F.upper(F.col(f.name)) == "FALSE", F.lit(False))
            .alias(f.name)
            if isinstance(f.dataType, T.BooleanType)
            else F.col(f.name)
            for f in struct.fields
        ]
    )


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a typed work table as Parquet; column metadata (category levels) is kept."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a work table written by :func:`save_table`."""
    return spark.read.parquet(path)
