"""A keyed Parquet table updated by upserts from streaming micro-batches.

Each committed micro-batch writes a complete new version of the table into
``<path>/v=<version>-<query id>-<batch id>``; Spark's ``_SUCCESS`` marker makes
a version visible. The folder's name records which batch it holds, so a batch
replayed after a failure or restart is applied once. Batch ids start again at 0
with a new checkpoint, but so does the query id: those batches are new data and
are merged into the existing table. Readers take the newest complete version.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, order=True)
class Version:
    """One complete version of a table: its number, and the stream and batch that wrote it."""

    number: int
    stream: str
    batch: int

    @property
    def folder(self) -> str:
        return f"v={self.number:012d}-{self.stream}-{self.batch}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, path: str) -> list[Version]:
    """The complete versions under ``path``, oldest first."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            number, rest = name[2:].split("-", 1)
            stream, batch = rest.rsplit("-", 1)
            out.append(Version(int(number), stream, int(batch)))
    return sorted(out)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table, or None before the first commit."""
    versions = committed_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path}/{versions[-1].folder}")


def newest_parts(spark: SparkSession, path: str) -> list[str]:
    """Folder of the newest complete version of each table directly under ``path``."""
    fs, root = _fs(spark, path)
    tables = sorted(status.getPath().toString() for status in fs.listStatus(root)) if fs.exists(root) else []
    return [f"{table}/{versions[-1].folder}" for table in tables if (versions := committed_versions(spark, table))]


def apply_batch(
    path: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame], batch: DataFrame, stream: str, batch_id: int
) -> None:
    """Merge one batch into the table at ``path``, unless this batch of this stream is already in it."""
    spark = batch.sparkSession
    versions = committed_versions(spark, path)
    if any(v.stream == stream and v.batch >= batch_id for v in versions):
        return
    number = versions[-1].number + 1 if versions else 0
    merged = merge(read_current(spark, path), batch)
    merged.write.mode("overwrite").parquet(f"{path}/{Version(number, stream, batch_id).folder}")


def upsert_batches(
    path: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each micro-batch into the table at ``path``.

    ``merge(current, batch)`` returns the full new table; ``current`` is None
    before the first version.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Set by Spark on the stream's thread; it lives as long as the checkpoint.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_batch(path, merge, batch, stream, batch_id)

    return apply
