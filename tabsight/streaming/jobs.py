"""Structured Streaming jobs that keep current tables from arriving files.

Each job reads a folder of arriving Parquet files with a declared schema, one
file per micro-batch in arrival order, keeps its progress in a checkpoint
folder, and upserts every micro-batch into a versioned Parquet table
(:mod:`tabsight.streaming.sink`). Running a job again with the same checkpoint
resumes after the last committed batch; a replayed batch is not applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.plans.firms import merge_filings
from tabsight.plans.listings import merge_snapshots, snapshot_rows
from tabsight.sources.tables import SCHEMAS
from tabsight.streaming.sink import read_current, upsert_batches


def _source(spark: SparkSession, table: str, source_dir: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(source_dir)
    )


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# Firm filings -----------------------------------------------------------------


def run_filings_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Upsert filings from arriving files. The table itself knows its filings, so the stream keeps no state."""
    _run(_source(spark, "firm_financials", source_dir, files_per_batch), upsert_batches(table_dir, merge_filings), checkpoint)


# Listings ---------------------------------------------------------------------


def run_listing_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Maintain the listing snapshot from raw rows arriving in load order (late rows included)."""
    stream = _source(spark, "rental_listings", source_dir, files_per_batch)
    _run(snapshot_rows(stream), upsert_batches(table_dir, merge_snapshots), checkpoint)


# Pool sales -------------------------------------------------------------------

LATENESS = "60 days"


def merge_sales_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add a batch of new, de-duplicated sales to the per-site daily totals."""
    fresh = batch.groupBy("site_code", F.to_date("sold_at").alias("sale_date")).agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.count(F.lit(1)).alias("n_sales"),
    )
    if current is None:
        return fresh
    return current.unionByName(fresh).groupBy("site_code", "sale_date").agg(
        F.sum("quantity").cast("long").alias("quantity"), F.sum("revenue").alias("revenue"),
        F.sum("n_sales").cast("long").alias("n_sales"),
    )


def run_sales_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Daily totals from sales arriving in ingestion order.

    A sale_id is counted once: de-duplication state is kept per (sale_id,
    sold_at) and dropped once the event-time watermark passes, so sales up to
    60 days late still count and the state stays bounded.
    """
    stream = (
        _source(spark, "pool_sales", source_dir, files_per_batch)
        .withColumn("_event_time", F.col("sold_at").cast("timestamp"))
        .withWatermark("_event_time", LATENESS)
        .dropDuplicates(["sale_id", "_event_time"])
    )
    _run(stream, upsert_batches(table_dir, merge_sales_batch), checkpoint)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return read_current(spark, table_dir)
