"""A table updated by streams: replayed batches count once, batches of a new checkpoint are merged."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabsight.streaming.sink import read_current, upsert_batches


def _totals(current, batch):
    both = batch if current is None else current.unionByName(batch)
    return both.groupBy("k").agg(F.sum("n").alias("n"))


def _run(spark, source, table, checkpoint):
    stream = spark.readStream.schema("k string, n bigint").parquet(source)
    query = stream.writeStream.foreachBatch(upsert_batches(table, _totals)).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return dict(read_current(spark, table).collect())


def test_new_checkpoint_adds_to_an_existing_table(spark, tmp_path):
    first, second, table = (str(tmp_path / n) for n in ("first", "second", "table"))
    spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint").write.parquet(first)
    spark.createDataFrame([("a", 10)], "k string, n bigint").write.parquet(second)
    assert _run(spark, first, table, str(tmp_path / "c1")) == {"a": 1, "b": 2}
    assert _run(spark, second, table, str(tmp_path / "c2")) == {"a": 11, "b": 2}
    assert _run(spark, first, table, str(tmp_path / "c1")) == {"a": 11, "b": 2}
