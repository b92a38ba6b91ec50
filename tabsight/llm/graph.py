"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.sources.workspace import new_run_dir


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a table into the shared work folder and read it back.

    This cuts the lineage, survives lost executors, and tells Spark the size, by which it chooses its joins.
    """
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (columns a, b: long) with the smallest node that it can reach.

    Returns (node, component), without nodes that have no edge to another one. Every round hangs each node's
    neighbours on the smallest node among them (first the larger ones, then the smaller ones) until nothing
    changes, so the number of rounds grows with the logarithm of the longest path. A node with very many
    neighbours costs only map-side sums and a join that Spark splits.
    """
    links = written(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = written(spark, small.select("e.*").where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
