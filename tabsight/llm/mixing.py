"""Mixing of sources to target weights by Poisson replication.

A source's target rate is the number of times that each of its documents should appear on average. Every document
draws its own count from the Poisson distribution with that mean, by inverting the distribution at a number hashed
from seed and id, so the same seed gives the same mix on any cluster. The copies are then dealt out at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.graph import written
from tabsight.sources.tables import read_table

SEED = 11


def poisson_table(rate: float) -> tuple[int, list[float]]:
    """The first count with a chance worth naming, and the distribution function from there on."""
    if not rate > 0:
        return 0, [1.0]
    spread = 9 * np.sqrt(rate) + 20
    first = max(0, int(rate - spread))
    counts = np.arange(int(rate + spread) + 1)
    logs = counts * np.log(rate) - rate - np.concatenate([[0.0], np.cumsum(np.log(counts[1:]))])
    return first, np.cumsum(np.exp(logs))[first:].tolist()


def _tables(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        tables = [poisson_table(rate) for rate in frame["rate"]]
        yield frame.assign(first=[t[0] for t in tables], below=[t[1] for t in tables])


def source_rates(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0, source_col: str = "source") -> DataFrame:
    """(source, n, rate): rows of each source, and how often each of them should appear.

    ``weights`` has (source, weight), weights of 0 or more that need not sum to 1; a source without one has weight 0.
    Without ``weights``, a source's weight is the square root of its size, which lifts small sources. ``size`` is the
    size of the mix, as a multiple of the input. Rows without a source form a source of their own.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        counts = counts.withColumn("weight", F.sqrt("n"))
    else:
        given = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
        counts = counts.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select("source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = counts.agg(F.sum("n").alias("rows"), F.sum("weight").alias("weights")).first()
    scale = size * (total["rows"] or 0) / total["weights"] if total["weights"] else 0.0
    return counts.select("source", "n", (F.col("weight") * scale / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0, seed: int = SEED, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Rows of ``docs``, each as often as it was drawn, in random order, with all their columns and ``repeat`` (from 1).

    A column of ``docs`` with the name ``repeat`` is replaced. Rows with equal ids are drawn equally often.
    """
    rates = source_rates(docs, weights, size, source_col).mapInPandas(_tables, "source string, n long, rate double, first long, below array<double>")
    rates = written(docs.sparkSession, rates, "rates").select(F.struct("*").alias("_rate"))
    rows = docs.drop("repeat").select(F.struct("*").alias("_row"))
    draw = (F.xxhash64(F.lit(seed), F.col(f"_row.{id_col}")).bitwiseAND((1 << 53) - 1) + F.lit(0.5)) / F.lit(float(1 << 53))
    joined = rows.join(rates, F.col(f"_row.{source_col}").eqNullSafe(F.col("_rate.source"))).withColumn("_draw", draw)
    count = F.col("_rate.first") + F.size(F.filter("_rate.below", lambda p: p <= F.col("_draw")))
    copies = joined.withColumn("_count", count).where("_count > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("_count").cast("int"))).alias("repeat"))
    place = F.xxhash64(F.lit(seed + 1), F.col(f"_row.{id_col}"), "repeat")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.withColumn("_place", place).repartition(parts, "_place").sortWithinPartitions("_place").select("_row.*", "repeat")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, mixed so that a source's share follows the square root of its size."""
    return mix_sources(read_table(spark, base_dir, "documents"))
