"""Exact top-k search by inner product, as a k-nearest-neighbour join over Voronoi cells.

One more coordinate, which gives all vectors the same length, turns the highest inner product into the smallest
distance. Pivots divide queries and vectors into cells. From each cell's size, its radius and its k smallest distances
to the pivot follow an upper bound for the k-th neighbour of every query of a cell, and a lower bound for the distance
to any vector of another cell. Only cells within reach get a group's queries; large cells are cut into blocks, each
block is solved by one matrix product, and a query's best of all blocks are ranked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabsight.llm.graph import written
from tabsight.sources.tables import read_table

TOP = 5
# Vectors drawn as pivots (the bound on what reaches the driver), and vectors that one task compares.
PIVOTS = 64
BLOCK_ROWS = 20_000


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, v): vectors in whole numbers, floor(scale * x); those with null or non-finite parts are left out.

    All vectors must have the length that most of them have; others are left out, too.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"), F.col(vector_col).alias("raw"))
    good = ~F.exists("raw", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("raw").isNotNull() & (F.size("raw") > 0)).where(good).drop("raw")
    length = rows.agg(F.mode(F.size("v"))).first()[0]
    return rows.where(F.size("v") == F.lit(length or 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def _distances(x: np.ndarray, last: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to the pivots of vectors with a last coordinate of their own."""
    x = np.column_stack([x, last])
    return np.sqrt(np.maximum(0, (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T))


def _reach(between: np.ndarray, query_radius: np.ndarray, radius: np.ndarray, nearest: list[list[float]], k: int) -> np.ndarray:
    """For each query cell (row) and cell (column): whether a k-nearest neighbour may lie there."""
    out = np.zeros_like(between, bool)
    for i in np.flatnonzero(query_radius >= 0):
        upper = np.sort(np.concatenate([between[i, j] + np.array(near) for j, near in enumerate(nearest)]))
        bound = query_radius[i] + (upper[k - 1] if len(upper) >= k else np.inf)
        out[i] = (radius >= 0) & (between[i] - query_radius[i] - radius <= bound + 1e-6 * (1 + between[i]))
    return out


def _solver(k: int):
    def solve(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        vectors = vectors.sort_values("id", ignore_index=True)
        ids, data, out = vectors["id"].to_numpy(), _matrix(vectors["v"]), []
        for at in range(0, len(queries), 256):
            part = queries.iloc[at : at + 256]
            scores = (_matrix(part["v"]) @ data.T).astype(np.int64)
            # One number orders by score, then by smaller id; k + 1 because a query may meet itself.
            order = scores * len(ids) - np.arange(len(ids))
            top = np.argpartition(-order, min(k, len(ids) - 1), axis=1)[:, : k + 1]
            found = pd.DataFrame({"query_id": np.repeat(part["id"].to_numpy(), top.shape[1]), "vec_id": ids[top].ravel(), "score": np.take_along_axis(scores, top, 1).ravel()})
            out.append(found[found["query_id"] != found["vec_id"]])
        return pd.concat(out)

    return solve


def top_inner_products(vectors: DataFrame, is_query: str, k: int = TOP, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the ``k`` best partners of every row for which ``is_query`` holds.

    ``is_query`` is a SQL condition on ``id``. Scores are inner products of the vectors in whole numbers; ties go to
    the smaller id. A query is no partner of itself. If there are fewer than ``k`` others, all are returned.
    """
    spark = vectors.sparkSession
    rows = written(spark, whole_vectors(vectors, id_col, vector_col, scale), "vectors")
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    longest = rows.agg(F.max(square)).first()[0] or 0.0
    chosen = [r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centres = np.array(chosen, float)
    centres = np.unique(np.column_stack([centres, np.sqrt(np.maximum(0, longest - (centres**2).sum(1)))]), axis=0)

    def cells(as_query: bool):
        def run(frames):
            for frame in frames:
                if len(frame):
                    x = _matrix(frame["v"])
                    last = np.zeros(len(x)) if as_query else np.sqrt(np.maximum(0, longest - (x * x).sum(1)))
                    far = _distances(x, last, centres)
                    yield frame.assign(cell=far.argmin(1), far=far.min(1))

        return run

    schema = "id long, v array<double>, cell long, far double"
    data = written(spark, rows.mapInPandas(cells(False), schema), "cells")
    queries = written(spark, rows.where(is_query).mapInPandas(cells(True), schema), "queries")

    # Summaries: a few numbers per cell.
    near = data.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("radius"))
    close = data.withColumn("place", F.row_number().over(W.partitionBy("cell", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("far"))).where(F.col("place") <= k + 1)
    close = close.groupBy("cell").agg(F.slice(F.sort_array(F.collect_list("far")), 1, k + 1).alias("nearest"))
    radius, count, nearest = np.full(len(centres), -1.0), np.zeros(len(centres), int), [[] for _ in centres]
    for r in near.join(close, "cell").collect():
        radius[r["cell"]], count[r["cell"]], nearest[r["cell"]] = r["radius"], r["n"], r["nearest"]
    query_radius = np.full(len(centres), -1.0)
    for r in queries.groupBy("cell").agg(F.max("far").alias("far")).collect():
        query_radius[r["cell"]] = r["far"]
    reach = _reach(_distances(centres[:, :-1], centres[:, -1], centres), query_radius, radius, nearest, k + 1)

    blocks = np.maximum(1, -(-count // block_rows))
    plan = [(int(i), int(j), b) for i, j in zip(*np.nonzero(reach)) for b in range(blocks[j])]
    plan = spark.createDataFrame(plan, "cell long, target long, block int")
    sent = queries.join(plan, "cell").select("target", "block", "id", "v")
    sizes = spark.createDataFrame([(j, int(b)) for j, b in enumerate(blocks)], "cell long, blocks int")
    data = data.join(F.broadcast(sizes), "cell")  # one row per pivot
    data = data.select(F.col("cell").alias("target"), F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), "id", "v")
    found = data.groupBy("target", "block").cogroup(sent.groupBy("target", "block")).applyInPandas(_solver(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best partners, among all vectors, of every vector whose id is divisible by 50."""
    return top_inner_products(read_table(spark, base_dir, "embeddings"), "id % 50 = 0")


# Reference SQL (DuckDB dialect) for the tests.
EMBEDDING_NEIGHBOURS_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS e FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.e, c.e)::BIGINT AS score
    FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
