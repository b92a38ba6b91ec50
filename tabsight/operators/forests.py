"""What single trees of a fitted forest say: their votes, and how much each split reduces the error.

A fitted MLlib forest only offers averages over its trees. Its saved form has one row per node, with the node's split,
its gain and the training rows of each class, which is read back here as a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.sources.workspace import new_run_dir

# Rows that walk down all trees at once.
_ROWS = 1024


def forest_nodes(spark: SparkSession, model) -> DataFrame:
    """One row per node: tree, id, stats (training rows per class), rows, gain, left, right, feature, threshold.

    ``left`` and ``right`` are ids of the same tree, or -1 for a leaf. Rows at or below the threshold go left; splits are
    on numbers, not on categories.
    """
    path = new_run_dir(spark, "forest")
    model.write().save(path)
    node = spark.read.parquet(f"{path}/data").select(F.col("treeID").alias("tree"), "nodeData.*")
    return node.select(
        "tree", "id", F.col("impurityStats").alias("stats"), F.col("rawCount").alias("rows"), "gain", F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
        F.col("split.featureIndex").alias("feature"), F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
    )


def error_decreases(nodes: DataFrame, features: int) -> np.ndarray:
    """Per feature, the decrease in impurity that its splits bring, times their training rows, over all trees."""
    out = np.zeros(features)
    for r in nodes.where("left >= 0").groupBy("feature").agg(F.sum(F.col("gain") * F.col("rows")).alias("decrease")).collect():
        out[r["feature"]] = r["decrease"]
    return out


@dataclass
class Trees:
    """All nodes of a forest behind one another; it is as large as the fitted model, which the driver holds anyway."""

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    positive: np.ndarray  # whether class 1 has more training rows here than class 0

    @classmethod
    def read(cls, nodes: DataFrame) -> Trees:
        positive = F.coalesce(F.col("stats")[1] > F.col("stats")[0], F.lit(False)).alias("positive")
        table = nodes.select("tree", "id", "left", "right", "feature", "threshold", positive).toPandas().sort_values(["tree", "id"])
        roots = np.flatnonzero(table["id"].to_numpy() == 0)  # ids count from 0 within each tree
        first = np.repeat(roots, np.diff(np.append(roots, len(table))))
        left, right = (np.where(table[c] >= 0, table[c] + first, -1) for c in ("left", "right"))
        return cls(roots, left, right, table["feature"].to_numpy(), table["threshold"].to_numpy(float), table["positive"].to_numpy(bool))

    def votes(self, x: np.ndarray) -> np.ndarray:
        """How many trees vote for class 1, per row of ``x``."""
        at = np.tile(self.roots, (len(x), 1))
        while True:
            row, tree = np.nonzero(self.left[at] >= 0)
            if not len(row):
                return self.positive[at].sum(1)
            node = at[row, tree]
            low = x[row, self.feature[node]] <= self.threshold[node]
            at[row, tree] = np.where(low, self.left[node], self.right[node])


def with_votes(rows: DataFrame, features: Sequence[str], trees: Trees, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` with ``votes``, the number of trees that vote for class 1."""

    def run(batches):
        for batch in batches:
            x = np.column_stack([batch.column(len(keep) + k).to_numpy(zero_copy_only=False).astype(float) for k in range(len(features))])
            votes = [trees.votes(x[k : k + _ROWS]) for k in range(0, len(x), _ROWS)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(np.concatenate(votes).astype(np.int64) if votes else [], pa.int64())], names=[*keep, "votes"])

    kept = rows.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return rows.select(*keep, *[F.col(c).cast("double").alias(f"_feature_{k}") for k, c in enumerate(features)]).mapInArrow(run, f"{schema}, votes long")
