"""Quality selection by importance resampling.

Two models give the chance of a text's hashed one- and two-word sequences: one learned from good texts (the target),
one from all texts (the raw corpus). The ratio of both is a text's importance. Adding Gumbel noise to its logarithm
and taking the k highest values draws k texts without replacement, with chances in proportion to their importance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.graph import written
from tabsight.llm.text_arrays import SpanHasher, mix, text_slices, word_bounds
from tabsight.sources.tables import read_table

FEATURES = 10_000
# Good texts from which the target model is learned, at most; the raw model always covers the whole corpus.
TARGET_ROWS = 50_000
SHARE = 0.5
# Texts are compared as if each had this many sequences, so that long ones don't win or lose by length alone.
COMMON_LENGTH = 100
SEED = 5
_BINS = 1 << 16


def _features(data: np.ndarray, offsets: np.ndarray, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed one- and two-word sequences, and the row that each is from."""
    starts, ends, row = word_bounds(data, offsets)
    words = mix(SpanHasher(data)(starts, ends))
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[row[1:] == row[:-1]]
    rows = np.concatenate([row, row[1:][row[1:] == row[:-1]]])
    return (np.concatenate([words, pairs]) % np.uint64(features)).astype(np.int64), rows


def sequence_counts(texts: DataFrame, features: int = FEATURES) -> np.ndarray:
    """How often each hashed sequence occurs in the rows of ``texts`` (one column): one sum per partition, then one in all."""

    def run(batches):
        total = np.zeros(features, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                if len(data):
                    total += np.bincount(_features(data, offsets, features)[0], minlength=features)
        yield pa.RecordBatch.from_pydict({"feature": np.arange(features), "n": total})

    out = np.zeros(features)
    for r in texts.mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        out[r["feature"]] = r["n"]
    return out


def log_importance(docs: DataFrame, target: np.ndarray, raw: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """(id, log_ratio): logarithm of the ratio of both models' chances; 0 for a text without words."""
    table = np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())

    def run(batches):
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                ratio = np.zeros(b - a)
                if len(data):
                    features, row = _features(data, offsets, len(table))
                    n = np.bincount(row, minlength=b - a)
                    ratio = COMMON_LENGTH * np.bincount(row, table[features], minlength=b - a) / np.maximum(1, n)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(ratio)], names=["id", "log_ratio"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, log_ratio double")


def gumbel(seed: int, id_: Column) -> Column:
    """Gumbel noise that depends on seed and id only."""
    chance = (F.xxhash64(F.lit(seed), id_).bitwiseAND((1 << 53) - 1) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(chance))


def mark_top(rows: DataFrame, value: str, count: int, tie: str) -> DataFrame:
    """Add ``selected``: whether a row is among the ``count`` highest values; ties go to the smaller ``tie``.

    A histogram finds the bin with the last selected value, and only that bin's rows are sorted.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    if low is None or count <= 0:
        return rows.withColumn("selected", F.lit(False))
    bin_ = F.floor((F.col(value) - low) / ((high - low) or 1.0) * (_BINS - 1))
    sizes = {r["bin"]: r["count"] for r in rows.groupBy(bin_.alias("bin")).count().collect()}  # _BINS rows at most
    left = count
    for edge in sorted(sizes, reverse=True):
        if sizes[edge] >= left:
            break
        left -= sizes[edge]
    last = rows.where(bin_ == edge).orderBy(F.desc(value), tie).select(value, tie).offset(left - 1).limit(1).first()
    if last is None:
        return rows.withColumn("selected", F.lit(True))
    same = (F.col(value) == last[0]) & (F.col(tie) <= last[1])
    return rows.withColumn("selected", (F.col(value) > last[0]) | same)


def resample(docs: DataFrame, good: DataFrame, share: float = SHARE, target_rows: int = TARGET_ROWS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, log_ratio, noisy, selected) for every row of ``docs``, with ``share`` of the rows selected.

    ``good`` has the ids of good texts in the column ``id_col``; up to ``target_rows`` of them, drawn by hash, teach
    the target model. A null or empty text has importance 1 (log_ratio 0). Rows with equal ids get the same noise.
    """
    ids = good.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(target_rows)
    target = docs.join(F.broadcast(ids), id_col, "left_semi")  # target_rows ids at most
    scored = log_importance(docs, sequence_counts(target.select(text_col)), sequence_counts(docs.select(text_col)), id_col, text_col)
    scored = written(docs.sparkSession, scored.withColumn("noisy", F.col("log_ratio") + gumbel(seed, F.col("id"))), "importance")
    return mark_top(scored, "noisy", round(share * scored.count()), "id").withColumnRenamed("id", id_col)


def document_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half of all documents, drawn by their likeness to those labelled as good and not toxic."""
    good = read_table(spark, base_dir, "labels").where("quality = 1 and toxic = 0")
    return resample(read_table(spark, base_dir, "documents"), good)
