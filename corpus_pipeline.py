"""Pipeline that turns raw documents into training input, stage by stage.

Every stage is a function of (spark, docs, base_dir). Its result is written as Parquet and read again as the next
stage's ``docs``. All but the last return the columns of the documents table; the last returns the pieces of each text.
Further columns of the table pass through unchanged, whatever their names.

Stages that drop copies make a list of what to drop, which is short, and not of what to keep. The texts then stay where
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm import exact_copies, language, mixing, near_copies, pieces
from tabsight.llm.graph import written
from tabsight.llm.selection import rows_with, rows_without
from tabsight.sources.tables import read_table


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named by their places, which clash with nothing, and the new name of each column."""
    names = {c: f"column_{k}" for k, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _keyed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """:func:`_numbered` with ``id`` and ``digest``, which tell documents apart even if an id has several texts."""
    rows, names = _numbered(docs)
    digest = F.xxhash64(F.sha2(F.coalesce(names["text"], F.lit("")), 256))
    return rows.withColumns({"id": F.col(names["doc_id"]), "digest": digest}), names


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a language: those without letters. Prototypes are learned from all labelled texts."""
    rows, names = _keyed(docs)
    found = language.identify(rows, language.learn_prototypes(docs), ["id", "digest"], text_col=names["text"])
    unknown = written(spark, found.where(F.col("lang_pred") == language.UNKNOWN).select("id", "digest").distinct(), "unknown")
    return rows_without(rows, unknown).select(*names.values()).toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one row of a document that is there several times."""
    rows, names = _keyed(docs)
    copies = exact_copies.exact_copies(docs).select(F.col("doc_id").alias("id"), F.xxhash64("text_sha256").alias("digest"), "kept")
    copies = written(spark, copies.groupBy("id", "digest").agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1"), "copies")
    repeated = copies.where("kept").select("id", "digest")
    once = rows_with(rows, repeated).dropDuplicates(["id", "digest"])
    return rows_without(rows, copies.select("id", "digest")).unionByName(once).select(*names.values()).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-copies."""
    others = near_copies.near_copy_groups(docs).where("component_id <> doc_id").select("doc_id")
    return rows_without(docs, written(spark, others, "near-copies")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights, in random order."""
    rows, names = _numbered(docs)
    return mixing.mix_sources(rows, id_col=names["doc_id"], source_col=names["source"]).select(*names.values()).toDF(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode every text into vocabulary pieces, with its best segmentations."""
    return pieces.encode(docs, pieces.read_model())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
