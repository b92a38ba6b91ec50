"""Exact duplicates: of equal texts, the row with the largest id stays.

Each partition builds a counting quotient filter of its texts' 64-bit fingerprints. A filter keeps the leading bits
of a fingerprint (the quotient) by position and only the rest (the remainder) as a value, in sorted runs, with a
count. Filters of one fingerprint range merge without loss, because quotient and remainder give the fingerprint back.
Only texts whose fingerprint counts more than one are compared byte by byte; groups of them are combined in each
partition before the shuffle, so a text with very many copies costs no more than one with few.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.graph import written
from tabsight.sources.tables import read_table

# Fingerprints that a task holds before it packs them into a filter.
PARTITION_FINGERPRINTS = 4_000_000

_FILTER = "range long, bits long, occupied binary, run_ends binary, remainders binary, counts binary"


def pack_filter(fingerprints: np.ndarray, counts: np.ndarray) -> dict:
    """Quotient filter of sorted, distinct 64-bit fingerprints with their counts."""
    bits = max(1, int(len(fingerprints)).bit_length())
    quotients = (fingerprints >> np.uint64(64 - bits)).astype(np.int64)
    occupied = np.zeros(1 << bits, bool)
    occupied[quotients] = True
    return {
        "bits": bits,
        "occupied": np.packbits(occupied).tobytes(),
        "run_ends": np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
        "remainders": (fingerprints & np.uint64((1 << (64 - bits)) - 1)).tobytes(),
        "counts": counts.astype(np.int64).tobytes(),
    }


def unpack_filter(bits: int, occupied: bytes, run_ends: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints, sorted, and their counts."""
    rest = np.frombuffer(remainders, np.uint64)
    ends = np.unpackbits(np.frombuffer(run_ends, np.uint8))[: len(rest)].astype(np.int64)
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8))).astype(np.uint64)
    run = np.cumsum(ends) - ends
    return (quotients[run] << np.uint64(64 - bits)) | rest, np.frombuffer(counts, np.int64)


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted fingerprints and add up the counts of equal ones."""
    values, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    total = np.zeros(len(values), np.int64)
    np.add.at(total, place, np.concatenate([p[1] for p in parts]))
    return values, total


def _filters(ranges: int):
    def rows(values: np.ndarray) -> pa.RecordBatch:
        found, counts = np.unique(values, return_counts=True)
        part = ((found >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))
        out = [{"range": r} | pack_filter(found[a:b], counts[a:b]) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.RecordBatch.from_pylist(out, pa.schema([("range", pa.int64()), ("bits", pa.int64())] + [(n, pa.binary()) for n in ("occupied", "run_ends", "remainders", "counts")]))

    def run(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            n += len(held[-1])
            if n >= PARTITION_FINGERPRINTS:
                yield rows(np.concatenate(held))
                held, n = [], 0
        if n:
            yield rows(np.concatenate(held))

    return run


def _repeated(group: pd.DataFrame) -> pd.DataFrame:
    columns = ("bits", "occupied", "run_ends", "remainders", "counts")
    values, counts = merge_counts([unpack_filter(*row) for row in zip(*(group[c] for c in columns))])
    return pd.DataFrame({"fingerprint": values[counts > 1].view(np.int64)})


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when all their bytes are; a null text counts as an empty one. ``keep_id`` is the largest id of
    the equal texts. Rows that share text and id are copies of one document: they count in ``group_size`` and have
    the same ``kept``. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("fingerprint"))
    about = written(spark, texts.select("id", "fingerprint", F.sha2("text", 256).alias("text_sha256")), "fingerprints")
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    filters = about.select("fingerprint").mapInArrow(_filters(ranges), _FILTER)
    repeated = written(spark, filters.groupBy("range").applyInPandas(_repeated, "fingerprint long"), "repeated")
    groups = texts.join(repeated, "fingerprint", "left_semi").groupBy("fingerprint", "text")
    groups = groups.agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    keep = F.coalesce("keep_id", "id")
    return about.join(written(spark, groups, "copies"), ["fingerprint", "text_sha256"], "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), (F.col("id") == keep).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for all documents."""
    return exact_copies(read_table(spark, base_dir, "documents"))


# Reference SQL (DuckDB dialect) for the tests.
DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = max(doc_id) OVER w AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
