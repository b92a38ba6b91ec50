"""Removal of passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash of the last 32 bytes has a fixed pattern.
Boundaries depend on nearby content only, so a passage falls into the same chunks wherever it stands and whatever was
inserted before it. Chunks with a digest that occurred before, in a document with a smaller id or earlier in the same
one, are copies; a run of copies is removed if it is long enough to be a passage and no turn of phrase.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.graph import written
from tabsight.llm.text_arrays import BYTE_VALUES, SpanHasher, mix, text_slices
from tabsight.sources.tables import read_table

# Chunks have about 2^BOUNDARY_BITS bytes, and LONGEST at most; shorter runs of copies than PASSAGE bytes stay.
BOUNDARY_BITS = 5
LONGEST = 1024
PASSAGE = 120

_GEAR = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)


def chunk_bounds(data: np.ndarray, offsets: np.ndarray, bits: int = BOUNDARY_BITS, longest: int = LONGEST) -> np.ndarray:
    """All chunk boundaries of texts that lie one after another; every text's start and end is one."""
    rolled = _GEAR[data]
    for k in (1, 2, 4, 8, 16):  # after the last step, the sum over 32 bytes, the k-th last one shifted by k
        rolled[k:] += rolled[:-k] << np.uint32(k)
    ends = np.flatnonzero(rolled >> np.uint32(32 - bits) == 0) + 1
    # Near a text's start the window would reach into the text before: there, only its own bytes may decide.
    row = np.searchsorted(offsets, ends - 1, "right") - 1
    ends = ends[ends - offsets[row] >= 32]
    cuts = np.union1d(ends, offsets)
    gaps = np.diff(cuts)
    long_ = np.flatnonzero(gaps > longest)
    more = [np.arange(cuts[k] + longest, cuts[k + 1], longest) for k in long_]
    return np.union1d(cuts, np.concatenate(more)) if more else cuts


def _chunks(batches):
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for a, b, data, offsets in text_slices(batch.column(1)):
            cuts = chunk_bounds(data, offsets)
            if len(cuts) < 2:
                continue
            row = np.searchsorted(offsets, cuts[:-1], "right") - 1
            digest = mix(SpanHasher(data)(cuts[:-1], cuts[1:]) + np.diff(cuts).astype(np.uint64))
            yield pa.RecordBatch.from_pydict({"id": ids[a:b][row], "start": cuts[:-1] - offsets[row], "end": cuts[1:] - offsets[row], "digest": digest.view(np.int64)})


def long_runs(starts: list[int], ends: list[int], least: int) -> list[tuple[int, int]]:
    """Join adjacent spans, given in any order, and keep those of at least ``least`` bytes."""
    out: list[list[int]] = []
    for start, end in sorted(zip(starts, ends)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return [(s, e) for s, e in out if e - s >= least]


def _cut(least: int):
    def run(batches):
        for batch in batches:
            rows = []
            for id_, text, copies in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode()
                spans = long_runs([c["start"] for c in copies or []], [c["end"] for c in copies or []], least)
                kept, at = [], 0
                for start, end in spans:
                    kept.append(data[at:start])
                    at = end
                kept = b"".join([*kept, data[at:]])
                # A boundary can lie within a letter; what is left of such a letter goes.
                rows.append({"id": id_, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(spans), "text": None if text is None else kept.decode(errors="ignore")})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("text", pa.string())]))

    return run


def drop_repeated_passages(docs: DataFrame, least: int = PASSAGE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, n_bytes, n_removed, n_spans, text) for every row of ``docs``.

    ``text`` is what stays; the first copy of a passage always does. A null text stays null and has no bytes. Ids
    must be unique and not null. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    chunks = written(spark, texts.mapInArrow(_chunks, "id long, start long, end long, digest long"), "chunks")
    first = chunks.groupBy("digest").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = chunks.join(written(spark, first.drop("n"), "first"), "digest").where(F.struct("id", "start") > F.col("first"))
    copies = copies.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("copies"))
    cut = texts.join(copies, "id", "left").select("id", "text", "copies")
    return cut.mapInArrow(_cut(least), "id long, n_bytes long, n_removed long, n_spans long, text string").withColumnRenamed("id", id_col)


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return drop_repeated_passages(read_table(spark, base_dir, "documents"))
