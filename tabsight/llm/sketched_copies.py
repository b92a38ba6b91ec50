"""Groups of near-copies by MinHash sketches: fast similarity sketching, banding, exact verification.

A sketch has a fixed number of coordinates. In every round, each shingle of a set is thrown into one coordinate with a
random value, and a coordinate keeps the smallest value of the first round that reaches it. A large set fills its sketch
in one or two rounds. A small one takes more, and if coordinates are still empty after as many rounds as there are
coordinates, each further round fills one of them for certain. Two sets agree in a coordinate with a probability equal to
their Jaccard similarity, and the share of coordinates in which they agree lies as close to it as for independent draws.

Coordinates are taken together in bands. Sets that agree in a whole band meet at the smallest of them, the band's pivot:

1. Each set is compared with its pivots. The links found so join most of every group.
2. Where the sets around a pivot still belong to several groups, those outside the largest one are compared with all.

All comparisons count the common shingles of the full sets, so a sketch never decides about a link. Large gatherings are
cut into slices on both sides, and no list of pairs is made.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.graph import components, written
from tabsight.llm.selection import rows_with
from tabsight.llm.text_arrays import mix, shingle_sets, text_slices
from tabsight.sources.tables import read_table

WORDS = 5
# Common shingles, in percent of all shingles of two sets, from which on they are near-copies.
PERCENT = 85
BAND_ROWS = 6
# Chance that two sets at the very threshold share no band.
MISSED = 1e-7
# Shingles (8 bytes each) of one side of a comparison.
SLICE_SHINGLES = 1_000_000

_STEP = 0x9E3779B97F4A7C15
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def band_count(percent: int, rows: int = BAND_ROWS, missed: float = MISSED) -> int:
    """Bands of ``rows`` coordinates that two sets with this similarity need to share one almost surely."""
    return ceil(log(missed) / log(1 - (percent / 100) ** rows)) if percent < 100 else 1


def similarity_sketches(shingles: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """One row of ``width`` coordinates per set; the sets' shingles (64-bit hashes) lie one behind the other.

    An empty set has the largest value everywhere.
    """
    sketch = np.full(len(sizes) * width, _FULL)
    filled = np.zeros(len(sizes) * width, bool)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for k in range(2 * width):
        if not len(owner):
            break
        value = mix(shingles + np.uint64(_STEP * (k + 1) & 0xFFFFFFFFFFFFFFFF))
        place = ((value >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).astype(np.int64) if k < width else k - width
        cell = owner * width + place
        free = ~filled[cell]
        np.minimum.at(sketch, cell[free], value[free])
        filled[cell[free]] = True
        open_ = ~filled.reshape(-1, width).all(1)[owner]
        shingles, owner = shingles[open_], owner[open_]
    return sketch.reshape(-1, width)


def band_keys(sketches: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per set and band."""
    bands = sketches.reshape(len(sketches), -1, rows)
    keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(_STEP) + bands[:, :, k])
    return keys


def _sketch_rows(percent: int):
    bands = band_count(percent)

    def run(batches):
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, WORDS)
                sizes = np.array([len(s) for s in sets], np.int64)
                keys = band_keys(similarity_sketches(np.concatenate(sets), sizes, bands * BAND_ROWS))
                digests = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (np.asarray, mix)]
                lists = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * bands, pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(sizes), *map(pa.array, digests), lists], names=["doc_id", "n", "d1", "d2", "bands"])

    return run


def _set_rows(batches):
    for batch in batches:
        for a, b, data, offsets in text_slices(batch.column(1)):
            sets = [s.tobytes() for s in shingle_sets(data, offsets, WORDS)]
            yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(sets, pa.binary())], names=["id", "shingles"])


def links_between(seekers: list[tuple[int, int, np.ndarray]], others: list[tuple[int, int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links from each seeker to one set of every other group with which it has a link.

    Both lists hold (id, group, sorted shingles). Each seeker looks its shingles up in the inverted lists of the others.
    """
    ids, groups = (np.array([o[k] for o in others], np.int64) for k in (0, 1))
    sizes = np.array([len(o[2]) for o in others], np.int64)
    shingles = np.concatenate([o[2] for o in others])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], np.repeat(np.arange(len(others)), sizes)[order]
    out = []
    for me, group, mine in seekers:
        first = np.searchsorted(shingles, mine)
        length = np.searchsorted(shingles, mine, "right") - first
        at = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
        common = np.bincount(owner[at], minlength=len(others))
        linked = np.flatnonzero((100 * common >= percent * (sizes + len(mine) - common)) & (groups != group))
        out += [(me, int(ids[k])) for k in linked[np.unique(groups[linked], return_index=True)[1]]]
    return out


def _compare(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        rows = [(i, g, np.frombuffer(s, np.uint64)) for i, g, s in zip(group["id"], group["component"], group["shingles"])]
        seeks = group["seeks"].tolist()
        seekers, others = ([r for r, s in zip(rows, seeks) if s == side] for side in (True, False))
        return pd.DataFrame(links_between(seekers, others, percent) if seekers and others else [], columns=["a", "b"], dtype="int64")

    return run


def _links(gathered: DataFrame, seeks: Column, sets: DataFrame, percent: int, slice_shingles: int) -> DataFrame:
    """Links of the seeking sets of every gathering (pivot, id, n, component) with its other groups."""
    gathered = gathered.withColumn("seeks", seeks)
    volume = gathered.groupBy("pivot").agg(F.sum("n").alias("all"), F.sum(F.when(F.col("seeks"), F.col("n"))).alias("seeking"))
    slices = volume.where("seeking > 0").select("pivot", *(F.ceil(F.col(c) / slice_shingles).alias(c) for c in ("all", "seeking")))
    rows = gathered.join(slices, "pivot")

    def dealt(own: str, other: str) -> list[Column]:
        """The set's own slice, and all slices of the other side."""
        return [F.pmod(F.xxhash64("id"), F.col(own)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)]

    seekers = rows.where("seeks").select("pivot", "id", "component", "seeks", *dealt("seeking", "all"))
    others = rows.select("pivot", "id", "component", F.lit(False).alias("seeks"), *dealt("all", "seeking"))
    tasks = seekers.unionByName(others).join(sets, "id")
    return tasks.groupBy("pivot", "seeking", "all").applyInPandas(_compare(percent), "a long, b long")


def sketched_near_copies(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text", slice_shingles: int = SLICE_SHINGLES) -> DataFrame:
    """Return (id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest id that a document reaches over links, its own included, and the document with that
    id is kept. A text with fewer than five words has one shingle, the whole text; a null text, or one without words, has
    none and no links. Ids are whole numbers and not null; rows with the same id are taken as copies of one document.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = written(spark, texts.mapInArrow(_sketch_rows(percent), "doc_id long, n long, d1 long, d2 long, bands array<long>"), "sketches")

    # Documents with equal sets are one class, known by its smallest id. Sets too small to differ by a shingle need no partner.
    classes = sketched.where("n > 0").groupBy("d1", "d2", "n").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    classes = written(spark, classes, "classes")
    keys = classes.where(F.col("n") * 100 >= percent * (F.col("n") + 1)).select("id", "n", F.explode("bands").alias("band")).repartition("band")
    pivots = keys.groupBy("band").agg(F.min("id").alias("pivot"), F.count("*").alias("sets")).where("sets > 1").drop("sets")
    gathered = written(spark, keys.join(pivots, "band").select("pivot", "id", "n").distinct(), "gathered")

    wanted = written(spark, gathered.select(F.col("id").alias("doc_id")).distinct(), "wanted")
    sets = rows_with(texts, wanted).mapInArrow(_set_rows, "id long, shingles binary").dropDuplicates(["id"])
    sets = written(spark, sets, "shingles")

    first = _links(gathered.withColumn("component", F.col("id")), F.col("id") == F.col("pivot"), sets, percent, slice_shingles)
    groups = written(spark, components(spark, first), "groups")
    gathered = gathered.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = gathered.groupBy("pivot", "component").agg(F.count("*").alias("sets")).groupBy("pivot")
    largest = largest.agg(F.max_by("component", F.struct("sets", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    mixed = written(spark, gathered.join(largest.drop("groups"), "pivot"), "mixed")
    second = _links(mixed, F.col("component") != F.col("largest"), sets, percent, slice_shingles)
    groups = components(spark, second.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    labelled = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select("d1", "d2", "n", F.coalesce("component", "id").alias("component_id"))
    out = sketched.select("doc_id", "n", "d1", "d2").join(labelled, ["d1", "d2", "n"], "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select(F.col("doc_id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_sketched_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents of which 85% of the shingles agree, for all documents."""
    return sketched_near_copies(read_table(spark, base_dir, "documents"))
