"""Removal of byte strings that occur in an earlier document, by suffix sorting.

Every string of 50 bytes that also starts in a document with a smaller id goes; the bytes it covers are removed.

1. Sampling. Each 50-byte string is represented by its 24-byte gram with the smallest hash. Neighbouring strings
   mostly share it, so there is one gram for about 14 bytes, and equal strings always have the same one. Packed grams
   are dealt to buckets, which tell every document which of its grams stand elsewhere.
2. Suffix sorting. Only around these grams are texts sent on, dealt by gram, so equal strings meet. Of equal
   surroundings one is sent per slice of the texts, with the smallest id, so a passage of very many documents takes
   little room. Each task sorts its suffixes deep-shallow: a multikey quicksort by eight bytes at a time down to a
   shallow depth, then blind tries for the groups that still tie. A blind trie looks only at the places where the
   members of a group branch, and skips what they have in common.
3. In each run of equal strings, all but those of the smallest id go. Only the first document with some surroundings is
   told which of their strings it loses. Every other document with the same surroundings loses them whole, and knows
   that by getting no word of them.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.packed import PACKED, PACKED_ARROW, VALUES, buckets_of, by_owner, gather_values, joined, pack, repeated_here, repeated_in, short_keys
from tabsight.llm.text_arrays import SpanHasher, mix, text_slices
from tabsight.sources.tables import read_table

LENGTH = 50
GRAM = 24
SHALLOW = 16
# Bytes of texts sampled, and of surroundings sorted, at once. The temporary arrays take about 100 times as much.
AT_ONCE = 1 << 20


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first, count) of each sampled gram: its hash, and the strings of ``length`` bytes that it represents."""
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return np.zeros(0, np.uint64), empty, empty
    places = np.arange(len(data) - gram + 1)
    keys = mix(SpanHasher(data)(places, places + gram))
    # The smallest hash of each window, by its upper half; between equal ones, the leftmost.
    window = (keys >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    width, done = length - gram + 1, 1
    while done * 2 <= width:
        window = np.minimum(window[:-done], window[done:])
        done *= 2
    if done < width:
        window = np.minimum(window[: len(window) - width + done], window[width - done :])
    sizes = np.diff(offsets)
    last = np.repeat(offsets[1:] - length, sizes)[: len(window)]
    starts = np.flatnonzero(np.arange(len(window)) <= last)  # strings that lie within one text
    if not len(starts):
        return np.zeros(0, np.uint64), empty, empty
    at = (window[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    return keys[at[new]], starts[new], np.diff(np.append(new, len(starts)))


def _sample(buckets: int):
    """Texts to packed grams. What repeats within a slice is known at once and goes past the buckets (below 0)."""

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for a, b, data, offsets in text_slices(batch.column(1), AT_ONCE):
                keys, first, _ = anchors(data, offsets)
                if not len(keys):
                    continue
                row = np.searchsorted(offsets, first, "right") - 1
                once = _distinct(row, keys)
                row, keys = row[once], keys[once]
                repeats, shared = repeated_here(keys)
                rows = list(pack(keys[~repeats], np.bincount(row[~repeats], minlength=b - a), ids[a:b], shared, buckets))
                if repeats.any():
                    known = short_keys(keys[repeats], buckets)
                    n = np.bincount(row[repeats], minlength=b - a).astype(np.int32)
                    rows.append({"bucket": -1 - int(ids[a]) % buckets, "owners": ids[a:b].tobytes(), "counts": n.tobytes(), "keys": known.tobytes(), "shared": b""})
                yield pa.RecordBatch.from_pylist(rows, schema=PACKED_ARROW)

    return run


def _distinct(row: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of the distinct (row, key) pairs, row by row."""
    order = np.lexsort((keys, row))
    new = np.concatenate([[True], (row[order][1:] != row[order][:-1]) | (keys[order][1:] != keys[order][:-1])])
    return order[new]


def _found(buckets: int):
    """Per document, its grams that stand in another one, too."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        bucket = int(group["bucket"].iloc[0])
        if bucket < 0:
            owners, keys = np.repeat(joined(group["owners"], np.int64), joined(group["counts"], np.int32)), joined(group["keys"], np.uint64)
        else:
            owners, keys, hit = repeated_in(group)
            owners, keys = owners[hit], keys[hit].astype(np.uint64) * np.uint64(buckets) + np.uint64(bucket)
        return by_owner(owners, keys, buckets)

    return run


_AROUND = pa.schema([("bucket", pa.int64())] + [(n, pa.binary()) for n in ("owners", "counts", "grams", "bytes")])


def _digests(data: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """64-bit digests of surroundings: the bytes of ``count`` strings from each place ``first``."""
    return SpanHasher(data)(first, first + count + LENGTH - 1) + count.astype(np.uint64)


def _repeated(texts: pa.Array, grams: list[bytes | None], buckets: int):
    """Slices of the texts as (first row, end row, bytes, offsets), each with the (row, key, first, count) of its repeated grams."""
    for a, b, data, offsets in text_slices(texts, AT_ONCE):
        keys, first, count = anchors(data, offsets)
        row = np.searchsorted(offsets, first, "right") - 1
        short, cuts = short_keys(keys, buckets), np.searchsorted(row, np.arange(b - a + 1))
        use = np.zeros(len(keys), bool)
        for k in range(b - a):
            if grams[a + k]:
                use[cuts[k] : cuts[k + 1]] = np.isin(short[cuts[k] : cuts[k + 1]], np.frombuffer(grams[a + k], np.uint64))
        yield (a, b, data, offsets), (row[use], keys[use], first[use], count[use])


def _surroundings(buckets: int):
    """Texts with their repeated grams to the distinct surroundings of these, packed by gram."""

    def run(batches):
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for (a, b, data, _), (row, keys, first, count) in _repeated(batch.column(1), batch.column(2).to_pylist(), buckets):
                if not len(keys):
                    continue
                owners = ids[a:b][row]
                head = _least(_digests(data, first, count), owners)
                owners, keys, first, count = owners[head], keys[head], first[head], count[head]
                bucket = (keys % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((keys, bucket))  # similar ones lie side by side and compress well
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = []
                for k in np.flatnonzero(np.diff(ends)).tolist():
                    at = order[ends[k] : ends[k + 1]]
                    rows.append({
                        "bucket": k,
                        "owners": owners[at].tobytes(),
                        "counts": count[at].astype(np.uint8).tobytes(),
                        "grams": (keys[at] // np.uint64(buckets)).astype(np.uint32).tobytes(),
                        "bytes": pa.compress(data[_ranges(first[at], count[at] + LENGTH - 1)].tobytes(), codec="zstd", asbytes=True),
                    })
                yield pa.RecordBatch.from_pylist(rows, schema=_AROUND)

    return run


def _least(digests: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each distinct digest, the place where it has its smallest owner."""
    rank = np.lexsort((owners, digests))
    return rank[np.concatenate([[True], digests[rank][1:] != digests[rank][:-1]])]


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places of the ranges that start at ``first`` and have ``count`` places."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int = LENGTH, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``depth`` bytes, deep-shallow: (order, whether each equals the one before it).

    ``data`` must have ``depth`` bytes from every start, and ``depth`` must be 16 or more.
    """
    letters = np.zeros(len(data) - 7, np.uint64)  # eight bytes from each place
    for k in range(8):
        letters |= data[k : len(data) - 7 + k].astype(np.uint64) << np.uint64(56 - 8 * k)

    def letter(places: np.ndarray, at: int | np.ndarray) -> np.ndarray:
        """The letters ``at`` bytes on; the last letter overlaps the one before it, to end at ``depth``."""
        return letters[places + np.minimum(at, depth - 8)]

    key = letter(starts, 0)
    order = np.argsort(key)
    tie = np.concatenate([[False], key[order][1:] == key[order][:-1]])

    def split(places: np.ndarray, group: np.ndarray, at: int | np.ndarray) -> None:
        """Sort the members of each group by the letter at its place, and untie those that differ."""
        key = letter(starts[order[places]], at)
        rank = np.lexsort((key, group))
        order[places] = order[places][rank]
        key = key[rank]
        tie[places[1:]] &= (key[1:] == key[:-1]) | (group[1:] != group[:-1])

    def groups() -> tuple[np.ndarray, np.ndarray]:
        """Places of all suffixes that tie with a neighbour, and the number of each one's group."""
        member = tie.copy()
        member[:-1] |= tie[1:]
        places = np.flatnonzero(member)
        return places, np.cumsum(~tie[places])

    for at in range(8, shallow, 8):
        places, group = groups()
        if len(places):
            split(places, group, at)
    done = np.zeros(len(starts), bool)
    while True:  # one level of all groups' blind tries
        places, group = groups()
        places, group = places[~done[places]], group[~done[places]]
        if not len(places):
            return order, tie
        heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        size = np.diff(np.append(heads, len(places)))
        head = np.repeat(starts[order[places[heads]]], size)
        branch = np.full(len(heads), depth)
        for at in range(shallow, depth, 8):
            differs = np.logical_or.reduceat(letter(starts[order[places]], at) != letter(head, at), heads)
            branch[differs & (branch == depth)] = at
        whole = np.repeat(branch == depth, size)
        done[places[whole]] = True  # all members are equal
        places, group, at = places[~whole], group[~whole], np.repeat(branch, size)[~whole]
        if len(places):
            split(places, group, at)


def _judged(buckets: int):
    """For the first document with some surroundings: their digest, and a bit for each of their strings that it loses."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        owners, counts, grams = joined(group["owners"], np.int64), joined(group["counts"], np.uint8).astype(np.int64), joined(group["grams"], np.uint32)
        sizes = [int((np.frombuffer(c, np.uint8).astype(np.int64) + LENGTH - 1).sum()) for c in group["counts"]]
        data = np.frombuffer(b"".join(pa.decompress(b, n, codec="zstd", asbytes=True) for b, n in zip(group["bytes"], sizes)), np.uint8)
        size = counts + LENGTH - 1
        first = np.cumsum(size) - size
        digests = np.concatenate([
            _digests(data[first[a] : first[b - 1] + size[b - 1]], first[a:b] - first[a], counts[a:b])
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(first // AT_ONCE)) + 1).tolist(), len(first)])
        ])
        head = _least(digests, owners)
        # Equal strings have the same gram, so a few grams at a time are sorted.
        parts = 1 + int(size[head].sum()) // AT_ONCE
        part = grams[head] % np.uint32(parts)
        head = head[np.argsort(part, kind="stable")]
        cuts = np.searchsorted(np.sort(part), np.arange(1, parts))
        lost = [_lost(owners[at], counts[at], data[_ranges(first[at], size[at])]) for at in np.split(head, cuts) if len(at)]
        return by_owner(owners[head], np.column_stack([digests[head].view(np.int64), np.concatenate(lost)]), buckets)

    return run


def _lost(owners: np.ndarray, counts: np.ndarray, data: np.ndarray) -> np.ndarray:
    """For each of these surroundings, the bits of the strings that also stand in one with a smaller owner."""
    size, begin = counts + LENGTH - 1, np.cumsum(counts) - counts
    order, tie = sort_suffixes(data, _ranges(np.cumsum(size) - size, counts))
    owner = np.repeat(owners, counts)[order]
    runs = np.flatnonzero(~tie)
    least = np.repeat(np.minimum.reduceat(owner, runs), np.diff(np.append(runs, len(owner))))
    bits = np.zeros(len(order), np.int64)
    bits[order] = owner > least
    return np.add.reduceat(bits << (np.arange(len(bits)) - np.repeat(begin, counts)), begin)


def _spans(row: np.ndarray, first: np.ndarray, count: np.ndarray, lost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, span) of the bytes that the lost strings cover."""
    place, row = _ranges(first, count), np.repeat(row, count)
    gone = np.repeat(lost, count) >> (place - np.repeat(first, count)) & 1 == 1
    place, row = place[gone], row[gone]
    if not len(place):
        return row, np.zeros((0, 2), np.int64)
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (place[1:] > place[:-1] + LENGTH)]))
    return row[new], np.column_stack([place[new], place[np.append(new[1:], len(place)) - 1] + LENGTH])


def _cut(buckets: int):
    """Texts with their repeated grams and what was said of the surroundings to what is left of them."""
    schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("kept_sha256", pa.string())])

    def run(batches):
        for batch in batches:
            ids, told = batch.column(0).to_pylist(), batch.column(3).to_pylist()
            for (a, b, data, offsets), (row, _, first, count) in _repeated(batch.column(1), batch.column(2).to_pylist(), buckets):
                lost = np.full(len(row), -1)  # without word, all strings go
                digests = _digests(data, first, count) if len(row) else np.zeros(0, np.uint64)
                cuts = np.searchsorted(row, np.arange(b - a + 1))
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    if told[a + k]:
                        said = np.frombuffer(told[a + k], np.int64).reshape(-1, 2)
                        said = said[np.argsort(said[:, 0])]
                        mine = digests[cuts[k] : cuts[k + 1]].view(np.int64)
                        at = np.minimum(np.searchsorted(said[:, 0], mine), len(said) - 1)
                        lost[cuts[k] : cuts[k + 1]] = np.where(said[at, 0] == mine, said[at, 1], -1)
                row, spans = _spans(row, first, count, lost)
                cuts, rows = np.searchsorted(row, np.arange(b - a + 1)), []
                for k in range(b - a):
                    text, runs = data[offsets[k] : offsets[k + 1]], (spans[cuts[k] : cuts[k + 1]] - offsets[k]).tolist()
                    digest, at = hashlib.sha256(), 0
                    for start, end in runs:
                        digest.update(text[at:start])
                        at = end
                    digest.update(text[at:])
                    rows.append({"id": ids[a + k], "n_bytes": len(text), "n_removed": sum(e - s for s, e in runs), "n_spans": len(runs), "spans": runs, "kept_sha256": digest.hexdigest()})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def earlier_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, n_bytes, n_removed, n_spans, spans, kept_sha256) for every row of ``docs``.

    ``spans`` are the removed runs of bytes (start, end) of the UTF-8 text; ``kept_sha256`` is the digest of the rest.
    A null text counts as an empty one; texts under 50 bytes lose nothing. Ids must be unique and not null. Other
    columns are ignored.
    """
    buckets = buckets_of(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    grams = texts.mapInArrow(_sample(buckets), PACKED).groupBy("bucket").applyInPandas(_found(buckets), VALUES)
    grams = grams.groupBy("part").applyInPandas(gather_values, "id long, values binary")
    # Both joins keep every text, so that Spark shuffles the texts and their grams once and reads them twice.
    repeated = texts.join(grams.withColumnRenamed("values", "grams"), "id", "left").select("id", "text", "grams")
    around = repeated.mapInArrow(_surroundings(buckets), "bucket long, owners binary, counts binary, grams binary, bytes binary")
    told = around.groupBy("bucket").applyInPandas(_judged(buckets), VALUES).groupBy("part").applyInPandas(gather_values, "id long, values binary")
    cut = repeated.join(told, "id", "left").select("id", "text", "grams", "values")
    return cut.mapInArrow(_cut(buckets), "id long, n_bytes long, n_removed long, n_spans long, spans array<array<long>>, kept_sha256 string").withColumnRenamed("id", id_col)


def document_earlier_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What all documents lose if every 50 bytes that an earlier document holds go."""
    return earlier_strings(read_table(spark, base_dir, "documents"))
