"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers spell the same bytes, so their tokens are compared by the byte offsets at which they end. Where a left
and a right token end together, a group of tokens ends on both sides. Most groups are one token against one, and within
such a stretch both arrays of ends hold the same values at a fixed shift. The stretch is therefore measured by comparing
blocks of both arrays at that shift, each block twice as long as the last, and then halving. At an irregular group the
side that is behind steps forward until both ends meet, which gives the shift of the next stretch.

Tokens can only end together if one's bytes are the end of the other's. The two vocabularies so bound the pairs of
tokens that can be linked: each pair has a number, and counts over any corpus fit one array.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.graph import written
from tabsight.llm.text_arrays import text_slices
from tabsight.sources.tables import read_table

LEFT_MODEL, RIGHT_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Text bytes that are encoded at once; the lists of their tokens take about 60 times as much.
SLICE_BYTES = 1 << 20

# How byte-level vocabularies split a text before they merge bytes: contractions, words, numbers, signs, white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokens:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library (the file's bytes).

    Special tokens are not used: their strings in a text are ordinary text.
    """

    def __init__(self, model: bytes):
        import tiktoken

        parts = json.loads(model)["model"]
        # A letter of the vocabulary stands for one byte: printable bytes for themselves, the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        self.spelling = [b""] * (max(parts["vocab"].values()) + 1)
        for token, i in parts["vocab"].items():
            if all(c in letters for c in token):
                self.spelling[i] = bytes(letters[c] for c in token)
        merged = [m.replace(" ", "", 1) if isinstance(m, str) else "".join(m) for m in parts["merges"]]
        if [parts["vocab"][m] for m in merged] != sorted(parts["vocab"][m] for m in merged):
            raise ValueError("merges must be in the order of their tokens' ids")
        used = set(merged) | set(letters)
        for token, i in parts["vocab"].items():
            if token not in used:
                self.spelling[i] = b""  # a special token
        ranks = {s: i for i, s in enumerate(self.spelling) if s}
        self._encode = tiktoken.Encoding("left", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encode(" " + t) for t in texts]


class PieceTokens:
    """A SentencePiece model (the file's bytes), which puts a space before each text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spelling = []
        for i in range(self._model.vocab_size()):
            piece = self._model.id_to_piece(i)
            if self._model.is_byte(i):
                self.spelling.append(bytes([int(piece[1:-1], 16)]))
            elif self._model.is_control(i) or self._model.is_unknown(i):
                self.spelling.append(b"")
            else:
                self.spelling.append(piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def linkable_pairs(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Sorted codes (left id * len(right) + right id) of all pairs in which one token's bytes are the end of the other's."""
    codes: set[int] = set()
    by_bytes: tuple[dict[bytes, list[int]], ...] = ({}, {})
    for found, tokens in zip(by_bytes, (left, right)):
        for i, token in enumerate(tokens):
            if token:
                found.setdefault(token, []).append(i)
    for token, ids in by_bytes[0].items():
        for k in range(len(token)):
            codes.update(a * len(right) + b for b in by_bytes[1].get(token[k:], ()) for a in ids)
    for token, ids in by_bytes[1].items():
        for k in range(1, len(token)):
            codes.update(a * len(right) + b for a in by_bytes[0].get(token[k:], ()) for b in ids)
    return np.array(sorted(codes), np.int64)


class Pairing:
    """Both tokenizers with their linkable pairs."""

    def __init__(self, left: bytes, right: bytes):
        self.left, self.right = ByteLevelTokens(left), PieceTokens(right)
        self.pairs = linkable_pairs(self.left.spelling, self.right.spelling)
        self.sizes = [np.array([len(s) for s in side.spelling], np.int64) for side in (self.left, self.right)]

    def number(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of each pair of linked tokens, from 0."""
        return np.searchsorted(self.pairs, left.astype(np.int64) * len(self.right.spelling) + right).astype(np.int32)


@cache
def _pairing(left: bytes, right: bytes) -> Pairing:
    return Pairing(left, right)


def common_ends(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which two strictly increasing arrays hold equal values; their last values must be equal."""
    a, b = left.astype(np.int64), right.astype(np.int64)
    x, y, blocks_a, blocks_b = a.tolist(), b.tolist(), a.tobytes(), b.tobytes()
    i = j = 0
    n = len(x)
    starts, shifts, lengths = [], [], []
    while i < n:
        while x[i] != y[j]:  # an irregular group: whoever is behind steps forward
            if x[i] < y[j]:
                i += 1
            else:
                j += 1
        at, shift, step = i + 1, j - i, 8
        near = min(n, at + step)
        while at < near and x[at] == y[at + shift]:  # short stretches need no blocks
            at += 1
        while near <= at < n and blocks_a[8 * at : 8 * (at + step)] == blocks_b[8 * (at + shift) : 8 * (at + shift + step)]:
            at += step
            step *= 2
        while near <= at < n and step > 1:
            step //= 2
            if blocks_a[8 * at : 8 * (at + step)] == blocks_b[8 * (at + shift) : 8 * (at + shift + step)]:
                at += step
        at = min(at, n)  # the last block may have been cut short on both sides
        starts.append(i)
        shifts.append(shift)
        lengths.append(at - i)
        i, j = at, at + shift
    length = np.array(lengths, np.int64)
    position = np.repeat(np.array(starts, np.int64) - np.cumsum(length) + length, length) + np.arange(length.sum())
    return position, position + np.repeat(np.array(shifts, np.int64), length)


class AlignedSlice:
    """Tokens of some texts on both sides, text after text, and the last tokens of all groups."""

    def __init__(self, pairing: Pairing, texts: list[str | None]):
        known = [k for k, t in enumerate(texts) if t]
        sides = [side.encode([texts[k] for k in known]) for side in (pairing.left, pairing.right)]
        # Tokens count only where both sides spell the text, byte for byte.
        spelled = []
        for k, left, right in zip(known, *sides):
            whole = b" " + texts[k].encode("utf-8", "surrogatepass")
            spelled.append(all(b"".join(map(side.spelling.__getitem__, ids)) == whole for side, ids in ((pairing.left, left), (pairing.right, right))))
        self.tokens, self.counts, ends = [], [], []
        for ids, size in zip(sides, pairing.sizes):
            ids = [x for x, good in zip(ids, spelled) if good]
            count = np.zeros(len(texts), np.int64)
            count[[k for k, good in zip(known, spelled) if good]] = [len(x) for x in ids]
            self.counts.append(count)
            self.tokens.append(np.fromiter(chain.from_iterable(ids), np.int64, int(count.sum())))
            ends.append(np.cumsum(size[self.tokens[-1]]))
        self.last = common_ends(*ends)  # a text's last tokens end together, so no group crosses texts
        cuts = np.searchsorted(self.last[0], np.cumsum(self.counts[0]))
        self.groups = np.diff(np.concatenate([[0], cuts]))

    def digests(self, written_ids: list[bytes]) -> list[str]:
        """SHA-256 per text of its groups, as ``a1,a2|b1;a3|b2,b3``; '' for a text without tokens.

        ``written_ids`` holds each id with a comma, a bar and a semicolon behind it.
        """
        (a, b), (last_a, last_b) = self.tokens, self.last
        sizes_a, sizes_b = (np.diff(last, prepend=-1) for last in self.last)
        end_a, end_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        end_a[last_a], end_b[last_b] = 1, 2
        is_left = np.repeat(np.tile([True, False], len(last_a)), np.column_stack([sizes_a, sizes_b]).ravel())
        line = np.empty(len(a) + len(b), np.int64)
        line[is_left], line[~is_left] = 3 * a + end_a, 3 * b + end_b
        words = list(map(written_ids.__getitem__, line.tolist()))
        cuts = np.concatenate([[0], np.cumsum(self.counts[0] + self.counts[1])]).tolist()
        return [sha256(b"".join(words[i:k])[:-1]).hexdigest() if k > i else "" for i, k in zip(cuts, cuts[1:])]


def _slices(pairing: Pairing, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, AlignedSlice]]:
    for batch in batches:
        for a, b, _, _ in text_slices(batch.column(1), SLICE_BYTES):
            yield batch.column(0)[a:b], AlignedSlice(pairing, batch.column(1)[a:b].to_pylist())


def read_models(left_file: str | None = None, right_file: str | None = None) -> tuple[bytes, bytes]:
    """The bytes of both vocabulary files, which go to the executors with the code.

    The defaults are the byte-level and the SentencePiece file in the folder that the variable TOKENIZER_DIR names.
    """
    out = []
    for path, name in ((left_file, LEFT_MODEL), (right_file, RIGHT_MODEL)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            out.append(f.read())
    return out[0], out[1]


def align_tokens(docs: DataFrame, left: bytes, right: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, left, right, left_last, right_last) for every row of ``docs``.

    ``left`` and ``right`` are the token ids of a space and the text. Group k ends with the tokens at the places
    ``left_last[k]`` and ``right_last[k]``. A text that is null or empty, or that a tokenizer does not give back byte for
    byte, has no tokens. Other columns are ignored; repeated rows each get their result.
    """

    def run(batches):
        def lists(values, counts):
            return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values.astype(np.int32)))

        for ids, part in _slices(_pairing(left, right), batches):
            columns = [lists(t, n) for t, n in zip(part.tokens, part.counts)]
            columns += [lists(p - np.repeat(np.cumsum(n) - n, part.groups), part.groups) for p, n in zip(part.last, part.counts)]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "left", "right", "left_last", "right_last"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, left array<int>, right array<int>, left_last array<int>, right_last array<int>").withColumnRenamed("id", id_col)


def link_counts(links: DataFrame, left: bytes, right: bytes) -> np.ndarray:
    """How many links of the corpus hold each linkable pair of tokens (column ``links``: pair numbers as binary)."""
    size = len(_pairing(left, right).pairs)

    def run(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["pair", "n"])

    sums = links.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    out = np.zeros(size, np.int64)
    for r in sums.toLocalIterator():
        out[r["pair"]] = r["n"]
    return out


def alignment_profile(docs: DataFrame, left: bytes, right: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: tokens, groups, links and how common its links are in the whole corpus.

    A link is a pair of tokens that end together. Its count is the number of links in the corpus with the same two ids;
    ``n_best`` tells how many links have the highest count of their right token, and ``count_sum`` adds up the counts.
    The other rules are those of :func:`align_tokens`.
    """
    spark = docs.sparkSession

    def profile(batches):
        pairing = _pairing(left, right)
        ids_written = [b"%d%b" % (i, end) for i in range(max(map(len, pairing.sizes))) for end in (b",", b"|", b";")]
        for ids, part in _slices(pairing, batches):
            links = pairing.number(part.tokens[0][part.last[0]], part.tokens[1][part.last[1]])
            cuts = np.concatenate([[0], np.cumsum(part.groups)])
            columns = [part.counts[0], part.counts[1], part.groups, part.digests(ids_written), [links[i:k].tobytes() for i, k in zip(cuts, cuts[1:])]]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    aligned = written(spark, rows.mapInArrow(profile, f"id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"), "alignment")

    pairing = _pairing(left, right)
    counts = link_counts(aligned, left, right)
    token = pairing.pairs % len(pairing.right.spelling)
    highest = np.zeros(len(pairing.right.spelling), np.int64)
    np.maximum.at(highest, token, counts)
    best = counts == highest[token]

    def rate(batches):
        for batch in batches:
            links = [np.frombuffer(x, np.int32) for x in batch.column(5).to_pylist()]
            more = [[len(x) for x in links], [int(best[x].sum()) for x in links], [int(counts[x].sum()) for x in links]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *(pa.array(m, pa.int64()) for m in more), batch.column(4)], names=_PROFILE)

    out = aligned.mapInArrow(rate, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return out.withColumnRenamed("id", id_col)


_PROFILE = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of all documents line up."""
    return alignment_profile(read_table(spark, base_dir, "documents"), *read_models())
