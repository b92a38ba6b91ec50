"""Whole texts as NumPy byte arrays: slicing of Arrow batches, 64-bit hashing, word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Text bytes handled at once. The temporary arrays take about 40 times as much.
SLICE_BYTES = 4 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_WORD_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)  # a task keeps one pair of tables; all texts up to 1 MB share it
def _power_tables(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << log_size
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for step in (_BASE, inverse):
        table = np.full(n, step, np.uint64)
        table[0] = 1
        out.append(np.cumprod(table, dtype=np.uint64))
    return out[0], out[1]


class SpanHasher:
    """64-bit hashes of any spans of one byte array, each in constant time after one pass."""

    def __init__(self, data: np.ndarray):
        self._powers, self._inverses = _power_tables(max(20, int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self._powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes; a longer text is a run of its own.

    Yields (first row, end row, UTF-8 bytes, offsets of the rows in them). A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends (exclusive) and rows of all words; words are runs without ASCII white space."""
    solid = ~_WHITE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]  # a text's first byte starts a word, whatever stands before it
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Per text, the sorted 64-bit hashes of its distinct ``width``-word shingles.

    Letters A-Z count as a-z. A text of fewer words has one shingle, the whole sequence; one without
    words has none. Distinct shingles share a hash with probability 2^-64.
    """
    rows = len(offsets) - 1
    if not len(data):
        return [np.zeros(0, np.uint64)] * rows
    starts, ends, row = word_bounds(data, offsets)
    words = mix(SpanHasher(_LOWER[data])(starts, ends) + (ends - starts).astype(np.uint64))
    n = np.bincount(row, minlength=rows)
    first = np.concatenate([[0], np.cumsum(n)])
    full = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        full *= _WORD_STEP
        full += words[k : k + len(full)]
    full = mix(full)
    out = []
    for r in range(rows):
        a, b = first[r], first[r + 1]
        if b - a >= width:
            s = np.sort(full[a : b - width + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif b > a:
            h = np.uint64(b - a)
            for w in words[a:b].tolist():
                h = np.uint64((int(h) * int(_WORD_STEP) + w) & 0xFFFFFFFFFFFFFFFF)
            out.append(mix(np.array([h])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
