"""Encoding of texts into vocabulary pieces, with the N best segmentations, and decoding back.

All ways to spell a text with pieces form a lattice, and a segmentation is worth the sum of its pieces' scores. The
forward Viterbi pass gives the best score of every prefix. A backward A* search uses these scores as its heuristic;
as they are exact, it finds the N best segmentations in order without a detour.

No piece spans the gap before a word, so the lattice falls apart at these gaps. The forward pass therefore runs once
per distinct word, for all new words of a batch at once in NumPy. It also tells how much a word's second-best
spelling costs, and only the words where that is least can differ in a text's N best segmentations.

A model that was trained by merging pairs scores its pieces by merge rank, not by probability. The best segmentation is
then the one with the best sum of ranks, which often differs from what merging in order gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush, nsmallest
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.text_arrays import text_slices
from tabsight.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
BEST = 3
# Words that a Python worker remembers before it starts afresh, and letters of words spelled at once.
KNOWN_WORDS = 400_000
GROUP_LETTERS = 1_000_000
# Longer words are spelled one by one.
LONG_WORD = 2_000
# Text bytes that are split into words at once.
SLICE_BYTES = 1 << 20

_WORDS = re.compile(r" *[^ \n]+| +|\n")
_WORST = -1e30


class Lattice:
    """Spells words with the pieces of a SentencePiece model file (its bytes).

    A letter without a piece of its own is spelled by its UTF-8 bytes, at 10 below the lowest score. Spaces are
    matched by the pieces' word marks; a word mark that stands in the text itself counts as an unknown letter, so
    that decoding always gives the text back.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spelling, self.scores, self.bytes = [], [], {}
        whole: dict[str, int] = {}
        for i in range(source.vocab_size()):
            piece, score = source.id_to_piece(i), source.get_score(i)
            if source.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.spelling.append(bytes([int(piece[1:-1], 16)]))
            elif source.is_control(i) or source.is_unknown(i):
                self.spelling.append(b"")
            else:
                whole[piece.replace("▁", " ")] = i
                self.spelling.append(piece.replace("▁", " ").encode())
            self.scores.append(score)
        self.pieces = whole
        self.unknown = min((self.scores[i] for i in whole.values() if self.scores[i] > -1e8), default=0.0) - 10
        self.longest = max(map(len, whole), default=1)
        # Prefix tree as one sorted array: (node * 2^21 + letter) leads to a node; node n holds piece ends[n], or -1.
        steps, ends = {}, [-1]
        for piece, i in whole.items():
            node = 0
            for letter in piece:
                key = (node << 21) + ord(letter)
                if key not in steps:
                    steps[key] = len(ends)
                    ends.append(-1)
                node = steps[key]
            ends[node] = i
        self._keys = np.array(sorted(steps), np.int64)
        self._nodes = np.array([steps[k] for k in self._keys.tolist()], np.int64)
        self._ends = np.array(ends)
        self._score = np.array([*self.scores, self.unknown])
        self._first = np.full(1 << 21, -1, np.int64)
        first = self._keys < 1 << 21
        self._first[self._keys[first]] = self._nodes[first]

    def spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Spell distinct words: (all their piece ids, first one of each word, number, score, cost of the second best).

        The cost is infinite where a word has only one spelling.
        """
        order = sorted(range(len(words)), key=lambda k: -len(words[k]))
        ids, first, sizes = [np.zeros(0, np.int32)], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        best, gap = np.zeros(len(words)), np.full(len(words), np.inf)
        at = made = 0
        while at < len(order) and len(words[order[at]]) > LONG_WORD:
            k = order[at]
            found, best[k], gap[k] = self._spell_long(words[k])
            ids.append(found)
            sizes[k], first[k] = len(found), made
            made += len(found)
            at += 1
        while at < len(order):
            part = order[at : at + max(1, GROUP_LETTERS // (8 * len(words[order[at]]) + 8))]
            at += len(part)
            found, n, best[part], gap[part] = self._spell_group([words[k] for k in part])
            ids.append(found)
            sizes[part], first[part] = n, made + np.cumsum(n) - n
            made += len(found)
        return np.concatenate(ids), first, sizes, best, gap

    def _spell_group(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words from long to short, so that those with a letter at some place come first."""
        sizes = np.array([len(w) for w in words])
        top, rows = int(sizes[0]), len(words)
        letters = np.zeros((top + 1, rows), np.int64)
        flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        word = np.repeat(np.arange(rows), sizes)
        letters[np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes), word] = flat
        score = np.full((top + 1, rows), _WORST)
        score[0] = 0
        back, piece = np.zeros((top + 1, rows), np.int32), np.zeros((top + 1, rows), np.int32)
        edges = []
        for i in range(top):
            live = np.arange(int(np.searchsorted(-sizes, -i, "left")))
            node = self._first[letters[i, live]]
            single = np.where(node >= 0, self._ends[node], -1)  # -1 takes the score of an unknown letter
            self._step(score, back, piece, edges, i, 1, live, single)
            live, node = live[node >= 0], node[node >= 0]
            for n in range(2, min(self.longest, top - i) + 1):
                keys = (node << 21) + letters[i + n - 1, live]  # past a word's end there is letter 0, which leads nowhere
                place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
                on = (self._keys[place] == keys) & (sizes[live] >= i + n)
                live, node = live[on], self._nodes[place[on]]
                if not len(live):
                    break
                ends = self._ends[node]
                self._step(score, back, piece, edges, i, n, live[ends >= 0], ends[ends >= 0])
        total = score[sizes, np.arange(rows)]
        used = np.zeros((top + 1, rows), np.int32)  # length of the best path's piece that starts here
        where = sizes.copy()
        chosen = np.full((top + 1, rows), -2, np.int32)
        live = np.arange(rows)[sizes > 0]
        while len(live):
            end = where[live]
            start = end - back[end, live]
            used[start, live], chosen[start, live] = end - start, piece[end, live]
            where[live] = start
            live = live[start > 0]
        # Best score from each place to the word's end, and the best path that uses a piece off the best one.
        rest = np.full((top + 1, rows), _WORST)
        rest[sizes, np.arange(rows)] = 0
        second = np.full(rows, -np.inf)
        for i, n, live, ids in reversed(edges):
            through = self._score[ids] + rest[i + n, live]
            rest[i, live] = np.maximum(rest[i, live], through)
            off = used[i, live] != n
            second[live[off]] = np.maximum(second[live[off]], (score[i, live] + through)[off])
        keep = chosen.T > -2
        found, owner = chosen.T[keep], np.repeat(np.arange(rows), keep.sum(1))
        unknown = np.flatnonzero(found == -1)
        if len(unknown):
            spelled = [chr(c).encode("utf-8", "surrogatepass") for c in letters.T[keep][unknown].tolist()]
            times = np.ones(len(found), np.int64)
            times[unknown] = [len(x) for x in spelled]
            found, owner = np.repeat(found, times), np.repeat(owner, times)
            found[found == -1] = [self.bytes[b] for x in spelled for b in x]
        return found, np.bincount(owner, minlength=rows), total, total - second

    def _edges(self, word: str) -> list[list[tuple[int, int, float]]]:
        """For each place in a word, the pieces that end there as (start, piece, score), from long to short.

        All places take the same step down the prefix tree at once. Piece -1 is a letter without a piece of its own.
        """
        into: list[list[tuple[int, int, float]]] = [[] for _ in range(len(word) + 1)]
        letters = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        start, node, found = np.arange(len(letters)), self._first[letters], []
        found.append((1, start, np.where(node >= 0, self._ends[node], -1)))
        start, node = start[node >= 0], node[node >= 0]
        for n in range(2, self.longest + 1):
            inside = start + n <= len(letters)
            start, node = start[inside], node[inside]
            if not len(start):
                break
            keys = (node << 21) + letters[start + n - 1]
            place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            on = self._keys[place] == keys
            start, node = start[on], self._nodes[place[on]]
            ends = self._ends[node]
            found.append((n, start[ends >= 0], ends[ends >= 0]))
        for n, starts, pieces in reversed(found):
            for i, piece, value in zip(starts.tolist(), pieces.tolist(), self._score[pieces].tolist()):
                into[i + n].append((i, piece, value))
        return into

    def _spell_long(self, word: str) -> tuple[np.ndarray, float, float]:
        """Pieces and score of one word, and the cost of its second-best spelling."""
        into = self._edges(word)
        forward, back = [0.0] + [_WORST] * len(word), [(0, 0)] * (len(word) + 1)
        for end in range(1, len(into)):
            for i, piece, value in into[end]:
                if forward[i] + value > forward[end]:
                    forward[end], back[end] = forward[i] + value, (i, piece)
        used, path, end = set(), [], len(word)
        while end:
            start, piece = back[end]
            used.add((start, end))
            path.append(piece)
            end = start
        rest, second = [_WORST] * len(word) + [0.0], -np.inf
        for end in range(len(word), 0, -1):
            for i, _, value in into[end]:
                through = value + rest[end]
                rest[i] = max(rest[i], through)
                if (i, end) not in used:
                    second = max(second, forward[i] + through)
        return self._with_bytes(word, path[::-1]), forward[-1], forward[-1] - second

    def _step(self, score, back, piece, edges, i, n, live, ids) -> None:
        new = score[i, live] + self._score[ids]
        better = new > score[i + n, live]
        rows = live[better]
        score[i + n, rows], back[i + n, rows], piece[i + n, rows] = new[better], n, ids[better]
        edges.append((i, n, live, ids))

    def _with_bytes(self, word: str, ids: list[int]) -> np.ndarray:
        """Replace each unknown letter (-1) by its bytes."""
        out, at = [], 0
        for i in ids:
            if i < 0:
                out += [self.bytes[b] for b in word[at].encode("utf-8", "surrogatepass")]
                at += 1
            else:
                out.append(i)
                at += len(self.spelling[i].decode())
        return np.array(out, np.int32)

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The n best spellings of a word with their scores, best first: backward A* over exact forward scores."""
        into = self._edges(word)
        forward = [0.0] + [_WORST] * len(word)
        for k in range(1, len(into)):
            forward[k] = max((forward[i] + value for i, _, value in into[k]), default=_WORST)
        heap, out, made = [(-forward[-1], 0, len(word), 0.0, None)], [], -1
        while heap and len(out) < n:
            _, _, place, behind, path = heappop(heap)
            if not place:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                out.append((behind, self._with_bytes(word, ids).tolist()))
                continue
            for i, piece, value in reversed(into[place]):  # of equal scores the newest goes on, so that ties are not all tried
                heappush(heap, (-(forward[i] + value + behind), made, i, behind + value, (piece, path)))
                made -= 1
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that these pieces spell, without the space that encoding puts before the first word."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@cache
def _lattice(model: bytes) -> Lattice:
    return Lattice(model)


def _encoder(model: bytes, best: int, check: bool):
    def run(batches):
        lattice = _lattice(model)
        known: dict[str, int] = {}
        table = [np.zeros(0, kind) for kind in (np.int32, np.int64, np.int64, float, float)]
        for batch in batches:
            for a, b, _, _ in text_slices(batch.column(1), SLICE_BYTES):
                texts = [_WORDS.findall(" " + t) if t else [] for t in batch.column(1)[a:b].to_pylist()]
                if len(known) > KNOWN_WORDS:
                    known, table = {}, [x[:0] for x in table]
                words = list(chain.from_iterable(texts))
                new = [w for w in dict.fromkeys(words) if w not in known]
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    found = lattice.spell(new)
                    found[1][:] += len(table[0])
                    table = [np.concatenate(x) for x in zip(table, found)]
                pool, first, sizes, scores, gaps = table
                word = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                ends = np.cumsum(sizes[word])
                pieces = pool[np.repeat(first[word] - ends + sizes[word], sizes[word]) + np.arange(ends[-1] if len(ends) else 0)]
                cuts = np.cumsum([0, *map(len, texts)])
                offsets = np.concatenate([[0], ends])[cuts].astype(np.int32)
                sums, gaps = np.concatenate([[0.0], np.cumsum(scores[word])])[cuts], gaps[word]
                ways = [_n_best(lattice, t, total, gaps[i:j], best) for t, total, i, j in zip(texts, np.diff(sums).tolist(), cuts, cuts[1:])]
                columns, names = [batch.column(0)[a:b], pa.ListArray.from_arrays(offsets, pieces), pa.array(ways, _N_BEST)], ["id", "pieces", "n_best"]
                if check:
                    spelled, cuts = pieces.tolist(), offsets.tolist()
                    back = [lattice.decode(spelled[i:j]) for i, j in zip(cuts, cuts[1:])]
                    columns.append(pa.array([x == (t or "") for x, t in zip(back, batch.column(1)[a:b].to_pylist())]))
                    names.append("restored")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


_N_BEST = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([("word", pa.int32()), ("pieces", pa.list_(pa.int32()))])))]))


def _n_best(lattice: Lattice, words: list[str], total: float, cost: np.ndarray, best: int) -> list[dict]:
    """The ``best`` best segmentations of a text, as changes to the best one."""
    ways: list[tuple[float, list]] = [(0.0, [])] if words else []
    if best > 1 and words:
        open_ = np.flatnonzero(np.isfinite(cost))
        if len(open_) >= best:
            least = np.partition(cost[open_], best - 2)[best - 2]
            open_ = open_[cost[open_] <= least]
            open_ = open_[np.argsort(cost[open_], kind="stable")[: best - 1]]  # ties go to the first word
        for k in open_.tolist():
            spellings = lattice.n_best(words[k], best)
            own = [(spellings[0][0] - s, [{"word": k, "pieces": p}] if n else []) for n, (s, p) in enumerate(spellings)]
            ways = nsmallest(best, ((c + d, x + y) for c, x in ways for d, y in own), key=lambda w: w[0])
    return [{"score": total - c, "changes": x} for c, x in ways]


def _decoder(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]):
        lattice = _lattice(model)
        for batch in batches:
            texts = [lattice.decode(x) if x else "" for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return run


def read_model(model_file: str | None = None) -> bytes:
    """The model file's bytes (under a megabyte), which go to the executors with the code.

    The default is the file ``piece_bpe_32k.model`` in the folder that the variable TOKENIZER_DIR names.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def encode(docs: DataFrame, model: bytes, best: int = BEST, id_col: str = "doc_id", text_col: str = "text", check: bool = False) -> DataFrame:
    """Return (id, pieces, n_best) for every row of ``docs``, and with ``check`` also whether decoding gives the text back.

    ``pieces`` are the ids of the best segmentation. ``n_best`` lists the ``best`` best ones, or all if there are
    fewer, with their scores; each is given by the words whose pieces differ from the best. A null or empty text has
    no pieces. Between equal scores the shorter last piece wins.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, pieces array<int>, n_best array<struct<score: double, changes: array<struct<word: int, pieces: array<int>>>>>"
    schema += ", restored boolean" if check else ""
    return rows.mapInArrow(_encoder(model, best, check), schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: bytes, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """Return (id, text) for every row: the text that its pieces spell. Null or no pieces give an empty text."""
    rows = encoded.select(F.col(id_col).alias("id"), F.col(pieces_col).alias("pieces"))
    return rows.mapInArrow(_decoder(model), f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces and the three best segmentations of all documents, and whether the pieces give the text back."""
    return encode(read_table(spark, base_dir, "documents"), read_model(), check=True)
