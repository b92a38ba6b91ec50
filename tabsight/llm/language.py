"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter trigram binds its letters' vectors, each permuted by
its place, into one vector by multiplication; the sum of all trigram vectors of a text is the text's profile, and
the sum over a language's labelled texts is the language's prototype. A text gets the language whose prototype has
the highest cosine with its profile. A prototype is learned from sums that each partition makes, so only
(languages x dimensions) numbers reach the driver.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.sources.tables import read_table

DIMENSIONS = 512
UNKNOWN = "und"
_LETTERS = 64  # letter classes: 0 is any gap between words, 1-26 are a-z, the rest share the other letters
_ROWS = 8192


@cache
def _letter_classes() -> np.ndarray:
    classes = np.zeros(0x110000, np.int32)
    letters = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and chr(c).isalpha()])
    classes[letters] = 27 + letters % (_LETTERS - 27)
    classes[97:123] = np.arange(1, 27)
    return classes


class TrigramVectors:
    """Vectors of letter trigrams, made when first asked for."""

    def __init__(self, dimensions: int, seed: int = 7):
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (_LETTERS, dimensions))
        self._places = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]
        self._row = np.full(_LETTERS**3, -1, np.int32)  # where a trigram's vector is, once it is made
        self._vectors = np.zeros((_ROWS, dimensions), np.int8)
        self._made = 0

    def bundle(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        new = codes[self._row[codes] < 0]
        if len(new):
            a, b, c = self._places
            end = self._made + len(new)
            if end > len(self._vectors):
                self._vectors = np.concatenate([self._vectors, np.zeros((end, self._vectors.shape[1]), np.int8)])
            self._vectors[self._made : end] = a[new // _LETTERS**2] * b[new // _LETTERS % _LETTERS] * c[new % _LETTERS]
            self._row[new] = np.arange(self._made, end)
            self._made = end
        out = np.zeros(self._vectors.shape[1])
        for k in range(0, len(codes), _ROWS):
            out += counts[k : k + _ROWS].astype(np.float32) @ self._vectors[self._row[codes[k : k + _ROWS]]].astype(np.float32)
        return out


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's letter trigrams; none if it has no letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[0], _letter_classes()[points], [0]])
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.unique((letters[:-2] * _LETTERS + letters[1:-1]) * _LETTERS + letters[2:], return_counts=True)


def learn_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A unit vector per language from all labelled texts; rows without text or language teach nothing."""

    def sums(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = found.setdefault(lang, np.zeros(_LETTERS**3, np.int64))
                codes, n = trigrams(text.as_py())
                counts[codes] += n
        vectors = TrigramVectors(dimensions)
        for lang, counts in found.items():
            codes = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang], "profile": pa.array([vectors.bundle(codes, counts[codes]).tobytes()], pa.binary())})

    def total(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "profile": [sum(np.frombuffer(p) for p in group["profile"]).tobytes()]})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    parts = rows.mapInArrow(sums, "lang string, profile binary").groupBy("lang").applyInPandas(total, "lang string, profile binary")
    profiles = {r["lang"]: np.frombuffer(r["profile"]) for r in parts.collect()}
    return {lang: p / np.linalg.norm(p) for lang, p in sorted(profiles.items()) if p.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], keep: list[str], text_col: str = "text") -> DataFrame:
    """Return the columns ``keep`` of ``docs`` with lang_pred and score (the cosine, 0 to 1).

    A text that is null or has no letters, or any text if no language was learned, is ``und`` with score 0. Equal
    cosines go to the language that is first in the alphabet.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names]) if names else np.zeros((0, 1))

    def run(batches):
        vectors = TrigramVectors(matrix.shape[1])
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(0):
                codes, counts = trigrams(text.as_py())
                if len(codes) and names:
                    profile = vectors.bundle(codes, counts)
                    cosines = matrix @ profile / max(np.linalg.norm(profile), 1e-9)
                    best = int(cosines.argmax())
                    langs.append(names[best])
                    scores.append(float(min(1.0, max(0.0, cosines[best]))))
                else:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=[*batch.schema.names[1:], "lang_pred", "score"])

    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return docs.select(F.col(text_col).alias("_text"), *keep).mapInArrow(run, f"{schema}, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the documents, by a checksum of the id, from which nothing is learned."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from the labelled ones that are not held out."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", held_out())
    return identify(docs, learn_prototypes(docs.where("not held_out")), ["doc_id", "held_out"])
