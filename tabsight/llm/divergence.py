"""Audit of how the sources of a language differ in their words.

Each source of a language gets a smoothed distribution over the words that enough documents of the language use. Two
distributions are compared by the triangular discrimination, the sum of (p - q)^2 / (p + q), in whole numbers.

Words are counted per slice of the texts, in buckets by length. Up to 8 bytes are packed into one 64-bit number and up
to 16 into two; these are radix-sorted, and equal numbers in a row are one word. Longer words are sorted as bytes, in
buckets of similar length. Spark adds up the counts of all slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.llm.graph import written
from tabsight.llm.text_arrays import text_slices
from tabsight.sources.tables import read_table

# A word counts if at least so many documents of the language have it.
LEAST_DOCUMENTS = 10
# Words listed per source.
TOP_WORDS = 10
SLICE_BYTES = 8 << 20

# Words are runs of letters A-Z, a-z and of characters beyond ASCII; only A-Z are put in lower case.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and row of every word in texts that lie one behind the other."""
    inside = _IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1 - starts, np.searchsorted(offsets, starts, "right") - 1


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """Stable order by unsigned 64-bit keys, the first one leading, in passes over 16 bits from the last to the first."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, 64, 16):
            digit = (key >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def packed_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The first 8 bytes of each word as a number that sorts as they do; shorter words are filled up with zeros.

    ``data`` must go on for 8 bytes behind the last start.
    """
    loads = np.ndarray(len(data) - 7, ">u8", data.data, strides=(1,))[starts].astype(np.uint64)
    unused = np.uint64(8) * (np.uint64(8) - np.minimum(sizes, 8).astype(np.uint64))
    return (loads >> unused) << unused


def count_words(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per bucket of lengths, the distinct words of each group of rows: (start, length, group, occurrences, rows with it)."""
    starts, sizes, row = word_runs(data, offsets)
    data = np.concatenate([data, np.zeros(16, np.uint8)])
    bucket = np.where(sizes <= 8, 0, np.where(sizes <= 16, 1, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)))
    for b in np.unique(bucket).tolist():
        at = np.flatnonzero(bucket == b)
        s, n, r = starts[at], sizes[at], row[at]
        if b < 2:
            keys = [packed_words(data, s, n)]
            if b:
                keys.append(packed_words(data, s + 8, n - 8))
        else:
            place = np.arange(1 << b)
            letters = np.where(place < n[:, None], data[np.minimum(s[:, None] + place, len(data) - 1)], 0).astype(np.uint8)
            keys = [np.unique(letters.view(f"S{1 << b}").ravel(), return_inverse=True)[1].astype(np.uint64)]
        keys.append(groups[r].astype(np.uint64))
        order = radix_order(keys)  # rows stay in order within equal keys
        new = np.zeros(len(order), bool)
        new[0] = True
        for key in keys:
            sorted_key = key[order]
            new[1:] |= sorted_key[1:] != sorted_key[:-1]
        run = np.flatnonzero(new)
        rows = r[order]
        new_row = new.copy()
        new_row[1:] |= rows[1:] != rows[:-1]
        some = order[run]
        yield s[some], n[some], groups[r[some]], np.diff(np.append(run, len(order))), np.add.reduceat(new_row.astype(np.int64), run)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in text_slices(batch.column(2), SLICE_BYTES):
            if not len(data):
                continue
            lang, source = (batch.column(k)[a:b].dictionary_encode() for k in (0, 1))
            groups = lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy()
            low = _LOWER[data]
            for start, size, group, n, docs in count_words(low, offsets, groups):
                ends = np.cumsum(size)
                letters = low[np.repeat(start - ends + size, size) + np.arange(ends[-1])]
                words = pa.StringArray.from_buffers(len(size), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(letters))
                names = [lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary)))]
                yield pa.RecordBatch.from_arrays([*names, words, pa.array(n), pa.array(docs)], names=["lang", "source", "word", "n", "docs"])


def smoothed(counts: np.ndarray, total: np.ndarray | int, words: int) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 words)), by long division in steps of 1000, which stay within 64 bits."""
    whole, rest, divisor = np.zeros_like(counts), counts + 2, total + 2 * words
    for _ in range(3):
        rest = rest * 1000
        whole = whole * 1000 + rest // divisor
        rest = rest % divisor
    return 1 + whole


def discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _rows_by_lang(batch: pa.RecordBatch, langs: dict[str, tuple[list[str], np.ndarray, int]]) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray]]:
    """The batch's rows of each language, with their counts per source as a matrix."""
    for lang in pc.unique(batch.column(0)).to_pylist():
        part = batch.filter(pc.equal(batch.column(0), lang))
        uses = part.column(3)
        row = np.repeat(np.arange(len(part)), pc.list_value_length(uses).to_numpy())
        flat = pc.list_flatten(uses)
        column = pc.index_in(pc.struct_field(flat, "source"), value_set=pa.array(langs[lang][0], pa.string())).to_numpy()
        counts = np.zeros((len(part), len(langs[lang][0])), np.int64)
        counts[row, column] = pc.struct_field(flat, "n").to_numpy()
        yield lang, part, counts


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least: int = LEAST_DOCUMENTS, top: int = TOP_WORDS) -> DataFrame:
    """Return (lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` compares the source with each other source of the language, the most different first. Part ``term``
    lists the ``top`` words that the source uses more than the language as a whole, by how much they add to the
    difference. Words count if ``least`` documents of the language have them. Ties go to the item that is first in
    UTF-8 order. A null text, language or source counts as an empty one; a source without words differs from none.

    The languages' lists of sources are kept in memory: the result has a row for every two sources of a language.
    """
    spark = docs.sparkSession
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = rows.mapInArrow(_word_counts, "lang string, source string, word string, n long, docs long")
    counts = counts.groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    words = counts.groupBy("lang", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    words = written(spark, words.where(F.col("docs") >= least).select("lang", "word", "n", "uses"), "words")

    sources = rows.select("lang", "source").distinct()
    totals = words.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("n"))
    totals = sources.join(totals, ["lang", "source"], "left").fillna(0, ["n"]).collect()
    vocabulary = {r["lang"]: r["words"] for r in words.groupBy("lang").agg(F.count("*").alias("words")).collect()}
    langs: dict[str, tuple[list[str], np.ndarray, int]] = {}
    for lang in {r["lang"] for r in totals}:
        own = sorted((r["source"], r["n"]) for r in totals if r["lang"] == lang)
        langs[lang] = [s for s, _ in own], np.array([n for _, n in own], np.int64), vocabulary.get(lang, 0)

    def pair_sums(batches):
        sums = {lang: np.zeros((len(s), len(s)), np.int64) for lang, (s, _, _) in langs.items()}
        for batch in batches:
            for lang, _, matrix in _rows_by_lang(batch, langs):
                p = smoothed(matrix, langs[lang][1], langs[lang][2])
                for k in range(p.shape[1]):
                    sums[lang][k] += discrimination(p[:, k : k + 1], p).sum(0)
        for lang, total in sums.items():
            names = langs[lang][0]
            cells = [(a, b, int(total[i, k])) for i, a in enumerate(names) for k, b in enumerate(names) if i != k and total[i, k]]
            yield pa.RecordBatch.from_pylist([{"lang": lang, "source": a, "item": b, "value": v} for a, b, v in cells], schema=_ITEMS)

    def word_values(batches):
        for batch in batches:
            for lang, part, matrix in _rows_by_lang(batch, langs):
                names, totals, size = langs[lang]
                p = smoothed(matrix, totals, size)
                q = smoothed(part.column(2).to_numpy(), int(totals.sum()), size)[:, None]
                row, source = np.nonzero((matrix > 0) & (p > q))
                value = discrimination(p, q)[row, source]
                columns = [pa.array([lang] * len(row), pa.string()), pa.array(names, pa.string()).take(pa.array(source)), part.column(1).take(pa.array(row)), pa.array(value)]
                yield pa.RecordBatch.from_arrays(columns, schema=_ITEMS)

    schema = "lang string, source string, item string, value long"
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    found = words.mapInArrow(pair_sums, schema).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sources.join(sources.withColumnRenamed("source", "item"), "lang").where("source <> item")
    pairs = pairs.join(found, ["lang", "source", "item"], "left").fillna(0, ["value"])
    terms = words.mapInArrow(word_values, schema)
    parts = [
        pairs.withColumn("rank", F.row_number().over(best_first)).withColumn("part", F.lit("pair")),
        terms.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).withColumn("part", F.lit("term")),
    ]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")


_ITEMS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def document_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of each language differ, over all documents."""
    return source_divergence(read_table(spark, base_dir, "documents"))


# Reference SQL (DuckDB dialect) for the tests.
DOCUMENT_DIVERGENCE_SQL = r"""
WITH rows AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                     translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
found AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM rows),
kept AS (SELECT lang, term, CAST(count(*) AS HUGEINT) AS n FROM found GROUP BY ALL HAVING count(DISTINCT id) >= 10),
sizes AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM rows),
uses AS (SELECT f.lang, f.source, f.term, CAST(count(*) AS HUGEINT) AS n FROM found f JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (SELECT lang, source, CAST(coalesce(sum(n), 0) AS HUGEINT) AS n FROM sources LEFT JOIN uses USING (lang, source) GROUP BY ALL),
shares AS (SELECT k.lang, t.source, k.term, coalesce(u.n, 0) AS n, 1 + (1000000000 * (coalesce(u.n, 0) + 2)) // (t.n + 2 * s.v) AS p,
                  1 + (1000000000 * (k.n + 2)) // (s.n + 2 * s.v) AS q
           FROM kept k JOIN sizes s USING (lang) JOIN totals t USING (lang) LEFT JOIN uses u ON u.lang = k.lang AND u.source = t.source AND u.term = k.term),
items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           CAST(coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM shares x JOIN shares y USING (lang, term)
                          WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS BIGINT) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL SELECT lang, source, 'term', term, CAST((p - q) * (p - q) // (p + q) AS BIGINT) FROM shares WHERE n > 0 AND p > q)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank FROM items)
WHERE part = 'pair' OR rank <= 10
"""
