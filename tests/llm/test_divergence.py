"""Differences between sources against SQL over the same made-up rows and over the given tables."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np

from tabsight.llm.divergence import DOCUMENT_DIVERGENCE_SQL, document_divergence, radix_order, smoothed, source_divergence


def sql_rows(documents) -> set[tuple]:
    con = duckdb.connect()
    con.register("documents", documents)
    return set(con.sql(DOCUMENT_DIVERGENCE_SQL).fetchall())


def test_matches_sql_on_odd_rows(spark, tmp_path):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghéß漢", k=n)) for n in [1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 70] * 6]
    rows = []
    for i in range(400):
        text = rng.choice([" ", ", ", "\n", "1"]).join(rng.choices(words[rng.randrange(30) :], k=rng.randrange(40)))
        rows.append((i, rng.choice([text, text.upper()]), rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s1", "s1", "é", "z", None])))
    rows += [(1000, None, "fr", "s1"), (1001, "", "fr", "s2"), (1002, "123", "xx", "s1"), (1003, "x" * 30000, "en", "s1"), *rows[:20]]
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "doc_id long, text string, lang string, source string, n int, word string").repartition(3)
    docs.write.parquet(str(tmp_path / "documents"))
    want = sql_rows(duckdb.read_parquet(str(tmp_path / "documents" / "*.parquet")).to_arrow_table())
    got = [tuple(r) for r in source_divergence(docs).collect()]
    assert len(got) == len(want) and set(got) == want


def test_matches_sql_on_tables(spark, small_dir):
    want = sql_rows(duckdb.read_parquet(os.path.join(small_dir, "documents.parquet")).to_arrow_table())
    assert {tuple(r) for r in document_divergence(spark, small_dir).collect()} == want


def test_order_and_division():
    rng = np.random.default_rng(1)
    keys = [rng.integers(0, 5, 5000, dtype=np.uint64), rng.integers(0, 2**64, 5000, dtype=np.uint64, endpoint=False) >> np.uint64(40)]
    assert (radix_order(keys) == np.lexsort(keys[::-1])).all()
    counts, total = np.array([0, 7, 10**14]), 10**15
    assert smoothed(counts, total, 50).tolist() == [1 + 10**9 * (int(c) + 2) // (total + 100) for c in counts]


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
