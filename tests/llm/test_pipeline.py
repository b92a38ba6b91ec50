"""Every pipeline stage on a small table with copies, repeated rows and columns whose names the operators use too."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "the house of my father stands near a river and we go there in summer when days are long enough to swim".split()
EXTRA = {"score": 0.5, "lang_pred": "mine", "repeat": 7, "id": 3, "kept": True, "digest": 9, "column_0": "x"}


def made_up_rows() -> list[tuple]:
    rng = random.Random(6)
    base = rng.choices(WORDS, k=60)
    texts = [" ".join(rng.choices(WORDS, k=40)) for _ in range(30)]
    texts[1] = texts[0]  # an exact copy
    texts[2], texts[3] = " ".join(base), " ".join([*base, "now"])  # near-copies
    texts[4], texts[5], texts[6] = None, "", "123 !"  # nothing that has a language
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), *EXTRA.values()) for i, t in enumerate(texts)]
    return [*rows, rows[7], rows[7], rows[1]]


@pytest.fixture(scope="module")
def docs(spark):
    extra = "score double, lang_pred string, repeat int, id int, kept boolean, digest int, column_0 string"
    return spark.createDataFrame(made_up_rows(), f"doc_id long, text string, lang string, source string, n_chars long, {extra}").repartition(3)


def ids(df) -> list[int]:
    return sorted(r["doc_id"] for r in df.collect())


def test_stages_keep_what_they_should(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    every = [r[0] for r in made_up_rows()]
    assert ids(stages["language"](spark, docs, "")) == sorted(i for i in every if i not in (4, 5, 6))
    once = sorted(set(every) - {0, 4})  # null and empty texts are equal, and the larger id stays
    assert ids(stages["exact copies"](spark, docs, "")) == once
    singles = docs.dropDuplicates(["doc_id"]).where("doc_id > 0")
    assert ids(stages["near copies"](spark, singles, "")) == sorted(set(every) - {0, 3})


def test_stages_pass_all_columns_on(spark, docs):
    rows = {r[0]: r for r in made_up_rows()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs.dropDuplicates(["doc_id"]), "")
        assert out.columns == docs.columns, name
        found = out.collect()
        assert found and all(tuple(r) == rows[r["doc_id"]] for r in found), name


def test_whole_pipeline(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert out and {r["doc_id"] for r in out} <= set(range(1, 30)) - {3, 4, 5, 6}
    assert all(r["pieces"] for r in out)
