"""Language, selection, mixing, pieces, personal data and search, on made-up rows and the small tables."""

from __future__ import annotations

import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tabsight.llm import language, mixing, nearest, personal_data, pieces, target_sampling
from tabsight.sources.tables import read_table


def test_languages_of_held_out_texts(spark, mid_dir):
    rows = language.document_languages(spark, mid_dir).join(read_table(spark, mid_dir, "documents"), "doc_id").where("held_out").collect()
    assert len(rows) > 200 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "the and of", "en"), (2, None, None), (3, "12 !?", "en"), (4, "", "en")], "doc_id long, text string, lang string")
    got = language.identify(docs, language.learn_prototypes(docs), ["doc_id"]).collect()
    assert [r["lang_pred"] for r in sorted(got)] == ["en", "und", "und", "und"]
    assert {r["lang_pred"] for r in language.identify(docs, {}, ["doc_id"]).collect()} == {"und"}


def test_selection_prefers_texts_like_the_good_ones(spark):
    rng = random.Random(2)
    good, bad = ["calm", "clear", "prose", "reads", "well"], ["buy", "now", "win", "cash", "click"]
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=40))) for i in range(400)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = target_sampling.resample(docs, docs.where("doc_id % 2 = 1 and doc_id < 200"), share=0.25).collect()
    assert len(got) == len(rows) and sum(r["selected"] for r in got) == round(0.25 * len(rows))
    assert all(r["doc_id"] % 2 for r in got if r["selected"])
    assert {r["log_ratio"] for r in got if r["doc_id"] in (1000,)} == {0.0}


def test_mark_top_breaks_ties_by_id(spark):
    rows = spark.createDataFrame([(i, float(i % 3)) for i in range(30)], "id long, v double")
    got = {r["id"] for r in target_sampling.mark_top(rows, "v", 13, "id").where("selected").collect()}
    assert got == {i for i in range(30) if i % 3 == 2} | {1, 4, 7}


def test_poisson_tables_have_the_right_mean():
    for rate in (0.0, 0.3, 4.0, 2000.0):
        first, below = mixing.poisson_table(rate)
        mean = first + sum(1 - p for p in below)
        assert math.isclose(mean, rate, rel_tol=1e-6, abs_tol=1e-9)


def test_mix_follows_the_weights(spark):
    rows = [(i, "big" if i % 10 else "small", "x") for i in range(20_000)] + [(90_000, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, repeat string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("absent", 0.0)], "source string, weight double")
    got = mixing.mix_sources(docs, weights).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()
    n = {r["source"]: r["n"] for r in got}
    assert set(n) == {"big", "small"} and abs(n["small"] - 15_000) < 600 and abs(n["big"] - 5_000) < 400


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model()


def test_pieces_give_the_text_back(spark, model):
    texts = [None, "", " ", "Hello  world\n", "  two  ", "▁mark", "梦 𝒳é\t\x00", "x" * 5000, "the thonering of it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    encoded = pieces.encode(docs, model)
    assert {r[0]: r[1] for r in pieces.decode(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_best_spellings_match_all_spellings(model):
    lattice = pieces.Lattice(model)

    def spellings(word: str) -> list[float]:
        if not word:
            return [0.0]
        return [lattice.scores[i] + s for n in range(1, len(word) + 1) if (i := lattice.pieces.get(word[:n])) is not None for s in spellings(word[n:])]

    for word in (" thing", " inonst", "aaaa", " é"):
        every = sorted(spellings(word), reverse=True)
        assert [s for s, _ in lattice.n_best(word, 5)] == every[:5]
        *_, best, gap = lattice.spell([word])
        assert best[0] == every[0] and gap[0] == (every[0] - every[1] if len(every) > 1 else math.inf)


def test_long_words_are_spelled_like_short_ones(model, monkeypatch):
    lattice = pieces.Lattice(model)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeé漢 ", k=rng.randint(1, 60))) for _ in range(100)]
    short = lattice.spell(words)
    monkeypatch.setattr(pieces, "LONG_WORD", 0)
    long = lattice.spell(words)
    assert all(sorted(a.tolist()) == sorted(b.tolist()) for a, b in zip(short, long))
    for word in ("a" * 100_000, "".join(rng.choices("abcdefghijklmno", k=100_000))):
        ids, _, _, best, _ = lattice.spell([word])
        ways = lattice.n_best(word, 3)
        assert len(ways) == 3 and ways[0][0] == best[0] and lattice.decode(ids.tolist()) == word[1:]


def test_n_best_of_a_text_are_in_order(spark, model):
    got = pieces.encode(spark.createDataFrame([(1, "the thing and the other thing")], "doc_id int, text string"), model, best=4).first()
    scores = [w["score"] for w in got["n_best"]]
    assert len(scores) == 4 and scores == sorted(scores, reverse=True) and got["n_best"][0]["changes"] == []


# Addresses and numbers are made up for the test.
PERSONAL = [
    "mail a.b+c@d-e.example.org, or x@y", "@@ a@b.c.d.e@f.g", "1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8 01.002.3.4", "4111 1111-1111 1111 and 4111111111111112",
    "call +1 (555) 123-4567 or +12 34", "+1 555 1.2.3.4 4111111111111111", "é+49 30 1234567", "", None, "5" * 400,
]


def test_strict_spans_match_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def fits(kind: str, span: str) -> bool:
        digits = re.sub("[^0-9]", "", span)
        luhn = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": kind != "ip" or max(map(int, span.split("."))) <= 255, "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    for text in PERSONAL:
        want = [(k, *m.span()) for k, kind in enumerate(plain) for m in re.finditer(plain[kind], text or "") if fits(kind, m[0])]
        assert personal_data.strict_spans(text or "") == want


def test_every_strict_span_is_reported(spark):
    rows = personal_data.personal_spans(spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id int, text string")).collect()
    assert len(rows) == len(PERSONAL)
    for r in rows:
        strict = {f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in personal_data.strict_spans(PERSONAL[r["doc_id"]] or "")}
        assert strict <= set(r["spans"].split(",")) and len(strict) == sum(r[f"n_{k}"] for k in personal_data.STRICT_KINDS)


def test_other_forms_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(8)
    words = "the river and houses internationalisation of 2024-05-17 are 1234567 wide in part-number AB12".split()

    def text(extra: str) -> str:
        own = rng.choices(words, k=20)
        return " ".join([*own[:9], extra, *own[9:]])

    # Passwords, tokens and phone numbers are made up for the test.
    def code(n: int) -> str:
        return "".join(rng.choices("0123456789abcdef", k=n))

    rows = [text(rng.choice([f"password={code(18)}", f'token = "{code(40)}"'])) for _ in range(300)]
    rows += [text(f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}") for _ in range(300)] + [text("") for _ in range(400)]
    found = {r["doc_id"]: r for r in personal_data.personal_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")).collect()}
    kinds = [{s.split(":")[0] for s in found[i]["spans"].split(",") if s} for i in range(1000)]
    assert sum("secret" in k for k in kinds[:300]) > 290 and sum("phone" in k for k in kinds[300:600]) > 290
    # Numbers side by side may pass as a card by the strict rules; nothing else is found in clean texts.
    assert sum(found[i]["n_spans"] > len(personal_data.strict_spans(rows[i])) for i in range(600, 1000)) < 5
    assert all(found[i]["n_spans"] == len([s for s in found[i]["spans"].split(",") if s]) for i in found)


def test_personal_data_is_learned_from_every_labelled_span(spark, monkeypatch):
    learned = []

    class Trees(personal_data.GBTClassifier):
        def fit(self, rows):
            learned.append(rows.agg(F.sum("n") if "n" in rows.columns else F.count("*")).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Trees)
    # Made-up addresses; those without a dot are none.
    text = " ".join(f"a{k}@b{k % 7}{'.org' if k % 2 else ''}" for k in range(1000))
    assert personal_data.personal_spans(spark.createDataFrame([(i, text) for i in range(80)], "doc_id int, text string")).count() == 80
    assert 0.78 * 80_000 < learned[0] < 0.82 * 80_000


def test_thresholds_keep_the_precision(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(3), float(rng.random() < s / 50), s / 50, rng.randint(1, 4)) for s in (rng.randrange(51) for _ in range(3000))]
    got = personal_data.thresholds(spark.createDataFrame(rows, "kind int, label double, score double, n long"), 0.8)
    for kind in range(3):
        shares = {s: sum(n * y for k, y, v, n in rows if k == kind and v >= s) / (1 + sum(n for k, _, v, n in rows if k == kind and v >= s)) for s in {r[2] for r in rows if r[0] == kind}}
        assert got[kind] == min(s for s, share in shares.items() if share >= 0.8)
    assert got[3:] == [2.0, 2.0]


def test_neighbours_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 4, 0.3) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)] + [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (450, [math.nan] * 6), (402, [])]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows[:340]}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, nearest.top_inner_products(vectors, "id % 50 = 0", pivots=8, block_rows=40).collect())) == sorted(want)
    few = nearest.top_inner_products(vectors.where("vec_id in (50, 51, 52)"), "id % 50 = 0").collect()
    assert [r["rank"] for r in sorted(few)] == [1, 2]
    assert nearest.top_inner_products(vectors.limit(0), "id % 50 = 0").count() == 0
