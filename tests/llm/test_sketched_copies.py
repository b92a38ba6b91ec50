"""Near-copies by sketches against all pairs of full sets, and the sketches' own promises."""

from __future__ import annotations

import random
import re

import numpy as np

from tabsight.llm.sketched_copies import band_count, similarity_sketches, sketched_near_copies


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random words: copies, edited copies, a loose group around one text, texts with a common half, and odd ones."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 6))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n ", "one", "ONE", "one two three four", "One  two\nthree FOUR", "a" * 20000, "ab " * 4000]
    for size in (9, 10, 11, 14, 30, 120, 900):
        base = rng.choices(words, k=size)
        texts += [" ".join(base), " ".join(base).upper(), " ".join(base + ["end"])]
        for edits in range(1, 7):
            copy = list(base)
            for _ in range(max(1, edits * size // 150)):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
    base = rng.choices(words, k=150)
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(1, 4)):
            copy[rng.randrange(150)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(base[:75] + rng.choices(words, k=75)) for _ in range(10)]
    return list(zip(rng.sample(range(-100, 2000), len(texts)), texts))


def brute_groups(texts: dict[int, str | None], percent: int) -> dict[int, tuple[int, int, bool]]:
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, component int, bands string").repartition(3)
    for percent in (85, 70):
        want = brute_groups(dict(texts), percent)
        assert {r[0]: tuple(r[1:]) for r in sketched_near_copies(docs, percent).collect()} == want
    # Slices of a few sets give the same groups, and repeated rows change nothing.
    again = sketched_near_copies(docs.unionByName(docs.limit(20)), 70, slice_shingles=1000).collect()
    assert len(again) == len(texts) + 20 and {r[0]: tuple(r[1:]) for r in again} == want


def test_every_coordinate_fills_and_agrees_as_often_as_sets_do():
    rng = np.random.default_rng(5)
    width = 2000
    for size, common in ((1, 1), (7, 6), (60, 51), (5000, 3000)):
        shared, own, other = np.split(rng.integers(0, 2**63, 2 * size - common, dtype=np.uint64), [common, size])
        sets = [np.concatenate([shared, own]), np.concatenate([shared, other])]
        sketches = similarity_sketches(np.concatenate(sets), np.array([len(s) for s in sets]), width)
        assert (sketches < np.uint64(0xFFFFFFFFFFFFFFFF)).all()
        jaccard = common / (2 * size - common)
        assert abs((sketches[0] == sketches[1]).mean() - jaccard) < 5 * (jaccard * (1 - jaccard) / width) ** 0.5 + 1e-9


def test_bands_for_a_threshold():
    bands = band_count(85)
    assert (1 - 0.85**6) ** bands <= 1e-7 < (1 - 0.85**6) ** (bands - 1)


def test_empty_table(spark):
    assert sketched_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
