"""Exact copies, near-copies, earlier strings and repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tabsight.llm.chunk_dedup import drop_repeated_passages
from tabsight.llm.exact_copies import exact_copies, merge_counts, pack_filter, unpack_filter
from tabsight.llm.repeated_spans import earlier_strings


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random words with copies, edited copies, a shared passage, and odd texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 6))) for _ in range(300)]

    def text(n: int) -> list[str]:
        return rng.choices(words, k=n)

    passage = text(60)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two three four", "ONE two  three\nfour", "a" * 3000, "ab " * 900]
    for size in (6, 9, 12, 15, 25, 60, 200, 700):
        base = text(size)
        texts += [" ".join(base), " ".join(base).upper()]
        for edits in range(1, 9):
            copy = list(base)
            for _ in range(max(1, edits * size // 150)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(text(30) + passage + text(30)))
    texts += texts[8:12]
    ids = rng.sample(range(-50, 1000), len(texts))
    # A passage, and a later document that repeats it twice within the same other words.
    passage, before, after = ("".join(rng.choices("hijklmno", k=n)) for n in (60, 80, 80))
    repeated = before + passage + after
    texts = [*zip(ids, texts), (1001, "p" * 70 + passage + "q" * 70), (1002, f"{repeated} - {repeated}")]
    # Eight words, and the same with one more: four of five shingles in common.
    return [*texts, (1003, "r s t u v w x y"), (1004, "r s t u v w x y z")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, n int").repartition(3)


def test_exact_copies(docs):
    texts = dict(made_up_texts())
    same: dict[str, list[int]] = {}
    for i, t in texts.items():
        same.setdefault(t or "", []).append(i)
    want = {i: (max(same[t or ""]), len(same[t or ""]), i == max(same[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts.items()}
    assert {r[0]: tuple(r[1:]) for r in exact_copies(docs).collect()} == want


def test_filters_merge_without_loss():
    import numpy as np

    rng = np.random.default_rng(1)
    parts = [np.unique(rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2)) for n in (1, 50, 4000)]
    parts[2] = np.union1d(parts[2], parts[1])
    packed = [tuple(pack_filter(p, np.ones(len(p))).values()) for p in parts]
    values, counts = merge_counts([unpack_filter(*p) for p in packed])
    want, times = np.unique(np.concatenate(parts), return_counts=True)
    assert (values == want).all() and (counts == times).all()


def brute_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_earlier_strings(docs):
    seen: set[bytes] = set()
    want = {}
    for i, t in sorted(made_up_texts()):
        data = (t or "").encode()
        gone, own = bytearray(len(data)), set()
        for k in range(len(data) - 49):
            own.add(data[k : k + 50])
            if data[k : k + 50] in seen:
                gone[k : k + 50] = b"x" * 50
        seen |= own
        kept = bytes(c for c, g in zip(data, gone) if not g)
        want[i] = (len(data), len(data) - len(kept), len(re.findall(b"x+", gone)), hashlib.sha256(kept).hexdigest())
    got = earlier_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_surroundings_of_a_common_passage_are_sent_once():
    import numpy as np
    import pyarrow as pa

    from tabsight.llm.packed import short_keys
    from tabsight.llm.repeated_spans import _surroundings, anchors

    passage = "".join(random.Random(2).choices("abcdefgh ", k=400))
    keys = short_keys(anchors(np.frombuffer(passage.encode(), np.uint8), np.array([0, 400]))[0], 1)

    def sent(n: int) -> int:
        batch = pa.RecordBatch.from_pydict({"id": pa.array(range(n), pa.int64()), "text": [passage] * n, "values": [keys.tobytes()] * n})
        return sum(len(c) for rows in _surroundings(1)([batch]) for c in rows.column("counts").to_pylist())

    assert 0 < sent(500) == sent(1)


def test_repeated_passages_go_wherever_they_stand(spark):
    rng = random.Random(9)

    def text(n: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))

    passage = text(800)
    rows = [(1, text(300) + passage + text(200)), (2, text(77) + passage + text(500)), (3, text(2000)), (4, None), (5, "")]
    got = {r["doc_id"]: r for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["text"] == rows[0][1] and got[3]["text"] == rows[2][1]
    assert got[4]["text"] is None and got[5]["text"] == ""
    assert 500 < got[2]["n_removed"] <= 800 and got[2]["n_spans"] == 1
    assert got[2]["text"].startswith(rows[1][1][:77]) and got[2]["text"].endswith(rows[1][1][-500:])
