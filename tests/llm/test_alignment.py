"""Token alignment against a direct comparison of all token ends, with tokens from the vocabularies' own encoders."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tabsight.llm.alignment import align_tokens, alignment_profile, common_ends, read_models

# Made-up texts, odd ones included.
TEXTS = [
    None, "", " ", "\n\n\t", "a", "Hello, world!", "  two  spaces ", "naïve café – 漢字かな 🙂🙂", "<|endoftext|> is text, and so are <s> and </s>",
    "word mark ▁ here", "zero\x00byte", "x" * 3000, "1234567890 " * 300, "Don't stop: it's 5% of 3.14\r\nnew line", "The same text.", "The same text.",
    "Internationalisation, Überraschung, désolé, mañana " * 40, "漢字" * 2000, "​­﻿ end",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, links string, n_a int").repartition(3)


@pytest.fixture(scope="module")
def expected():
    """Per text: ids and (end, id) of both sides, from the libraries that the files are made for."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [b for b in range(256) if 0x21 <= b < 0x7F or 0xA1 <= b < 0xAD or b >= 0xAE]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    out = []
    for text in TEXTS:
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in left.id_to_token(i)) for i in a]
        bytes_b = [bytes([right.id_to_piece(i)[3:5] and int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
            a, b, bytes_a, bytes_b = [], [], [], []
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in (bytes_a, bytes_b)]
        out.append((a, b, *ends))
    return out


def test_profile_equals_direct_comparison(docs, expected):
    links = [[(i, k) for i, x in zip(a, ends_a) for k, y in zip(b, ends_b) if x == y] for a, b, ends_a, ends_b in expected]
    count = Counter(pair for own in links for pair in own)
    best: dict[int, int] = {}
    for (_, k), n in count.items():
        best[k] = max(best.get(k, 0), n)
    want = {}
    for doc, ((a, b, ends_a, ends_b), own) in enumerate(zip(expected, links)):
        groups, i, k = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[k:y])))
            i, k = x, y
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        want[doc] = (len(a), len(b), len(groups), len(own), sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own), digest)
    got = {r[0]: tuple(r[1:]) for r in alignment_profile(docs, *read_models()).collect()}
    assert got == want
    assert want[9][0] == 0 and want[8][0] > 0  # a word mark in the text is not given back; strings of special tokens are


def test_aligned_tokens(docs, expected):
    for r in align_tokens(docs, *read_models()).collect():
        a, b, ends_a, ends_b = expected[r["doc_id"]]
        assert (r["left"], r["right"]) == (a, b)
        assert [ends_a[k] for k in r["left_last"]] == [ends_b[k] for k in r["right_last"]] == sorted(set(ends_a) & set(ends_b))


def test_common_ends_of_random_arrays():
    rng = np.random.default_rng(3)
    for keep in (0.05, 0.5, 0.9, 0.999, 1.0):
        for size in (1, 2, 7, 64, 3000):
            a, b = (np.append(np.flatnonzero(rng.random(size) < keep), size) for _ in range(2))
            _, want_a, want_b = np.intersect1d(a, b, return_indices=True)
            got_a, got_b = common_ends(a, b)
            assert got_a.tolist() == want_a.tolist() and got_b.tolist() == want_b.tolist()
    assert [len(x) for x in common_ends(np.zeros(0), np.zeros(0))] == [0, 0]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment_profile(none, *read_models()).count() == 0 == align_tokens(none, *read_models()).count()
