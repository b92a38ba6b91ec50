"""Exact regression trees against a brute-force search, and the pruning sequence's laws."""

from __future__ import annotations

import itertools
import random

from tabsight.operators import trees


def _sse(ys):
    if not ys:
        return 0.0
    m = sum(ys) / len(ys)
    return sum((v - m) ** 2 for v in ys)


def _brute(rows, xs, min_split, min_bucket, depth, max_depth, rule=()):
    """Greedy least-squares tree by trying every midpoint; returns {rule: (n, mean)} of the leaves."""
    ys = [r[-1] for r in rows]
    if depth == max_depth or len(rows) < min_split or _sse(ys) == 0:
        return {rule: (len(rows), sum(ys) / len(ys))}
    best = None
    for f in range(len(xs)):
        vals = sorted({r[f] for r in rows})
        for a, b in zip(vals, vals[1:]):
            t = (a + b) / 2
            left = [r[-1] for r in rows if r[f] < t]
            right = [r[-1] for r in rows if r[f] >= t]
            if len(left) < min_bucket or len(right) < min_bucket:
                continue
            gain = _sse(ys) - _sse(left) - _sse(right)
            if best is None or gain > best[0] + 1e-9:
                best = (gain, f, t)
    if best is None or best[0] <= 0:
        return {rule: (len(rows), sum(ys) / len(ys))}
    _, f, t = best
    out = {}
    out.update(_brute([r for r in rows if r[f] < t], xs, min_split, min_bucket, depth + 1, max_depth, rule + ((f, "<", t),)))
    out.update(_brute([r for r in rows if r[f] >= t], xs, min_split, min_bucket, depth + 1, max_depth, rule + ((f, ">=", t),)))
    return out


def test_tree_matches_brute_force(spark):
    rnd = random.Random(5)
    # Made-up rows with repeated values, a constant block and a missing value.
    rows = []
    for i in range(160):
        a = float(rnd.randint(0, 12))
        b = round(rnd.uniform(0, 50), 1)
        y = 100 - 6 * a + (0.8 * b if a < 6 else 0.1 * b) + rnd.gauss(0, 3)
        rows.append((a, b, y))
    rows += [(3.0, 7.0, 55.0)] * 10
    df = spark.createDataFrame(rows + [(None, 1.0, 3.0)], "a double, b double, y double")
    tree = trees.grow_tree(df, "y", ["a", "b"], max_depth=3, min_split=20, min_bucket=7)
    got = {tuple(nd.rule): (nd.n, round(nd.mean, 6)) for nd in trees.leaves(tree)}
    expected = _brute(rows, ["a", "b"], 20, 7, 0, 3)
    names = ["a", "b"]
    exp = {tuple(f"{names[f]} {op} {trees._fmt(t)}" for f, op, t in rule): (n, round(m, 6)) for rule, (n, m) in expected.items()}
    assert got == exp


def test_pruning_sequence_laws(spark):
    rnd = random.Random(11)
    rows = [(float(rnd.randint(0, 30)), float(rnd.randint(0, 9)), rnd.gauss(0, 1) + (5 if i % 3 else 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    seq = trees.prune_sequence(trees.grow_tree(df, "y", ["a", "b"], min_split=20, min_bucket=7, cp=0.0001), 0.0001)
    assert seq[-1][1:] == (0, 1.0)
    for (c1, s1, r1), (c2, s2, r2) in itertools.pairwise(seq):
        assert s2 < s1 and r2 >= r1 - 1e-12
