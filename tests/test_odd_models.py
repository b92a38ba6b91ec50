"""Cases in which a model has no proper answer for some term, group or row; all rows are made up."""

from __future__ import annotations

import math
import random

import numpy as np

from tabsight.operators import trees
from tabsight.operators.classification import coefficient_rows, fit_logit
from tabsight.operators.linear import grouped_ols
from tabsight.sources.files import read_csv, write_csv


def test_separating_term_has_no_estimate(spark):
    rng = random.Random(1)
    rows = [(float(rng.random() < 0.4), rng.gauss(0, 1), 0.0) for _ in range(300)]
    rows += [(0.0, rng.gauss(0, 1), 1.0) for _ in range(12)]  # this flag tells the class for certain
    df = spark.createDataFrame(rows, "y double, x double, flag double")
    got = {r[0]: r[1:] for r in coefficient_rows(fit_logit(df, "y", ["x", "flag"]))}
    alone = {r[0]: r[1:] for r in coefficient_rows(fit_logit(df.where("flag = 0"), "y", ["x"]))}
    assert got["flag"] == (None, None, None, None)
    assert np.allclose(got["x"], alone["x"], rtol=1e-4) and np.allclose(got["intercept"], alone["intercept"], rtol=1e-4)


def test_collinear_group_has_no_estimates(spark):
    rng = random.Random(2)
    rows = [("apart", rng.random(), rng.random(), rng.random()) for _ in range(12)]
    rows += [("collinear", x, 2 * x, rng.random()) for x in (0.1 * i for i in range(12))]
    got = grouped_ols(spark.createDataFrame(rows, "g string, a double, b double, y double"), "y", ["a", "b"], "g").collect()
    assert len(got) == 6
    assert all((r["estimate"] is None) == (r["std_error"] is None) == (r["g"] == "collinear") for r in got)


def test_csv_keeps_spaces_around_text(spark, tmp_path):
    rows = [(1, " padded  ", True), (2, 'comma, "quote"', None), (3, None, False), (4, "", True), (5, "line\nbreak ", False)]
    df = spark.createDataFrame(rows, "id int, text string, flag boolean")
    write_csv(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv"), df.schema, multiline=True).collect())) == rows


def test_tree_leaves_unknown_values_out_of_a_regressor(spark):
    rng = random.Random(5)
    rows = [(rng.random() if rng.random() < 0.7 else None, rng.random()) for _ in range(200)]
    rows = [(a, b, (3.0 if a is not None and a > 0.6 else 0.0) + 0.1 * rng.random()) for a, b in rows]
    tree = trees.grow_tree(spark.createDataFrame(rows, "a double, b double, y double"), "y", ["a", "b"], max_depth=1, min_split=2, min_bucket=5, keep_unknown=True)

    def sse(part: list) -> float:
        return float(np.var([r[2] for r in part]) * len(part)) if part else 0.0

    best = (-math.inf,)
    for k in (0, 1):
        known = [r for r in rows if r[k] is not None]
        values = sorted({r[k] for r in known})
        for low, high in zip(values, values[1:]):
            left, right = ([r for r in known if (r[k] < (low + high) / 2) == side] for side in (True, False))
            if min(len(left), len(right)) >= 5:
                best = max(best, (sse(known) - sse(left) - sse(right), k, (low + high) / 2, len(left), len(right)))
    _, k, threshold, n_left, n_right = best
    unknown = sum(r[k] is None for r in rows)
    assert (tree[0].feature, round(tree[0].threshold, 9)) == ("ab"[k], round(threshold, 9))
    assert [n.n for n in tree[1:]] == [n_left + unknown * (n_left > n_right), n_right + unknown * (n_left <= n_right)]
