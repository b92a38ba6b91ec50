"""Small cases in which rows or values used to get lost."""

from __future__ import annotations

from tabsight.operators.profile import box_stats
from tabsight.operators.ranking import quantiles
from tabsight.plans import scoring


def test_quantiles_of_a_column_without_values(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, x double")
    row = quantiles(df, "x", {"median": 0.5}).collect()
    assert len(row) == 1 and row[0]["median"] is None and row[0]["n"] == 0


def test_whiskers_never_lie_inside_the_box(spark):
    df = spark.createDataFrame([("a", v) for v in (0.0, 10.0, 10.1, 10.2)], "g string, x double")
    row = box_stats(df, "x", "g").first()
    assert row["q1"] == 7.5 and row["lower_whisker"] == 7.5 and row["upper_whisker"] == 10.2 and row["n_outliers"] == 1


def test_costs_move_the_threshold(spark):
    # Each score is the chance of an event, so the best threshold is near 1 / (1 + cost).
    rows = [("m", 1 + i // 7 % 2, int(i * 7919 % 1000 < i / 2), i / 2000) for i in range(2000)]
    scored = spark.createDataFrame(rows, "model string, fold int, y int, prob double")
    at = {cost: scoring.cv_threshold(scored, fp_cost=1.0, fn_cost=cost).first()["cv_threshold"] for cost in (1.0, 3.0, 10.0)}
    assert at[10.0] < at[3.0] < at[1.0]


def test_holdout_firms_are_scored(spark, small_dir):
    scored = scoring.exit_scores(spark, small_dir).where("prob is not null")
    assert scored.where("fold is null").count() > 0
    assert scoring.score_probability_metrics(spark, small_dir).first()["n"] == scored.count()
