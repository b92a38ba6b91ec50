"""Team event-study jobs against reference SQL (the placebo pick shares the seeded hash)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from row_compare import assert_same_rows
from tabsight.plans import teams as TM

SQL_CASES = [
    (TM.team_pseudo_control, TM.TEAM_PSEUDO_CONTROL_SQL),
    (TM.team_manager_event_study, TM.TEAM_MANAGER_EVENT_STUDY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_team_job_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


def test_one_pseudo_per_eligible_season(spark, small_dir):
    out = TM.team_pseudo_control(spark, small_dir)
    games = spark.read.parquet(f"{small_dir}/team_games.parquet")
    per = out.join(games, ["team_id", "season", "gameno"]).groupBy("team_id", "season").agg(
        F.sum("pseudo").alias("p"), F.max("manager_change").alias("c")
    ).collect()
    for r in per:
        assert r.p == (0 if r.c == 1 else 1)
