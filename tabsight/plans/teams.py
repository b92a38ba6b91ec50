"""League results around manager changes: placebo events and the event study.

A placebo ("pseudo") event is one random eligible game per team-season without
a real change, chosen by the smallest seeded hash (one ``min_by`` aggregate).
Event times join each team-season's games to its single event, so the work is
a bounded join per team-season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.hashing import seeded_hash
from tabsight.sources.tables import read_table

PSEUDO_SEED = 42
WINDOW = 12
FIRST_ELIGIBLE, LAST_ELIGIBLE = 13, 26
# Event-time bins, left-closed: (label, lower, upper).
BINS = [("[-13,-6)", -13, -6), ("[-6,0)", -6, 0), ("[0,1)", 0, 1), ("[1,7)", 1, 7), ("[7,13)", 7, 13)]


def pseudo_control(games: DataFrame, seed: int = PSEUDO_SEED) -> DataFrame:
    """Flag one seeded-random game (gameno 13-26) per team-season that has no manager change."""
    seasons = games.groupBy("team_id", "season").agg(
        F.max("manager_change").alias("_changed"),
        F.min_by(
            F.when(F.col("gameno").between(FIRST_ELIGIBLE, LAST_ELIGIBLE), F.col("gameno")),
            F.when(
                F.col("gameno").between(FIRST_ELIGIBLE, LAST_ELIGIBLE),
                seeded_hash(seed, "team_id", "season", "gameno"),
            ),
        ).alias("_pick"),
    )
    picks = seasons.where((F.col("_changed") == 0) & F.col("_pick").isNotNull()).select(
        "team_id", "season", F.col("_pick").alias("gameno"), F.lit(1).alias("pseudo")
    )
    return games.join(picks, ["team_id", "season", "gameno"], "left").withColumn(
        "pseudo", F.coalesce("pseudo", F.lit(0))
    )


def team_pseudo_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every game with ``pseudo`` = 1 on the one placebo game of each eligible team-season."""
    return pseudo_control(read_table(spark, base_dir, "team_games")).select("team_id", "season", "gameno", "pseudo")


def _event_times(games: DataFrame, flag: str, arm: str) -> DataFrame:
    events = games.where(F.col(flag) == 1).select("team_id", "season", F.col("gameno").alias("_event_game"))
    j = games.join(events, ["team_id", "season"])
    return j.select(
        F.lit(arm).alias("arm"), (F.col("gameno") - F.col("_event_game")).cast("int").alias("event_time"), "points"
    ).where(F.col("event_time").between(-WINDOW, WINDOW))


def team_manager_event_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean points by event time around real and placebo manager changes, and unweighted bin means."""
    games = pseudo_control(read_table(spark, base_dir, "team_games")).where(F.col("points").isNotNull())
    rows = _event_times(games, "manager_change", "change").unionByName(_event_times(games, "pseudo", "pseudo"))
    per_time = rows.groupBy("arm", "event_time").agg(F.count(F.lit(1)).alias("n"), F.avg("points").alias("mean_points"))
    label = None
    for name, lo, hi in BINS:
        cond = (F.col("event_time") >= lo) & (F.col("event_time") < hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    binned = per_time.withColumn("bin", label).where(F.col("bin").isNotNull()).groupBy("arm", "bin").agg(
        F.sum("n").alias("n"), F.avg("mean_points").alias("mean_points")
    )
    return per_time.select(
        "arm", F.lit(None).cast("string").alias("bin"), "event_time", "n", "mean_points"
    ).unionByName(binned.select("arm", "bin", F.lit(None).cast("int").alias("event_time"), "n", "mean_points"))


# Reference SQL (DuckDB dialect) for the tests; the placebo pick uses the same seeded MD5 hash.
PSEUDO_CTE = r"""
hashed AS (
    SELECT *, CASE WHEN gameno BETWEEN 13 AND 26 THEN
        CAST(('0x' || substr(md5(concat_ws(':', '42', CAST(team_id AS VARCHAR), CAST(season AS VARCHAR),
             CAST(gameno AS VARCHAR))), 1, 15)) AS BIGINT) END AS h
    FROM team_games
),
picks AS (
    SELECT team_id, season, arg_min(gameno, h) FILTER (WHERE h IS NOT NULL) AS pick, max(manager_change) AS changed
    FROM hashed GROUP BY team_id, season
),
flagged AS (
    SELECT g.*, CASE WHEN p.changed = 0 AND p.pick = g.gameno THEN 1 ELSE 0 END AS pseudo
    FROM team_games g JOIN picks p ON p.team_id = g.team_id AND p.season = g.season
)
"""

TEAM_PSEUDO_CONTROL_SQL = "WITH " + PSEUDO_CTE + "SELECT team_id, season, gameno, pseudo FROM flagged"

TEAM_MANAGER_EVENT_STUDY_SQL = "WITH " + PSEUDO_CTE + """,
kept AS (SELECT * FROM flagged WHERE points IS NOT NULL),
ev AS (
    SELECT 'change' AS arm, k.team_id, k.season, k.gameno AS eg FROM kept k WHERE manager_change = 1
    UNION ALL SELECT 'pseudo', k.team_id, k.season, k.gameno FROM kept k WHERE pseudo = 1
),
rows AS (
    SELECT ev.arm, CAST(k.gameno - ev.eg AS INTEGER) AS event_time, k.points
    FROM ev JOIN kept k ON k.team_id = ev.team_id AND k.season = ev.season
    WHERE k.gameno - ev.eg BETWEEN -12 AND 12
),
per AS (SELECT arm, event_time, count(*) AS n, avg(points) AS mean_points FROM rows GROUP BY ALL),
b AS (
    SELECT arm, CASE WHEN event_time >= -13 AND event_time < -6 THEN '[-13,-6)'
                     WHEN event_time >= -6 AND event_time < 0 THEN '[-6,0)'
                     WHEN event_time >= 0 AND event_time < 1 THEN '[0,1)'
                     WHEN event_time >= 1 AND event_time < 7 THEN '[1,7)'
                     WHEN event_time >= 7 AND event_time < 13 THEN '[7,13)' END AS bin, n, mean_points
    FROM per
)
SELECT arm, CAST(NULL AS VARCHAR) AS bin, event_time, n, mean_points FROM per
UNION ALL
SELECT arm, bin, CAST(NULL AS INTEGER), sum(n), avg(mean_points) FROM b WHERE bin IS NOT NULL GROUP BY arm, bin"""
