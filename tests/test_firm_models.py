"""Growth features, scores, the choice among logits and forest votes on made-up filings and on the given tables."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from row_compare import assert_same_rows
from tabsight.operators.categories import categorize, drop_unused_levels, level_code, levels_of
from tabsight.plans import firm_models as M
from tabsight.sources.tables import SCHEMAS, read_table


def made_up_filings(spark, rows: list[dict]):
    """Filings with the given values and nothing else known."""
    blank = {"begin": datetime.date(2000, 1, 1), "end": datetime.date(2000, 12, 31), "filed_at": datetime.datetime(2001, 1, 1), "balsheet_notfullyear": 0}
    names = [f.split()[0] for f in SCHEMAS["firm_financials"].split(", ")]
    return spark.createDataFrame([tuple((blank | r).get(n) for n in names) for r in rows], SCHEMAS["firm_financials"])


def test_growth_features(spark, mid_dir):
    assert_same_rows(M.firm_growth_features(spark, mid_dir), mid_dir, M.FIRM_GROWTH_FEATURES_SQL)
    values = [(2008, 1e6), (2009, 9e6), (2010, float("nan")), (2011, 0.0), (2012, -5.0), (2014, 2e6)]
    filings = made_up_filings(spark, [{"comp_id": 1, "year": y, "sales": s, "founded_year": 2000} for y, s in values])
    got = {r["year"]: r for r in M.growth_features(M.known_numbers(filings)).collect()}
    assert (got[2009]["new"], got[2009]["flag_high"], got[2009]["d1_sales_mil_log_mod"]) == (0, 1, 1.5)
    assert math.isclose(got[2009]["d1_sales_mil_log"], math.log(9))
    assert got[2010]["sales_mil_log"] is None and got[2011]["sales_mil_log"] == 0.0 and got[2012]["sales_mil_log"] == math.log(1e-6)
    assert [got[y]["new"] for y in (2008, 2010, 2011, 2012, 2014)] == [1, 1, 1, 0, 1]


def test_live_scores(spark, mid_dir):
    scores = M.exit_score_live_firms(spark, mid_dir).collect()
    assert scores and all(r["sales"] > 0 and (r["exit_prob"] is None or 0 <= r["exit_prob"] <= 1) for r in scores)
    assert len({r["comp_id"] for r in scores}) == len(scores)
    # Over the firms that the logit learns from, the mean probability is the exit rate.
    learn = M.with_exit(M.featured(read_table(spark, mid_dir, "firm_financials")), M.LEARN_YEAR).dropna(subset=M.REGRESSORS)
    mean, rate = M.exit_scores(learn, learn).agg(F.avg("exit_prob"), F.avg("exit")).first()
    assert math.isclose(mean, rate, rel_tol=1e-6)


def test_logit_selection_takes_a_measure_of_the_caller(spark, mid_dir):
    own = {"worst": F.max(F.abs(F.col("prob") - F.col("y")))}
    rows = M.exit_logit_selection(spark, mid_dir, own).collect()
    folds = {(r["model"], r["fold"]): r for r in rows}
    assert set(folds) == {(m, k) for m in range(1, 6) for k in (None, 1, 2, 3, 4, 5)}
    for m in range(1, 6):
        own_folds = [folds[m, k] for k in range(1, 6)]
        assert [r["n"] for r in own_folds] == [folds[1, k]["n"] for k in range(1, 6)] and max(r["n"] for r in own_folds) - min(r["n"] for r in own_folds) <= 1
        assert all(0 < r["rmse"] <= r["worst"] <= 1 for r in own_folds)
        assert folds[m, None]["n"] == sum(r["n"] for r in own_folds) and math.isclose(folds[m, None]["worst"], np.mean([r["worst"] for r in own_folds]))


def test_backtest_uses_only_what_was_known(spark, mid_dir):
    filings = read_table(spark, mid_dir, "firm_financials")
    out, scored = M.yearly_backtest(filings, range(2013, 2014))
    row = out.first()
    assert row["n_train"] > 0 and row["n_scored"] + row["n_unscored"] == scored.count()
    later = filings.where(F.col("filed_at") >= F.lit(datetime.datetime(2014, 1, 1)).cast("timestamp_ntz")).withColumn("sales", F.col("sales") * 3 + 1)
    changed = filings.where(F.col("filed_at") < F.lit(datetime.datetime(2014, 1, 1)).cast("timestamp_ntz")).unionByName(later)
    _, again = M.yearly_backtest(changed, range(2013, 2014))
    probs = [{r["comp_id"]: r["exit_prob"] for r in s.collect()} for s in (scored, again)]
    assert probs[0] == pytest.approx(probs[1], nan_ok=True)


def test_levels_survive_storage_and_unused_ones_go(spark, mid_dir, tmp_path):
    rows = [(1, "b", 2), (2, "B", 1), (3, "a", None), (4, "c", 3)]
    df = spark.createDataFrame(rows, "id int, kind string, size int")
    df = categorize(categorize(df, "kind", ["c", "b", "a"]), "size", [1, 2, 3])
    df.write.parquet(str(tmp_path / "t"))
    back = spark.read.parquet(str(tmp_path / "t")).join(spark.createDataFrame([(1,), (2,), (3,)], "id int"), "id")
    assert levels_of(back, "kind") == ["c", "b", "a"]
    back = drop_unused_levels(back, ["kind", "size"])
    assert (levels_of(back, "kind"), levels_of(back, "size")) == (["b", "a"], ["1", "2"])
    got = back.select("id", "kind", level_code(back, "kind"), level_code(back, "size")).collect()
    assert sorted(map(tuple, got)) == [(1, "b", 1, 2), (2, None, None, 1), (3, "a", 2, None)]

    table = M.exit_model_table(spark, mid_dir)
    rows = table.collect()
    assert rows and len({r["comp_id"] for r in rows}) == len(rows) and {r["exit"] for r in rows} == {0, 1}
    assert all(r[c] is not None for r in rows for c in ("ceo_age", "labor_avg_mod", "age", "region_m", "liq_assets_bs"))
    for c in ("gender", "region_m", "urban_m", "ind2_cat"):
        levels = levels_of(table, c)
        assert {r[f"{c}_code"] for r in rows} - {None} == set(range(1, len(levels) + 1))
        assert all(r[c] is None or levels[r[f"{c}_code"] - 1] == str(r[c]) for r in rows)
