"""Firm panel jobs against reference SQL, and filing merges."""

from __future__ import annotations

import pytest

from row_compare import assert_same_rows
from tabsight.plans import firms as FM
from tabsight.sources.tables import read_table

SQL_CASES = [
    (FM.firm_filings_latest, FM.FIRM_FILINGS_LATEST_SQL),
    (FM.firm_exit_panel, FM.FIRM_EXIT_PANEL_SQL),
    (FM.firm_sales_lags, FM.FIRM_SALES_LAGS_SQL),
    (FM.firm_sales_wide, FM.FIRM_SALES_WIDE_SQL),
    (FM.firm_balance_long, FM.FIRM_BALANCE_LONG_SQL),
    (FM.firm_owner_changes, FM.FIRM_OWNER_CHANGES_SQL),
    (FM.fast_growth_panel, FM.FAST_GROWTH_PANEL_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_firm_job_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


def test_latest_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same_rows(FM.firm_filings_latest(spark, odd), odd, FM.FIRM_FILINGS_LATEST_SQL)


def test_merge_is_idempotent(spark, small_dir):
    filings = read_table(spark, small_dir, "firm_financials")
    once = FM.merge_filings(None, filings)
    twice = FM.merge_filings(FM.merge_filings(None, filings), filings)
    cols = ["comp_id", "year", "sales", "filed_at", "n_filings"]
    assert sorted(once.select(cols).collect()) == sorted(twice.select(cols).collect())


def test_ratio_flags_and_groups(spark, mid_dir):
    feats = FM.ratio_features(FM.latest(spark, mid_dir))
    rows = feats.select("ind2", "ind2_cat", "share_eq_bs", "curr_liab_bs", "ceo_age").collect()
    for r in rows:
        if r.share_eq_bs is not None:
            assert -1 <= r.share_eq_bs <= 1
        if r.curr_liab_bs is not None:
            assert 0 <= r.curr_liab_bs <= 1
        if r.ceo_age is not None:
            assert 25 <= r.ceo_age <= 75
        if r.ind2 is None:
            assert r.ind2_cat == 99
    flags = {r.column: r for r in FM.firm_flag_variation(spark, mid_dir).collect()}
    assert all("flag" in c for c in flags)
    assert "share_eq_bs_flag_low" in flags


def test_missing_counts_and_correlations(spark, mid_dir):
    miss = FM.firm_missing_counts(spark, mid_dir).collect()
    assert all(r.n_missing > 0 and 0 < r.share <= 1 for r in miss)
    corr = FM.firm_ratio_correlations(spark, mid_dir).collect()
    assert len(corr) == 21
    assert all(r.corr is None or -1 - 1e-9 <= r.corr <= 1 + 1e-9 for r in corr)
