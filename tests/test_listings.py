"""Listing jobs against reference SQL, plus split and fold properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from row_compare import assert_same_rows
from tabsight.plans import listings as L
from tabsight.sources.tables import SCHEMAS, read_table

CASES = [
    (L.listing_snapshot_clean, L.LISTING_SNAPSHOT_CLEAN_SQL),
    (L.amenity_category_flags, L.AMENITY_CATEGORY_FLAGS_SQL),
    (L.amenity_token_counts, L.AMENITY_TOKEN_COUNTS_SQL),
    (L.listing_amenity_vectors, L.LISTING_AMENITY_VECTORS_SQL),
    (L.category_frequency_table, L.CATEGORY_FREQUENCY_TABLE_SQL),
    (L.host_portfolio, L.HOST_PORTFOLIO_SQL),
    (L.listing_price_changes, L.LISTING_PRICE_CHANGES_SQL),
    (L.listing_csv_export, L.LISTING_CSV_EXPORT_SQL),
    (L.listing_profile, L.LISTING_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_listing_job_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_listing_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql)


def test_stratified_split_counts(spark, small_dir):
    sample = L.split_sample(spark, small_dir)
    split = L.stratified_split(sample, "listing_id", "price")
    rows = split.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("part") == "train").alias("t")
    ).collect()
    assert sum(r.n for r in rows) == sample.count()
    for r in rows:
        assert r.t == -(-7 * r.n // 10)
    # Repartitioning the input does not change the assignment.
    again = L.stratified_split(sample.repartition(3), "listing_id", "price")
    a = {(r.listing_id, r.part) for r in split.collect()}
    b = {(r.listing_id, r.part) for r in again.collect()}
    assert a == b


def test_fold_sizes(spark, small_dir):
    folds = L.listing_fold_assign(spark, small_dir)
    sizes = dict(folds.groupBy("fold").count().collect())
    n = sum(sizes.values())
    assert sorted(sizes) == [1, 2, 3, 4, 5]
    assert all(sizes[k] >= sizes[k + 1] for k in range(1, 5))
    assert sizes[1] - sizes[5] <= 1
    assert folds.select("listing_id").distinct().count() == n


def test_current_upsert_matches_brute_force(spark, small_dir):
    got = {r["listing_id"]: tuple(r) for r in L.listing_current_upsert(spark, small_dir).collect()}
    snap = L.cleaned(spark, small_dir).toPandas().sort_values(["listing_id", "scrape_date"])
    assert len(got) == snap["listing_id"].nunique()
    for lid, g in snap.groupby("listing_id"):
        last = g.iloc[-1]
        price = None if last.price != last.price else last.price
        want = (lid, last.host_id, price, last.room_type, last.neighbourhood_cleansed,
                g.scrape_date.min(), g.scrape_date.max(), g.scrape_date.nunique())
        assert got[lid] == want


def test_current_upsert_applies_each_row_once(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "rental_listings")
    late = F.pmod(F.xxhash64("listing_id", "loaded_at"), F.lit(3)) == 0
    table = str(tmp_path / "current")
    L.upsert_scrapes(spark, raw.where(~late), table)
    # Rows that arrive late for scrapes already applied are merged.
    whole = sorted(tuple(r) for r in L.upsert_scrapes(spark, raw.where(late), table).collect())
    assert whole == sorted(tuple(r) for r in L.listing_current_upsert(spark, small_dir).collect())
    folders = sorted(p.name for p in (tmp_path / "current").glob("*/v=*"))
    again = sorted(tuple(r) for r in L.upsert_scrapes(spark, raw, table).collect())
    assert again == whole
    assert folders == sorted(p.name for p in (tmp_path / "current").glob("*/v=*"))


def test_items_are_not_dealt_by_their_text(spark, tmp_path):
    """Nearly every listing has the most common item, so a join by item would send them all to one task."""
    rows = [(i, "3/18/2019", '["Wifi", "Pool", "Wifi"]' if i else "[]", "$9.00") for i in range(4)]
    raw = spark.createDataFrame(rows, "listing_id long, last_scraped string, amenities string, price string")
    columns = {name: F.lit(None).cast(kind) for name, kind in (c.strip().split(" ") for c in SCHEMAS["rental_listings"].split(",")) if name not in raw.columns}
    raw.withColumns(columns).write.parquet(f"{tmp_path}/rental_listings.parquet")
    spark.createDataFrame([("Wifi", "Basics")], "name string, category string").write.parquet(f"{tmp_path}/amenity_categories.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flags = L.amenity_category_flags(spark, str(tmp_path))
        plan = flags._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert {(r["listing_id"], r["category"], r["n_items"]) for r in flags.collect()} == {(i, c, n) for i in (1, 2, 3) for c, n in (("Basics", 2), (None, 1))}
        vectors = {r["listing_id"]: (r["tokens"], r["counts"], r["vocabulary_size"]) for r in L.listing_amenity_vectors(spark, str(tmp_path)).collect()}
        assert vectors == {0: ([], [], 2), **{i: ([1, 2], [1, 2], 2) for i in (1, 2, 3)}}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
