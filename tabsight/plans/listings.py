"""Short-stay rental listings: cleaning, vocabulary, profiles and splits.

The raw table holds one row per listing per quarterly scrape, sometimes twice
within a scrape (a re-load with another price). Everything downstream starts
from :func:`clean_listings`, which keeps one typed row per listing and scrape
date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.hashing import seeded_hash
from tabsight.functions.scalars import extract_number, parse_mdy, parse_money, split_json_list
from tabsight.operators.ranking import (
    add_quantile_bucket,
    binary_prefix_key,
    dense_order_rank,
    hash_row_number,
    quantiles,
    running_totals,
)
from tabsight.operators.relational import with_scalars
from tabsight.operators.profile import profile_columns
from tabsight.sources.files import read_csv, save_table, write_csv
from tabsight.sources.tables import read_table
from tabsight.sources.workspace import new_run_dir
from tabsight.streaming.sink import apply_batch, committed_versions, newest_parts, read_current

SPLIT_SEED = 20240501
FOLD_SEED = 20240502
# Largest vocabulary that is sent to every task, about 100 MB.
BROADCAST_ITEMS = 1_000_000

CLEAN_COLUMNS = [
    "listing_id", "scrape_date", "host_id", "price", "response_rate", "bathrooms", "shared_bath",
    "first_review", "days_since", "accommodates", "bedrooms", "beds", "minimum_nights",
    "number_of_reviews", "review_scores_rating", "reviews_per_month", "property_type", "room_type",
    "neighbourhood_cleansed", "instant_bookable",
]

CLEAN_SCHEMA = (
    "listing_id BIGINT, scrape_date DATE, host_id BIGINT, price DOUBLE, response_rate DOUBLE, "
    "bathrooms DOUBLE, shared_bath INT, first_review DATE, days_since INT, accommodates DOUBLE, "
    "bedrooms DOUBLE, beds DOUBLE, minimum_nights DOUBLE, number_of_reviews DOUBLE, "
    "review_scores_rating DOUBLE, reviews_per_month DOUBLE, property_type STRING, room_type STRING, "
    "neighbourhood_cleansed STRING, instant_bookable BOOLEAN"
)


PAYLOAD_COLUMNS = [
    "host_id", "loaded_at", "host_response_rate", "bathrooms_text", "first_review", "accommodates", "bedrooms", "beds",
    "minimum_nights", "number_of_reviews", "review_scores_rating", "reviews_per_month", "property_type", "room_type",
    "neighbourhood_cleansed", "instant_bookable",
]


def parse_listings(raw: DataFrame) -> DataFrame:
    """Typed columns from raw scraped text; keeps every raw row."""
    return raw.select(
        "*",
        parse_mdy("last_scraped").alias("scrape_date"),
        parse_money("price").alias("price_num"),
    )


def clean_listings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One cleaned row per (listing_id, scrape_date), and the quarantined raw rows.

    Within a scrape the row loaded last wins; on equal load times, the higher
    parsed price. The choice is a ``max_by`` aggregate, which combines map-side
    and needs no sort. Rows whose scrape date cannot be read are quarantined.
    """
    parsed = parse_listings(raw)
    quarantine = parsed.where(F.col("scrape_date").isNull()).drop("scrape_date", "price_num")
    good = parsed.where(F.col("scrape_date").isNotNull())
    # Only the columns the cleaned table uses travel through the shuffle; the long
    # free-text columns (name, amenities) stay behind, so the scan can prune them.
    payload = F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS], F.col("price_num"))
    best = good.groupBy("listing_id", "scrape_date").agg(
        F.max_by(payload, F.struct(F.col("loaded_at"), F.col("price_num"))).alias("r")
    )
    first_review = parse_mdy("r.first_review")
    bath_text = F.col("r.bathrooms_text")
    clean = best.select(
        "listing_id",
        "scrape_date",
        F.col("r.host_id").alias("host_id"),
        F.col("r.price_num").alias("price"),
        extract_number(F.col("r.host_response_rate"), "percent").alias("response_rate"),
        extract_number(bath_text, "leading").alias("bathrooms"),
        F.when(bath_text.isNotNull(), F.when(F.lower(bath_text).contains("shared"), 1).otherwise(0)).alias("shared_bath"),
        first_review.alias("first_review"),
        F.datediff("scrape_date", first_review).alias("days_since"),
        *[F.col(f"r.{c}").alias(c) for c in (
            "accommodates", "bedrooms", "beds", "minimum_nights", "number_of_reviews",
            "review_scores_rating", "reviews_per_month", "property_type", "room_type",
            "neighbourhood_cleansed", "instant_bookable",
        )],
    )
    return clean, quarantine


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned listings straight from the raw table (no files written)."""
    return clean_listings(read_table(spark, base_dir, "rental_listings"))[0]


def latest_scrape(raw: DataFrame) -> DataFrame:
    """Raw rows of the latest readable scrape date, chosen before any row is shuffled or parsed further."""
    scraped = parse_mdy("last_scraped")
    return with_scalars(raw, _latest=F.max(scraped)).where(scraped == F.col("_latest")).drop("_latest")


def latest_cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned listings of the latest scrape."""
    return clean_listings(latest_scrape(read_table(spark, base_dir, "rental_listings")))[0]


def listing_snapshot_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean raw listings into a table partitioned by scrape date, quarantining unreadable rows.

    Writes the quarantine table and the cleaned table (partitioned by
    ``scrape_date``) into a fresh run folder and returns the cleaned table as
    read back from storage.
    """
    clean, quarantine = clean_listings(read_table(spark, base_dir, "rental_listings"))
    run = new_run_dir(spark, "listing_snapshot")
    save_table(quarantine, f"{run}/quarantine")
    save_table(clean, f"{run}/clean", partition_by=["scrape_date"])
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{run}/clean").select(*CLEAN_COLUMNS)


def amenity_items(clean_raw: DataFrame) -> DataFrame:
    """One row per amenity item occurrence: (listing_id, scrape_date, token)."""
    return clean_raw.select(
        "listing_id", "scrape_date", F.explode(split_json_list("amenities")).alias("token")
    )


def with_amenity_text(raw: DataFrame) -> DataFrame:
    """Winning raw row per (listing_id, scrape_date), keeping the raw amenity text."""
    parsed = parse_listings(raw).where(F.col("scrape_date").isNotNull())
    best = parsed.groupBy("listing_id", "scrape_date").agg(
        F.max_by(F.struct("amenities", "price_num", "room_type", "property_type"), F.struct("loaded_at", "price_num")).alias("r")
    )
    return best.select("listing_id", "scrape_date", "r.amenities", "r.price_num", "r.room_type", "r.property_type")


def category_counts(items: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count items per (listing_id, scrape_date, category); unmatched items have a NULL category.

    Items of the ``Delete`` category are dropped. The lookup is kept by hand and
    therefore small. It is always broadcast: a join by item would send all rows
    with the most common one, which nearly every listing has, to one task.
    """
    small = F.broadcast(lookup.select(F.col("name").alias("token"), "category"))
    return (
        items.join(small, "token", "left")
        .where(F.col("category").isNull() | (F.col("category") != "Delete"))
        .groupBy("listing_id", "scrape_date", "category")
        .agg(F.count(F.lit(1)).cast("int").alias("n_items"))
    )


def amenity_category_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amenity items per listing, scrape date and category, via the category lookup."""
    items = amenity_items(with_amenity_text(read_table(spark, base_dir, "rental_listings")))
    lookup = read_table(spark, base_dir, "amenity_categories")
    return category_counts(items, lookup)


def amenity_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amenity vocabulary: each distinct item with its row and listing counts and binary-order rank.

    Rows are dealt by listing once, so that each task counts the items of its own
    listings and only a row per item leaves it.
    """
    rows = with_amenity_text(read_table(spark, base_dir, "rental_listings").repartition("listing_id")).select(
        "listing_id", F.explode(F.array_distinct(split_json_list("amenities"))).alias("token")
    ).where(F.col("token").isNotNull())
    per_listing = rows.groupBy("token", "listing_id").agg(F.count(F.lit(1)).alias("n"))
    vocab = per_listing.groupBy("token").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_listings")
    )
    ranked = dense_order_rank(vocab, [F.col("token")], binary_prefix_key("token"))
    return ranked.select("token", "n_rows", "n_listings", "rank")


def listing_amenity_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's amenities as sparse counts over the vocabulary: positions of its items, and how often each occurs.

    Writes the vocabulary beside the vectors. A listing without items, or with an unreadable list, has empty arrays.
    """
    run = new_run_dir(spark, "amenity_vectors")
    save_table(amenity_token_counts(spark, base_dir), f"{run}/vocabulary")
    vocabulary = spark.read.parquet(f"{run}/vocabulary")
    size = vocabulary.count()
    places = vocabulary.select("token", "rank")
    # Items stay with their listing unless the vocabulary is too large to be sent to all tasks.
    places = F.broadcast(places) if size <= BROADCAST_ITEMS else places
    rows = with_amenity_text(read_table(spark, base_dir, "rental_listings"))
    items = rows.select("listing_id", "scrape_date", F.explode_outer(split_json_list("amenities")).alias("token"))
    items = items.groupBy("listing_id", "scrape_date", "token").agg(F.count("*").cast("int").alias("n")).join(places, "token", "left")
    placed = F.when(F.col("rank").isNotNull(), F.struct("rank", "n"))
    counts = items.groupBy("listing_id", "scrape_date").agg(F.sort_array(F.collect_list(placed)).alias("items"))
    vectors = counts.select(
        "listing_id", "scrape_date", F.col("items.rank").cast("array<int>").alias("tokens"), F.col("items.n").alias("counts"),
        F.lit(size).cast("int").alias("vocabulary_size"),
    )
    save_table(vectors, f"{run}/vectors")
    return spark.read.schema(vectors.schema).parquet(f"{run}/vectors")


def category_frequency_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency, percent and cumulative percent of property types at the latest scrape."""
    latest = latest_cleaned(spark, base_dir)
    counts = latest.groupBy("property_type").agg(F.count(F.lit(1)).alias("n"))
    counts = with_scalars(counts, _total=F.sum("n"))
    order = [F.col("n").desc(), F.col("property_type").asc_nulls_last()]
    ranked = dense_order_rank(counts, order, -F.col("n"))
    bucketed = add_quantile_bucket(ranked, [], F.col("rank"))
    cum = running_totals(bucketed, [], [F.col("rank")], {"_cum": "n"}, "_bucket")
    return cum.select(
        "property_type",
        "rank",
        "n",
        (F.lit(100.0) * F.col("n") / F.col("_total")).alias("percent"),
        (F.lit(100.0) * F.col("_cum") / F.col("_total")).alias("cum_percent"),
    )


def host_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings, entire homes, mean price and largest capacity per host and scrape.

    ``host_id`` is heavily skewed; every measure is algebraic (count, sum, max)
    over rows already unique per (listing, scrape), so the aggregate combines
    map-side and no task receives a host's raw rows.
    """
    clean = cleaned(spark, base_dir)
    return clean.groupBy("host_id", "scrape_date").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count(F.when(F.col("room_type") == "Entire home/apt", 1)).alias("n_entire"),
        F.avg("price").alias("mean_price"),
        F.max("accommodates").alias("max_accommodates"),
    )


def listing_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price change of each listing since the previous scrape it appears in."""
    from pyspark.sql import Window

    clean = cleaned(spark, base_dir)
    w = Window.partitionBy("listing_id").orderBy("scrape_date")
    return clean.select(
        "listing_id",
        "scrape_date",
        "price",
        F.lag("scrape_date").over(w).alias("prev_scrape_date"),
        F.lag("price").over(w).alias("prev_price"),
    ).withColumn("change", F.col("price") - F.col("prev_price"))


def listing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profile of the cleaned listings (every column but the keys)."""
    clean = cleaned(spark, base_dir)
    return profile_columns(clean, [c for c in CLEAN_COLUMNS if c not in ("listing_id", "scrape_date")])


def listing_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export cleaned listings as header CSV with ``NA`` for missing values, and read them back."""
    cols = ["listing_id", "scrape_date", "price", "room_type", "property_type"]
    clean = cleaned(spark, base_dir).select(*cols)
    run = new_run_dir(spark, "listing_csv")
    write_csv(clean, f"{run}/listings_csv")
    schema = "listing_id BIGINT, scrape_date DATE, price DOUBLE, room_type STRING, property_type STRING"
    return read_csv(spark, f"{run}/listings_csv", schema, multiline=True)


def stratified_split(
    df: DataFrame, key: str, value: str, train_share: float = 0.7, seed: int = SPLIT_SEED
) -> DataFrame:
    """Split rows into train and holdout within price-quartile strata.

    Strata are the type-7 quartile bins of ``value`` (right-closed, the first
    including the minimum). In each stratum exactly ceil(share * n) rows train,
    picked by the seeded hash of the key; ranks use hash buckets, so no stratum
    is sorted in one task.
    """
    q = quantiles(df, value, {"q1": 0.25, "q2": 0.5, "q3": 0.75}).drop("n")
    staged = _attach_one(df, q)
    stratum = (
        F.when(F.col(value) <= F.col("q1"), 1)
        .when(F.col(value) <= F.col("q2"), 2)
        .when(F.col(value) <= F.col("q3"), 3)
        .otherwise(4)
    )
    staged = staged.withColumn("stratum", stratum).withColumn("_h", seeded_hash(seed, key))
    ranked = hash_row_number(staged, ["stratum"], "_h", [key], out="_rn")
    sizes = ranked.groupBy("stratum").agg(F.count(F.lit(1)).alias("_n"))
    out = ranked.join(F.broadcast(sizes), "stratum")
    # Exact decimal arithmetic, so ceil(0.7 * 10) is 7 and not 8.
    n_train = F.ceil(F.lit(train_share).cast("decimal(12,9)") * F.col("_n").cast("decimal(20,0)"))
    part = F.when(F.col("_rn") <= n_train, "train").otherwise("holdout")
    return out.withColumn("part", part).drop("q1", "q2", "q3", "_h", "_rn", "_n")


def _attach_one(df: DataFrame, one_row: DataFrame) -> DataFrame:
    left = df.withColumn("_k1", F.lit(1))
    right = one_row.withColumn("_k1", F.lit(1))
    return left.join(F.broadcast(right), "_k1").drop("_k1")


def split_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-scrape cleaned listings with a known price."""
    return latest_cleaned(spark, base_dir).where(F.col("price").isNotNull())


def listing_stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train/holdout split with 70% training in each price-quartile stratum."""
    split = stratified_split(split_sample(spark, base_dir), "listing_id", "price")
    return split.select("listing_id", "stratum", "part")


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    """Fold 1..k by seeded hash rank; sizes differ by at most one, lower folds larger."""
    staged = df.withColumn("_h", seeded_hash(seed, key)).withColumn("_g", F.lit(0))
    ranked = hash_row_number(staged, ["_g"], "_h", [key], out="_rn")
    return ranked.withColumn("fold", ((F.col("_rn") - 1) % k + 1).cast("int")).drop("_h", "_g", "_rn")


def listing_fold_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five cross-validation folds over the training part of the stratified split."""
    split = stratified_split(split_sample(spark, base_dir), "listing_id", "price")
    train = split.where(F.col("part") == "train")
    return assign_folds(train, "listing_id").select("listing_id", "fold")


# Reference SQL (DuckDB dialect) for the tests: the same results stated directly.
CLEAN_LISTINGS_CTE = r"""
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(last_scraped, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(last_scraped, '%m/%d/%Y') AS DATE) END AS scrape_date,
        TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS price_num
    FROM rental_listings
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id, scrape_date
                                 ORDER BY loaded_at DESC, price_num DESC NULLS LAST) AS rn
    FROM parsed WHERE scrape_date IS NOT NULL
),
clean AS (
    SELECT listing_id, scrape_date, host_id, price_num AS price,
        TRY_CAST(regexp_extract(host_response_rate, '^\s*([0-9]+(\.[0-9]+)?)\s*%', 1) AS DOUBLE) AS response_rate,
        TRY_CAST(regexp_extract(bathrooms_text, '^\s*([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS bathrooms,
        CASE WHEN bathrooms_text IS NULL THEN NULL
             WHEN contains(lower(bathrooms_text), 'shared') THEN 1 ELSE 0 END AS shared_bath,
        CASE WHEN regexp_full_match(first_review, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(first_review, '%m/%d/%Y') AS DATE) END AS first_review,
        accommodates, bedrooms, beds, minimum_nights, number_of_reviews, review_scores_rating,
        reviews_per_month, property_type, room_type, neighbourhood_cleansed, instant_bookable, amenities
    FROM ranked WHERE rn = 1
)
"""

LISTING_SNAPSHOT_CLEAN_SQL = (
    "WITH " + CLEAN_LISTINGS_CTE + """
SELECT listing_id, scrape_date, host_id, price, response_rate, bathrooms, shared_bath, first_review,
    CAST(scrape_date - first_review AS INTEGER) AS days_since, accommodates, bedrooms, beds, minimum_nights,
    number_of_reviews, review_scores_rating, reviews_per_month, property_type, room_type,
    neighbourhood_cleansed, instant_bookable
FROM clean"""
)

AMENITY_CATEGORY_FLAGS_SQL = (
    "WITH " + CLEAN_LISTINGS_CTE + """,
items AS (
    SELECT listing_id, scrape_date, unnest(CASE WHEN json_valid(amenities)
        THEN TRY_CAST(from_json(amenities, '["VARCHAR"]') AS VARCHAR[]) END) AS token
    FROM clean
)
SELECT i.listing_id, i.scrape_date, c.category, CAST(count(*) AS INTEGER) AS n_items
FROM items i LEFT JOIN amenity_categories c ON c.name = i.token
WHERE c.category IS NULL OR c.category <> 'Delete'
GROUP BY ALL"""
)

AMENITY_TOKEN_COUNTS_SQL = (
    "WITH " + CLEAN_LISTINGS_CTE + """,
items AS (
    SELECT listing_id, unnest(list_distinct(CASE WHEN json_valid(amenities)
        THEN TRY_CAST(from_json(amenities, '["VARCHAR"]') AS VARCHAR[]) END)) AS token
    FROM clean
),
vocab AS (
    SELECT token, count(*) AS n_rows, count(DISTINCT listing_id) AS n_listings
    FROM items WHERE token IS NOT NULL GROUP BY token
)
SELECT token, n_rows, n_listings, CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS rank FROM vocab"""
)

LISTING_AMENITY_VECTORS_SQL = (
    "WITH " + CLEAN_LISTINGS_CTE + """,
items AS (
    SELECT listing_id, scrape_date, unnest(CASE WHEN json_valid(amenities)
        THEN TRY_CAST(from_json(amenities, '["VARCHAR"]') AS VARCHAR[]) END) AS token
    FROM clean
),
vocab AS (SELECT token, CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS rank FROM (SELECT DISTINCT token FROM items WHERE token IS NOT NULL)),
counts AS (SELECT listing_id, scrape_date, rank, CAST(count(*) AS INTEGER) AS n FROM items JOIN vocab USING (token) GROUP BY ALL),
vectors AS (SELECT listing_id, scrape_date, list(rank ORDER BY rank) AS tokens, list(n ORDER BY rank) AS counts FROM counts GROUP BY ALL)
SELECT listing_id, scrape_date, coalesce(tokens, []) AS tokens, coalesce(counts, []) AS counts, (SELECT CAST(count(*) AS INTEGER) FROM vocab) AS vocabulary_size
FROM clean LEFT JOIN vectors USING (listing_id, scrape_date)"""
)

CATEGORY_FREQUENCY_TABLE_SQL = (
    "WITH " + CLEAN_LISTINGS_CTE + """,
latest AS (SELECT * FROM clean WHERE scrape_date = (SELECT max(scrape_date) FROM clean)),
counts AS (SELECT property_type, count(*) AS n FROM latest GROUP BY property_type),
ordered AS (
    SELECT property_type, n,
        row_number() OVER (ORDER BY n DESC, property_type ASC NULLS LAST) AS rk,
        sum(n) OVER (ORDER BY n DESC, property_type ASC NULLS LAST ROWS UNBOUNDED PRECEDING) AS cum,
        sum(n) OVER () AS total
    FROM counts
)
SELECT property_type, CAST(rk AS INTEGER) AS rank, n, 100.0 * n / total AS percent,
    100.0 * cum / total AS cum_percent
FROM ordered"""
)

HOST_PORTFOLIO_SQL = (
    "WITH " + CLEAN_LISTINGS_CTE + """
SELECT host_id, scrape_date, count(DISTINCT listing_id) AS n_listings,
    count(DISTINCT CASE WHEN room_type = 'Entire home/apt' THEN listing_id END) AS n_entire,
    avg(price) AS mean_price, max(accommodates) AS max_accommodates
FROM clean GROUP BY host_id, scrape_date"""
)

LISTING_PRICE_CHANGES_SQL = (
    "WITH " + CLEAN_LISTINGS_CTE + """
SELECT listing_id, scrape_date, price,
    lag(scrape_date) OVER w AS prev_scrape_date,
    lag(price) OVER w AS prev_price,
    price - lag(price) OVER w AS change
FROM clean WINDOW w AS (PARTITION BY listing_id ORDER BY scrape_date)"""
)

LISTING_CSV_EXPORT_SQL = (
    "WITH " + CLEAN_LISTINGS_CTE + """
SELECT listing_id, scrape_date, price, room_type, property_type FROM clean"""
)

_PROFILE_NUMBERS = [
    "host_id", "price", "response_rate", "bathrooms", "shared_bath", "days_since", "accommodates",
    "bedrooms", "beds", "minimum_nights", "number_of_reviews", "review_scores_rating", "reviews_per_month",
]
_PROFILE_TEXT = ["first_review", "property_type", "room_type", "neighbourhood_cleansed", "instant_bookable"]

LISTING_PROFILE_SQL = (
    "WITH " + CLEAN_LISTINGS_CTE + """,
base AS (
    SELECT *, CAST(scrape_date - first_review AS INTEGER) AS days_since FROM clean
),
nums AS (
    """ + "\n    UNION ALL ".join(f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS v FROM base" for c in _PROFILE_NUMBERS) + """
),
txt AS (
    """ + "\n    UNION ALL ".join(
        f"SELECT '{c}' AS col, CAST({c} AS VARCHAR) AS v FROM base" if c != "instant_bookable"
        else "SELECT 'instant_bookable' AS col, CASE WHEN instant_bookable THEN 'true' WHEN NOT instant_bookable THEN 'false' END AS v FROM base"
        for c in _PROFILE_TEXT) + """
),
tcounts AS (SELECT col, v, count(*) AS cnt FROM txt GROUP BY col, v),
ttop AS (
    SELECT col, v, cnt, row_number() OVER (PARTITION BY col ORDER BY cnt DESC, v ASC) AS r
    FROM tcounts WHERE v IS NOT NULL
)
SELECT col AS "column", 'number' AS kind, count(*) AS n, count(*) - count(v) AS n_missing,
    count(DISTINCT v) AS n_distinct, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS "min",
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
    max(v) AS "max", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS top_count
FROM nums GROUP BY col
UNION ALL
SELECT t.col, 'text', sum(t.cnt), sum(CASE WHEN t.v IS NULL THEN t.cnt ELSE 0 END), count(t.v),
    NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    (SELECT v FROM ttop WHERE ttop.col = t.col AND r = 1),
    (SELECT cnt FROM ttop WHERE ttop.col = t.col AND r = 1)
FROM tcounts t GROUP BY t.col"""
)


# Current listing table, upserted one scrape at a time ----------------------------

SNAPSHOT_VALUES = ["host_id", "price", "room_type", "neighbourhood_cleansed", "loaded_at"]
SNAPSHOT_SCHEMA = (
    "listing_id BIGINT, scrape_date DATE, host_id BIGINT, price DOUBLE, room_type STRING, "
    "neighbourhood_cleansed STRING, loaded_at TIMESTAMP_NTZ"
)


def newest_rows(rows: DataFrame) -> DataFrame:
    """One row per listing and scrape: the latest load, then the higher price, then the greater other values."""
    order = F.struct("loaded_at", "price", "host_id", "room_type", "neighbourhood_cleansed")
    best = rows.groupBy("listing_id", "scrape_date").agg(F.max_by(F.struct(*SNAPSHOT_VALUES), order).alias("r"))
    return best.select("listing_id", "scrape_date", "r.*")


def merge_snapshots(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Fold rows into a snapshot; their order does not matter, and folding rows in twice changes nothing."""
    return newest_rows(new if old is None else old.unionByName(new))


def snapshot_rows(raw: DataFrame) -> DataFrame:
    """The snapshot's columns from raw rows with a readable scrape date."""
    parsed = parse_listings(raw).where(F.col("scrape_date").isNotNull()).withColumn("price", F.col("price_num"))
    return parsed.select("listing_id", "scrape_date", *SNAPSHOT_VALUES)


def current_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """One row per listing: values of its latest scrape, first and last scrape dates, scrape count."""
    return snapshot.groupBy("listing_id").agg(
        F.max_by(F.struct("host_id", "price", "room_type", "neighbourhood_cleansed"), F.col("scrape_date")).alias("r"),
        F.min("scrape_date").alias("first_seen"), F.max("scrape_date").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("n_scrapes"),
    ).select("listing_id", "r.*", "first_seen", "last_seen", "n_scrapes")


def upsert_scrapes(spark: SparkSession, raw: DataFrame, table_dir: str) -> DataFrame:
    """Apply raw rows to the listing table at ``table_dir``, scrape by scrape in date order; return the current table.

    The table keeps one row per listing and scrape, each scrape in a folder of
    its own, so applying a scrape rewrites only that scrape. A scrape that would
    not change is skipped: a stopped run resumes after the last applied scrape,
    while rows that arrive late for an old scrape are merged. The loop runs
    over scrape dates, not rows.
    """
    # Written once by scrape, so that each step below reads its own scrape only.
    incoming = f"{new_run_dir(spark, 'incoming_scrapes')}/rows"
    fresh = newest_rows(snapshot_rows(raw))
    save_table(fresh.withColumn("scrape", F.col("scrape_date")), incoming, partition_by=["scrape"])
    rows = spark.read.schema(f"{SNAPSHOT_SCHEMA}, scrape DATE").parquet(incoming)
    for date in sorted(r[0] for r in rows.select("scrape").distinct().collect()):
        part = f"{table_dir}/{date:%Y%m%d}"
        new = rows.where(F.col("scrape") == F.lit(date)).drop("scrape")
        old = read_current(spark, part)
        if old is None or not merge_snapshots(old, new).exceptAll(old).isEmpty():
            apply_batch(part, merge_snapshots, new, "scrape", len(committed_versions(spark, part)))
    parts = newest_parts(spark, table_dir)
    return current_from_snapshot(spark.read.schema(SNAPSHOT_SCHEMA).parquet(*parts) if parts else fresh)


def listing_current_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listing from scrapes upserted in date order; the latest scrape wins."""
    run = new_run_dir(spark, "listing_current")
    return upsert_scrapes(spark, read_table(spark, base_dir, "rental_listings"), f"{run}/current")
