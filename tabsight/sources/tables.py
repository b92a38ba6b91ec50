"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema keeps every job's input types fixed: a file
whose columns drift fails at the scan instead of silently changing a model's
design. Timestamps in the raw files carry no zone, so they are declared as
``timestamp_ntz`` and calendar dates derived from them do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Column lists of the raw inputs, in file order.
SCHEMAS: dict[str, str] = {
    "rental_listings": (
        "listing_id BIGINT, scrape_id BIGINT, last_scraped STRING, host_id BIGINT, name STRING, "
        "neighbourhood_cleansed STRING, property_type STRING, room_type STRING, accommodates DOUBLE, "
        "bathrooms DOUBLE, bathrooms_text STRING, bedrooms DOUBLE, beds DOUBLE, amenities STRING, "
        "price STRING, minimum_nights DOUBLE, number_of_reviews DOUBLE, first_review STRING, "
        "review_scores_rating DOUBLE, reviews_per_month DOUBLE, host_response_rate STRING, "
        "instant_bookable BOOLEAN, loaded_at TIMESTAMP_NTZ"
    ),
    "amenity_categories": "name STRING, category STRING",
    "firm_financials": (
        "comp_id BIGINT, year INT, begin DATE, end DATE, sales DOUBLE, extra_exp DOUBLE, extra_inc DOUBLE, "
        "extra_profit_loss DOUBLE, inc_bef_tax DOUBLE, inventories DOUBLE, material_exp DOUBLE, "
        "profit_loss_year DOUBLE, personnel_exp DOUBLE, intang_assets DOUBLE, curr_assets DOUBLE, "
        "fixed_assets DOUBLE, liq_assets DOUBLE, tang_assets DOUBLE, curr_liab DOUBLE, share_eq DOUBLE, "
        "subscribed_cap DOUBLE, founded_year INT, ceo_count INT, foreign DOUBLE, female DOUBLE, "
        "birth_year INT, inoffice_days DOUBLE, gender STRING, origin STRING, ind INT, ind2 INT, "
        "urban_m INT, region_m STRING, labor_avg DOUBLE, balsheet_flag INT, balsheet_length INT, "
        "balsheet_notfullyear INT, filed_at TIMESTAMP_NTZ"
    ),
    "hotel_offers": (
        "offer_id BIGINT, hotel_id BIGINT, country STRING, city STRING, city_actual STRING, "
        "neighbourhood STRING, accommodation_type STRING, stars DOUBLE, distance DOUBLE, "
        "distance_alter DOUBLE, center1label STRING, center2label STRING, rating DOUBLE, "
        "rating_count DOUBLE, ratingta DOUBLE, ratingta_count DOUBLE, price DOUBLE, offer INT, "
        "offer_cat STRING, scarce_room INT, year INT, month INT, weekend INT, holiday INT, nnights INT"
    ),
    "car_ads": (
        "ad_id BIGINT, area STRING, posted_date DATE, name STRING, pricestr STRING, price DOUBLE, "
        "year INT, odometer DOUBLE, condition STRING, cylinders STRING, drive STRING, fuel STRING, "
        "paint_color STRING, size STRING, transmission STRING, type STRING, dealer INT"
    ),
    "pool_sales": (
        "sale_id BIGINT, site_code STRING, sold_at TIMESTAMP_NTZ, ticket_type STRING, channel STRING, "
        "quantity INT, unit_price DOUBLE, ingested_at TIMESTAMP_NTZ"
    ),
    "team_games": (
        "team_id BIGINT, team STRING, season INT, gameno INT, points DOUBLE, goals_for INT, "
        "goals_against INT, manager_change INT"
    ),
    "public_holidays": "holiday_date DATE, holiday_name STRING, calendar STRING",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``, with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
