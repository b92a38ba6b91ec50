"""Comparison of a Spark result with reference SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import math
import os

TABLES = [
    "rental_listings",
    "amenity_categories",
    "firm_financials",
    "hotel_offers",
    "car_ads",
    "pool_sales",
    "team_games",
    "public_holidays",
]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def assert_same_rows(spark_df, base_dir: str, sql: str, digits: int = 6, rel: float = 1e-9) -> None:
    """The Spark result and the DuckDB result hold the same multiset of rows (floats compared closely)."""
    cols, expected = duckdb_rows(base_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, (got_cols, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))

    def key(row):
        return tuple((x is None, str(_norm(x, 4))) for x in row)

    got_s = sorted(got, key=key)
    exp_s = sorted(expected, key=key)
    for g, e in zip(got_s, exp_s):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, e)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=10 ** (-digits)), (g, e)
            elif isinstance(a, list) or isinstance(b, list):
                assert len(a) == len(b), (g, e)
                for x, y in zip(a, b):
                    assert x == y if isinstance(x, str) else math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
