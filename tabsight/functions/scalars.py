"""Scalar Column functions: parsing, safe arithmetic, calendar parts.

All are native Spark expressions, so they stay inside whole-stage code
generation. Parsing never raises under ANSI mode: unreadable text becomes NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str) -> Column:
    """Text or number to double; unreadable text gives NULL."""
    return _c(c).try_cast("double")


def to_flag(c: Column | str) -> Column:
    """Boolean to 0/1 integer; NULL stays NULL."""
    return _c(c).cast("int")


def parse_money(c: Column | str) -> Column:
    """Money text such as ``$1,234.00``: drop ``$`` and ``,``, then read as a number."""
    return F.regexp_replace(_c(c), r"[$,]", "").try_cast("double")


def extract_number(c: Column | str, mode: str = "leading") -> Column:
    """Number inside text.

    ``leading``: the number a text starts with (``1.5 baths`` gives 1.5; ``Half-bath``
    gives NULL). ``percent``: the number before ``%`` (``95%`` gives 95; ``N/A``
    gives NULL). ``digits``: keep digits and dots only, then read.
    """
    col = _c(c)
    if mode == "leading":
        return F.regexp_extract(col, r"^\s*([0-9]+(\.[0-9]+)?)", 1).try_cast("double")
    if mode == "percent":
        return F.regexp_extract(col, r"^\s*([0-9]+(\.[0-9]+)?)\s*%", 1).try_cast("double")
    if mode == "digits":
        return F.regexp_replace(col, r"[^0-9.]", "").try_cast("double")
    raise ValueError(f"unknown mode {mode!r}")


def parse_mdy(c: Column | str) -> Column:
    """Date text in month/day/year order (``3/18/2019``); unreadable text gives NULL."""
    col = _c(c)
    return F.when(
        col.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
        F.try_to_timestamp(col, F.lit("M/d/yyyy")).cast("date"),
    )


def safe_log(c: Column | str, floor: float | None = None) -> Column:
    """Natural log; values at or below zero give NULL.

    With ``floor``, values below the floor are first raised to it (a floor of 1
    maps non-positive sales to log 0).
    """
    col = _c(c)
    if floor is not None:
        col = F.when(col < F.lit(floor), F.lit(floor)).otherwise(col)
    return F.when(col > 0, F.log(col))


def finite(c: Column | str) -> Column:
    """NaN and infinities become NULL."""
    col = _c(c)
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def row_sum(cols: Sequence[Column | str]) -> Column:
    """Sum across columns; one missing input makes the sum missing."""
    total = None
    for c in cols:
        total = _c(c) if total is None else total + _c(c)
    return total


def split_json_list(c: Column | str) -> Column:
    """A bracketed JSON list of strings as ``array<string>``.

    Commas inside quoted items stay inside the item and JSON escapes are decoded.
    A list that cannot be read gives NULL.
    """
    return F.from_json(_c(c), "array<string>", {"mode": "PERMISSIVE"})


def capwords(c: Column | str) -> Column:
    """Capitalise each word, and each hyphen-separated part of a word."""
    col = F.lower(_c(c))
    words = F.split(col, " ")
    parts = F.transform(
        words,
        lambda w: F.array_join(
            F.transform(F.split(w, "-"), lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 20))),
            "-",
        ),
    )
    return F.array_join(parts, " ")


def date_parts(c: Column | str) -> dict[str, Column]:
    """Calendar parts of a date: year, quarter, month, day, weekday (Monday = 1), weekend."""
    col = _c(c)
    weekday = F.weekday(col) + 1
    return {
        "year": F.year(col),
        "quarter": F.quarter(col),
        "month": F.month(col),
        "day": F.dayofmonth(col),
        "weekday": weekday,
        "weekend": F.when(weekday >= 6, 1).otherwise(0),
    }


# School break periods as inclusive (month, day) ranges: 16-30 May, June, July,
# 1-14 August and 21-31 December.
SCHOOL_BREAKS: tuple[tuple[tuple[int, int], tuple[int, int]], ...] = (
    ((5, 16), (5, 30)),
    ((6, 1), (7, 31)),
    ((8, 1), (8, 14)),
    ((12, 21), (12, 31)),
)


def season_flag(c: Column | str, ranges: Iterable[tuple[tuple[int, int], tuple[int, int]]] = SCHOOL_BREAKS) -> Column:
    """1 when the date falls in any inclusive (month, day) range, else 0."""
    col = _c(c)
    md = F.month(col) * 100 + F.dayofmonth(col)
    cond = None
    for (m1, d1), (m2, d2) in ranges:
        term = md.between(m1 * 100 + d1, m2 * 100 + d2)
        cond = term if cond is None else (cond | term)
    return F.when(cond, 1).otherwise(0)
