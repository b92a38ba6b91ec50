"""Choice of documents by a list of keys, without moving the texts where the list is short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A list of up to so many keys goes to every executor, where it takes about 100 MB. Longer ones are joined by shuffling.
SENT_KEYS = 3_000_000


def _sendable(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def rows_with(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose values in the columns of ``keys`` occur there. ``keys`` should be a written table, as it is counted."""
    return rows.join(_sendable(keys), keys.columns, "left_semi")


def rows_without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose values in the columns of ``keys`` do not occur there, nulls included."""
    return rows.join(_sendable(keys), keys.columns, "left_anti")
