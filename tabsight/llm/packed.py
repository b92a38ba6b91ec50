"""Keys of many documents dealt to buckets as packed arrays, a few bytes per key and one row per batch and bucket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from tabsight.llm.text_arrays import mix

PACKED = "bucket long, owners binary, counts binary, keys binary, shared binary"
VALUES = "part long, owners binary, values binary"
PACKED_ARROW = pa.schema([("bucket", pa.int64())] + [(n, pa.binary()) for n in ("owners", "counts", "keys", "shared")])


def buckets_of(spark: SparkSession) -> int:
    """Buckets into which keys are dealt: as many as the session has shuffle partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def short_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """What is left of 64-bit keys once they are packed: the bucket and 32 more bits, which tell keys apart well enough."""
    return (keys // np.uint64(buckets)).astype(np.uint32).astype(np.uint64) * np.uint64(buckets) + keys % np.uint64(buckets)


def pack(keys: np.ndarray, counts: np.ndarray, owners: np.ndarray, shared: np.ndarray, buckets: int) -> Iterator[dict]:
    """One row per bucket. ``keys`` lie owner by owner; ``shared`` ones need no owner, as several here have them."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    owner = np.repeat(np.arange(len(owners)), counts)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    others = (shared % np.uint64(buckets)).astype(np.int64)
    rank = np.argsort(others, kind="stable")
    ends = np.searchsorted(others[rank], np.arange(buckets + 1))
    for b in range(buckets):
        at, also = order[cuts[b] : cuts[b + 1]], shared[rank[ends[b] : ends[b + 1]]]
        if len(at) or len(also):
            n = np.bincount(owner[at], minlength=len(owners))
            has = np.flatnonzero(n)
            yield {
                "bucket": b,
                "owners": owners[has].tobytes(),
                "counts": n[has].astype(np.int32).tobytes(),
                "keys": (keys[at] // np.uint64(buckets)).astype(np.uint32).tobytes(),
                "shared": (also // np.uint64(buckets)).astype(np.uint32).tobytes(),
            }


def joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def repeated_here(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and these keys, each once."""
    found, run, times = np.unique(keys, return_inverse=True, return_counts=True)
    return times[run] > 1, found[times > 1]


def repeated_in(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a bucket's rows: (owner of each key, the key's 32 bits, whether another owner has it too)."""
    owners = np.repeat(joined(group["owners"], np.int64), joined(group["counts"], np.int32))
    keys, shared = joined(group["keys"], np.uint32), joined(group["shared"], np.uint32)
    every = np.sort(np.concatenate([keys, shared, shared]))  # twice: a shared key repeats by itself
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    hit = np.zeros(len(keys), bool)
    if len(twice):
        hit = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
    return owners, keys, hit


def by_owner(owners: np.ndarray, values: np.ndarray, parts: int) -> pd.DataFrame:
    """Pack values (rows of 8-byte numbers) for their owners: one row per part of the owners."""
    part = (mix(owners.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    found, cuts = np.unique(part[order], return_index=True)
    rows = np.split(order, cuts[1:]) if len(found) else []
    return pd.DataFrame({"part": found, "owners": [owners[r].tobytes() for r in rows], "values": [values[r].tobytes() for r in rows]})


def gather_values(group: pd.DataFrame) -> pd.DataFrame:
    """Of a part's rows: one row per owner with all its values."""
    owners, values = joined(group["owners"], np.int64), joined(group["values"], np.int64)
    values = values.reshape(len(owners), -1)
    order = np.argsort(owners, kind="stable")
    found, cuts = np.unique(owners[order], return_index=True)
    return pd.DataFrame({"id": found, "values": [v.tobytes() for v in np.split(values[order], cuts[1:])]})
