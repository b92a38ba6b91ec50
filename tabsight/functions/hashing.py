"""Seeded pseudo-random numbers derived from row keys.

Random splits and folds are decided by a hash of ``seed:key`` rather than by a
random generator, so the same row lands in the same part however the data is
partitioned, re-read or recomputed after an executor is lost. The value is the
first 15 hex digits of the MD5 digest, a 60-bit integer that any SQL engine
with ``md5`` can reproduce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int | str, *keys: Column | str) -> Column:
    """A 60-bit non-negative integer from ``md5('seed:key1:key2...')``."""
    parts = [F.lit(str(seed))] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def seeded_unit(seed: int | str, *keys: Column | str) -> Column:
    """A uniform number in [0, 1) from :func:`seeded_hash`."""
    return seeded_hash(seed, *keys).cast("double") / F.lit(float(2**HASH_BITS))
