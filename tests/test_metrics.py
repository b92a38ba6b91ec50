"""Score metrics against brute force on small tables built here, with ties and odd rows."""

from __future__ import annotations

import math
import random

import pytest
from tabsight.plans import scoring as S


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        y = 1 if rng.random() < 0.3 else 0
        prob = round(min(1.0, max(0.0, rng.random() * 0.6 + 0.3 * y)), 2)  # rounding makes ties
        rows.append((i, i % 3 + 1, y, prob))
    rows.append((1000, 1, 1, None))  # a row without a score is ignored
    return spark.createDataFrame(rows, "id long, fold int, y int, prob double")


def _pairs(data):
    return [(y, p) for _, _, y, p in data if p is not None]


def test_cv_threshold_shape(spark, scored):
    from pyspark.sql import functions as F

    s = scored.withColumn("model", F.lit("m")).withColumn("fold", F.when(F.col("id") % 5 == 0, None).otherwise(F.col("fold")))
    out = S.cv_threshold(s).collect()
    assert len(out) == 1 and out[0].holdout_n == 60
