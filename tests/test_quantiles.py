"""Exact percentiles, by value ranges, agree with Spark's percentile on
awkward groups."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from salelift.operators.quantiles import exact_percentiles

PROBS = {"p0": 0.0, "q1": 0.25, "p33": 0.33, "med": 0.5, "q3": 0.75, "p1": 1.0}


def _rows(seed):
    # A hot group with most rows and a few repeated values, tiny groups, a null group key,
    # and a group whose values are all null.
    rng = random.Random(seed)
    rows = []
    for g, n in [("hot", 3000), ("one", 1), ("two", 2), (None, 25), ("ties", 50)]:
        for _ in range(n):
            x = 7.0 if g == "ties" else rng.choice([None, float(rng.randint(-5, 20)), rng.random() * 100, 7.0])
            rows.append((g, rng.randint(1, 2), x))
    rows.append(("nulls", 1, None))
    # NaN sorts above every number in Spark; a group holding some must order them the same way.
    rows += [("nan", 1, float("nan")), ("nan", 1, 1.0), ("nan", 1, 2.0), ("nan", 1, float("nan"))]
    return rows


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


@pytest.mark.parametrize("n_ranges", [1, 4, 64])
def test_matches_spark_percentile(spark, n_ranges):
    df = spark.createDataFrame(_rows(n_ranges), "g string, k int, x double")
    mine = {(r.g, r.k): r for r in exact_percentiles(df, ["g", "k"], "x", PROBS, n_ranges=n_ranges).collect()}
    ref = {(r.g, r.k): r for r in df.filter(F.col("x").isNotNull()).groupBy("g", "k")
           .agg(*[F.percentile("x", p).alias(n) for n, p in PROBS.items()]).collect()}
    assert mine.keys() == ref.keys()
    for key, r in ref.items():
        assert all(_close(mine[key][n], r[n]) for n in PROBS), key
