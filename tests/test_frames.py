"""The first rows of each group, on small invented rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from salelift.operators import frames


def test_top_per_group(spark):
    df = spark.createDataFrame([(g, v) for g in (1, 2) for v in range(10)], "g int, v int")
    top = frames.top_per_group(df, "g", [F.col("v").desc()], 3)
    assert sorted((r.g, r.v, r["rank"]) for r in top.collect()) == [
        (1, 7, 3), (1, 8, 2), (1, 9, 1), (2, 7, 3), (2, 8, 2), (2, 9, 1)]
