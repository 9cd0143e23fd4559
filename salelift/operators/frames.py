"""Ranked rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``order``, ranked from 1.

    ``row_number`` with a rank filter plans as a window group limit: each task keeps only
    its own top ``k`` per group before the shuffle, so a large group is never moved whole.
    """
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col(name) <= k)
