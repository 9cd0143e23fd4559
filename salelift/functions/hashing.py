"""Reproducible hash splits: a row's bucket depends only on its key, never on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def hash_bucket_pct(seed, *parts) -> Column:
    """``h mod 100`` where h is the first 8 hex digits of MD5('<seed>:<part1>:<part2>...').

    The digits are read as an unsigned 32-bit integer, so the result is in 0..99 and is
    the same in every engine that implements MD5.
    """
    pieces = [F.lit(str(seed))]
    for p in parts:
        pieces += [F.lit(":"), (F.col(p) if isinstance(p, str) else p).cast("string")]
    digest = F.md5(F.concat(*pieces))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))
