"""Catalog prices by genre: paid games, their player counts, and per-genre mean and median."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from salelift.operators.quantiles import exact_percentiles
from salelift.session import reuse

#: Genre ids left out of the genre price report (a game still counts in its other genres).
EXCLUDED_GENRES = ["51", "53", "55", "57"]

CATALOG_COLUMNS = ["id", "title", "url", "price", "discount", "popularity"]


def paid_catalog_players(catalog: DataFrame, player_counts: DataFrame) -> DataFrame:
    """Paid catalog rows (price neither null nor 0) paired with every player-count record
    of the same game; unmatched rows drop out, repeated listings or counts pair up."""
    paid = catalog.filter(F.col("price").isNotNull() & (F.col("price") != 0))
    counts = player_counts.select(F.col("app_id").alias("id"), "players")
    return paid.join(counts, "id").select(*CATALOG_COLUMNS, "players")


def genre_rows(paid: DataFrame, tags: DataFrame, dictionary: DataFrame,
               excluded: list[str] = EXCLUDED_GENRES) -> DataFrame:
    """One row per (catalog row, named genre of its game): ``name`` and ``price``.

    Ids are compared as trimmed text; a genre listed twice
    counts once; excluded ids and ids without a name drop out.  The
    dictionary join is left to AQE, which broadcasts the dictionary at its measured size
    (the genre rows are then read where they were written, never grouped by genre) or,
    for a very large dictionary, splits a skewed genre's partition of the sort-merge join.
    """
    exploded = (paid.join(tags.select(F.col("app_id").alias("id"), "genres"), "id")
                .select("price", F.explode(F.array_distinct(F.transform("genres", lambda genre: F.trim(genre)))).alias("gid"))
                .filter(~F.col("gid").isin(excluded)))
    names = dictionary.filter(F.col("name").isNotNull()).groupBy(F.trim("id").alias("gid")).agg(F.min("name").alias("name"))
    return exploded.join(names, "gid").select("name", "price")


def genre_price_stats(rows: DataFrame) -> DataFrame:
    """Mean and exact median price per genre name.

    The mean is a plain aggregate; the median comes from :func:`exact_percentiles`, so a
    genre holding most games is still spread over many tasks.
    """
    rows = reuse(rows.select("name", "price"))  # read by the mean and by the median passes
    means = rows.groupBy("name").agg(F.avg("price").alias("avg_price"))
    medians = exact_percentiles(rows, ["name"], "price", {"med_val": 0.5})
    return means.join(medians, means["name"].eqNullSafe(medians["name"]), "left").select(
        means["name"], "avg_price", "med_val")


def approx_genre_median(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and an approximate median (rank error at most n/accuracy) per genre."""
    return rows.groupBy("name").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                    F.percentile_approx("price", 0.5, accuracy).alias("approx_median"))
