"""Jobs over the review log: snapshots, as-of totals, distinct reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from salelift.functions.text import plain_number
from salelift.operators import reviews as ops
from salelift.operators.prices import price_changes
from salelift.session import reuse
from salelift.sources.tables import read_table
from salelift.sources.writers import write_per_entity

DEFAULT_CUTOFF = "2018-07-01 00:00:00"


def review_log_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative review totals per game and UTC day, from the raw review log."""
    return ops.review_log_snapshots(read_table(spark, data_dir, "game_reviews"))


def review_snapshot_from_log(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every reviewed game's totals as they stood at ``cutoff`` (UTC), from the log."""
    return ops.snapshot_at(read_table(spark, data_dir, "game_reviews"), cutoff)


def changes_with_review_totals(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Detected price changes with review totals as of 00:00 UTC of each change date.

    The result has the shape of a received change log: owners as a number and discount
    as the new price in percent of the old.
    """
    changes = price_changes(history).select(
        "app_id", "date", plain_number("owners").alias("owners"), "price", "price_change_to",
        F.col("price_ratio_pct").alias("discount"))
    return ops.as_of_totals(changes, ops.cutoff_day_snapshots(reviews))


def review_totals_at_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detected price change with the game's review totals at the start of its date."""
    return changes_with_review_totals(read_table(spark, data_dir, "price_history"),
                                      read_table(spark, data_dir, "game_reviews"))


def write_changes_with_reviews(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write one change-with-reviews file per game under ``out_dir/app_id=<id>/``."""
    write_per_entity(review_totals_at_changes(spark, data_dir), out_dir, key="app_id")


def approx_reviewers_per_game(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                              exact_below: int = 200) -> DataFrame:
    """Rows and (approximately) distinct reviewers per game, for very large logs.

    One aggregate per game merges HyperLogLog++ sketches (rsd 1%), so a game with a huge
    share of the log never gathers its authors in one task.  Games whose estimate is
    under ``exact_below`` get an exact count of distinct (game, author) pairs instead.
    """
    reviews = read_table(spark, data_dir, "game_reviews").select("app_id", "author_id")
    est = reuse(reviews.groupBy("app_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("author_id", rsd).alias("approx")))
    small = est.filter(F.col("approx") < exact_below).select("app_id")
    exact = (reviews.join(small, "app_id", "left_semi").distinct()
             .groupBy("app_id").agg(F.count("author_id").cast("bigint").alias("exact")))
    return (est.join(exact, "app_id", "left")
            .select("app_id", "n_rows", F.coalesce("exact", "approx").cast("bigint").alias("approx_reviewers")))


from salelift.plans import sql_fragments as _q

# Price changes with review totals as of the midnight that starts each change date.
REVIEW_TOTALS_AT_CHANGES_SQL = "WITH" + _q.CHANGES_WITH_REVIEWS_CTES + "SELECT * FROM changes_with_reviews"

_COUNTED_SQL = """
counted AS (
  SELECT app_id, voted_up, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id
             ORDER BY updated_at DESC, ingested_at DESC, voted_up DESC) AS rn
    FROM game_reviews) WHERE rn = 1)"""

# Cumulative totals per game and UTC day over the counted reviews.
REVIEW_LOG_SNAPSHOTS_SQL = "WITH" + _COUNTED_SQL + """,
daily AS (
  SELECT app_id, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(created_at) / 86400000000) AS INTEGER) AS DATE) AS day,
         count(*) AS n, count(*) FILTER (WHERE voted_up) AS n_pos
  FROM counted GROUP BY 1, 2),
cum AS (
  SELECT app_id, day,
         sum(n) OVER (PARTITION BY app_id ORDER BY day) AS t,
         sum(n_pos) OVER (PARTITION BY app_id ORDER BY day) AS p
  FROM daily)
SELECT app_id, day, CAST(t AS BIGINT) AS total_reviews, CAST(p AS BIGINT) AS total_positive,
       CAST(t - p AS BIGINT) AS total_negative, CAST(floor(9 * p / t) AS INTEGER) AS review_score
FROM cum
"""

# Totals at the 2018-07-01 00:00 UTC cutoff over the counted reviews, for every reviewed game.
REVIEW_SNAPSHOT_FROM_LOG_SQL = "WITH" + _COUNTED_SQL + """,
at_cutoff AS (
  SELECT app_id,
         count(*) FILTER (WHERE created_at <= TIMESTAMPTZ '2018-07-01 00:00:00+00') AS t,
         count(*) FILTER (WHERE created_at <= TIMESTAMPTZ '2018-07-01 00:00:00+00' AND voted_up) AS p
  FROM counted GROUP BY app_id),
games AS (SELECT DISTINCT app_id FROM game_reviews WHERE app_id IS NOT NULL)
SELECT g.app_id, CAST(coalesce(t, 0) AS BIGINT) AS total_reviews, CAST(coalesce(p, 0) AS BIGINT) AS total_positive,
       CAST(coalesce(t, 0) - coalesce(p, 0) AS BIGINT) AS total_negative,
       CAST(CASE WHEN coalesce(t, 0) = 0 THEN 0 ELSE floor(9 * p / t) END AS INTEGER) AS review_score
FROM games g LEFT JOIN at_cutoff a ON a.app_id = g.app_id
"""
