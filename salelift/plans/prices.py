"""Jobs over the daily scraped price histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from salelift.functions import date_to_epoch, url_for_id
from salelift.operators import prices as ops
from salelift.operators.profiling import change_log_rule_counts
from salelift.plans import sql_fragments as _q
from salelift.sources.tables import read_table
from salelift.sources.writers import write_per_entity

REVIEW_ENDPOINT = "https://store.example.com/appreviews/{app_id}"


def price_change_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's daily prices turned into a change log dated on the last day of the old price."""
    return ops.price_changes(read_table(spark, data_dir, "price_history"))


def write_price_change_files(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write one change file (CSV with header) per game under ``out_dir/app_id=<id>/``."""
    write_per_entity(price_change_extraction(spark, data_dir), out_dir, key="app_id")


def daily_price_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily scraped prices with exact duplicate rows removed."""
    return ops.distinct_daily_rows(read_table(spark, data_dir, "price_history"))


def price_history_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: collected rows, distinct days, day span, all-null days and late scrapes."""
    return ops.history_inventory(read_table(spark, data_dir, "price_history"))


def game_timeline_preview(spark: SparkSession, data_dir: str, app_id: int | None = None, n: int = 20) -> DataFrame:
    """The first ``n`` detected price changes of one game, in date order.

    Without ``app_id`` the game with the smallest id in the history is shown.  The id
    filter sits on the window's partition key, so Catalyst pushes it into the scan.
    """
    history = read_table(spark, data_dir, "price_history")
    if app_id is None:
        target = F.col("app_id") == history.select(F.min("app_id")).scalar()
    else:
        target = F.col("app_id") == F.lit(app_id).cast("bigint")
    changes = ops.price_changes(history.filter(target))
    return changes.orderBy("date").limit(int(n))


def review_request_table(spark: SparkSession, data_dir: str, template: str = REVIEW_ENDPOINT) -> DataFrame:
    """One review-totals request per detected price change, for an outside fetcher.

    ``end_date`` is the epoch second of 00:00 UTC of the change date, so the service
    returns totals as they stood when that day began.
    """
    changes = price_change_extraction(spark, data_dir).select("app_id", "date")
    end = date_to_epoch("date")
    params = F.create_map(
        F.lit("json"), F.lit("1"),
        F.lit("num_per_page"), F.lit("0"),
        F.lit("language"), F.lit("all"),
        F.lit("purchase_type"), F.lit("all"),
        F.lit("filter_offtopic_activity"), F.lit("0"),
        F.lit("start_date"), F.lit("1"),
        F.lit("end_date"), end.cast("string"),
        F.lit("date_range_type"), F.lit("include"),
    )
    return changes.select("app_id", "date", end.alias("end_date"), url_for_id(template, "app_id").alias("url"),
                          params.alias("params"))


def change_log_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the received change log breaking each data rule, every rule listed."""
    return change_log_rule_counts(read_table(spark, data_dir, "price_changes"))


def price_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each game's latest price compares with its whole price history, to buy now or wait."""
    return ops.price_standing(read_table(spark, data_dir, "price_history"))


# Latest scrape per game and day, then rows whose next day's price differs.
PRICE_CHANGE_EXTRACTION_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, date
           ORDER BY scraped_at DESC, price DESC NULLS LAST, owners DESC NULLS LAST) AS rn
  FROM price_history),
daily AS (SELECT app_id, date, owners, price FROM ranked WHERE rn = 1),
nxt AS (SELECT *, lead(price) OVER (PARTITION BY app_id ORDER BY date) AS price_change_to FROM daily)
SELECT app_id, date, owners, price, price_change_to,
       round(100.0 * price_change_to / NULLIF(price, 0), 2) AS price_ratio_pct,
       CAST(round(100.0 * (price - price_change_to) / NULLIF(price, 0)) AS INTEGER) AS discount
FROM nxt
WHERE price IS NOT NULL AND price_change_to IS NOT NULL AND price <> price_change_to
"""

# Distinct full rows of the daily prices.
DAILY_PRICE_DEDUP_SQL = "SELECT DISTINCT * FROM price_history"

# Per-game inventory of the collected histories.
PRICE_HISTORY_INVENTORY_SQL = """
WITH per_day AS (
  SELECT app_id, date, count(*) AS n,
         count(*) FILTER (WHERE scraped_at > CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 7 DAY) AS n_late,
         bool_or(price IS NOT NULL) AS has_price
  FROM price_history GROUP BY app_id, date)
SELECT app_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(date) AS BIGINT) AS n_days,
       min(date) AS first_date, max(date) AS last_date,
       CAST(count(*) FILTER (WHERE NOT has_price) AS BIGINT) AS n_null_price,
       CAST(sum(n_late) AS BIGINT) AS n_late
FROM per_day GROUP BY app_id
"""

# The first twenty changes of the game with the smallest id.
GAME_TIMELINE_PREVIEW_SQL = "WITH" + _q.PRICE_CHANGE_CTES + """
SELECT * FROM changes WHERE app_id = (SELECT min(app_id) FROM price_history) ORDER BY date LIMIT 20
"""

# One review-totals request per change.
REVIEW_REQUEST_TABLE_SQL = "WITH" + _q.PRICE_CHANGE_CTES + """
SELECT app_id, date, CAST(epoch(CAST(date AS TIMESTAMP)) AS BIGINT) AS end_date,
       'https://store.example.com/appreviews/' || CAST(app_id AS VARCHAR) AS url,
       MAP {'json': '1', 'num_per_page': '0', 'language': 'all', 'purchase_type': 'all',
            'filter_offtopic_activity': '0', 'start_date': '1',
            'end_date': CAST(CAST(epoch(CAST(date AS TIMESTAMP)) AS BIGINT) AS VARCHAR),
            'date_range_type': 'include'} AS params
FROM changes
"""

# Rows breaking each rule of the received change log.
CHANGE_LOG_VIOLATIONS_SQL = """
WITH c AS (
  SELECT *, lag(total_reviews) OVER w AS prev_total, lag(price_change_to) OVER w AS prev_to
  FROM price_changes WINDOW w AS (PARTITION BY app_id ORDER BY date)),
n AS (
  SELECT count(*) FILTER (WHERE price = 0) AS zero_old_price,
         count(*) FILTER (WHERE owners IS NULL) AS missing_owners,
         count(*) FILTER (WHERE owners <> floor(owners)) AS fractional_owners,
         count(*) FILTER (WHERE total_reviews = 0) AS no_reviews,
         count(*) FILTER (WHERE total_positive + total_negative <> total_reviews) AS totals_mismatch,
         count(*) FILTER (WHERE total_reviews < prev_total) AS reviews_decrease,
         count(*) FILTER (WHERE price <> prev_to) AS chain_break,
         count(*) FILTER (WHERE price <> price_change_to
                          AND round(100.0 * (price - price_change_to) / NULLIF(price, 0)) = 0) AS tiny_move
  FROM c)
SELECT rule, CAST(n AS BIGINT) AS n FROM n UNPIVOT (n FOR rule IN (zero_old_price, missing_owners, fractional_owners,
  no_reviews, totals_mismatch, reviews_decrease, chain_break, tiny_move))
"""

# Each game's days beside its latest price.
PRICE_STANDING_SQL = "WITH" + _q.PRICE_CHANGE_CTES + """,
days AS (SELECT *, last_value(price) OVER (PARTITION BY app_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS latest,
                min(price) OVER (PARTITION BY app_id) AS lowest
         FROM ph_daily WHERE price IS NOT NULL)
SELECT app_id, count(*) AS n_days, max(date) AS last_date, any_value(latest) AS price, any_value(lowest) AS lowest_price,
       max(date) FILTER (price = lowest) AS lowest_date, count(*) FILTER (price <= latest) / count(*) AS share_at_or_below,
       max(date) FILTER (price < latest) AS last_cheaper_date
FROM days GROUP BY app_id
"""
