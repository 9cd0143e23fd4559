"""Jobs over the raw app-detail payloads: tags, dictionaries, release years, statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from salelift.operators import payloads as ops
from salelift.operators.features import multi_hot
from salelift.plans import sql_fragments as _q
from salelift.sources.tables import read_table
from salelift.sources.writers import write_csv


def parsed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_app_details(read_table(spark, data_dir, "app_details"))


def app_tag_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's genre and category ids, in payload order, from its latest accepted payload."""
    return ops.app_tags(parsed_details(spark, data_dir))


def write_app_tags(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write comma-joined genre and category lists per game as CSV."""
    write_csv(app_tag_extraction(spark, data_dir), out_dir)


def genre_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre id to name, the first name seen winning."""
    return ops.tag_dictionary(parsed_details(spark, data_dir), "genres")


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category id to name from payloads holding both lists, the first name seen winning."""
    return ops.tag_dictionary(parsed_details(spark, data_dir), "categories")


def write_dictionaries(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the genre and category dictionaries as CSV."""
    write_csv(genre_dictionary(spark, data_dir), f"{out_dir}/genres")
    write_csv(category_dictionary(spark, data_dir), f"{out_dir}/categories")


def release_year_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year of every released game."""
    return ops.release_years(parsed_details(spark, data_dir))


def write_release_years(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the release-year table as CSV."""
    write_csv(release_year_extraction(spark, data_dir), out_dir)


def payload_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches and games per payload status (retry, failed, incomplete, unreleased, accepted)."""
    return ops.status_counts(parsed_details(spark, data_dir))


def tag_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tagged game with one 0/1 column per genre (gen_ID) and category (cate_ID)."""
    return multi_hot(app_tag_extraction(spark, data_dir))


def summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_review_summaries(read_table(spark, data_dir, "review_summaries"))


def review_snapshot_2018(spark: SparkSession, data_dir: str, cutoff_date: str = "2018-07-01") -> DataFrame:
    """Service review totals per game for the 2018-07-01 cutoff, from its latest usable response."""
    return ops.review_snapshot(summaries(spark, data_dir), cutoff_date)


def write_review_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the 2018 review snapshot as CSV."""
    write_csv(review_snapshot_2018(spark, data_dir), out_dir)


def summary_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fetches and games per (cutoff date, status) of the review-summary service."""
    return (summaries(spark, data_dir).groupBy("cutoff_date", "status")
            .agg(F.countDistinct("fetch_id").cast("bigint").alias("n_fetches"),
                 F.countDistinct("app_id").cast("bigint").alias("n_apps")))


# Genre and category ids per game from the latest accepted payload.
APP_TAG_EXTRACTION_SQL = "WITH" + _q.APP_DETAIL_CTES + "SELECT app_id, genres, categories FROM game_tags"

# Genre id to the first name seen.
GENRE_DICTIONARY_SQL = "WITH" + _q.APP_DETAIL_CTES + "SELECT id, name FROM genre_dict"

# Category id to the first name seen, from payloads holding both lists.
CATEGORY_DICTIONARY_SQL = "WITH" + _q.APP_DETAIL_CTES + """,
cat_entries AS (
  SELECT a.fetched_at, a.fetch_id, r.pos,
         json_extract_string(a.entry, '$.data.categories[' || r.pos || '].id') AS id,
         json_extract_string(a.entry, '$.data.categories[' || r.pos || '].description') AS name
  FROM ad_status a,
       LATERAL (SELECT unnest(range(CAST(json_array_length(json_extract(a.entry, '$.data.categories')) AS BIGINT))) AS pos) r
  WHERE a.tag_ok AND a.has_categories)
SELECT id, arg_min(name, (fetched_at, fetch_id, pos)) AS name FROM cat_entries WHERE id IS NOT NULL GROUP BY id
"""

# Release year of every released game.
RELEASE_YEAR_EXTRACTION_SQL = "WITH" + _q.APP_DETAIL_CTES + "," + _q.RELEASE_YEAR_CTES + "SELECT * FROM release_years"

# Fetches and games per payload status.
PAYLOAD_STATUS_COUNTS_SQL = "WITH" + _q.APP_DETAIL_CTES + """
SELECT status, CAST(count(*) AS BIGINT) AS n_fetches, CAST(count(DISTINCT app_id) AS BIGINT) AS n_apps
FROM ad_status GROUP BY status
"""

# Service totals per game for the 2018-07-01 cutoff.
REVIEW_SNAPSHOT_2018_SQL = "WITH" + _q.SUMMARY_CTES + "SELECT * FROM snapshot_2018"

# Fetches and games per cutoff date and status.
SUMMARY_FETCH_STATUS_SQL = "WITH" + _q.SUMMARY_CTES + """
SELECT cutoff_date, status, CAST(count(*) AS BIGINT) AS n_fetches, CAST(count(DISTINCT app_id) AS BIGINT) AS n_apps
FROM rs_status GROUP BY cutoff_date, status
"""
