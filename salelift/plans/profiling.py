"""Profiling and download-tracking jobs over all input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from salelift.functions import url_for_id
from salelift.operators import payloads
from salelift.operators import profiling as ops
from salelift.operators import reconcile
from salelift.plans import sql_fragments as _q
from salelift.sources.schemas import TABLES
from salelift.sources.tables import read_table, table_path

INPUT_TABLES = list(TABLES)


def _own_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with the columns its files have, which a profile must show, not those declared for it."""
    return spark.read.parquet(table_path(data_dir, name))


def table_shapes(spark: SparkSession, data_dir: str, tables: list[str] = INPUT_TABLES) -> DataFrame:
    """Row and column counts of every input table."""
    return reduce(DataFrame.unionByName, [ops.table_shape(_own_columns(spark, data_dir, t), t) for t in tables])


def null_audit(spark: SparkSession, data_dir: str, tables: list[str] = INPUT_TABLES) -> DataFrame:
    """Nulls per column of every input table, plus rows that dropping incomplete rows would lose."""
    return reduce(DataFrame.unionByName, [ops.null_audit(_own_columns(spark, data_dir, t), t) for t in tables])


def _catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.distinct_keys(read_table(spark, data_dir, "store_catalog"), "id")


def pending_review_fetches(spark: SparkSession, data_dir: str, cutoff_date: str = "2018-07-01") -> DataFrame:
    """Catalog games still lacking a usable review summary for the cutoff date."""
    parsed = payloads.parse_review_summaries(read_table(spark, data_dir, "review_summaries"))
    return reconcile.pending_keys(_catalog_ids(spark, data_dir), payloads.review_snapshot(parsed, cutoff_date))


def pending_detail_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog games whose app details were never fetched or only throttled so far."""
    done = read_table(spark, data_dir, "app_details").filter(F.col("body").isNotNull()).select("app_id")
    return reconcile.pending_keys(_catalog_ids(spark, data_dir), done)


def missing_price_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog games with no daily price history collected yet."""
    have = read_table(spark, data_dir, "price_history").select("app_id")
    return reconcile.missing_keys(read_table(spark, data_dir, "store_catalog").select(F.col("id").alias("app_id")),
                                  have)


def reconcile_review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games with daily prices but no reviews, and games with reviews but no daily prices."""
    return reconcile.reconcile_keys(reconcile.distinct_keys(read_table(spark, data_dir, "price_history"), "app_id"),
                                    reconcile.distinct_keys(read_table(spark, data_dir, "game_reviews"), "app_id"))


def _shape_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, {len(TABLES[t].names)} AS n_columns "
             f"FROM {t}" for t in INPUT_TABLES]
    return "\nUNION ALL\n".join(parts)


def _null_sql() -> str:
    parts = []
    for t in INPUT_TABLES:
        cols = TABLES[t].names
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS \"column\", CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) "
                         f"AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM {t}")
        any_null = " OR ".join(f'"{c}" IS NULL' for c in cols)
        parts.append(f"SELECT '{t}', '*', CAST(count(*) FILTER (WHERE {any_null}) AS BIGINT), "
                     f"CAST(count(*) AS BIGINT) FROM {t}")
    return "\nUNION ALL\n".join(parts)


# Row and column counts of every input table.
TABLE_SHAPES_SQL = _shape_sql()

# Nulls per column and rows with any null, per input table.
NULL_AUDIT_SQL = _null_sql()

# Catalog games without a usable 2018 review summary.
PENDING_REVIEW_FETCHES_SQL = "WITH" + _q.SUMMARY_CTES + """
SELECT DISTINCT id AS app_id FROM store_catalog c
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snapshot_2018 s WHERE s.app_id = c.id)
"""

# Catalog games with no app-detail fetch holding a body.
PENDING_DETAIL_FETCHES_SQL = """
SELECT DISTINCT id AS app_id FROM store_catalog c
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_details d WHERE d.app_id = c.id AND d.body IS NOT NULL)
"""

# Catalog ids minus price-history ids.
MISSING_PRICE_HISTORIES_SQL = "SELECT id AS app_id FROM store_catalog EXCEPT SELECT app_id FROM price_history"

# Ids present on exactly one side.
RECONCILE_REVIEW_COVERAGE_SQL = """
SELECT coalesce(s.app_id, o.app_id) AS app_id,
       CASE WHEN o.app_id IS NULL THEN 'source_only' ELSE 'output_only' END AS side
FROM (SELECT DISTINCT app_id FROM price_history WHERE app_id IS NOT NULL) s
FULL OUTER JOIN (SELECT DISTINCT app_id FROM game_reviews WHERE app_id IS NOT NULL) o ON o.app_id = s.app_id
WHERE s.app_id IS NULL OR o.app_id IS NULL
"""


def review_requests_2018(spark: SparkSession, data_dir: str,
                         template: str = "https://store.example.com/appreviews/{app_id}") -> DataFrame:
    """Request rows for the 2018-07-01 review-summary fetch of every catalog game still pending,
    so a stopped fetch resumes with exactly the missing games."""
    pending = pending_review_fetches(spark, data_dir)
    cutoff = F.lit("2018-07-01").cast("date")
    end = F.unix_date(cutoff).cast("long") * F.lit(86_400)
    params = F.create_map(
        F.lit("json"), F.lit("1"), F.lit("num_per_page"), F.lit("0"), F.lit("language"), F.lit("all"),
        F.lit("purchase_type"), F.lit("all"), F.lit("filter_offtopic_activity"), F.lit("0"),
        F.lit("start_date"), F.lit("1"), F.lit("end_date"), end.cast("string"),
        F.lit("date_range_type"), F.lit("include"))
    return pending.select("app_id", cutoff.alias("cutoff_date"), end.alias("end_date"),
                          url_for_id(template, "app_id").alias("url"), params.alias("params"))


# Requests for the games still lacking a usable 2018 summary.
REVIEW_REQUESTS_2018_SQL = "WITH" + _q.SUMMARY_CTES + """
SELECT DISTINCT id AS app_id, DATE '2018-07-01' AS cutoff_date, CAST(1530403200 AS BIGINT) AS end_date,
       'https://store.example.com/appreviews/' || CAST(id AS VARCHAR) AS url,
       MAP {'json': '1', 'num_per_page': '0', 'language': 'all', 'purchase_type': 'all',
            'filter_offtopic_activity': '0', 'start_date': '1', 'end_date': '1530403200',
            'date_range_type': 'include'} AS params
FROM store_catalog c
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snapshot_2018 s WHERE s.app_id = c.id)
"""
