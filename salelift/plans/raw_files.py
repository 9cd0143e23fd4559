"""Jobs over the files as they were downloaded: per-game price CSVs, saved review statistics and duplicate downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from salelift.functions import id_from_filename
from salelift.operators import prices as ops
from salelift.operators.column_types import column_types, typed_table
from salelift.operators.reconcile import duplicate_files
from salelift.sources.files import scan_entity_files, scan_keyed_json
from salelift.sources.named_files import file_list
from salelift.sources.schemas import REVIEW_SUMMARY_PAYLOAD, TABLES
from salelift.sources.writers import write_csv, write_entity_files, write_parquet

#: Columns of a per-game daily price file, in the order of its header.
PRICE_FILE_COLUMNS = ["date", "Owners", "event", "link", "color", "Price", "val3"]
PRICE_FILE = T.StructType([field for field in TABLES["price_history"].fields if field.name not in ("app_id", "scraped_at")])


def price_changes_of_files(spark: SparkSession, folder: str, manifest: str) -> DataFrame:
    """Price changes of the games whose daily price files a manifest names.

    If a file holds a day twice, the higher price counts, then the greater owners text.
    """
    rows = scan_entity_files(spark, folder, PRICE_FILE, manifest)
    day = F.max(F.struct("price", F.nullif("owners", F.lit("")).alias("owners"))).alias("day")
    return ops.change_log(rows.groupBy("app_id", "date").agg(day).select("app_id", "date", "day.owners", "day.price"))


def write_price_changes_of_files(spark: SparkSession, folder: str, manifest: str, out_dir: str) -> None:
    """Write the price changes of a manifest's games as one file per game, ``<app_id>.csv``."""
    write_entity_files(price_changes_of_files(spark, folder, manifest), out_dir, order=["date"])


def saved_review_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Review totals and scores from JSON documents keyed by game id, with the cutoff date in their names."""
    summary = next(f.dataType for f in REVIEW_SUMMARY_PAYLOAD.fields if f.name == "query_summary")
    rows = scan_keyed_json(spark, folder, summary, file_name="file_name")
    return rows.select(F.to_date(F.regexp_extract("file_name", r"\d{4}-\d{2}-\d{2}", 0)).alias("cutoff_date"), "app_id", "review_score",
                       "review_score_desc", "total_positive", "total_negative", "total_reviews")


def write_saved_review_totals(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the flat table of saved review statistics as CSV with a header."""
    write_csv(saved_review_totals(spark, folder), out_dir)


def duplicate_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every downloaded file that has a byte-identical copy, with the game its name begins with."""
    return duplicate_files(spark, folder).select(
        "file_name", id_from_filename("file_name").try_cast("bigint").alias("app_id"), "n_bytes", "content_hash", "group_size")


def write_games_to_refetch(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the ids of the games with duplicate downloads as CSV."""
    write_csv(duplicate_downloads(spark, folder).select("app_id").distinct(), out_dir)


def _price_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All per-game price files as text, with the name of each row's file."""
    texts = T.StructType([T.StructField(name, T.StringType()) for name in PRICE_FILE_COLUMNS])
    return scan_entity_files(spark, folder, texts, file_name="file_name")


def price_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """The types of each column of the per-game price files: merged over all files, and how many files have which."""
    return column_types(_price_texts(spark, folder).drop("app_id"), file_list(spark, folder).select(F.col("name").alias("file_name")))


def write_merged_prices(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the price files of all games as one table, each column in the type that holds all its values."""
    types = {r["column_name"]: r["merged_type"] for r in price_column_types(spark, folder).collect()}
    write_parquet(typed_table(_price_texts(spark, folder).drop("file_name"), types), out_dir)
