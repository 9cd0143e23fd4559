"""Jobs over the player-count file and the store catalog: cleaning and genre price reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salelift.operators import catalog as ops
from salelift.operators import payloads
from salelift.operators import players
from salelift.plans import sql_fragments as _q
from salelift.sources.tables import read_table
from salelift.sources.writers import write_csv, write_single_csv


def clean_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned (title, players, app_id) records of the leaked player-count file."""
    return players.clean_player_counts(read_table(spark, data_dir, "player_lines"))


def write_clean_player_counts(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Skip header and blank lines, clean, and write the records as CSV with a header."""
    write_csv(clean_player_counts(spark, data_dir), out_dir)


def latest_player_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One player-count record per game: its last valid line in file order."""
    return players.latest_player_counts(read_table(spark, data_dir, "player_lines"))


def paid_catalog_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid catalog games joined to their cleaned player counts."""
    return ops.paid_catalog_players(read_table(spark, data_dir, "store_catalog"),
                                    clean_player_counts(spark, data_dir))


def write_paid_catalog_players(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the joined paid-catalog table as CSV with a header."""
    write_csv(paid_catalog_players(spark, data_dir), out_dir)


def genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(genre name, price) for every paid, counted catalog row in each named genre of its game."""
    parsed = payloads.parse_app_details(read_table(spark, data_dir, "app_details"))
    return ops.genre_rows(paid_catalog_players(spark, data_dir), payloads.app_tags(parsed),
                          payloads.tag_dictionary(parsed, "genres"))


def genre_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median price of paid games per named genre."""
    return ops.genre_price_stats(genre_rows(spark, data_dir))


def write_genre_price_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the mean report (name, avg_price) and the median report (name, med_val).

    Both come from one aggregate that is computed once and read twice.
    """
    stats = genre_price_report(spark, data_dir)
    stats.write.mode("overwrite").parquet(f"{out_dir}/_stats")
    stored = spark.read.parquet(f"{out_dir}/_stats")
    write_single_csv(stored.select("name", "avg_price"), f"{out_dir}/avg")
    write_single_csv(stored.select("name", "med_val"), f"{out_dir}/med")


def approx_genre_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts and approximate medians per named genre, for very large catalogs."""
    return ops.approx_genre_median(genre_rows(spark, data_dir))


# Distinct cleaned player-count records.
CLEAN_PLAYER_COUNTS_SQL = "WITH" + _q.PLAYER_CTES + "SELECT * FROM player_counts"

# Per game, the record of its last valid line.
LATEST_PLAYER_COUNT_SQL = "WITH" + _q.PLAYER_CTES + """
SELECT app_id, arg_max(title, line_no) AS title, arg_max(players, line_no) AS players
FROM pl_records WHERE app_id IS NOT NULL AND players IS NOT NULL GROUP BY app_id
"""

# Paid catalog games with their player counts.
PAID_CATALOG_PLAYERS_SQL = "WITH" + _q.PAID_CATALOG_CTES + "SELECT * FROM paid_catalog"

# Mean and exact median price per named genre.
GENRE_PRICE_REPORT_SQL = "WITH" + _q.GENRE_ROW_CTES + """
SELECT name, avg(price) AS avg_price, quantile_cont(price, 0.5) AS med_val FROM genre_rows GROUP BY name
"""
