"""Sale-episode jobs: step-0 timeline, step-1 episodes, record lows, and the daily variant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salelift.operators import episodes as ops
from salelift.plans.reviews import changes_with_review_totals
from salelift.plans import sql_fragments as q
from salelift.sources.tables import read_table
from salelift.sources.writers import write_parquet, write_per_entity


def change_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The step-0 timeline over the received change log."""
    return ops.change_timeline(read_table(spark, data_dir, "price_changes"))


def write_change_timeline(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Drop incomplete rows, build the step-0 timeline and write it as Parquet."""
    write_parquet(change_timeline(spark, data_dir), out_dir)


def sale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-1 sale episodes with review gains, daily rates and record-low flags."""
    return ops.sale_episodes(ops.change_timeline(read_table(spark, data_dir, "price_changes")))


def write_sale_episodes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the step-1 episode table as Parquet."""
    write_parquet(sale_episodes(spark, data_dir), out_dir)


DAILY_EPISODE_COLUMNS = ["app_id", "index", "date", "discount", "sale_price", "raw_price", "total_increase",
                         "days_increase", "total_normal", "days_normal", "total_increase_rate",
                         "total_normal_rate", "sale_price_scale", "historical_low"]


def daily_episode_stages(history: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three stages of the episode job from raw inputs: change log with review totals,
    step-0 timeline and step-1 episodes."""
    changes = changes_with_review_totals(history, reviews)
    timeline = ops.change_timeline(changes)
    return changes, timeline, ops.sale_episodes(timeline)


def daily_sale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale episodes computed from daily scraped prices and the raw review log."""
    _, _, episodes = daily_episode_stages(read_table(spark, data_dir, "price_history"),
                                          read_table(spark, data_dir, "game_reviews"))
    return episodes.select(*DAILY_EPISODE_COLUMNS)


def write_daily_sale_episodes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the per-game change logs, then the step-0 and step-1 tables, under ``out_dir``."""
    changes, timeline, episodes = daily_episode_stages(read_table(spark, data_dir, "price_history"),
                                                       read_table(spark, data_dir, "game_reviews"))
    write_per_entity(changes, f"{out_dir}/changes", key="app_id")
    # Later stages read the written change log, which also cuts the lineage.
    written = spark.read.option("header", True).option("escape", '"').schema(changes.schema).csv(f"{out_dir}/changes")
    timeline = ops.change_timeline(written)
    write_parquet(timeline, f"{out_dir}/step0")
    write_parquet(ops.sale_episodes(spark.read.parquet(f"{out_dir}/step0")), f"{out_dir}/step1")


def record_low_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes whose sale price is strictly below every earlier sale price of the game."""
    return ops.record_lows(sale_episodes(spark, data_dir))


def first_episode_per_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first episode of each distinct sale price per game."""
    return ops.first_per_sale_price(sale_episodes(spark, data_dir))


CHANGE_TIMELINE_SQL = "WITH" + q.TIMELINE_CTES.format(src="price_changes") + "SELECT * FROM timeline"

SALE_EPISODES_SQL = ("WITH" + q.TIMELINE_CTES.format(src="price_changes") + "," + q.EPISODE_CTES
                     + "SELECT * FROM episodes")

RECORD_LOW_SALE_PRICES_SQL = ("WITH" + q.TIMELINE_CTES.format(src="price_changes") + "," + q.EPISODE_CTES + """
SELECT app_id, index, date, sale_price,
       CAST(row_number() OVER (PARTITION BY app_id ORDER BY index) AS INTEGER) AS rank
FROM episodes WHERE historical_low = 1
""")

FIRST_EPISODE_PER_SALE_PRICE_SQL = ("WITH" + q.TIMELINE_CTES.format(src="price_changes") + "," + q.EPISODE_CTES + """
SELECT app_id, sale_price, arg_min(index, index) AS index, arg_min(date, index) AS date
FROM episodes GROUP BY app_id, sale_price
""")

DAILY_SALE_EPISODES_SQL = ("WITH" + q.CHANGES_WITH_REVIEWS_CTES + "," + q.TIMELINE_CTES.format(src="changes_with_reviews")
                           + "," + q.EPISODE_CTES + """
SELECT app_id, index, date, discount, sale_price, raw_price, total_increase, days_increase, total_normal,
       days_normal, total_increase_rate, total_normal_rate, sale_price_scale, historical_low
FROM episodes
""")
