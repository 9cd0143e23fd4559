"""Step-2 jobs: the sale-feature table, grouped effect reports and the reproducible split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salelift.operators import features as ops
from salelift.operators import payloads
from salelift.plans import sql_fragments as _q
from salelift.plans.episodes import sale_episodes
from salelift.session import reuse
from salelift.sources.tables import read_table
from salelift.sources.writers import write_parquet


def game_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.app_tags(payloads.parse_app_details(read_table(spark, data_dir, "app_details")))


def sale_features(spark: SparkSession, data_dir: str, with_uid: bool = True) -> DataFrame:
    """One row per real sale with start-of-sale features, effects and tag indicator columns."""
    return ops.sale_features(sale_episodes(spark, data_dir), game_tags(spark, data_dir), with_uid)


def write_sale_features(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the analysis input table as Parquet."""
    write_parquet(sale_features(spark, data_dir), out_dir)


def sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows (features and effects) without the tag columns, for grouped reports."""
    return ops.sale_rows(sale_episodes(spark, data_dir), game_tags(spark, data_dir))


def effect_by_historical_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review rates and effects of record-low sales against other sales."""
    return ops.effect_means(sale_rows(spark, data_dir), "historical_low")


def effect_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review rates and effects per year in which the sale began."""
    return ops.effect_means(sale_rows(spark, data_dir), "year")


def effect_by_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review rates and effects per review score at the start of the sale."""
    return ops.effect_means(sale_rows(spark, data_dir), "review_score")


def effect_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review rates and effects per ten-dollar band of the sale price."""
    return ops.effect_means(sale_rows(spark, data_dir), "sale_price_scale")


def effect_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review rates and effects per whole-percent discount."""
    return ops.effect_means(sale_rows(spark, data_dir), "discount")


def effect_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean effects per genre id and record-low flag."""
    return ops.effect_by_genre(sale_rows(spark, data_dir), game_tags(spark, data_dir))


def popularity_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reviews-at-sale-start per ten-dollar band of the sale price."""
    return ops.popularity_by_band(sale_rows(spark, data_dir))


def train_test_assignment(spark: SparkSession, data_dir: str, seed: int = 1339, fraction: float = 0.7) -> DataFrame:
    """Every sale-feature row assigned to training or test by a hash of its key."""
    return ops.with_split(sale_rows(spark, data_dir), seed, fraction).select("app_id", "index", "is_train")


def scaled_sale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features divided by their training-row sample deviation, without centring."""
    # Read by the deviation aggregate and by the scaling pass: materialised once.
    split = reuse(ops.with_split(sale_features(spark, data_dir, with_uid=False)))
    return ops.scaled_features(split, ops.model_feature_columns(split))


def _effect_sql(dim: str) -> str:
    return ("WITH" + _q.TIMELINE_CTES.format(src="price_changes") + "," + _q.EPISODE_CTES + "," + _q.APP_DETAIL_CTES
            + "," + _q.FEATURE_CTES + f"""
SELECT {dim}, CAST(count(*) AS BIGINT) AS n, avg(sale_increase_rate) AS avg_sale_increase_rate,
       avg(normal_increase_rate) AS avg_normal_increase_rate, avg(effect_min) AS avg_effect_min,
       avg(effect_plus) AS avg_effect_plus
FROM features GROUP BY {dim}
""")


# Plain group means of the sale and after-sale rates and both effects, per dimension.
EFFECT_BY_HISTORICAL_LOW_SQL = _effect_sql("historical_low")
EFFECT_BY_YEAR_SQL = _effect_sql("year")
EFFECT_BY_REVIEW_SCORE_SQL = _effect_sql("review_score")
EFFECT_BY_PRICE_BAND_SQL = _effect_sql("sale_price_scale")
EFFECT_BY_DISCOUNT_SQL = _effect_sql("discount")

# Mean effects per genre id and record-low flag.
EFFECT_BY_GENRE_SQL = ("WITH" + _q.TIMELINE_CTES.format(src="price_changes") + "," + _q.EPISODE_CTES + ","
                       + _q.APP_DETAIL_CTES + "," + _q.FEATURE_CTES + """
SELECT g.genre_id, f.historical_low, CAST(count(*) AS BIGINT) AS n, avg(f.effect_min) AS avg_effect_min,
       avg(f.effect_plus) AS avg_effect_plus
FROM features f JOIN (SELECT app_id, unnest(list_distinct(genres)) AS genre_id FROM game_tags) g ON g.app_id = f.app_id
GROUP BY g.genre_id, f.historical_low
""")

# Mean reviews at sale start per ten-dollar band.
POPULARITY_BY_PRICE_BAND_SQL = ("WITH" + _q.TIMELINE_CTES.format(src="price_changes") + "," + _q.EPISODE_CTES + ","
                                + _q.APP_DETAIL_CTES + "," + _q.FEATURE_CTES + """
SELECT sale_price_scale, avg(popularity) AS avg_popularity FROM features GROUP BY sale_price_scale
""")

# Reproducible 70/30 split by an MD5 bucket of the row key.
TRAIN_TEST_ASSIGNMENT_SQL = ("WITH" + _q.TIMELINE_CTES.format(src="price_changes") + "," + _q.EPISODE_CTES + ","
                             + _q.APP_DETAIL_CTES + "," + _q.FEATURE_CTES + """
SELECT app_id, index,
       (CAST('0x' || substr(md5('1339:' || CAST(app_id AS VARCHAR) || ':' || CAST(index AS VARCHAR)), 1, 8) AS BIGINT)
        % 100) < 70 AS is_train
FROM features
""")
