"""Release-year cohorts of games with 2018 review totals and player counts."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, functions as F

#: Most players kept per release-year cohort (inclusive); rows above are dropped as outliers.
PLAYER_CAPS = {
    2013: 10_000_000,
    2014: 1_000_000,
    2015: 3_000_000,
    2016: 2_000_000,
    2017: 5_000_000,
    2018: 2_000_000,
    2019: 1_000_000,
}
FIRST_COHORT, LAST_COHORT = 2013, 2019

PROFILE_COLUMNS = ["players", "total_reviews", "total_positive", "total_negative", "review_score"]
COHORT_COLUMNS = ["app_id", "year", "cohort", "review_score", "total_positive", "total_negative",
                  "total_reviews", "players"]


def assign_cohort(year, low: int = FIRST_COHORT, high: int = LAST_COHORT):
    """Year clamped to [low, high]: cohorts open at both ends; null stays null."""
    y = F.col(year) if isinstance(year, str) else year
    return F.when(y.isNotNull(), F.greatest(F.lit(low), F.least(y, F.lit(high))))


def reviewed_games(years: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Games with a release year and 2018 review totals, none of them zero or null."""
    snap = snapshot.filter((F.col("total_reviews") != 0) & (F.col("total_positive") != 0)
                           & (F.col("total_negative") != 0) & (F.col("review_score") != 0))
    return years.filter(F.col("year").isNotNull()).join(
        snap.select("app_id", "review_score", "total_positive", "total_negative", "total_reviews"), "app_id")


def joined_players(years: DataFrame, snapshot: DataFrame, counts: DataFrame) -> DataFrame:
    """Reviewed games joined to player counts on app_id; a game counted twice gives two rows."""
    return reviewed_games(years, snapshot).join(counts.select("app_id", "players"), "app_id")


def with_cohorts(joined: DataFrame) -> DataFrame:
    return joined.withColumn("cohort", assign_cohort("year")).select(*COHORT_COLUMNS)


def cap_outliers(df: DataFrame, caps: dict[int, int] = PLAYER_CAPS) -> DataFrame:
    """Drop rows whose players are null or above their cohort's cap (a count equal to it stays).

    The caps are a literal map looked up per row: no join, no shuffle.
    """
    cap_map = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v).cast("bigint")) for k, v in caps.items()))
    cap = F.try_element_at(cap_map, F.col("cohort"))
    return df.filter(F.col("players").isNotNull() & (F.col("players") <= cap))
