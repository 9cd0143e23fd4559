"""Review log: current versions, cumulative daily snapshots and as-of totals.

The log is the largest table and one game can hold a large share of it, so nothing here
windows over raw reviews of a game.  Reviews are first reduced by ``review_id`` (an
evenly spread key), then counted per (game, day) with map-side combining, and only those
per-day counts - bounded by the number of days - are windowed per game.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from salelift.functions import midnight_utc, utc_day

REVIEW_COLUMNS = [
    "review_id", "app_id", "author_id", "language", "review", "voted_up", "votes_up",
    "playtime_at_review", "store_purchase", "received_for_free", "written_during_early_access",
    "created_at", "updated_at", "ingested_at",
]


VERSION_RANK = ["updated_at", "ingested_at", "voted_up"]


def version_rank():
    """Order in which review versions win: greatest updated_at, then greatest ingested_at,
    then voted_up true."""
    return F.struct(*[F.col(c) for c in VERSION_RANK])


def current_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per review_id: its winning version (:func:`version_rank`), with ``columns``."""
    cols = [c for c in (columns or REVIEW_COLUMNS) if c != "review_id"]
    # Remaining ties are broken on the kept columns only, so the scan still reads no
    # more columns than the caller asked for.  The values compared are those kept: each
    # row, with its text, is carried once.
    best = F.max(F.struct(version_rank().alias("rank"), *[F.col(c) for c in cols if c not in VERSION_RANK])).alias("w")
    return reviews.groupBy("review_id").agg(best).select(
        "review_id", *[F.col(f"w.rank.{c}" if c in VERSION_RANK else f"w.{c}").alias(c) for c in cols])


def counted_reviews(reviews: DataFrame) -> DataFrame:
    """The counted reviews: one per review_id, only the fields the totals need."""
    return current_reviews(reviews, ["app_id", "voted_up", "created_at"])


def _score(pos, total):
    return F.when(total > 0, F.floor(F.lit(9) * pos / total).cast("int")).otherwise(F.lit(0))


def cumulate_daily(counts: DataFrame, day: str, keys: list[str] | None = None) -> DataFrame:
    """Running totals per game over per-day counts ``n`` and ``n_pos``."""
    w = (Window.partitionBy(*(keys or ["app_id"])).orderBy(day)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("n").over(w)
    pos = F.sum("n_pos").over(w)
    return counts.select(
        "app_id", day,
        total.cast("bigint").alias("total_reviews"),
        pos.cast("bigint").alias("total_positive"),
        (total - pos).cast("bigint").alias("total_negative"),
    ).withColumn("review_score", _score(F.col("total_positive"), F.col("total_reviews")))


def review_log_snapshots(reviews: DataFrame) -> DataFrame:
    """Cumulative totals per (game, UTC day) on days with at least one counted review."""
    daily = (counted_reviews(reviews)
             .groupBy("app_id", utc_day("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("voted_up")).alias("n_pos")))
    return cumulate_daily(daily, "day")


def snapshot_at(reviews: DataFrame, cutoff: str = "2018-07-01 00:00:00") -> DataFrame:
    """Totals of every game with any review row, as they stood at ``cutoff`` (UTC, inclusive).

    One aggregate over the counted reviews; games with no counted review up to the
    cutoff (all later, or all their rows superseded by versions under another game) get
    zeros.
    """
    instant = dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc)
    at = F.unix_micros("created_at") <= round(instant.timestamp() * 1_000_000)
    totals = (counted_reviews(reviews).groupBy("app_id")
              .agg(F.count_if(at).alias("t"), F.count_if(at & F.col("voted_up")).alias("p")))
    games = reviews.select("app_id").filter(F.col("app_id").isNotNull()).distinct()
    t = F.coalesce(F.col("t"), F.lit(0)).cast("bigint")
    p = F.coalesce(F.col("p"), F.lit(0)).cast("bigint")
    return games.join(totals, "app_id", "left").select(
        "app_id", t.alias("total_reviews"), p.alias("total_positive"), (t - p).alias("total_negative"),
        _score(p, t).alias("review_score"))


def first_cutoff_day() -> Column:
    """The first date whose 00:00 UTC includes a review: its own day if created exactly then, else the next."""
    created_day = utc_day("created_at")
    return F.when(F.col("created_at") == midnight_utc(created_day), created_day).otherwise(F.date_add(created_day, 1))


def reviews_until(reviews: DataFrame, days: DataFrame) -> DataFrame:
    """Each row of ``days`` (app_id, date) with ``until``: how many of the game's reviews were created by 00:00 UTC of that day.

    Reviews are counted per day first, then both sides meet in one running sum.
    """
    counts = reviews.groupBy("app_id", first_cutoff_day().alias("date")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("app_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = counts.withColumn("asked", F.lit(False)).unionByName(days.select("app_id", "date", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked")))
    return both.withColumn("until", F.sum("n").over(w)).where("asked").select("app_id", "date", "until")


def cutoff_day_snapshots(reviews: DataFrame) -> DataFrame:
    """Cumulative totals keyed by the first date whose 00:00 UTC cutoff includes a review.

    The as-of join below matches a change date to the latest such key at or before it.
    """
    counts = (counted_reviews(reviews)
              .groupBy("app_id", first_cutoff_day().alias("cutoff_day"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("voted_up")).alias("n_pos")))
    return cumulate_daily(counts, "cutoff_day")


def as_of_totals(events: DataFrame, snapshots: DataFrame, day: str = "date",
                 snap_day: str = "cutoff_day") -> DataFrame:
    """Backward as-of join: each event row gets the latest snapshot at or before its day.

    Implemented as a union and one window per game (no inequality join): snapshot rows
    sort before event rows on the same day, and ``last(..., ignorenulls)`` carries the
    snapshot forward as a single struct so fields never mix between snapshots.  Events
    with no earlier snapshot get zero totals.
    """
    fields = ["total_reviews", "total_positive", "total_negative", "review_score"]
    ev_cols = events.columns
    snap = snapshots.select(
        F.col("app_id"), F.col(snap_day).alias("_day"), F.lit(0).alias("_kind"),
        F.struct(*fields).alias("_snap"),
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in ev_cols if c != "app_id"])
    ev = events.select(
        F.col("app_id"), F.col(day).alias("_day"), F.lit(1).alias("_kind"),
        F.lit(None).cast(snap.schema["_snap"].dataType).alias("_snap"),
        *[F.col(c) for c in ev_cols if c != "app_id"])
    w = (Window.partitionBy("app_id").orderBy("_day", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.last("_snap", ignorenulls=True).over(w)
    joined = snap.unionByName(ev).withColumn("_carried", carried).filter(F.col("_kind") == 1)
    zero = {"total_reviews": F.lit(0).cast("bigint"), "total_positive": F.lit(0).cast("bigint"),
            "total_negative": F.lit(0).cast("bigint"), "review_score": F.lit(0)}
    return joined.select(*ev_cols, *[F.coalesce(F.col(f"_carried.{f}"), zero[f]).alias(f) for f in fields])
