"""Rules of change detection, review counting and the as-of join, on small invented rows."""

from __future__ import annotations

import datetime as dt
import random


from salelift.operators import reviews
from salelift.sources.schemas import GAME_REVIEWS, PRICE_HISTORY

D = dt.date
T = dt.datetime


def _history(spark, rows):
    full = []
    for r in rows:
        app, day, price = r[:3]
        scraped = r[3] if len(r) > 3 else T(day.year, day.month, day.day, 12)
        owners = r[4] if len(r) > 4 else "1000"
        full.append((app, day, owners, "", "", "", price, "", scraped))
    return spark.createDataFrame(full, PRICE_HISTORY)


def _review(rid, app, created, up=True, updated=None, ingested=None):
    updated = updated or created
    ingested = ingested or updated
    return (rid, app, 1, "english", "text", up, 0, 10, True, False, False, created, updated, ingested)


def test_newest_version_counts_once(spark):
    rows = [_review(1, 10, T(2020, 1, 1), up=True, updated=T(2020, 1, 1)),
            _review(1, 10, T(2020, 1, 1), up=False, updated=T(2020, 2, 1)),
            _review(2, 10, T(2020, 1, 3), up=True),
            _review(2, 10, T(2020, 1, 3), up=True)]
    snaps = reviews.review_log_snapshots(spark.createDataFrame(rows, GAME_REVIEWS)).orderBy("day").collect()
    assert [(r.day, r.total_reviews, r.total_positive, r.total_negative, r.review_score) for r in snaps] == \
        [(D(2020, 1, 1), 1, 0, 1, 0), (D(2020, 1, 3), 2, 1, 1, 4)]


def test_vote_breaks_remaining_ties(spark):
    t = T(2020, 1, 1)
    rows = [_review(1, 10, t, up=False, updated=t, ingested=t), _review(1, 10, t, up=True, updated=t, ingested=t)]
    (r,) = reviews.counted_reviews(spark.createDataFrame(rows, GAME_REVIEWS)).collect()
    assert r.voted_up is True


def test_as_of_cutoff_is_midnight_inclusive(spark):
    rows = [_review(1, 10, T(2020, 1, 2, 0, 0, 0)),      # exactly at midnight: counts on 2020-01-02
            _review(2, 10, T(2020, 1, 2, 0, 0, 1)),      # a second later: counts from 2020-01-03
            _review(3, 20, T(2020, 1, 5))]
    revs = spark.createDataFrame(rows, GAME_REVIEWS)
    events = spark.createDataFrame([(10, D(2020, 1, 1)), (10, D(2020, 1, 2)), (10, D(2020, 1, 3)), (30, D(2020, 1, 9))],
                                   "app_id long, date date")
    got = {(r.app_id, r.date): r.total_reviews
           for r in reviews.as_of_totals(events, reviews.cutoff_day_snapshots(revs)).collect()}
    assert got == {(10, D(2020, 1, 1)): 0, (10, D(2020, 1, 2)): 1, (10, D(2020, 1, 3)): 2, (30, D(2020, 1, 9)): 0}


def test_as_of_totals_equal_brute_force(spark):
    rng = random.Random(7)
    base = T(2020, 1, 1)
    rows = []
    for rid in range(400):
        created = base + dt.timedelta(seconds=rng.randrange(0, 40 * 86400))
        if rng.random() < 0.1:
            created = T(created.year, created.month, created.day)
        rows.append(_review(rid, rng.choice([10, 20, 30]), created, up=rng.random() < 0.7))
    dates = [(a, D(2020, 1, 1) + dt.timedelta(days=d)) for a in (10, 20, 30, 40) for d in range(0, 45, 3)]
    revs = spark.createDataFrame(rows, GAME_REVIEWS)
    events = spark.createDataFrame(dates, "app_id long, date date")
    got = {(r.app_id, r.date): (r.total_reviews, r.total_positive)
           for r in reviews.as_of_totals(events, reviews.cutoff_day_snapshots(revs)).collect()}
    for app, day in dates:
        cut = T(day.year, day.month, day.day)
        hits = [r for r in rows if r[1] == app and r[11] <= cut]
        assert got[(app, day)] == (len(hits), sum(1 for r in hits if r[5]))


def test_snapshot_at_cutoff_gives_zeros_for_later_reviews(spark):
    rows = [_review(1, 10, T(2019, 1, 1)), _review(2, 20, T(2017, 1, 1), up=False)]
    got = {r.app_id: (r.total_reviews, r.total_negative, r.review_score)
           for r in reviews.snapshot_at(spark.createDataFrame(rows, GAME_REVIEWS), "2018-07-01 00:00:00").collect()}
    assert got == {10: (0, 0, 0), 20: (1, 1, 0)}


def test_current_reviews_carry_each_row_once(spark):
    from salelift.operators.reviews import REVIEW_COLUMNS, current_reviews

    late, early = "TIMESTAMP'2020-01-02'", "TIMESTAMP'2020-01-01'"
    log = spark.sql(f"""
        SELECT * FROM VALUES (1L, 5L, 'old text', true, {early}, {late}), (1L, 6L, 'new text', false, {late}, {early}),
          (2L, 5L, 'up', true, {late}, {late}), (2L, 5L, 'down', false, {late}, {late}), (3L, 5L, NULL, true, {late}, {late}),
          (3L, 5L, 'known', true, {late}, {late}), (4L, NULL, NULL, NULL, NULL, NULL), (NULL, 7L, 'a', true, {early}, {early}), (NULL, 7L, 'b', true, {early}, {early})
        AS v(review_id, app_id, review, voted_up, updated_at, ingested_at)""")
    winners = current_reviews(log, [c for c in REVIEW_COLUMNS if c in log.columns])
    assert {(r.review_id, r.app_id, r.review, r.voted_up) for r in winners.collect()} == {
        (1, 6, "new text", False), (2, 5, "up", True), (3, 5, "known", True), (4, None, None, None), (None, 7, "b", True)}
    # max_by would sort and shuffle every review's text twice: as the value and within the order.
    plan = winners._jdf.queryExecution().executedPlan().toString()
    assert "partial_max(" in plan and "max_by" not in plan
