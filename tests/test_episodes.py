"""Sale episodes and record lows against their definitions."""

from __future__ import annotations

import datetime as dt
import random

from salelift.operators import episodes
from salelift.sources.schemas import PRICE_CHANGES


def _elimination_survivors(prices):
    """The original search: keep the first of each sale price, then repeatedly drop rows dearer
    than their predecessor until nothing changes."""
    seen, rows = set(), []
    for i, p in enumerate(prices):
        if p not in seen:
            seen.add(p)
            rows.append((i, p))
    while True:
        kept = [rows[0]] + [b for a, b in zip(rows, rows[1:]) if not b[1] > a[1]] if rows else []
        if len(kept) == len(rows):
            return {i for i, _ in rows}
        rows = kept


def _flags(spark, prices):
    df = spark.createDataFrame([(1, i + 1, float(p)) for i, p in enumerate(prices)],
                               "app_id long, index int, sale_price double")
    return [r.f for r in df.withColumn("f", episodes.historical_low_flag(df)).orderBy("index").collect()]


def test_record_low_flags_example(spark):
    assert _flags(spark, [5, 9, 7, 6, 5, 4]) == [1, 0, 0, 0, 0, 1]


def test_record_low_equals_repeated_elimination(spark):
    rng = random.Random(3)
    for _ in range(15):
        prices = [rng.choice([1, 2, 3, 4, 5, 6]) for _ in range(rng.randint(1, 12))]
        flags = _flags(spark, prices)
        assert {i for i, f in enumerate(flags) if f == 1} == _elimination_survivors(prices)


def _changes(spark, rows):
    out = []
    for app, day, price, to, total, pos in rows:
        out.append((app, day, 1000.0, price, to, None if price == 0 else round(100 * to / price, 2),
                    total, pos, total - pos, 5))
    return spark.createDataFrame(out, PRICE_CHANGES)


def test_episode_formulas_on_a_sale_and_rise(spark):
    d = dt.date
    rows = [(1, d(2020, 1, 1), 10.0, 5.0, 100, 80),   # cut 50%
            (1, d(2020, 1, 11), 5.0, 10.0, 150, 120),  # rise: the episode
            (1, d(2020, 2, 10), 10.0, 8.0, 210, 160)]  # next change
    tl = episodes.change_timeline(_changes(spark, rows))
    (e,) = episodes.sale_episodes(tl).collect()
    assert (e["index"], e.discount, e.sale_price, e.raw_price) == (2, 50, 5.0, 10.0)
    assert (e.total_increase, e.days_increase, e.total_normal, e.days_normal) == (50, 10, 60, 30)
    assert (e.total_increase_rate, e.total_normal_rate, e.sale_price_scale, e.historical_low) == (5.0, 2.0, 0, 1)


def test_first_and_last_changes_never_anchor_an_episode(spark):
    d = dt.date
    rows = [(1, d(2020, 1, 1), 5.0, 10.0, 1, 1), (1, d(2020, 1, 5), 10.0, 20.0, 2, 1)]
    assert episodes.sale_episodes(episodes.change_timeline(_changes(spark, rows))).count() == 0


def test_zero_old_price_row_is_dropped_before_indexing(spark):
    d = dt.date
    rows = [(1, d(2020, 1, 1), 0.0, 5.0, 1, 1), (1, d(2020, 1, 2), 5.0, 4.0, 2, 1)]
    tl = episodes.change_timeline(_changes(spark, rows)).collect()
    assert [(r.date, r["index"], r.discount) for r in tl] == [(d(2020, 1, 2), 1, 20)]


def test_stepped_cuts_and_rises_form_whole_sales(spark):
    """A permanent cut, a sale in two steps down and two up, a lone rise, and a cut that is still open."""
    from salelift.operators.episodes import change_timeline, whole_sales

    prices = [(1, 20.0, 15.0, 0), (10, 15.0, 10.0, 100), (12, 10.0, 5.0, 120), (14, 5.0, 8.0, 160), (20, 8.0, 15.0, 200), (40, 15.0, 12.0, 240)]
    rows = [(7, dt.date(2020, 1, 1) + dt.timedelta(days), 1.0, old, new, 1.0, reviews, 0, 0, 5) for days, old, new, reviews in prices]
    rows += [(8, dt.date(2020, 1, 1), 1.0, 5.0, 9.0, 1.0, 0, 0, 0, 5), (8, dt.date(2020, 1, 9), 1.0, 9.0, 5.0, 1.0, 8, 0, 0, 5),
             (8, dt.date(2020, 1, 19), 1.0, 5.0, 9.5, 1.0, 28, 0, 0, 5)]
    frame = spark.createDataFrame(rows, PRICE_CHANGES)
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    assert sorted(map(tuple, whole_sales(change_timeline(frame)).collect())) == [
        (7, day(10), day(20), 2, 15.0, 5.0, 15.0, 10.0, 2.0, 8.0), (8, day(8), day(18), 1, 9.0, 5.0, 9.5, 2.0, None, None)]
