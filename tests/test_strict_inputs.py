"""Inputs that look valid but are not, and inputs that are valid but unusual."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salelift.functions.text import parse_price, plain_number
from salelift.operators import catalog, payloads, reviews
from salelift.operators.players import csv_fields


def test_long_lines_are_parsed(spark):
    # Made-up lines far longer than any title.
    lines = [('"' + 'x""' * 50_000 + '",1,2',), ("," * 100_000,), ('"open,1,2',)]
    fields = [r.f for r in spark.createDataFrame(lines, "line string").select(csv_fields(F.col("line")).alias("f")).collect()]
    assert [f and len(f) for f in fields] == [3, 100_001, None] and fields[0][0] == 'x"' * 50_000


def test_only_whole_json_documents_are_accepted(spark):
    good = '{"10": {"success": true, "data": {"genres": [{"id": "1", "description": "Action"}]}}}'
    bodies = [good, good + " trailing", good + good, good.replace('"', "'"), good[:-2], good + "," + good,
              good + "] more", good + "} more", good + ', "11": {}', good + "], [1", good + '}, {"11": 1', f"[{good}]", f" {good}\n"]
    rows = spark.createDataFrame([(i, 10, dt.datetime(2020, 1, 1), b) for i, b in enumerate(bodies)],
                                 "fetch_id long, app_id long, fetched_at timestamp, body string")
    got = {r.fetch_id: r.status for r in payloads.parse_app_details(rows).collect()}
    assert got == {i: "accepted" if i in (0, len(bodies) - 1) else "failed" for i in range(len(bodies))}


def test_numbers_that_only_a_cast_accepts(spark):
    row = spark.createDataFrame([("nan", "5d", "$9.99", " 12.0 ", "")], "a string, b string, c string, d string, e string")
    assert list(row.select(plain_number("a"), parse_price("b"), parse_price("c"), plain_number("d"), plain_number("e")).first()) == [
        None, None, 9.99, 12.0, None]


def test_repeated_genres_count_once_and_unnamed_ones_drop_out(spark):
    paid = spark.createDataFrame([(1, 5.0)], "id long, price double")
    tags = spark.createDataFrame([(1, ["7", " 7", "8", "9"])], "app_id long, genres array<string>")
    names = spark.createDataFrame([("7", "Puzzle"), ("7 ", "Puzzle"), ("8", None)], "id string, name string")
    assert [tuple(r) for r in catalog.genre_rows(paid, tags, names).collect()] == [("Puzzle", 5.0)]


def test_cutoff_does_not_follow_the_session_zone(spark):
    columns = ("review_id long, app_id long, author_id long, language string, review string, voted_up boolean, votes_up int, "
               "playtime_at_review long, store_purchase boolean, received_for_free boolean, written_during_early_access boolean, "
               "created_at timestamp, updated_at timestamp, ingested_at timestamp")
    at = dt.datetime(2018, 7, 1, 3, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(1, 1, 1, "english", "Nice", True, 0, 5, True, False, False, at, at, at)], columns)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert reviews.snapshot_at(log).first().total_reviews == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
