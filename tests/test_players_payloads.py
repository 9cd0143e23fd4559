"""Player-count lines and app-detail / review-summary payloads, on invented rows."""

from __future__ import annotations

import csv
import datetime as dt
import json

import pytest

from salelift.operators import payloads, players
from salelift.sources.schemas import APP_DETAILS, REVIEW_SUMMARIES
from tables import dataset_dir

# Invented player-count lines covering quoting, separators, blanks, a header and bad field counts.
LINES = [
    "Title,Players Estimate,App ID",
    '"Big, ""Bad"" Game","15,400",10',
    "",
    "Plain Game ™ ,1200,20",
    "Two,Fields",
    "One,Two,Three,Four",
    '"Quoted Only",,30',
    "Not Number,n/a,40",
    "Plain Game ™ ,\"1,200\",20",
    ",,",
]


def test_player_lines_parse_like_a_csv_reader(spark):
    df = spark.createDataFrame(list(enumerate(LINES, 1)), "line_no long, line string")
    got = [(r.title, r.players, r.app_id) for r in players.parsed_player_lines(df).orderBy("line_no").collect()]
    expected = []
    for fields in csv.reader(LINES[1:]):
        if len(fields) != 3:
            continue
        title, est, app = fields
        num = est.replace(",", "")
        expected.append((title, int(num) if num.strip().lstrip("+-").isdigit() else None,
                         int(app) if app.strip().lstrip("+-").isdigit() else None))
    assert got == expected


def test_clean_records_deduplicate_after_separator_removal(spark):
    df = spark.createDataFrame(list(enumerate(LINES, 1)), "line_no long, line string")
    rows = {(r.title, r.players, r.app_id) for r in players.clean_player_counts(df).collect()}
    assert ("Plain Game ™ ", 1200, 20) in rows
    assert players.clean_player_counts(df).count() == len(rows) == 5


def test_latest_record_per_game_by_line_order(spark):
    lines = [(1, "A,100,10"), (2, "B,200,10"), (3, "C,n/a,10"), (4, "D,5,20")]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = {r.app_id: (r.title, r.players) for r in players.latest_player_counts(df).collect()}
    assert got == {10: ("B", 200), 20: ("D", 5)}


def _detail(fetch, app, body, when=dt.datetime(2022, 1, 1)):
    return (fetch, app, when, body)


def _doc(app, success=True, genres=None, categories=None, release=None):
    data = {"name": "x"}
    if genres is not None:
        data["genres"] = [{"id": g, "description": f"G{g}"} for g in genres]
    if categories is not None:
        data["categories"] = [{"id": int(c), "description": f"C{c}"} for c in categories]
    if release is not None:
        data["release_date"] = release
    return json.dumps({str(app): {"success": success, "data": data}})


def test_payload_outcomes(spark):
    rows = [
        _detail(1, 10, None),
        _detail(2, 20, json.dumps({"20": {"success": False}})),
        _detail(3, 30, '{"30": {"success": true, "data": {"genres": [{"id": "1"'),
        _detail(4, 40, _doc(40, categories=["2"])),
        _detail(5, 50, _doc(50, genres=["1"], release={"coming_soon": True, "date": "Coming soon"})),
        _detail(6, 60, _doc(60, genres=["1", "23"], categories=["2", "22"])),
        _detail(7, 70, _doc(70, genres=["4"])),
        _detail(7, 70, _doc(70, genres=["4"])),
    ]
    parsed = payloads.parse_app_details(spark.createDataFrame(rows, APP_DETAILS))
    status = {r.app_id: r.status for r in parsed.collect()}
    assert status == {10: "retry", 20: "failed", 30: "failed", 40: "incomplete", 50: "unreleased",
                      60: "accepted", 70: "accepted"}
    tags = {r.app_id: (r.genres, r.categories) for r in payloads.app_tags(parsed).collect()}
    assert tags == {50: (["1"], []), 60: (["1", "23"], ["2", "22"]), 70: (["4"], [])}
    counts = {r.status: (r.n_fetches, r.n_apps) for r in payloads.status_counts(parsed).collect()}
    assert counts["accepted"] == (2, 2)


def test_dictionary_keeps_first_name_seen(spark):
    early, late = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    first = json.dumps({"10": {"success": True, "data": {"genres": [{"id": "1", "description": "Action"}]}}})
    second = json.dumps({"20": {"success": True, "data": {"genres": [{"id": "1", "description": "ACTION"}]}}})
    parsed = payloads.parse_app_details(spark.createDataFrame(
        [_detail(2, 20, second, late), _detail(1, 10, first, early)], APP_DETAILS))
    assert {(r.id, r.name) for r in payloads.tag_dictionary(parsed, "genres").collect()} == {("1", "Action")}


def test_release_year_is_last_token_as_whole_number(spark):
    dates = {10: "12 Mar, 2016", 20: "Mar 12, 2016", 30: "Mar 2016", 40: "2016.03.12", 50: "", 60: "Coming soon"}
    rows = [_detail(i, app, _doc(app, genres=["1"], release={"coming_soon": False, "date": d}))
            for i, (app, d) in enumerate(dates.items())]
    got = {r.app_id: r.year for r in payloads.release_years(
        payloads.parse_app_details(spark.createDataFrame(rows, APP_DETAILS))).collect()}
    assert got == {10: 2016, 20: 2016, 30: 2016, 40: None, 50: None, 60: None}


def test_review_summary_statuses_and_latest_usable(spark):
    ok = lambda total: json.dumps({"success": 1, "query_summary": {
        "num_reviews": 0, "review_score": 7, "review_score_desc": "Positive", "total_positive": total - 1,
        "total_negative": 1, "total_reviews": total}})
    cut = dt.date(2018, 7, 1)
    rows = [(1, 10, cut, dt.datetime(2021, 1, 1), 429, None),
            (2, 10, cut, dt.datetime(2021, 1, 2), 502, "<html>bad gateway</html>"),
            (3, 10, cut, dt.datetime(2021, 1, 3), 200, ok(5)),
            (4, 10, cut, dt.datetime(2021, 1, 4), 200, ok(9)),
            (5, 20, cut, dt.datetime(2021, 1, 1), 200, json.dumps({"success": 2})),
            (6, 30, cut, dt.datetime(2021, 1, 1), 200, ok(3)[:-5])]
    parsed = payloads.parse_review_summaries(spark.createDataFrame(rows, REVIEW_SUMMARIES))
    assert {r.fetch_id: r.status for r in parsed.collect()} == {
        1: "retry", 2: "failed", 3: "accepted", 4: "accepted", 5: "failed", 6: "failed"}
    snap = payloads.review_snapshot(parsed).collect()
    assert [(r.app_id, r.total_reviews) for r in snap] == [(10, 9)]


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_clean_counts_agree_with_a_csv_reader_on_the_file(spark, data_root, dataset):
    import os
    import pyarrow.parquet as pq

    data_dir = dataset_dir(data_root, dataset)
    lines = sorted(pq.read_table(f"{data_dir}/player_lines.parquet").to_pylist(), key=lambda r: r["line_no"])

    def whole(text):
        t = text.strip()
        return int(t) if t.lstrip("+-").isdigit() and len(t.lstrip("+-")) <= 18 else None

    expected = set()
    for row in lines:
        fields = next(csv.reader([row["line"]]), [])
        if len(fields) != 3 or [f.strip().lower() for f in fields] == [h.lower() for h in players.HEADER]:
            continue
        expected.add((fields[0], whole(fields[1].replace(",", "")), whole(fields[2])))
    got = {tuple(r) for r in players.clean_player_counts(spark.read.parquet(f"{data_dir}/player_lines.parquet"))
           .select("title", "players", "app_id").collect()}
    assert got == expected
