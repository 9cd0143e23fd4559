"""Files keep their exact names and contents, and large ones are read as streams. All file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import json
import os
import tracemalloc

import pytest
from pyspark.sql import types as T

from salelift.operators.reconcile import duplicate_files
from salelift.plans import raw_files
from salelift.sources.files import scan_entity_files, scan_keyed_json
from salelift.sources.named_files import json_entries, write_named_files
from salelift.sources.writers import write_entity_files, write_keyed_json

ODD = ['a "quoted", title', "two\nlines", "two\r\nlines", " outer space ", None, "\"", ",", "é漢", "x\ry"]


def test_game_files_keep_every_field(spark, scratch):
    rows = [(10 * (i % 3), i, text, 1.0 * i) for i, text in enumerate(ODD * 3)]
    schema = T.StructType([T.StructField("app_id", T.LongType()), T.StructField("i", T.IntegerType()),
                           T.StructField("text", T.StringType()), T.StructField("price", T.DoubleType())])
    frame = spark.createDataFrame(rows, schema)
    write_entity_files(frame, f"{scratch}/games", order=["i"])
    assert sorted(os.listdir(f"{scratch}/games")) == ["0.csv", "10.csv", "20.csv"]
    with open(f"{scratch}/games/0.csv") as lines:
        assert [next(lines), next(lines)] == ["i,text,price\n", '0,"a ""quoted"", title",0.0\n']
    back = scan_entity_files(spark, f"{scratch}/games", T.StructType(schema.fields[1:]))
    assert sorted(map(tuple, back.select(*schema.names).collect()), key=str) == sorted(rows, key=str)
    write_entity_files(frame.where("app_id = 0 AND i = 0"), f"{scratch}/games")
    assert os.listdir(f"{scratch}/games").count("0.csv") == 1 and len(open(f"{scratch}/games/0.csv").readlines()) == 2


def test_only_the_manifests_files_are_read(spark, scratch):
    os.makedirs(f"{scratch}/prices")
    header = "date,Owners,event,link,color,Price,val3\n"
    for name, rows in {"10.csv": "2020-01-02,,,,,4.0,\n2020-01-01,5,,,,8.0,\n2020-01-03,,,,,,\n2020-01-04,,,,,9.0,\n", "20.old.csv": "2020-01-01,1,,,,2.0,\n2020-01-02,1,,,,3.0,\n",
                       "30.csv": "2020-01-01,1,,,,2.0,\n2020-01-02,1,,,,3.0,\n"}.items():
        with open(f"{scratch}/prices/{name}", "w") as out:
            out.write(header + rows)
    with open(f"{scratch}/manifest", "w") as out:
        out.write("﻿20.old.csv\r\n\n10.csv\n10.csv\n")
    changes = raw_files.price_changes_of_files(spark, f"{scratch}/prices", f"{scratch}/manifest")
    day = dt.date(2020, 1, 1)
    assert sorted(map(tuple, changes.collect())) == [(10, day, "5", 8.0, 4.0, 50.0, 50), (20, day, "1", 2.0, 3.0, 150.0, -50)]
    raw_files.write_price_changes_of_files(spark, f"{scratch}/prices", f"{scratch}/manifest", f"{scratch}/changes")
    assert sorted(os.listdir(f"{scratch}/changes")) == ["10.csv", "20.csv"]
    open(f"{scratch}/none", "w").close()
    assert raw_files.price_changes_of_files(spark, f"{scratch}/prices", f"{scratch}/none").count() == 0


def test_json_entries_equal_the_parsed_document():
    document = {"1": {"a": "}{\"\\ é", "b": [1, {"c": None}]}, "2": None, "3": 12, "é": "x" * 50, "5": {}, "6": -1.5e3, "7": True}
    for text in (json.dumps(document), json.dumps(document, indent=3, ensure_ascii=False), "﻿ \n" + json.dumps(document) + "\n"):
        for chunk in (1, 2, 7, 1 << 20):
            assert {k: json.loads(v) for k, v in json_entries(io.BytesIO(text.encode()), chunk)} == document
    assert list(json_entries(io.BytesIO(b" { } "))) == []
    for broken in ("", "[1]", '{"1": 2', '{"1" 2}', '{"1": 2,}', "{1: 2}", '{"1": nul}'):
        with pytest.raises(ValueError):
            list(json_entries(io.BytesIO(broken.encode())))


def test_a_document_of_a_million_ids_takes_little_memory():
    class Document(io.RawIOBase):
        """A JSON document that is made up while it is read."""

        def __init__(self):
            self.parts = (b"{" * (i == 0) + b'"%d": {"total_reviews": %d}' % (i, i) + (b"," if i < 999_999 else b"}") for i in range(1_000_000))
            self.held = b""

        def readable(self):
            return True

        def readinto(self, buffer):
            while len(self.held) < len(buffer) and (part := next(self.parts, b"")):
                self.held += part
            n = min(len(buffer), len(self.held))
            buffer[:n], self.held = self.held[:n], self.held[n:]
            return n

    tracemalloc.start()
    assert sum(1 for _ in json_entries(io.BufferedReader(Document()), 1 << 16)) == 1_000_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4_000_000


def test_keyed_documents_come_back_as_rows(spark, scratch):
    rows = [("reviews-2018-07-01-a.json", 10, 8, 'says "}{"'), ("reviews-2018-07-01-a.json", 20, None, None), ("reviews-2019-01-01.json", 10, 1, "")]
    frame = spark.createDataFrame(rows, "name string, app_id long, review_score int, review_score_desc string")
    write_keyed_json(frame, f"{scratch}/saved", "name")
    with open(f"{scratch}/saved/{rows[0][0]}") as document:
        assert json.load(document) == {"10": {"review_score": 8, "review_score_desc": 'says "}{"'}, "20": {"review_score": None, "review_score_desc": None}}
    got = raw_files.saved_review_totals(spark, f"{scratch}/saved").collect()
    assert sorted(((str(r.cutoff_date), r.app_id, r.review_score, r.review_score_desc, r.total_reviews) for r in got), key=str) == [
        ("2018-07-01", 10, 8, 'says "}{"', None), ("2018-07-01", 20, None, None, None), ("2019-01-01", 10, 1, "", None)]
    with open(f"{scratch}/saved/cut-off.json", "w") as out:
        out.write('{"10": {"review_score": 1}')
    with pytest.raises(Exception, match="cut-off.json"):
        scan_keyed_json(spark, f"{scratch}/saved/cut-off.json", T.StructType([T.StructField("review_score", T.LongType())])).collect()


def test_duplicates_are_found_without_reading_files_of_unique_length(spark, scratch):
    contents = {"1.a.json": "same", "1.b.json": "same", "2.json": "same", "3.json": "diff", "4.json": "", "5.json": "", "6.json": "alone here"}
    frame = spark.createDataFrame([(name, text or None) for name, text in contents.items()], "name string, content string")
    write_named_files(frame, f"{scratch}/files")
    with open(f"{scratch}/files/7.json", "w") as huge:
        huge.truncate(1 << 42)  # four terabytes of nothing, which could not be read in time
    got = {tuple(r) for r in duplicate_files(spark, f"{scratch}/files").collect()}
    sizes = {"same": 3, "": 2}
    assert got == {(name, len(text), hashlib.sha256(text.encode()).hexdigest(), sizes[text]) for name, text in contents.items() if text in sizes}
    assert {r.app_id for r in raw_files.duplicate_downloads(spark, f"{scratch}/files").collect()} == {1, 2, 4, 5}


def test_column_types_merge_without_losing_a_value(spark, scratch):
    os.makedirs(f"{scratch}/prices")
    files = {"1.csv": "2020-01-01,5,x,, 1,2.50,\n2020-02-30,,,,1,3.0,", "2.csv": "2020-01-01,7.25,2020-01-01,,1,-4.125,\n", "3.csv": "",
             "4.csv": "2020-01-05,123456789012345678901,9,,1,7.0,"}
    for name, rows in files.items():
        with open(f"{scratch}/prices/{name}", "w") as out:
            out.write("date,Owners,event,link,color,Price,val3\n" + rows)
    got = {r.column_name: tuple(r)[1:] for r in raw_files.price_column_types(spark, f"{scratch}/prices").collect()}
    assert got == {"date": ("text", 0, 0, 2, 1, 1, 4), "Owners": ("decimal", 2, 1, 0, 0, 1, 3), "event": ("text", 1, 0, 1, 1, 1, 3),
                   "link": ("empty", 0, 0, 0, 0, 4, 0), "color": ("text", 2, 0, 0, 1, 1, 4), "Price": ("decimal", 0, 3, 0, 0, 1, 4), "val3": ("empty", 0, 0, 0, 0, 4, 0)}
    raw_files.write_merged_prices(spark, f"{scratch}/prices", f"{scratch}/merged")
    merged = spark.read.parquet(f"{scratch}/merged")
    assert dict(merged.dtypes)["Owners"] == "decimal(23,2)" and dict(merged.dtypes)["Price"] == "decimal(4,3)"
    assert {(str(r.Owners), str(r.Price), r.color) for r in merged.collect()} == {
        ("5.00", "2.500", " 1"), ("None", "3.000", "1"), ("7.25", "-4.125", "1"), ("123456789012345678901.00", "7.000", "1")}
