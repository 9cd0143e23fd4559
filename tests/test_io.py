"""Readers and writers: round trips through fresh folders."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import types as T

from salelift.sources import files, writers
from salelift.sources.schemas import PRICE_CHANGES
from tables import rows_of


def test_csv_round_trip_with_quotes_and_arrays(spark, scratch):
    df = spark.createDataFrame([(1, 'a "quoted", title', ["1", "2"]), (2, None, [])],
                               "id long, title string, tags array<string>")
    writers.write_csv(df, f"{scratch}/out")
    back = files.scan_csv(spark, f"{scratch}/out", T.StructType.fromDDL("id long, title string, tags string"))
    assert sorted(tuple(r) for r in back.collect()) == [(1, 'a "quoted", title', "1,2"), (2, None, None)]


def test_per_entity_files_read_back_with_manifest(spark, scratch):
    rows = [(10, dt.date(2020, 1, 1), 1.0, 9.99, 4.99, 49.95, 1, 1, 0, 9),
            (20, dt.date(2020, 1, 2), 2.0, 4.99, 9.99, 200.2, 2, 1, 1, 4)]
    df = spark.createDataFrame(rows, PRICE_CHANGES)
    folder = f"{scratch}/per_game"
    os.makedirs(folder)
    for app in (10, 20):
        part = df.filter(f"app_id = {app}").drop("app_id").toPandas()
        part.to_csv(f"{folder}/{app}.csv", index=False)
    with open(f"{scratch}/manifest.txt", "w") as fh:
        fh.write("﻿10.csv\n")
    schema = T.StructType([f for f in PRICE_CHANGES.fields if f.name != "app_id"])
    back = files.scan_entity_files(spark, folder, schema, manifest=f"{scratch}/manifest.txt")
    assert rows_of(back.select(*PRICE_CHANGES.names)) == rows_of(df.filter("app_id = 10"))
    listed = {r.name for r in files.list_entity_files(spark, folder).collect()}
    assert listed == {"10.csv", "20.csv"}


def test_write_per_entity_makes_one_folder_per_key(spark, scratch):
    df = spark.createDataFrame([(10, 1.0), (10, 2.0), (20, 3.0)], "app_id long, price double")
    writers.write_per_entity(df, f"{scratch}/out", key="app_id")
    assert sorted(d for d in os.listdir(f"{scratch}/out") if d.startswith("app_id=")) == ["app_id=10", "app_id=20"]


def test_keyed_json_files_become_rows(spark, scratch):
    with open(f"{scratch}/a.json", "w") as fh:
        json.dump({"10": {"total_reviews": 5}, "20": {"total_reviews": 7}}, fh)
    schema = T.StructType([T.StructField("total_reviews", T.LongType())])
    got = {tuple(r) for r in files.scan_keyed_json(spark, f"{scratch}/a.json", schema).collect()}
    assert got == {(10, 5), (20, 7)}


def test_csv_keeps_surrounding_white_space(spark, scratch):
    df = spark.createDataFrame([(" padded title ™ ",)], "title string")
    writers.write_csv(df, f"{scratch}/ws")
    back = files.scan_csv(spark, f"{scratch}/ws", T.StructType.fromDDL("title string"))
    assert back.first().title == " padded title ™ "


def test_ids_from_urls(spark):
    from salelift.functions import id_from_url

    df = spark.createDataFrame([("https://s.example.com/app/730/x/",), ("https://s.example.com/games/440",), ("https://s.example.com/app/x/",)], "url string")
    got = df.select(id_from_url("url").alias("a"), id_from_url("url", True).alias("b")).collect()
    assert [tuple(r) for r in got] == [(730, 730), (None, 440), (None, None)]
