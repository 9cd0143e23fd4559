"""Column functions on small invented values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from salelift import functions as sf
from salelift.sources import files


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


def test_price_arithmetic(spark):
    schema = "old double, new double"
    assert _one(spark, sf.price_ratio_pct("old", "new"), schema, (9.99, 4.99)) == 49.95
    assert _one(spark, sf.discount_pct("old", "new"), schema, (10.0, 12.5)) == -25
    assert _one(spark, sf.discount_pct("old", "new"), schema, (0.0, 1.0)) is None
    assert _one(spark, sf.discount_pct("old", "new"), schema, (10.0, 9.95)) == 1     # half a percent off rounds to 1
    assert _one(spark, sf.price_band("old"), schema, (9.99, 0.0)) == 0
    assert _one(spark, sf.price_band("old"), schema, (10.0, 0.0)) == 1


def test_rates_and_effects(spark):
    row = (30, 10, 2.0, 1.5)
    schema = "gain long, days int, a double, b double"
    assert _one(spark, sf.daily_rate("gain", "days"), schema, row) == 3.0
    assert _one(spark, sf.daily_rate("gain", F.lit(0)), schema, row) is None
    lo, hi = sf.sale_effects("a", "b")
    assert _one(spark, lo, schema, row) == 0.5 and _one(spark, hi, schema, row) == 3.5


def test_utc_day_and_midnight_ignore_the_session_zone(spark):
    schema = "ts timestamp, d date"
    row = (dt.datetime(2020, 1, 1, 23, 30), dt.date(2020, 1, 2))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ts = spark.createDataFrame([row], schema).select(F.unix_micros("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert _one(spark, sf.utc_day("ts"), schema, row) == dt.date(2020, 1, 1)
    assert _one(spark, F.unix_seconds(sf.midnight_utc("d")), schema, row) == 1577923200
    assert _one(spark, sf.date_to_epoch("d"), schema, row) == 1577923200
    assert _one(spark, sf.year_of("d"), schema, row) == 2020
    assert ts is not None


def test_text_helpers(spark):
    schema = "t string"
    assert _one(spark, sf.parse_count("t"), schema, ("1,234,567",)) == 1234567
    assert _one(spark, sf.parse_count("t"), schema, ("12.5",)) is None
    assert _one(spark, sf.parse_price("t"), schema, ("$9.99",)) == 9.99
    assert _one(spark, sf.parse_price("t"), schema, ("Free",)) is None
    assert _one(spark, sf.id_from_filename("t"), schema, ("107800.csv",)) == "107800"
    assert _one(spark, sf.url_for_id("https://x.example.com/a/{app_id}/b", F.lit(5)), schema, ("x",)) == \
        "https://x.example.com/a/5/b"


def test_hash_bucket_is_md5_prefix_mod_100(spark):
    import hashlib

    got = _one(spark, sf.hash_bucket_pct(1339, "a", "b"), "a long, b int", (2000010, 3))
    assert got == int(hashlib.md5(b"1339:2000010:3").hexdigest()[:8], 16) % 100


def test_inferred_csv_reader(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as fh:
        fh.write('id,price,title\n1,9.99,"a, b"\n2,0.5,c\n')
    df = files.scan_csv_inferred(spark, f"{scratch}/t.csv")
    assert dict(df.dtypes) == {"id": "int", "price": "double", "title": "string"}
    assert sorted(tuple(r) for r in df.collect()) == [(1, 9.99, "a, b"), (2, 0.5, "c")]
    assert isinstance(df.schema["id"].dataType, T.IntegerType)
