"""Declared schemas of the raw input tables and of the JSON payloads inside them."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_HISTORY = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("owners", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("val3", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
])

PRICE_CHANGES = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("owners", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("price_change_to", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("total_reviews", T.LongType()),
    T.StructField("total_positive", T.LongType()),
    T.StructField("total_negative", T.LongType()),
    T.StructField("review_score", T.IntegerType()),
])

GAME_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("app_id", T.LongType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("review", T.StringType()),
    T.StructField("voted_up", T.BooleanType()),
    T.StructField("votes_up", T.IntegerType()),
    T.StructField("playtime_at_review", T.LongType()),
    T.StructField("store_purchase", T.BooleanType()),
    T.StructField("received_for_free", T.BooleanType()),
    T.StructField("written_during_early_access", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

REVIEW_SUMMARIES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("app_id", T.LongType()),
    T.StructField("cutoff_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

APP_DETAILS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("app_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PLAYER_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STORE_CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("discount", T.StringType()),
    T.StructField("popularity", T.StringType()),
])

STORE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

#: Every raw input table by name.
TABLES = {
    "price_history": PRICE_HISTORY,
    "price_changes": PRICE_CHANGES,
    "game_reviews": GAME_REVIEWS,
    "review_summaries": REVIEW_SUMMARIES,
    "app_details": APP_DETAILS,
    "player_lines": PLAYER_LINES,
    "store_catalog": STORE_CATALOG,
    "store_pages": STORE_PAGES,
}

_TAG = T.StructType([T.StructField("id", T.StringType()), T.StructField("description", T.StringType())])

#: One app-detail entry: ``{"<app_id>": {"success": ..., "data": {...}}}``.  Tag ids
#: are read as text so numeric ids keep their decimal digits.
APP_DETAIL_ENTRY = T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("data", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("genres", T.ArrayType(_TAG)),
        T.StructField("categories", T.ArrayType(_TAG)),
        T.StructField("release_date", T.StructType([
            T.StructField("coming_soon", T.BooleanType()),
            T.StructField("date", T.StringType()),
        ])),
    ])),
])
APP_DETAIL_PAYLOAD = T.MapType(T.StringType(), APP_DETAIL_ENTRY)

#: The review-summary service response.
REVIEW_SUMMARY_PAYLOAD = T.StructType([
    T.StructField("success", T.LongType()),
    T.StructField("query_summary", T.StructType([
        T.StructField("num_reviews", T.LongType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_score_desc", T.StringType()),
        T.StructField("total_positive", T.LongType()),
        T.StructField("total_negative", T.LongType()),
        T.StructField("total_reviews", T.LongType()),
    ])),
])
