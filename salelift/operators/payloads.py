"""Raw service payloads: app details (tags, release dates) and review summaries.

Bodies are parsed once with ``from_json`` against declared schemas; a document that is
not a JSON object of the expected shape parses to null and counts as failed.  Stored
copies of one fetch are not removed up front (that would shuffle every body): per-game
choices use ``max_by``/``min_by`` aggregates, which combine map-side and are unaffected
by copies, and counts of fetches count distinct fetch ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType

from salelift.sources.schemas import APP_DETAIL_PAYLOAD, REVIEW_SUMMARY_PAYLOAD

STATUS_ORDER = ["retry", "failed", "incomplete", "unreleased", "accepted"]


def only_document(body: str, schema: DataType) -> Column:
    """A body parsed as exactly one JSON document; null if it is none, more than one, or followed by other text.

    The parser stops after the first document, so the body is read as the inside of a list
    and must also be possible inside an object: other text could only end one of the two.
    """
    documents = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), ArrayType(schema), {"allowSingleQuotes": "false"})
    inside_object = F.json_object_keys(F.concat(F.lit('{"document":'), F.col(body), F.lit("}")))
    return F.when((F.size(documents) == 1) & (F.size(inside_object) == 1), documents[0])


def parse_app_details(details: DataFrame) -> DataFrame:
    """One row per stored fetch with its parsed entry and a ``status``.

    Status (first match): retry (null body), failed (not valid JSON or success not
    true), incomplete (no genres list), unreleased (coming soon), accepted.  ``keyed``
    tells whether the document's single top-level key is the game's id.
    """
    doc = only_document("body", APP_DETAIL_PAYLOAD)
    parsed = (details.select("fetch_id", "app_id", "fetched_at", F.col("body").isNull().alias("_null"),
                             doc.alias("_doc"))
              .select("fetch_id", "app_id", "fetched_at", "_null",
                      F.col("_doc").isNotNull().alias("valid"),
                      ((F.size(F.map_keys("_doc")) == 1)
                       & (F.map_keys("_doc")[0] == F.col("app_id").cast("string"))).alias("keyed"),
                      F.try_element_at("_doc", F.col("app_id").cast("string")).alias("entry")))
    success = F.coalesce(F.col("entry.success"), F.lit(False))
    has_genres = F.col("entry.data.genres").isNotNull()
    status = (F.when(F.col("_null"), "retry")
              .when(~F.col("valid") | ~success, "failed")
              .when(~has_genres, "incomplete")
              .when(F.coalesce(F.col("entry.data.release_date.coming_soon"), F.lit(False)), "unreleased")
              .otherwise("accepted"))
    return parsed.withColumn("status", status).drop("_null")


def tag_accepted(parsed: DataFrame):
    """Accepted for tags: valid JSON keyed by the game id, success true, a genres list."""
    return (F.col("valid") & F.coalesce(F.col("keyed"), F.lit(False))
            & F.coalesce(F.col("entry.success"), F.lit(False)) & F.col("entry.data.genres").isNotNull())


def status_counts(parsed: DataFrame) -> DataFrame:
    """Distinct fetches and distinct games per status."""
    return (parsed.groupBy("status")
            .agg(F.countDistinct("fetch_id").cast("bigint").alias("n_fetches"),
                 F.countDistinct("app_id").cast("bigint").alias("n_apps")))


def app_tags(parsed: DataFrame) -> DataFrame:
    """Genre and category ids per game, in payload order, from its latest accepted fetch."""
    ok = parsed.filter(tag_accepted(parsed))
    ids = F.struct(
        F.transform("entry.data.genres", lambda t: t["id"]).alias("genres"),
        F.coalesce(F.transform("entry.data.categories", lambda t: t["id"]),
                   F.array().cast("array<string>")).alias("categories"))
    latest = F.max_by(ids, F.struct("fetched_at", "fetch_id")).alias("t")
    return ok.groupBy("app_id").agg(latest).select("app_id", "t.genres", "t.categories")


def tag_dictionary(parsed: DataFrame, kind: str = "genres") -> DataFrame:
    """Distinct (id, name) of genres or categories; the first name seen wins.

    Genres come from every accepted payload; categories only from accepted payloads
    holding both lists.  "First" orders by fetched_at, fetch_id, then list position.
    """
    ok = parsed.filter(tag_accepted(parsed))
    if kind == "categories":
        ok = ok.filter(F.col("entry.data.categories").isNotNull())
    entries = ok.select("fetched_at", "fetch_id", F.posexplode(f"entry.data.{kind}").alias("pos", "tag"))
    first = F.min_by(F.col("tag.description"), F.struct("fetched_at", "fetch_id", "pos"))
    return (entries.filter(F.col("tag.id").isNotNull())
            .groupBy(F.col("tag.id").alias("id")).agg(first.alias("name")))


def release_years(parsed: DataFrame) -> DataFrame:
    """Release year of each released game from its latest payload with a release date.

    The year is the last space-separated token of the date text read as a whole
    number, null otherwise ('2016.03.12', 'Coming soon', '').
    """
    ok = parsed.filter(F.col("valid") & F.coalesce(F.col("keyed"), F.lit(False))
                       & F.coalesce(F.col("entry.success"), F.lit(False))
                       & F.col("entry.data.release_date").isNotNull())
    latest = F.max_by(F.col("entry.data.release_date"), F.struct("fetched_at", "fetch_id")).alias("rd")
    per_game = ok.groupBy("app_id").agg(latest)
    released = per_game.filter(~F.coalesce(F.col("rd.coming_soon"), F.lit(False)))
    token = F.substring_index(F.col("rd.date"), " ", -1)
    return released.select("app_id", token.try_cast("int").alias("year"))


def parse_review_summaries(summaries: DataFrame) -> DataFrame:
    """One row per stored fetch with its parsed response and a ``status``.

    Status (first match): retry (HTTP 429 or null body), failed (other HTTP status,
    invalid JSON, success not 1, or no query_summary object), accepted.
    """
    doc = only_document("body", REVIEW_SUMMARY_PAYLOAD)
    parsed = summaries.select("fetch_id", "app_id", "cutoff_date", "fetched_at", "http_status",
                              F.col("body").isNull().alias("_null"), doc.alias("doc"))
    parsed = parsed.withColumn("valid", F.col("doc").isNotNull())
    ok = (F.col("valid") & (F.coalesce(F.col("doc.success"), F.lit(0)) == 1)
          & F.col("doc.query_summary").isNotNull())
    status = (F.when((F.col("http_status") == 429) | F.col("_null"), "retry")
              .when((F.col("http_status") != 200) | ~ok, "failed")
              .otherwise("accepted"))
    return parsed.withColumn("status", status).drop("_null")


def review_snapshot(parsed: DataFrame, cutoff_date: str = "2018-07-01") -> DataFrame:
    """Totals and score per game from its latest usable response for ``cutoff_date``."""
    usable = parsed.filter((F.col("status") == "accepted") & (F.col("cutoff_date") == F.to_date(F.lit(cutoff_date))))
    latest = F.max_by(F.col("doc.query_summary"), F.struct("fetched_at", "fetch_id")).alias("s")
    return (usable.groupBy("app_id").agg(latest)
            .select("app_id", "s.review_score", "s.review_score_desc", "s.total_positive", "s.total_negative",
                    "s.total_reviews"))


def flatten_review_summaries(parsed: DataFrame) -> DataFrame:
    """Every accepted review-summary response as one flat row: fetch, game, cutoff date and
    the five query_summary fields (any cutoff date; see :func:`review_snapshot` for one)."""
    return (parsed.filter(F.col("status") == "accepted")
            .select("fetch_id", "app_id", "cutoff_date", "fetched_at", "doc.query_summary.review_score",
                    "doc.query_summary.review_score_desc", "doc.query_summary.total_positive",
                    "doc.query_summary.total_negative", "doc.query_summary.total_reviews"))
