"""Quality rules for documents, with lines that recur across a host's documents taken out.

Menus, notices and other page furniture show as lines, short or long, that many documents
of one host share.  Lines are normalised and hashed, and the distinct documents of each host that
hold a line are counted.  Lines above the limits are removed, and a document that loses
most of its words with them is rejected.  Everything is built-in SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salelift.llm.common import read, row_key, written

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Fewest words of a document, and the largest share of them in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: More than so many, and more than this share, of its host's documents hold a recurring line.
LINE_DOCUMENTS, LINE_SHARE = 20, 0.05
#: A document must keep this share of its words.
LEAST_KEPT = 0.5


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case with its white space evened out."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, SPACES, " "))))


def measures(docs: DataFrame) -> DataFrame:
    """Add word, symbol, repeated-line and repeated-window counts and ``base_failed`` to rows of (key, doc_id, text).

    Three-word windows are hashed and sorted beside their place; equal neighbours are the
    repeated ones, and the words under them are counted once each.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "key", "doc_id", words(F.col("text")).alias("words"), lines.alias("lines"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    hashes = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    hashed = counted.select(
        "key", "doc_id", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > 3, hashes).alias("hashes"))
    places = F.transform("hashes", lambda window, i: F.struct(window.alias("hash"), i.alias("place")))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    windows = hashed.withColumn("windows", F.when(repeats, F.sort_array(places))).drop("hashes")
    following = F.slice("windows", F.lit(2), F.greatest(F.size("windows") - 1, F.lit(0)))
    equal = F.filter(F.zip_with("windows", following, lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"]))),
                     lambda places: places.isNotNull())
    covered = F.aggregate(F.array_sort(F.array_distinct(F.flatten(equal))), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                          lambda seen, at: F.struct((seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n"), at.alias("last")),
                          lambda seen: seen["n"].cast("long"))
    return (windows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("windows")
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))))


def frequent_lines(docs: DataFrame) -> DataFrame:
    """(key, frequent, lost_words): for each document with lines above the limits, their hashes and all words in them.

    ``docs`` has key, source and text.  Equal texts count as one document, so copies of a
    document neither turn its lines into furniture nor hide that of the others.  Rows
    without a source form one host.
    """
    host, content = F.struct("source").alias("host"), F.xxhash64("text").alias("content")
    held = (docs.select("key", host, content, F.explode(F.split("text", "\n")).alias("line"))
            .select("key", "host", "content", line_hash(F.col("line")).alias("hash"), F.size(words(F.col("line"))).alias("words"))
            .where("words > 0"))
    held = written(held, "document-lines")
    hosts = docs.select(host, content).distinct().groupBy("host").agg(F.count("*").alias("documents"))
    recurring = (held.groupBy("host", "hash").agg(F.countDistinct("content").alias("holders")).where(F.col("holders") > LINE_DOCUMENTS)
                 .join(hosts, "host").where(F.col("holders") > LINE_SHARE * F.col("documents")).select("host", "hash"))
    # Repeated rows share a key: each of their lines is counted as often as one of the rows holds it.
    rows = docs.groupBy("key").agg(F.count("*").alias("rows"))
    return (held.join(recurring, ["host", "hash"]).groupBy("key").agg(F.collect_set("hash").alias("frequent"), F.sum("words").alias("lost"))
            .join(rows, "key").select("key", "frequent", (F.col("lost") / F.col("rows")).alias("lost_words")))


def judge(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, source, text): its measures, ``frequent`` lines and the verdict ``kept``.

    A null text has no words and fails, as all texts of under 50 words do.  Repeated rows
    get the same verdict.  Other columns are not read.
    """
    keyed = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", row_key("doc_id", "text"))
    rows = measures(keyed).join(frequent_lines(keyed), "key", "left")
    return rows.withColumn("kept", ~F.col("base_failed") & (
        F.col("n_words") - F.coalesce("lost_words", F.lit(0)) >= LEAST_KEPT * F.col("n_words")))


def cleaned(docs: DataFrame) -> DataFrame:
    """The kept rows of ``docs`` without their recurring lines; n_chars follows, other columns stay as they are."""
    keyed = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_key", row_key("doc_id", "_text"))
    # Stored first: a filter on the verdict would otherwise repeat all measures in its condition.
    verdicts = written(judge(docs).select(F.col("key").alias("_key"), F.col("frequent").alias("_frequent"), "kept"), "verdicts")
    verdicts = verdicts.where("kept").dropDuplicates(["_key"]).drop("kept")
    rest = F.array_join(F.filter(F.split("_text", "\n"), lambda line: ~F.array_contains("_frequent", line_hash(line))), "\n")
    changed = F.size("_frequent") > 0
    return (keyed.join(verdicts, "_key").withColumn("text", F.when(changed, rest).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
