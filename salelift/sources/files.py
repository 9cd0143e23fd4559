"""Readers for the file layouts the study collects: CSV exports, per-game files, JSON maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from salelift.functions import id_from_filename
from salelift.sources.named_files import file_list, json_entries, read_streams


def _csv(spark: SparkSession, split: bool):
    """Quotes are doubled; with ``split`` a file is read by several tasks, which needs one line per row."""
    return spark.read.option("header", True).option("escape", '"').option("multiLine", not split)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, split: bool = False) -> DataFrame:
    """Read quoted CSV with a header and declared types; set ``split`` only if no field holds a line break."""
    return _csv(spark, split).schema(schema).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str, split: bool = False) -> DataFrame:
    """Read CSV and infer types (costs an extra pass; prefer :func:`scan_csv`)."""
    return _csv(spark, split).option("inferSchema", True).csv(path)


def manifest_names(spark: SparkSession, manifest: str) -> list[str]:
    """The distinct file names of a manifest (one per line); blank lines, outer spaces and a byte order mark are ignored."""
    name = F.trim(F.regexp_replace("value", "^\ufeff|\r$", ""))
    return sorted(r["name"] for r in spark.read.text(manifest).select(name.alias("name")).where("name != ''").distinct().collect())


def scan_entity_files(spark: SparkSession, directory: str, schema: T.StructType,
                      manifest: str | None = None, key: str = "app_id", file_name: str | None = None) -> DataFrame:
    """Read a folder of per-game CSV files (``<id>.csv``) as one long table keyed by ``key``.

    The id is the file name up to its first dot; ``file_name`` names a column for the whole name.  With a ``manifest`` only the files it
    names are opened.  Their names pass through the driver, where Spark's file index keeps
    the path of every file that it reads in any case.
    """
    paths = directory if manifest is None else [f"{directory.rstrip('/')}/{name}" for name in manifest_names(spark, manifest)]
    rows = _csv(spark, split=False).schema(schema).csv(paths) if paths else spark.createDataFrame([], schema).withColumn("_metadata", F.struct(F.lit("").alias("file_name")))
    name = F.col("_metadata.file_name")
    return rows.select(*schema.names, id_from_filename(name).try_cast("bigint").alias(key), *([name.alias(file_name)] if file_name else []))


def list_entity_files(spark: SparkSession, directory: str) -> DataFrame:
    """List a folder as a table of (path, name, length), skipping empty files."""
    return file_list(spark, directory).where("length > 0")


def scan_keyed_json(spark: SparkSession, path: str, value_schema: T.DataType, key: str = "app_id", file_name: str | None = None) -> DataFrame:
    """Read JSON files shaped ``{"<id>": {...}, ...}`` as one row per id, in a column named ``file_name`` also the file's name.

    Tasks cut the documents into entries while reading them, so a document may be larger
    than a task's memory; the entries are parsed by Spark.  A null value gives a row of nulls.
    A document that is cut off or malformed fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path", F.element_at(F.split("path", "/"), -1).alias("name"))
    entries = read_streams(files, json_entries, "key string, value string").withColumn("value", F.from_json("value", value_schema))
    return entries.select(*([F.col("name").alias(file_name)] if file_name else []), F.col("key").try_cast("bigint").alias(key), "value.*")
