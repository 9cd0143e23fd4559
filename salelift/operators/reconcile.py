"""Key-set reconciliation: what is missing, pending or present on one side only.

All of these are anti, semi or full-outer joins on distinct keys; no key list is ever
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from salelift.session import reuse
from salelift.sources.named_files import content_hashes, file_list, read_streams


def distinct_keys(df: DataFrame, col: str, name: str = "app_id") -> DataFrame:
    return df.select(F.col(col).alias(name)).filter(F.col(name).isNotNull()).distinct()


def pending_keys(wanted: DataFrame, done: DataFrame, key: str = "app_id") -> DataFrame:
    """Keys of ``wanted`` with no row in ``done`` (left anti join)."""
    return wanted.join(done.select(key), key, "left_anti")


def missing_keys(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Distinct set difference (EXCEPT DISTINCT) of two one-column key sets."""
    return expected.subtract(actual)


def reconcile_keys(source: DataFrame, output: DataFrame, key: str = "app_id") -> DataFrame:
    """Keys present on exactly one side, with ``side`` 'source_only' or 'output_only'."""
    s = source.select(key, F.lit(True).alias("_s"))
    o = output.select(key, F.lit(True).alias("_o"))
    both = s.join(o, key, "full_outer")
    side = F.when(F.col("_o").isNull(), "source_only").when(F.col("_s").isNull(), "output_only")
    return both.select(key, side.alias("side")).filter(F.col("side").isNotNull())


def duplicate_files(spark: SparkSession, directory: str) -> DataFrame:
    """Every member of each group of byte-identical files in a folder, empty files included; none is kept as the original.

    Columns: file_name, n_bytes, content_hash (SHA-256 in hex) and group_size.  Files are
    first compared by length: only those whose length occurs twice are opened, and hashed as
    streams.
    """
    files = file_list(spark, directory)
    lengths = files.groupBy("length").count().where("count > 1").select("length")
    alike = files.join(lengths, "length", "left_semi").repartition("name")
    hashed = reuse(read_streams(alike, content_hashes, "n_bytes bigint, content_hash string").withColumnRenamed("name", "file_name"))
    groups = hashed.groupBy("content_hash").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return hashed.join(groups, "content_hash").select("file_name", "n_bytes", "content_hash", "group_size")
