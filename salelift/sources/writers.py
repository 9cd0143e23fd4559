"""Sinks: CSV with a header, one file for small exports, one folder per game, Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from salelift.sources.named_files import write_named_files

#: CSV options for every export: a header, RFC 4180 quote escaping, and white space
#: kept as it is (Spark's writer trims it by default).
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _csv_columns(df: DataFrame) -> list[Column]:
    """CSV cannot hold arrays or maps: arrays become comma-joined text, maps JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name).cast("array<string>"), ",").alias(f.name))
        elif isinstance(f.dataType, (T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return cols


def _csv_ready(df: DataFrame) -> DataFrame:
    return df.select(*_csv_columns(df))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV part files with a header row; quotes and escapes follow RFC 4180."""
    (_csv_ready(df).write.mode(mode).options(**CSV_OPTIONS).csv(path))


def write_single_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one CSV part file.  Only for small, bounded reports: it funnels into one task."""
    write_csv(df.coalesce(1), path, mode)


def write_per_entity(df: DataFrame, path: str, key: str = "app_id", fmt: str = "csv",
                     mode: str = "overwrite") -> None:
    """Write one folder per entity (``key=<value>/``), e.g. one change file per game.

    Rows are clustered on the key first so each task writes few folders instead of
    opening a file per game per task.
    """
    out = _csv_ready(df) if fmt == "csv" else df
    writer = out.repartition(key).sortWithinPartitions(key).write.mode(mode).partitionBy(key)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def write_entity_files(df: DataFrame, folder: str, key: str = "app_id", order: list[str] | None = None) -> None:
    """Write exactly one CSV file per entity, ``<key>.csv``, with a header and its rows in the given order of columns.

    The layout that :func:`salelift.sources.files.scan_entity_files` reads.  A file is written as a
    stream, so an entity's rows need not fit in memory.
    """
    options = {name: str(value).lower() if isinstance(value, bool) else value for name, value in CSV_OPTIONS.items() if name != "header"}
    header = ",".join(f'"{name}"' if set(name) & set(',"\n') else name for name in df.columns if name != key)
    rows = df.select(F.concat(F.col(key).cast("string"), F.lit(".csv")).alias("name"), *(order or []),
                     F.to_csv(F.struct(*_csv_columns(df.drop(key))), options).alias("content"))
    write_named_files(rows, folder, order, first=header + "\n", between="\n", last="\n")


def write_keyed_json(df: DataFrame, folder: str, name: str, key: str = "app_id") -> None:
    """Write one JSON object per value of column ``name`` into a file of that name: from each row's key to its other columns."""
    fields = F.to_json(F.struct(*(c for c in df.columns if c not in (name, key))), {"ignoreNullFields": "false"})
    entry = F.concat(F.lit('"'), F.col(key).cast("string"), F.lit('": '), fields)
    write_named_files(df.select(F.col(name).alias("name"), key, entry.alias("content")), folder, [key], first="{", between=",\n", last="}\n")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write Parquet, the format between stages (typed, columnar, pushdown-friendly)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
