"""Steps shared by the training-data operators: reading tables, stable row keys, Arrow row maps and tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from salelift.session import checkpoint_root
from salelift.sources.tables import table_path

#: Rows that a task turns into one output batch; keeps a batch of long texts within a few megabytes.
ROWS_PER_SLICE = 256
#: Spark's setting for the most bytes that it hands to a Python function at once, and its value while whole texts are passed.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 * 1024 * 1024


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as its files describe it, extra columns included."""
    return spark.read.parquet(table_path(data_dir, name))


def row_key(*columns: str) -> Column:
    """A key by content: rows equal in the first column and in all texts share it, so any operator treats them alike.

    Struct comparison takes nulls as equal, so rows without an id join too.
    """
    return F.struct(F.col(columns[0]).alias("id"), F.xxhash64(*columns).alias("content"))


def whole_text(column: str = "text") -> Column:
    """The text's UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def written(df: DataFrame, name: str) -> DataFrame:
    """Store a table that later steps read more than once, in the folder all executors share, and read it back.

    This cuts the lineage as checkpoint() does, in compressed columns.
    """
    folder = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def batches_by_size(spark: SparkSession) -> Iterator[None]:
    """Bounds the batches that jobs run inside pass to Python by size, not only by rows, so that memory does not grow with the texts.

    A bound that the session already has stays.
    """
    if spark.conf.get(BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_SETTING)


def map_slices(df: DataFrame, prepare: Callable[[], Callable], schema: str) -> DataFrame:
    """Apply a Python function to small slices of rows: it gets a list of values for each column and yields output tuples.

    ``prepare`` runs once in each task and returns that function. Output leaves slice by
    slice, so memory follows the longest texts and not the batch.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        function = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_SLICE):
                rows = list(function(*(c.to_pylist() for c in batch.slice(start, ROWS_PER_SLICE).columns)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, type=field.type) for values, field in zip(zip(*rows), arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def map_rows(df: DataFrame, prepare: Callable[[], Callable], schema: str) -> DataFrame:
    """Apply a Python function to each row's values; it yields any number of output tuples.

    ``prepare`` runs once in each task and returns that function.
    """

    def prepare_slices():
        function = prepare()
        return lambda *columns: (out for values in zip(*columns) for out in function(*values))

    return map_slices(df, prepare_slices, schema)


def map_stream(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply a Python function to each partition's rows in their order, as one stream of tuples."""
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        rows = (row for batch in batches for start in range(0, batch.num_rows, ROWS_PER_SLICE)
                for row in zip(*(c.to_pylist() for c in batch.slice(start, ROWS_PER_SLICE).columns)))
        for out in batched(function(rows), ROWS_PER_SLICE):
            yield pa.RecordBatch.from_arrays([pa.array(values, type=field.type) for values, field in zip(zip(*out), arrow)], schema=arrow)

    return df.mapInArrow(run, schema)
