"""Helpers to compare query results with each other and with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from salelift.sources.schemas import TABLES


def dataset_dir(data_root: str, name: str) -> str:
    """A table folder under the test-data root; the test is skipped when it is absent."""
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{name} tables not present")
    return path


def normalise(value):
    """Comparable form of a result value: floats to 9 significant digits, instants to naive UTC."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_sort_key)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return sorted((tuple(normalise(v) for v in r) for r in con.sql(sql).fetchall()), key=_sort_key)
