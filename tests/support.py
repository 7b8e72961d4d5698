"""Helpers to compare Spark results with expected-result SQL run in DuckDB and with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATASET_TABLES = ("trip_feed", "trip_feed_typed", "trips_clean", "events")


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect rows with instants as naive wall times of the session zone (UTC in tests)."""
    columns = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            column = column.cast(T.TimestampNTZType())
        columns.append(column.alias(field.name))
    return [tuple(row) for row in df.select(*columns).collect()]


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in DATASET_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return [tuple(row) for row in con.execute(sql).fetchall()]


def _normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    parts = []
    for value in row:
        if value is None:
            parts.append((0, ""))
        elif isinstance(value, float):
            parts.append((1, f"{value:.6e}" if math.isfinite(value) else repr(value)))
        else:
            parts.append((2, repr(value)))
    return parts


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple], ordered: bool = False,
                     rel: float = 1e-9) -> None:
    """Assert two row collections are equal as multisets (or lists when ``ordered``)."""
    left = [tuple(_normal(v) for v in row) for row in actual]
    right = [tuple(_normal(v) for v in row) for row in expected]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    for index, (a, b) in enumerate(zip(left, right)):
        assert _same(a, b, rel), f"row {index} differs:\n  spark:    {a}\n  expected: {b}"
