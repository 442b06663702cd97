"""Helpers to compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

SOURCE_TABLES = ("air_order", "air_order_leg", "flight_search_log", "airport_info", "report_kv")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB with the folder's tables registered as views."""
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _key(t: tuple):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i}: {a} != {e}"
