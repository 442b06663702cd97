"""The source audit equals per-column counts computed one column at a time in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from skyledger import jobs
from skyledger.operators.quality import profile_table
from tests.conftest import data_root

TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _bad(column: str) -> str:
    if column in ("dep_time", "arr_time", "create_time"):
        return (
            f"NOT (length({column}) = 19 AND regexp_full_match({column}, '{TIME_RE}') "
            f"AND try_strptime({column}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
        )
    if column in ("dep_code", "arr_code", "depcity", "arrcity", "airportcode"):
        return f"NOT regexp_full_match({column}, '[A-Z]{{3}}')"
    if column == "interroute":
        return f"{column} NOT IN ('true', 'false')"
    if column == "triptype":
        return f"{column} NOT IN ('OW', 'RT', 'MP')"
    return "false"


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_audit_matches_duckdb(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.source_quality_audit(spark, folder).collect()}
    con = duckdb.connect()
    expected = {}
    for table in ("air_order", "air_order_leg", "flight_search_log", "airport_info"):
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE OR REPLACE VIEW t AS SELECT * FROM read_parquet('{path}')")
        rows = con.execute("SELECT count(*) FROM t").fetchone()[0]
        distinct_rows = con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM t)").fetchone()[0]
        for (column,) in con.execute("SELECT column_name FROM (DESCRIBE t)").fetchall():
            nulls, distinct, bad = con.execute(
                f"SELECT count(*) - count({column}), count(DISTINCT {column}), "
                f"count(CASE WHEN {column} IS NOT NULL AND {_bad(column)} THEN 1 END) FROM t"
            ).fetchone()
            expected[(table, column)] = (rows, nulls, distinct, bad, rows - distinct_rows)
    assert got == expected


def test_profile_of_repeated_and_of_no_rows(spark):
    rows = [("OW", 1, "x"), ("OW", 1, "x"), ("OW", 1, "x"), ("ow", None, None), ("ow", None, None), (None, 2, "x")]
    table = spark.createDataFrame(rows, "triptype string, `a.b` int, dep_time string")
    got = {tuple(r) for r in profile_table(table, "t").collect()}
    assert got == {("t", "triptype", 6, 1, 2, 2, 3), ("t", "a.b", 6, 2, 2, 0, 3), ("t", "dep_time", 6, 2, 1, 4, 3)}
    got = {tuple(r) for r in profile_table(table.limit(0), "t").collect()}
    assert got == {("t", name, 0, 0, 0, 0, 0) for name in table.columns}


def test_rows_are_counted_in_slices(spark, capsys):
    profile_table(spark.createDataFrame([("OW", 1)], "triptype string, n int"), "t").explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
