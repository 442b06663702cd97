"""Today's reports between the tables of a catalog database."""

from __future__ import annotations

import pytest

from skyledger import jobs
from skyledger.plans import job
from skyledger.plans.catalog import REPORT_KEYS
from skyledger.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, rows_of


@pytest.fixture
def database(spark, sf0001, tmp_path):
    spark.sql(f"CREATE DATABASE nightly LOCATION '{tmp_path}'")
    for name in ("air_order", "air_order_leg", "flight_search_log", "airport_info", "report_kv"):
        read_table(spark, table_path(sf0001, name), name).write.saveAsTable(f"nightly.{name}")
    yield "nightly"
    spark.sql("DROP DATABASE nightly CASCADE")


def test_replaces_report_keys_only(spark, sf0001, database):
    other = [r for r in rows_of(spark.table("nightly.report_kv")) if r[0] not in REPORT_KEYS]
    today = spark.sql("SELECT current_date()").first()[0]
    expected = other + rows_of(jobs.report_catalog(spark, sf0001, today))
    for _ in range(2):
        job.run_warehouse_reports(spark, database)
        assert_same_rows(rows_of(spark.table("nightly.report_kv")), expected)
    assert [t.name for t in spark.catalog.listTables(database) if "staging" in t.name] == []


def test_failed_run_keeps_old_payloads(spark, database):
    before = rows_of(spark.table("nightly.report_kv"))
    spark.sql("DROP TABLE nightly.airport_info")
    # A lookup whose rows can't be read fails the run after its inputs are staged.
    unreadable = "SELECT 'PEK' AS airportcode, CAST(raise_error('unreadable') AS STRING) AS cityname"
    spark.sql(f"CREATE VIEW nightly.airport_info AS {unreadable}")
    with pytest.raises(Exception, match="unreadable"):
        job.run_warehouse_reports(spark, database)
    assert_same_rows(rows_of(spark.table("nightly.report_kv")), before)
