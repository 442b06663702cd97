"""Source tables of a catalog database read like those of a folder."""

from __future__ import annotations

import os

from skyledger.operators.itineraries import international_legs
from skyledger.sources.tables import load_sources, scan_sources, table_path
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root


def test_database_equals_folder(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    spark.sql(f"CREATE DATABASE tickets LOCATION '{tmp_path}'")
    try:
        for name in ("air_order", "air_order_leg", "flight_search_log", "airport_info"):
            # Catalog tables may have further columns in any order.
            table = spark.read.parquet(table_path(folder, name)).selectExpr("1 AS extra", "*")
            table.createOrReplaceTempView("source")
            spark.sql(f"CREATE TABLE tickets.{name} USING parquet AS SELECT * FROM source")
        ours, theirs = scan_sources(spark, "tickets"), load_sources(spark, folder)
        assert ours.searches.schema == theirs.searches.schema
        assert_same_rows(
            rows_of(international_legs(ours.orders, ours.legs)), rows_of(international_legs(theirs.orders, theirs.legs))
        )
    finally:
        spark.sql("DROP DATABASE tickets CASCADE")
