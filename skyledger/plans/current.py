"""Catalog tables whose whole content is replaced in one step.

New rows are written to a folder of their own beside the table's present one; then the
catalog points the table there. Readers see all old rows or all new ones, and a run that
fails on the way leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _property(spark: SparkSession, table: str, name: str) -> str:
    """A table property as ``DESCRIBE`` lists it, below the columns."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return [r["data_type"] for r in rows if r["col_name"] == name][-1]


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds the table's present rows."""
    return _property(spark, table, "Location").rstrip("/")


def create_table(spark: SparkSession, table: str, schema: str, folder: str | None = None) -> None:
    """An empty Parquet table unless it exists; by default its files lie in the database's folder."""
    location = f" LOCATION '{folder}'" if folder else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet{location}")


def replace_rows(spark: SparkSession, table: str, rows: DataFrame, label: str = "rows") -> str:
    """Make ``rows``, which may be computed from the table itself, its whole content.

    Returns the new folder, named after ``label``. The old one stays, for readers that are
    still at it. The table must be unpartitioned and of a file format that Spark writes.
    """
    beside = table_location(spark, table).rsplit("/", 1)[0]
    folder = f"{beside}/{label}-{uuid.uuid4().hex}"
    columns = spark.table(table).columns
    rows.select(*columns).write.format(_property(spark, table, "Provider")).save(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return folder
