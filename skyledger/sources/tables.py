"""Readers for the source tables.

A source is either a Parquet location (``read_table``) or a catalog table
(``scan_table``). Both apply the declared schema, so downstream operators can
rely on column names and types.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def scan_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Read a catalog table (``db.table`` or ``table``) projected onto the declared schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.table(table)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Sources:
    """The four inputs of the ticket reports plus the report store."""

    orders: DataFrame
    legs: DataFrame
    searches: DataFrame
    airports: DataFrame
    report_kv: DataFrame | None = None


def load_sources(spark: SparkSession, folder: str, with_store: bool = False) -> Sources:
    """Load every source table from a folder of ``<name>.parquet`` tables."""
    return _sources(lambda name: read_table(spark, table_path(folder, name), name), with_store)


def scan_sources(spark: SparkSession, database: str, with_store: bool = False) -> Sources:
    """Load every source table from a database of the catalog."""
    return _sources(lambda name: scan_table(spark, f"{database}.{name}", name), with_store)


def _sources(read: Callable[[str], DataFrame], with_store: bool) -> Sources:
    return Sources(
        orders=read("air_order"),
        legs=read("air_order_leg"),
        searches=read("flight_search_log"),
        airports=read("airport_info"),
        report_kv=read("report_kv") if with_store else None,
    )
