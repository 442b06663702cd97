"""Source validation: column profiles, and typed legs with quarantine reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.slices import in_slices
from skyledger.functions.timetext import is_time_text, parse_time_text

# Columns with a checked format; every other column has malformed = 0.
_TIME_COLUMNS = ("dep_time", "arr_time", "create_time")
_CODE_COLUMNS = ("dep_code", "arr_code", "depcity", "arrcity", "airportcode")
_TRIP_TYPES = ("OW", "RT", "MP")
_FLAG_VALUES = ("true", "false")
AIRPORT_CODE_PATTERN = r"^[A-Z]{3}$"


def column_format_ok(name: str, c: Column) -> Column | None:
    """True when a non-NULL value of column ``name`` has its expected format; None if unchecked."""
    if name in _TIME_COLUMNS:
        return is_time_text(c)
    if name in _CODE_COLUMNS:
        return (F.length(c) == 3) & c.rlike(AIRPORT_CODE_PATTERN)
    if name == "interroute":
        return c.isin(*_FLAG_VALUES)
    if name == "triptype":
        return c.isin(*_TRIP_TYPES)
    return None


# Longer texts are compared by digest, so that distinct counts don't shuffle the texts.
_LONG_TEXTS = ("query_params",)


def _comparable(name: str) -> Column:
    c = F.col(f"`{name}`")
    return F.sha2(c, 256) if name in _LONG_TEXTS else c


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL values, malformed values, repeated rows.

    Equal rows are counted first, then the values of each column as text, so that a format is
    checked once per distinct value. An empty table has a row of zeros per column.
    """
    names = df.columns
    columns = [F.col(f"`{name}`") for name in names]
    comparable = df.select(*[_comparable(name).alias(name) for name in names])
    rows = in_slices(comparable, *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    values = (
        rows.select("__copies", *[c.cast("string").alias(name) for name, c in zip(names, columns)])
        .unpivot("__copies", columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("__copies").alias("n"), F.sum(F.col("__copies") - 1).alias("repeats"))
    )
    formats = {name: column_format_ok(name, F.col("value")) for name in names}
    malformed = reduce(
        lambda a, b: a | b,
        [(F.col("column_name") == name) & F.col("value").isNotNull() & ~ok for name, ok in formats.items() if ok is not None],
        F.lit(False),
    )
    profile = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(malformed, F.col("n"))).alias("malformed"),
        F.sum("repeats").alias("duplicate_rows"),
    )
    every_column = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("column_name"))
    figures = ("row_count", "nulls", "distinct_values", "malformed", "duplicate_rows")
    return every_column.join(profile, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in figures]
    )


def source_quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of every given table, stacked."""
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])


QUARANTINE_BAD_TIME = "bad_time"
QUARANTINE_NO_ORDER = "no_order"


def parsed_order_legs(legs: DataFrame, orders: DataFrame) -> DataFrame:
    """Every leg row with parsed times and a quarantine ``reason`` (NULL for a clean row).

    ``bad_time``: a time text is NULL or not a valid ``yyyy-MM-dd HH:mm:ss``;
    otherwise ``no_order``: no order row carries the leg's ``order_id``.
    """
    known = orders.select("order_id").distinct().withColumn("__known", F.lit(True))
    times_ok = reduce(
        lambda a, b: a & b, [F.coalesce(is_time_text(F.col(c)), F.lit(False)) for c in _TIME_COLUMNS]
    )
    reason = F.when(~times_ok, F.lit(QUARANTINE_BAD_TIME)).when(
        F.col("__known").isNull(), F.lit(QUARANTINE_NO_ORDER)
    )
    out_cols = [parse_time_text(F.col(c)).alias(c) if c in _TIME_COLUMNS else F.col(c) for c in legs.columns]
    return legs.join(known, "order_id", "left").select(*out_cols, reason.alias("reason"))


def write_parsed_legs(parsed: DataFrame, output: str) -> None:
    """Clean rows to ``<output>/legs`` without the reason; quarantined rows to ``<output>/quarantine``."""
    parsed.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{output}/legs")
    parsed.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{output}/quarantine")


def read_parsed_legs(spark, output: str) -> DataFrame:
    """Clean and quarantined legs read back together, clean rows with a NULL reason."""
    clean = spark.read.parquet(f"{output}/legs").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{output}/quarantine"))


def table_differences(expected: DataFrame, staged: DataFrame) -> DataFrame:
    """Distinct rows that two tables of the same columns don't hold equally often, with both counts.

    NULLs equal each other. All copies of a row are counted before they are shuffled.
    """
    one, none = F.lit(1), F.lit(0)
    both = expected.select("*", one.alias("expected_copies"), none.alias("staged_copies")).unionAll(
        staged.select(*expected.columns, none.alias("expected_copies"), one.alias("staged_copies"))
    )
    copies = both.groupBy(*expected.columns).agg(*[F.sum(c).alias(c) for c in ("expected_copies", "staged_copies")])
    return copies.where("expected_copies != staged_copies")
