"""An airport lookup without gaps and repeats, mended from what order legs record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _name(column: str) -> Column:
    return F.nullif(F.trim(column), F.lit("")).alias("name")


def repaired_airports(airports: DataFrame, legs: DataFrame) -> DataFrame:
    """(airportcode, cityname, source): one row per code of the lookup or the legs.

    A code to which the lookup gives one distinct name keeps it. Any other takes the name that legs
    record most often for it, of equally frequent ones the greater, and only then the smallest
    of the lookup's. ``source`` tells which of the two it was. Names lose spaces at
    either end, and empty ones count as missing.
    """
    listed = (
        airports.select("airportcode", _name("cityname"))
        .groupBy("airportcode")
        .agg(F.count_distinct("name").alias("names"), F.min("name").alias("listed"))
    )
    ends = legs.select(
        F.explode(
            F.array(*(F.struct(F.col(f"{end}_code").alias("code"), _name(f"{end}_city_name")) for end in ("dep", "arr")))
        ).alias("end")
    )
    recorded = (
        ends.groupBy("end.code", "end.name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("code").alias("airportcode"))
        .agg(F.max(F.when(F.col("name").isNotNull(), F.struct("n", "name"))).getField("name").alias("recorded"))
    )
    certain = F.when(F.col("names") == 1, F.col("listed"))
    source = (
        F.when(certain.isNotNull(), "lookup").when(F.col("recorded").isNotNull(), "legs").when(F.col("listed").isNotNull(), "lookup")
    )
    return (
        listed.join(recorded, "airportcode", "full")
        .where("airportcode IS NOT NULL")
        .select("airportcode", F.coalesce(certain, "recorded", "listed").alias("cityname"), source.alias("source"))
    )
