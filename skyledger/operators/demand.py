"""Route demand forecast: daily international searches and sold route rows per airport pair.

The forecast is a seasonal average: for each airport pair and weekday, the
mean daily count over the whole history up to the report date (days without
activity count as zero), in which a week counts half as much as one
``half_life_weeks`` later. Every future day of the horizon takes its
weekday's mean. Daily counts are written once, and each airport pair's seven means are
laid out over the future days in place, so the output holds exactly pairs x horizon rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import as_date
from skyledger.plans.workspace import ScratchTables


def daily_route_counts(intl_searches: DataFrame, routes: DataFrame) -> DataFrame:
    """Per (dep_code, arr_code, day): international searches and sold route rows (by purchase day)."""
    s = (
        intl_searches.where(F.col("depcity").isNotNull() & F.col("arrcity").isNotNull())
        .groupBy(F.col("depcity").alias("dep_code"), F.col("arrcity").alias("arr_code"), F.col("dt").alias("day"))
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    r = (
        routes.where(F.col("dep_code").isNotNull() & F.col("arr_code").isNotNull() & F.col("create_time").isNotNull())
        .groupBy("dep_code", "arr_code", F.to_date("create_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("sold_rows"))
    )
    return s.join(r, ["dep_code", "arr_code", "day"], "full").fillna(0, ["searches", "sold_rows"])


def route_demand_forecast(
    spark: SparkSession,
    intl_searches: DataFrame,
    routes: DataFrame,
    as_of: str | _dt.date | None = None,
    half_life_weeks: float = 4.0,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast rows ``(dep_code, arr_code, forecast_date, searches, sold_rows)`` for the days after ``as_of``."""
    end = as_date(as_of)
    fade = 0.5 ** (1 / half_life_weeks)
    with ScratchTables(spark) as scratch:
        daily = scratch.save(daily_route_counts(intl_searches, routes).where(F.col("day") <= F.lit(end)), "daily")
        first = daily.agg(F.min("day")).first()[0] or end
        total = sum(fade**week for week in range((end - first).days // 7 + 1))
        weight = F.pow(F.lit(fade), F.floor(F.datediff(F.lit(end), F.col("day")) / 7)) / F.lit(total)
        # Each of the coming days takes the mean of its weekday, zero where the pair had no activity on it.
        day = lambda ahead: F.date_add(F.lit(end), ahead)
        means = daily.groupBy("dep_code", "arr_code").agg(
            *[
                F.sum(F.when(F.dayofweek("day") == F.dayofweek(day(i)), F.col(count) * weight).otherwise(0.0)).alias(f"{count}_{i}")
                for count in ("searches", "sold_rows")
                for i in range(1, 8)
            ]
        )
        coming = F.array(
            *[
                F.struct(day(i).alias("forecast_date"), *[F.col(f"{c}_{(i - 1) % 7 + 1}").alias(c) for c in ("searches", "sold_rows")])
                for i in range(1, horizon_days + 1)
            ]
        )
        return scratch.keep(means.select("dep_code", "arr_code", F.inline(coming)), "demand-forecast")
