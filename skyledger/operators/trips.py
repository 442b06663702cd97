"""Searches that buyers make while on their trip.

A trip is cut into whole days, whole hours on its first and last day, and the hours in which
it begins and ends; searches are counted per device and day, hour and second. Trips meet
these counts on equal keys, so however many searches a device has, a trip reads a bounded
number of counts and never the searches themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _hour_number(time: Column) -> Column:
    """Hours from 1970 to the hour of ``time``, by the calendar alone."""
    return F.unix_date(F.to_date(time)) * 24 + F.hour(time)


def _from_to(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _cells(kind: str, buckets: Column) -> Column:
    return F.transform(buckets, lambda b: F.struct(F.lit(kind).alias("kind"), b.alias("bucket")))


def _trip_cells(start: Column, end: Column) -> Column:
    """The days, hours and edge hours that together cover a trip."""
    first, last = _hour_number(start), _hour_number(end)
    day_after, day_before = F.floor(first / 24).cast("int") + 1, F.floor(last / 24).cast("int") - 1
    hours = F.when(
        day_after <= day_before,
        F.concat(_from_to(first + 1, day_after * 24 - 1), _from_to((day_before + 1) * 24, last - 1)),
    ).otherwise(_from_to(first + 1, last - 1))
    return F.concat(
        _cells("day", _from_to(day_after, day_before)),
        _cells("hour", hours),
        _cells("second", F.array_distinct(F.array(first, last))),
    )


def searches_during_trips(itineraries: DataFrame, searches: DataFrame) -> DataFrame:
    """Per order whose buyer searched between first departure and last arrival: how often, and when first and last.

    Both ends are included. Trip times are whole seconds, search times may be finer. Orders
    without a buyer or a trip time, or whose trip ends before it starts, have no searches.
    """
    time = F.col("search_time")
    hour = _hour_number(time)
    cells = F.concat(
        _cells("day", F.array(F.floor(hour / 24).cast("int"))), _cells("hour", F.array(hour)), _cells("second", F.array(hour))
    )
    second = F.when(F.col("kind") == "second", F.date_trunc("second", time).cast("timestamp_ntz"))
    # Searches are shuffled once, by the keys on which their counts meet the trips. Hardly two
    # share a second, so counting them before that would save nothing.
    counts = (
        searches.where(F.col("phoneid").isNotNull() & time.isNotNull())
        .select("phoneid", "search_time", F.inline(cells))
        .repartition("phoneid", "kind", "bucket")
        .select("*", second.alias("second"), (second == time).alias("on_second"))
        .groupBy("phoneid", "kind", "bucket", "second", "on_second")
        .agg(F.count(F.lit(1)).alias("n"), F.min("search_time").alias("first"), F.max("search_time").alias("last"))
    )

    start, end = F.col("first_dep_time"), F.col("last_arr_time")
    trips = itineraries.where(F.col("user_id").isNotNull() & (start <= end)).select(
        "order_id", "user_id", start.alias("start"), end.alias("end"), F.explode(_trip_cells(start, end)).alias("cell")
    )
    inside = F.col("second").isNull() | (
        (F.col("second") >= F.col("start"))
        & ((F.col("second") < F.col("end")) | (F.col("on_second") & (F.col("second") == F.col("end"))))
    )
    return (
        trips.join(
            counts,
            (F.col("user_id") == F.col("phoneid"))
            & (F.col("cell.kind") == F.col("kind"))
            & (F.col("cell.bucket") == F.col("bucket"))
            & inside,
        )
        .groupBy("order_id", "user_id")
        .agg(F.sum("n").alias("searches"), F.min("first").alias("first_search"), F.max("last").alias("last_search"))
    )
