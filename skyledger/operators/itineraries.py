"""Itinerary building blocks: international legs, connections, durations and routes.

Everything here is keyed by ``order_id``. When the legs are staged bucketed by
``order_id`` (see :mod:`skyledger.plans.workspace`) or come straight out of the
order/leg join (hash-partitioned on ``order_id``), every per-order aggregate and
every join between these datasets is planned without a further shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import cutoff
from skyledger.functions.timetext import parse_time_text, seconds_between

# Order statuses that count as a sale.
SOLD_STATES = ("5", "52", "53", "71", "73", "74", "75")
# Country type of a mainland (domestic) airport.
MAINLAND = "M"
# Trip types whose multi-leg passengers are not transfers: round trip, multi-city.
NON_TRANSFER_TRIP_TYPES = ("RT", "MP")

INTERNATIONAL_LEG_COLUMNS = [
    "user_id",
    "order_id",
    "passenger_uid",
    "triptype",
    "triptype2",
    "tripsequency",
    "dep_city_name",
    "arr_city_name",
    "dep_code",
    "arr_code",
    "dep_time",
    "create_time",
    "insure_type",
    "dt",
    "arr_time",
    "price",
]


def international_legs(
    orders: DataFrame,
    legs: DataFrame,
    sold_states: Sequence[str] = SOLD_STATES,
    mainland: str = MAINLAND,
) -> DataFrame:
    """Legs of sold orders with at least one end outside the mainland.

    One row per matching (order row, leg row) pair, so repeated rows multiply.
    Order fields ``user_id, triptype, insure_type, dt`` come from the order and
    ``triptype2`` is the leg's own trip type. Leg times are parsed strictly.
    A NULL country flag never makes a leg international by itself.
    """
    o = orders.where(F.col("orderstatue").isin(*sold_states)).select(
        "order_id", "user_id", "triptype", "insure_type", "dt"
    )
    lg = legs.where(
        (F.col("dep_country_type") != F.lit(mainland)) | (F.col("arr_country_type") != F.lit(mainland))
    ).select(
        "order_id",
        "passenger_uid",
        F.col("triptype").alias("triptype2"),
        "tripsequency",
        "dep_city_name",
        "arr_city_name",
        "dep_code",
        "arr_code",
        parse_time_text(F.col("dep_time")).alias("dep_time"),
        parse_time_text(F.col("create_time")).alias("create_time"),
        parse_time_text(F.col("arr_time")).alias("arr_time"),
        "price",
    )
    return o.join(lg, "order_id").select(*INTERNATIONAL_LEG_COLUMNS)


def _transfer_candidates(intl: DataFrame) -> DataFrame:
    # NOT IN drops NULL trip types as well; case is significant ('ow' qualifies).
    return intl.where(~F.col("triptype").isin(*NON_TRANSFER_TRIP_TYPES))


def connecting_passengers(intl: DataFrame) -> DataFrame:
    """Passengers with more than one leg row on a one-way order.

    One row per (order_id, passenger_uid) group with over one row (repeats
    count; a NULL passenger is one group per order) and ``max_seq``, the
    greatest leg number of the group.
    """
    return (
        _transfer_candidates(intl)
        .groupBy("order_id", "passenger_uid")
        .agg(F.count(F.lit(1)).alias("n"), F.max("tripsequency").alias("max_seq"))
        .where(F.col("n") > 1)
        .select("order_id", "passenger_uid", "max_seq")
    )


def connecting_orders(intl: DataFrame) -> DataFrame:
    """Distinct ``order_id`` of orders with at least one connecting passenger."""
    return connecting_passengers(intl).select("order_id").distinct()


def _passenger_groups(intl: DataFrame, *aggs) -> DataFrame:
    """Per (order_id, passenger_uid): eligible transfer rows ``n_transfer`` plus ``aggs``."""
    eligible = ~F.col("triptype").isin(*NON_TRANSFER_TRIP_TYPES)
    return intl.groupBy("order_id", "passenger_uid").agg(
        F.count(F.when(eligible, F.lit(1))).alias("n_transfer"), *aggs
    )


def order_connecting_flags(intl: DataFrame) -> DataFrame:
    """One row per order of ``intl``: ``order_id`` and boolean ``connecting``.

    Two aggregations and no join: rows per (order, passenger), then per
    order whether any passenger holds more than one transfer row. Over legs
    clustered by ``order_id`` neither step shuffles.
    """
    return (
        _passenger_groups(intl)
        .groupBy("order_id")
        .agg(F.bool_or(F.col("n_transfer") > 1).alias("connecting"))
    )


def order_durations(intl: DataFrame) -> DataFrame:
    """Travel hours per order.

    Connecting orders: latest arrival minus earliest departure. Other orders:
    the sum of arrival minus departure over every row (passengers, directions
    and repeats). Seconds are summed exactly and divided by 3600 once. All
    parts roll up from (order, passenger) groups to orders, so no join is
    needed to know whether an order connects.
    """
    per_passenger = _passenger_groups(
        intl,
        F.min("dep_time").alias("first_dep"),
        F.max("arr_time").alias("last_arr"),
        F.sum(seconds_between(F.col("dep_time"), F.col("arr_time"))).alias("flight_seconds"),
    )
    per_order = per_passenger.groupBy("order_id").agg(
        F.bool_or(F.col("n_transfer") > 1).alias("connecting"),
        F.min("first_dep").alias("first_dep"),
        F.max("last_arr").alias("last_arr"),
        F.sum("flight_seconds").alias("flight_seconds"),
    )
    span = seconds_between(F.col("first_dep"), F.col("last_arr"))
    seconds = F.when(F.col("connecting"), span).otherwise(F.col("flight_seconds"))
    return per_order.select("order_id", (seconds.cast("double") / F.lit(3600.0)).alias("ordertime"))


def recent_rows(intl: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """Rows of ``intl`` dated on or after the six-month cutoff before ``as_of`` (no upper bound)."""
    return intl.where(F.col("dt") >= cutoff(as_of))


def order_routes(intl: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """Routes sold since the cutoff.

    A connecting order becomes one end-to-end row: origin of its leg 1,
    destination of a leg numbered like some connecting passenger's last leg,
    greatest user and creation time. Every row of other orders is kept as it
    is, repeats and per-passenger rows included.
    """
    return routes_of(recent_rows(intl, as_of))


def routes_of(intl: DataFrame) -> DataFrame:
    """The routes of :func:`order_routes` for all given legs, whatever their date."""
    cp = connecting_passengers(intl)
    conn_ids = cp.select("order_id").distinct()
    other = intl.join(conn_ids, "order_id", "left_anti").select(
        "order_id", "user_id", "dep_code", "arr_code", "create_time"
    )
    last_legs = cp.select("order_id", "max_seq").distinct()
    ends = (
        intl.join(last_legs, "order_id")
        .groupBy("order_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.max(F.when(F.col("tripsequency") == 1, F.col("dep_code"))).alias("dep_code"),
            F.max(F.when(F.col("tripsequency") == F.col("max_seq"), F.col("arr_code"))).alias("arr_code"),
            F.max("create_time").alias("create_time"),
        )
    )
    return other.unionByName(ends)


def recent_buyers(intl: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """Distinct ``user_id`` of international buyers since the cutoff (NULL kept as one row)."""
    return recent_rows(intl, as_of).select("user_id").distinct()


def order_itineraries(intl: DataFrame) -> DataFrame:
    """One summary row per order over the distinct rows of ``intl``.

    Passengers and legs are distinct non-NULL counts, the trip ends come from
    leg 1 and from the order's last leg number, and ``connecting`` is decided
    on the original (not deduplicated) rows.
    """
    rows = intl.distinct()
    # Greatest (leg number, arrival code): the order's last leg number, then its greatest code.
    last_leg = F.max(F.when(F.col("tripsequency").isNotNull(), F.struct("tripsequency", "arr_code")))
    summary = rows.groupBy("order_id").agg(
        F.max("user_id").alias("user_id"),
        F.count_distinct("passenger_uid").alias("passengers"),
        F.count_distinct("tripsequency").alias("legs"),
        F.min("dep_time").alias("first_dep_time"),
        F.max("arr_time").alias("last_arr_time"),
        F.max(F.when(F.col("tripsequency") == 1, F.col("dep_code"))).alias("origin"),
        last_leg.getField("arr_code").alias("destination"),
        F.sum("price").alias("total_price"),
    )
    flags = order_connecting_flags(intl)
    return summary.join(flags, "order_id").select(
        "order_id",
        "user_id",
        "passengers",
        "legs",
        "first_dep_time",
        "last_arr_time",
        "origin",
        "destination",
        "total_price",
        "connecting",
    )


def passenger_journeys(intl: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Chain each passenger's legs on an order into journeys.

    Legs are ordered by departure (then leg number, codes and arrival). A leg
    starts a new journey when it is the first, when it departs from another
    airport than the previous leg arrived at, or when it departs more than
    ``max_gap_hours`` after that arrival.
    """
    rows = (
        intl.distinct()
        .where(F.col("passenger_uid").isNotNull() & F.col("dep_time").isNotNull() & F.col("arr_time").isNotNull())
        .select("order_id", "passenger_uid", "tripsequency", "dep_code", "arr_code", "dep_time", "arr_time")
    )
    # NULL keys sort last, as in standard SQL engines that order NULLs after values.
    w = Window.partitionBy("order_id", "passenger_uid").orderBy(
        F.col("dep_time").asc_nulls_last(),
        F.col("tripsequency").asc_nulls_last(),
        F.col("dep_code").asc_nulls_last(),
        F.col("arr_code").asc_nulls_last(),
        F.col("arr_time").asc_nulls_last(),
    )
    prev_arr_code = F.lag("arr_code").over(w)
    prev_arr_time = F.lag("arr_time").over(w)
    starts = (
        prev_arr_time.isNull()
        | prev_arr_code.isNull()
        | F.col("dep_code").isNull()
        | (F.col("dep_code") != prev_arr_code)
        | (seconds_between(prev_arr_time, F.col("dep_time")) > F.lit(max_gap_hours * 3600))
    )
    pos = F.row_number().over(w)
    marked = rows.select(
        "*",
        pos.alias("pos"),
        F.when(starts, F.lit(1)).otherwise(F.lit(0)).alias("is_start"),
    ).select("*", F.sum("is_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("journey_no"))
    first = F.min_by(F.col("dep_code"), F.col("pos"))
    last = F.max_by(F.col("arr_code"), F.col("pos"))
    return (
        marked.groupBy("order_id", "passenger_uid", "journey_no")
        .agg(
            first.alias("origin"),
            last.alias("destination"),
            F.count(F.lit(1)).cast("int").alias("legs"),
            F.min_by(F.col("dep_time"), F.col("pos")).alias("start_time"),
            F.max_by(F.col("arr_time"), F.col("pos")).alias("end_time"),
        )
        .select(
            "order_id",
            "passenger_uid",
            F.col("journey_no").cast("int").alias("journey_no"),
            "origin",
            "destination",
            "legs",
            "start_time",
            "end_time",
        )
    )


# Layover buckets in hours, lower edges closed; negative layovers fall in the first.
LAYOVER_BUCKETS = [
    ("under2h", None, 2),
    ("h2to4", 2, 4),
    ("h4to8", 4, 8),
    ("h8to24", 8, 24),
    ("over24h", 24, None),
]


def layover_hours(intl: DataFrame) -> DataFrame:
    """Connection times of connecting passengers, one row per (leg k-1, leg k) pair."""
    pairs = connecting_passengers(intl).select("order_id", F.col("passenger_uid").alias("pair_passenger"))
    candidates = intl.where(
        F.col("tripsequency").isNotNull() & F.col("dep_time").isNotNull() & F.col("arr_time").isNotNull()
    ).distinct()
    # Null-safe on passenger_uid: a NULL passenger is one listed group per order.
    rows = candidates.join(
        pairs,
        (candidates["order_id"] == pairs["order_id"]) & candidates["passenger_uid"].eqNullSafe(pairs["pair_passenger"]),
        "left_semi",
    ).select("order_id", "passenger_uid", "tripsequency", "dep_time", "arr_time")
    nxt = rows.where(F.col("tripsequency") > 1).alias("n")
    prev = rows.select(
        "order_id",
        "passenger_uid",
        (F.col("tripsequency") + 1).alias("tripsequency"),
        F.col("arr_time").alias("prev_arr_time"),
    )
    joined = nxt.join(
        prev,
        (F.col("n.order_id") == prev["order_id"])
        & F.col("n.passenger_uid").eqNullSafe(prev["passenger_uid"])
        & (F.col("n.tripsequency") == prev["tripsequency"]),
    )
    return joined.select(
        (seconds_between(F.col("prev_arr_time"), F.col("n.dep_time")).cast("double") / F.lit(3600.0)).alias(
            "layover_hours"
        )
    )
