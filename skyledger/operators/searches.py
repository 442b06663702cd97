"""Search-log operators: international searches and matching searches to purchases.

The search log is the largest input. Every operator here reduces it by a
partial (map-side) aggregation before any join, so a device that logs a large
share of all rows (such as the shared default device id) collapses to a few
pre-aggregated rows per key instead of reaching a join or a single task raw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# interroute text that marks an international search (the flag reads inverted).
INTERNATIONAL_FLAG = "false"


def international_searches(searches: DataFrame) -> DataFrame:
    """Rows whose ``interroute`` is exactly ``'false'``, over all dates, unchanged."""
    return searches.where(F.col("interroute") == F.lit(INTERNATIONAL_FLAG))


def daily_route_searches(intl_searches: DataFrame) -> DataFrame:
    """Searches counted per (device, depcity, arrcity, log day); rows with a NULL key are dropped.

    This map-side-combined table is the only form in which the search log
    meets the route rows, and it does not depend on the report date.
    """
    return (
        intl_searches.where(
            F.col("phoneid").isNotNull() & F.col("depcity").isNotNull() & F.col("arrcity").isNotNull()
        )
        .groupBy("phoneid", "depcity", "arrcity", "dt")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def search_counts_by_device(intl_searches: DataFrame) -> DataFrame:
    """Searches per device (``phoneid``, NULL being one device) as ``searchnum``."""
    return intl_searches.groupBy("phoneid").agg(F.count(F.lit(1)).alias("searchnum"))


def match_route_searches(routes: DataFrame, daily: DataFrame) -> DataFrame:
    """Per order, matching searches of its buyer on its route up to the purchase day.

    ``daily`` is :func:`daily_route_searches`. Distinct (device, route,
    purchase day) keys of the route rows are matched to the daily counts with
    the day inequality, giving a cumulative count and first day per key; the
    route rows then join that on all four keys. The inequality join therefore
    sees at most (purchase days x search days) rows per (device, route) and
    never raw search rows, whatever share of the log one device holds.
    """
    rows = routes.select(
        "order_id",
        "user_id",
        "dep_code",
        "arr_code",
        F.to_date("create_time").alias("cdate"),
    ).where(
        F.col("user_id").isNotNull()
        & F.col("dep_code").isNotNull()
        & F.col("arr_code").isNotNull()
        & F.col("cdate").isNotNull()
    )
    keys = rows.select("user_id", "dep_code", "arr_code", "cdate").distinct()
    matched = (
        keys.join(
            daily,
            (keys["user_id"] == daily["phoneid"])
            & (keys["dep_code"] == daily["depcity"])
            & (keys["arr_code"] == daily["arrcity"])
            & (daily["dt"] <= keys["cdate"]),
        )
        .groupBy("user_id", "dep_code", "arr_code", "cdate")
        .agg(F.sum("n").alias("cnt"), F.min("dt").alias("first_dt"))
    )
    return (
        rows.join(matched, ["user_id", "dep_code", "arr_code", "cdate"])
        .groupBy("order_id")
        .agg(
            F.sum("cnt").cast("bigint").alias("searchnum"),
            F.min("first_dt").alias("old_searchtime"),
            F.max("cdate").alias("ordertime"),
        )
    )


def pre_purchase_searches(routes: DataFrame, intl_searches: DataFrame) -> DataFrame:
    """Per order, its buyer's searches of the sold route on or before the purchase day.

    Every route row pairs with every search where ``phoneid = user_id``,
    ``depcity = dep_code``, ``arrcity = arr_code`` and the search day is on or
    before the date of ``create_time``. ``searchnum`` counts pairs,
    ``old_searchtime`` is the earliest paired search day and ``ordertime`` the
    latest paired purchase day. Orders without a pair are absent.
    """
    return match_route_searches(routes, daily_route_searches(intl_searches))


def daily_search_volume(searches: DataFrame) -> DataFrame:
    """Per log day: rows, international rows, distinct devices and accounts, late rows."""
    return searches.groupBy("dt").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(F.col("interroute") == F.lit(INTERNATIONAL_FLAG), F.lit(1))).alias("international"),
        F.count_distinct("phoneid").alias("devices"),
        F.count_distinct("uid").alias("accounts"),
        F.count(F.when(F.col("dt") > F.to_date("search_time"), F.lit(1))).alias("late_rows"),
    )


def search_sessions(searches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each device's searches into sessions at gaps longer than ``gap_minutes``.

    A gap of exactly ``gap_minutes`` continues the session. Repeated rows count
    as separate searches. ``session_no`` counts from 1 in time order.

    A single device (the shared default id) can hold a large share of all
    rows, so no window ever spans a whole device. Sessions are first cut
    inside (device, hour of search) partitions; the resulting pieces, at most
    a few per device-hour, are then chained across hour boundaries with a
    second window over pieces only. Distinct routes are counted from distinct
    (piece, route) rows, which Spark spreads over the shuffle by route.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    rows = searches.where(F.col("phoneid").isNotNull()).select(
        "phoneid",
        "search_time",
        "depcity",
        "arrcity",
        F.date_trunc("hour", F.col("search_time")).alias("hour"),
    )
    w_local = Window.partitionBy("phoneid", "hour").orderBy("search_time")
    prev = F.lag("search_time").over(w_local)
    local_start = prev.isNull() | (F.col("search_time") > prev + gap)
    # Default frame (RANGE ... CURRENT ROW): rows at the same instant share one piece number.
    local = rows.select("*", F.when(local_start, F.lit(1)).otherwise(F.lit(0)).alias("is_start")).select(
        "*", F.sum("is_start").over(w_local).alias("piece")
    )
    pieces = local.groupBy("phoneid", "hour", "piece").agg(
        F.min("search_time").alias("start_time"),
        F.max("search_time").alias("end_time"),
        F.count(F.lit(1)).alias("searches"),
    )
    w_chain = Window.partitionBy("phoneid").orderBy("start_time", "hour", "piece")
    prev_end = F.lag("end_time").over(w_chain)
    chain_start = prev_end.isNull() | (F.col("start_time") > prev_end + gap)
    chained = pieces.select(
        "*", F.when(chain_start, F.lit(1)).otherwise(F.lit(0)).alias("is_start")
    ).select("*", F.sum("is_start").over(w_chain.rowsBetween(Window.unboundedPreceding, 0)).alias("session_no"))
    sessions = chained.groupBy("phoneid", "session_no").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("searches").alias("searches"),
    )
    piece_routes = (
        local.where(F.col("depcity").isNotNull() & F.col("arrcity").isNotNull())
        .select("phoneid", "hour", "piece", "depcity", "arrcity")
        .distinct()
    )
    routes = (
        piece_routes.join(chained.select("phoneid", "hour", "piece", "session_no"), ["phoneid", "hour", "piece"])
        .select("phoneid", "session_no", "depcity", "arrcity")
        .distinct()
        .groupBy("phoneid", "session_no")
        .agg(F.count(F.lit(1)).alias("routes"))
    )
    return sessions.join(routes, ["phoneid", "session_no"], "left").select(
        "phoneid",
        F.col("session_no").cast("int").alias("session_no"),
        "start_time",
        "end_time",
        F.col("searches").cast("bigint").alias("searches"),
        F.coalesce(F.col("routes"), F.lit(0)).cast("bigint").alias("routes"),
    )


def search_conversion_by_destination(intl_searches: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per searched destination: distinct devices, and how many of them are recent buyers."""
    pairs = (
        intl_searches.where(F.col("arrcity").isNotNull() & F.col("phoneid").isNotNull())
        .select("arrcity", "phoneid")
        .distinct()
    )
    b = buyers.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("phoneid"), F.lit(1).alias("bought"))
    all_dest = intl_searches.where(F.col("arrcity").isNotNull()).select("arrcity").distinct()
    counts = (
        pairs.join(b, "phoneid", "left")
        .groupBy("arrcity")
        .agg(F.count(F.lit(1)).alias("devices"), F.count("bought").alias("buyers"))
    )
    return all_dest.join(counts, "arrcity", "left").select(
        "arrcity",
        F.coalesce(F.col("devices"), F.lit(0)).cast("bigint").alias("devices"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
    )


def route_demand_funnel(intl_searches: DataFrame, routes: DataFrame, matches: DataFrame) -> DataFrame:
    """Per airport pair: searches, distinct devices, sold route rows and matched orders.

    Pairs come from the searches (depcity, arrcity) and from the route rows
    (dep_code, arr_code), both codes non-NULL; absent counts are 0.
    """
    s = (
        intl_searches.where(F.col("depcity").isNotNull() & F.col("arrcity").isNotNull())
        .groupBy(F.col("depcity").alias("dep_code"), F.col("arrcity").alias("arr_code"))
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("phoneid").alias("devices"))
    )
    r = routes.where(F.col("dep_code").isNotNull() & F.col("arr_code").isNotNull())
    sold = r.groupBy("dep_code", "arr_code").agg(F.count(F.lit(1)).alias("sold_rows"))
    matched = (
        r.select("order_id", "dep_code", "arr_code")
        .distinct()
        .join(matches.select("order_id"), "order_id", "left_semi")
        .groupBy("dep_code", "arr_code")
        .agg(F.count(F.lit(1)).alias("matched_orders"))
    )
    out = s.join(sold, ["dep_code", "arr_code"], "full").join(matched, ["dep_code", "arr_code"], "left")
    return out.select(
        "dep_code",
        "arr_code",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("searches", "devices", "sold_rows", "matched_orders")
        ],
    )


def rolling_route_demand(intl_searches: DataFrame, days: int = 28) -> DataFrame:
    """Per route and day with searches: that day's, those of the last ``days`` days and of as many before.

    Days are calendar days, so days without searches count as none. The windows run over one
    row per route and day, never over the log itself.
    """
    daily = (
        intl_searches.where(F.col("depcity").isNotNull() & F.col("arrcity").isNotNull())
        .groupBy("depcity", "arrcity", "dt")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    by_day = Window.partitionBy("depcity", "arrcity").orderBy(F.unix_date("dt"))
    return daily.select(
        "*",
        F.sum("searches").over(by_day.rangeBetween(1 - days, 0)).alias(f"last_{days}_days"),
        F.coalesce(F.sum("searches").over(by_day.rangeBetween(1 - 2 * days, -days)), F.lit(0)).alias(f"previous_{days}_days"),
    )
