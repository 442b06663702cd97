"""Sales credited to the app channel of the buyer's last search for the route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = ["device", "origin", "destination"]


def source_channel(query_params: Column) -> Column:
    """Value of the first part of ``query_params`` named ``src``; NULL if missing or empty."""
    return F.nullif(F.regexp_extract(query_params, r"(?:^|&)src(?:=([^&]*))?(?:&|\z)", 1), F.lit(""))


def _hours(interval: str) -> Column:
    return F.expr(
        f"extract(DAY FROM {interval}) * 24D + extract(HOUR FROM {interval}) + extract(MINUTE FROM {interval}) / 60D"
        f" + extract(SECOND FROM {interval}) / 3600D"
    )


def credited_searches(purchases: DataFrame, searches: DataFrame) -> DataFrame:
    """Per order its latest search at or before ``bought``: (order_id, wait, channel).

    ``purchases`` has (order_id, device, origin, destination, bought), ``searches`` the same
    key with (searched, channel). Searches and purchases of a key are lined up by time, never
    paired. They are lined up within each day, and each day's last search is then carried on
    to later days, so that a device with very many searches is spread over its days.
    Orders without such a search have no row. Of equally late searches the smallest channel counts.
    """
    searches = (
        searches.dropna(subset=[*_KEY, "searched"])
        .groupBy(*_KEY, "searched")
        .agg(F.min("channel").alias("channel"))
        .select(*_KEY, F.to_date("searched").alias("day"), F.struct("searched", "channel").alias("last"))
    )
    purchases = purchases.dropna(subset=[*_KEY, "bought"]).withColumn("day", F.to_date("bought"))
    moments = searches.select(*_KEY, "day", F.col("last.searched").alias("at"), "last", F.lit(None).cast("long").alias("order_id"))
    moments = moments.unionByName(
        purchases.select(*_KEY, "day", F.col("bought").alias("at"), F.lit(None).cast(searches.schema["last"].dataType).alias("last"), "order_id")
    )
    # A search at the moment of purchase still counts: searches have no order id and sort first.
    earlier = Window.partitionBy(*_KEY, "day").orderBy("at", F.col("order_id").asc_nulls_first())
    same_day = (
        moments.withColumn("last", F.last("last", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
        .where("order_id IS NOT NULL")
        .withColumnRenamed("at", "bought")
    )
    days = moments.groupBy(*_KEY, "day").agg(F.max("last").alias("last_of_day"))
    before = Window.partitionBy(*_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*_KEY, "day", F.last("last_of_day", ignorenulls=True).over(before).alias("carried"))
    found = same_day.join(days, [*_KEY, "day"]).withColumn("last", F.coalesce("last", "carried")).where("last IS NOT NULL")
    wait = F.col("bought") - F.col("last.searched")
    best = F.min(F.struct(wait.alias("wait"), F.col("last.channel").isNull().alias("unnamed"), F.col("last.channel").alias("channel")))
    return found.groupBy("order_id").agg(best.alias("best")).select("order_id", "best.wait", "best.channel")


def channel_sales(routes: DataFrame, itineraries: DataFrame, intl_searches: DataFrame) -> DataFrame:
    """Orders, revenue and mean hours from search to purchase per credited channel."""
    orders = routes.groupBy("order_id").agg(F.max("create_time").alias("bought"))
    keys = routes.select(
        "order_id", F.col("user_id").alias("device"), F.col("dep_code").alias("origin"), F.col("arr_code").alias("destination")
    ).distinct()
    searches = intl_searches.select(
        F.col("phoneid").alias("device"),
        F.col("depcity").alias("origin"),
        F.col("arrcity").alias("destination"),
        F.col("search_time").alias("searched"),
        source_channel(F.col("query_params")).alias("channel"),
    )
    credited = credited_searches(keys.join(orders, "order_id"), searches)
    return (
        orders.join(credited, "order_id", "left")
        .join(itineraries.select("order_id", "total_price"), "order_id", "left")
        .groupBy(F.col("wait").isNotNull().alias("searched"), "channel")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_price").cast("decimal(32,2)").alias("revenue"),
            F.avg(_hours("wait")).alias("avg_hours"),
        )
    )
