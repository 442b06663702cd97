"""Fare outliers: leg prices far from what their route, cabin and booking lead time usually cost.

The cabin of a leg is the one ticketed for its order and leg number; of several, the
later code. A leg without a ticketed cabin takes it from the buyer's own searches of the
same route on or before the purchase day (``cabin=`` in the search parameters), the most
frequent one winning, ties to the later code; it is ``?`` when no such search exists either
(as is the lead band of a leg whose times are unknown). Searches meet the legs only as daily
counts per (device, route, day, cabin), joined on distinct purchase keys with
the day inequality, as in search-to-purchase matching.

Per (route, cabin, lead band) group the median and the median absolute
deviation (MAD) come from mergeable percentile summaries. A fare is an
outlier when its robust z-score ``0.6745 * |price - median| / MAD`` exceeds
``threshold``; a group whose MAD is 0 flags fares that differ from the median at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.histograms import bucket_label
from skyledger.functions.timetext import days_between
from skyledger.plans.workspace import ScratchTables

# Booking lead bands in days, lower edges closed.
LEAD_BANDS = [
    ("0-2", None, 3),
    ("3-6", 3, 7),
    ("7-14", 7, 15),
    ("15-29", 15, 30),
    ("30-59", 30, 60),
    ("60+", 60, None),
]
UNKNOWN_CABIN = "?"
UNKNOWN_BAND = "?"
CABIN_PATTERN = r"(?:^|&)cabin=([A-Za-z]+)"


def purchase_cabins(legs: DataFrame, intl_searches: DataFrame) -> DataFrame:
    """Cabin per (user_id, dep_code, arr_code, purchase day) from the buyer's matching searches."""
    daily = (
        intl_searches.where(F.col("phoneid").isNotNull() & F.col("depcity").isNotNull() & F.col("arrcity").isNotNull())
        .select(
            "phoneid",
            "depcity",
            "arrcity",
            "dt",
            F.regexp_extract(F.coalesce("query_params", F.lit("")), CABIN_PATTERN, 1).alias("cabin"),
        )
        .where(F.col("cabin") != "")
        .groupBy("phoneid", "depcity", "arrcity", "dt", "cabin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = (
        legs.select("user_id", "dep_code", "arr_code", F.to_date("create_time").alias("cdate"))
        .where(
            F.col("user_id").isNotNull()
            & F.col("dep_code").isNotNull()
            & F.col("arr_code").isNotNull()
            & F.col("cdate").isNotNull()
        )
        .distinct()
    )
    per_cabin = (
        keys.join(
            daily,
            (keys["user_id"] == daily["phoneid"])
            & (keys["dep_code"] == daily["depcity"])
            & (keys["arr_code"] == daily["arrcity"])
            & (daily["dt"] <= keys["cdate"]),
        )
        .groupBy("user_id", "dep_code", "arr_code", "cdate", "cabin")
        .agg(F.sum("n").alias("n"))
    )
    # Most searched cabin; among equal counts the later code in code-point order.
    best = F.max(F.struct(F.col("n"), F.col("cabin")))
    return per_cabin.groupBy("user_id", "dep_code", "arr_code", "cdate").agg(best.getField("cabin").alias("cabin"))


def ticketed_cabins(leg_cabins: DataFrame) -> DataFrame:
    """One ``ticketed`` cabin per (order_id, tripsequency): the later code in code-point order."""
    known = leg_cabins.where("order_id IS NOT NULL AND tripsequency IS NOT NULL AND cabin IS NOT NULL")
    return known.groupBy("order_id", "tripsequency").agg(F.max("cabin").alias("ticketed"))


def fare_outliers(
    intl: DataFrame,
    intl_searches: DataFrame,
    leg_cabins: DataFrame | None = None,
    threshold: float = 3.5,
    route_weight: float = 5.0,
    accuracy: int = 10_000,
) -> DataFrame:
    """Every priced leg with its group, the group's median and MAD, robust z-score and outlier flag.

    Median and MAD of a group are blended with those of its whole route, which count as
    ``route_weight`` further fares, so that fares of small groups are judged too. Without
    ``leg_cabins`` (order_id, tripsequency, cabin) all cabins come from searches.
    """
    legs = intl.where(F.col("price").isNotNull() & F.col("dep_code").isNotNull() & F.col("arr_code").isNotNull()).select(
        "order_id",
        "passenger_uid",
        "tripsequency",
        "user_id",
        "dep_code",
        "arr_code",
        "price",
        F.to_date("create_time").alias("cdate"),
        F.coalesce(
            bucket_label(days_between(F.col("create_time"), F.col("dep_time")), LEAD_BANDS), F.lit(UNKNOWN_BAND)
        ).alias("lead_band"),
    )
    cabins = purchase_cabins(intl, intl_searches)
    priced = legs.join(cabins, ["user_id", "dep_code", "arr_code", "cdate"], "left")
    if leg_cabins is None:
        priced = priced.withColumn("ticketed", F.lit(None).cast("string"))
    else:
        priced = priced.join(ticketed_cabins(leg_cabins), ["order_id", "tripsequency"], "left")
    priced = priced.withColumn("cabin", F.coalesce("ticketed", "cabin", F.lit(UNKNOWN_CABIN)))
    group = ["dep_code", "arr_code", "cabin", "lead_band"]
    route = ["dep_code", "arr_code"]
    share = F.col("group_legs") / (F.col("group_legs") + F.lit(route_weight))

    def with_blend(rows: DataFrame, value: Column, name: str) -> DataFrame:
        middle = F.percentile_approx(value, 0.5, accuracy)
        own = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("group_legs"), middle.alias("own"))
        wide = rows.groupBy(*route).agg(middle.alias("wide"))
        blend = F.col("wide") + share * (F.col("own") - F.col("wide"))
        return rows.drop("group_legs").join(own.join(wide, route).select(*group, "group_legs", blend.alias(name)), group)

    dev = F.abs(F.col("price").cast("double") - F.col("median_price"))
    z = F.when(F.col("mad") > 0, F.lit(0.6745) * dev / F.col("mad"))
    outlier = F.when(F.col("mad") > 0, z > threshold).otherwise(dev > 0)
    with ScratchTables(intl.sparkSession) as scratch:
        # Both steps read the fares several times.
        with_median = scratch.save(with_blend(scratch.save(priced, "priced"), F.col("price").cast("double"), "median_price"), "medians")
        scored = with_blend(with_median, dev, "mad")
        outliers = scored.select(
            "order_id",
            "passenger_uid",
            "tripsequency",
            "dep_code",
            "arr_code",
            "cabin",
            "lead_band",
            "price",
            "median_price",
            "mad",
            z.alias("robust_z"),
            "group_legs",
            F.coalesce(outlier, F.lit(False)).alias("is_outlier"),
        )
        return scratch.keep(outliers, "fare-outliers")
