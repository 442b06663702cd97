"""The fifteen international ticket reports and their companions.

Each report is a pure function of the derived datasets in
:mod:`skyledger.operators.itineraries` and :mod:`skyledger.operators.searches`.
Column names, bucket labels and edges are the published report layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.histograms import in_bucket, labelled_histogram, wide_histogram
from skyledger.functions.ranking import DEFAULT_K, top_k
from skyledger.functions.timetext import days_between
from skyledger.operators.itineraries import LAYOVER_BUCKETS, connecting_orders, order_connecting_flags
from skyledger.operators.searches import search_counts_by_device

# Booking lead time in days, lower edges closed (negative lead times land in 3days).
LEAD_TIME_BUCKETS = [
    ("3days", None, 3),
    ("7days", 3, 7),
    ("15days", 7, 15),
    ("30days", 15, 30),
    ("60days", 30, 60),
    ("above60days", 60, None),
]

# Total travel hours per order, lower edges closed.
DURATION_BUCKETS = [
    ("3hours", None, 3),
    ("5hours", 3, 5),
    ("10hours", 5, 10),
    ("15hours", 10, 15),
    ("24hours", 15, 24),
    ("above24hours", 24, None),
]

# Searches per non-buying device, both edges closed.
SEARCH_FREQUENCY_BUCKETS = [
    ("1times", 1, 1),
    ("5times", 2, 5),
    ("10times", 6, 10),
    ("above10times", 11, None),
]

# Matching searches before a purchase, lower edges closed.
SEARCH_COUNT_BUCKETS = [
    ("Below5", None, 5),
    ("5-10", 5, 10),
    ("10-20", 10, 20),
    ("20-50", 20, 50),
    ("Above50", 50, None),
]

# Days from first matching search to purchase, upper edges closed.
HESITATION_BUCKETS = [
    ("3DAYS", None, 3),
    ("7DAYS", 3, 7),
    ("15DAYS", 7, 15),
    ("30DAYS", 15, 30),
    ("60DAYS", 30, 60),
    ("above60DAYS", 60, None),
]

# Summed fare per (order, departure airport), lower edges closed.
PRICE_BUCKETS = [
    ("low1K", None, 1000),
    ("1K-2k", 1000, 2000),
    ("2K-3k", 2000, 3000),
    ("3K-4k", 3000, 4000),
    ("Above4k", 4000, None),
]

# The literal text that marks an order without insurance.
NO_INSURANCE = "NULL"
# Trip types reported by the trip type mix.
REPORTED_TRIP_TYPES = ("OW", "RT")


def transfer_share(intl: DataFrame) -> DataFrame:
    """Distinct connecting orders (``cnt``) next to all distinct orders (``ordernum``)."""
    return order_connecting_flags(intl).agg(
        F.count(F.when(F.col("connecting"), F.lit(1))).alias("cnt"), F.count(F.lit(1)).alias("ordernum")
    )


def top_transfer_cities(intl: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Departure cities of later legs of connecting orders, by distinct orders."""
    later = intl.where(F.col("tripsequency") > 1).join(connecting_orders(intl), "order_id", "left_semi")
    counts = later.groupBy("dep_city_name").agg(F.count_distinct("order_id").alias("city_num"))
    return top_k(counts, "city_num", "dep_city_name", k)


def top_transfer_airports(intl: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Departure airports of later legs of connecting orders, by distinct orders."""
    later = intl.where(F.col("tripsequency") > 1).join(connecting_orders(intl), "order_id", "left_semi")
    counts = later.groupBy("dep_code").agg(F.count_distinct("order_id").alias("orders"))
    return top_k(counts, "orders", "dep_code", k)


def _lead_days(intl: DataFrame) -> DataFrame:
    return intl.select(
        "triptype", "order_id", days_between(F.col("create_time"), F.col("dep_time")).alias("d")
    )


def booking_lead_time(intl: DataFrame) -> DataFrame:
    """Histogram of distinct (order, lead days) pairs; NULL lead days count nowhere."""
    pairs = _lead_days(intl).select("order_id", "d").distinct()
    return wide_histogram(pairs, F.col("d"), LEAD_TIME_BUCKETS)


def lead_time_by_trip_type(intl: DataFrame) -> DataFrame:
    """Booking lead-time histogram per order trip type (NULL is a group)."""
    triples = _lead_days(intl).distinct()
    return triples.groupBy("triptype").agg(
        *[
            F.count(F.when(in_bucket(F.col("d"), lo, hi), F.lit(1))).alias(label)
            for label, lo, hi in LEAD_TIME_BUCKETS
        ]
    )


def trip_type_mix(intl: DataFrame) -> DataFrame:
    """Distinct orders per trip type, for exactly ``OW`` and ``RT``."""
    return (
        intl.where(F.col("triptype").isin(*REPORTED_TRIP_TYPES))
        .groupBy("triptype")
        .agg(F.count_distinct("order_id").alias("cnt"))
    )


def insurance_by_year(intl: DataFrame) -> DataFrame:
    """Per order year: distinct orders and insured distinct (order, insurance) pairs."""
    triples = intl.select(
        "order_id", "insure_type", F.substring(F.col("dt").cast("string"), 1, 4).alias("year")
    ).distinct()
    return triples.groupBy("year").agg(
        F.count_distinct("order_id").alias("order_num"),
        F.count(F.when(F.col("insure_type") != F.lit(NO_INSURANCE), F.lit(1))).alias("insure_num"),
    )


def trip_duration_histogram(durations: DataFrame) -> DataFrame:
    """Orders by total travel hours; NULL hours count nowhere."""
    return wide_histogram(durations, F.col("ordertime"), DURATION_BUCKETS)


def search_conversion(intl_searches: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct searching devices split into recent buyers and the rest (NULL is one device)."""
    return search_conversion_from_counts(search_counts_by_device(intl_searches), buyers)


def search_conversion_from_counts(per_device: DataFrame, buyers: DataFrame) -> DataFrame:
    """:func:`search_conversion` from per-device search counts (one row per device)."""
    b = buyers.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("phoneid"), F.lit(1).alias("bought")
    )
    return per_device.select("phoneid").join(b, "phoneid", "left").agg(
        F.sum(F.when(F.col("bought").isNull(), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("nobuyusers"),
        F.count("bought").alias("buyusers"),
    )


def non_buyer_search_frequency(intl_searches: DataFrame, buyers: DataFrame) -> DataFrame:
    """Histogram of searches per device that is not a recent buyer (NULL device kept)."""
    return non_buyer_search_frequency_from_counts(search_counts_by_device(intl_searches), buyers)


def non_buyer_search_frequency_from_counts(per_device: DataFrame, buyers: DataFrame) -> DataFrame:
    """:func:`non_buyer_search_frequency` from per-device search counts."""
    b = buyers.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("phoneid"))
    non_buyers = per_device.join(b, "phoneid", "left_anti")
    return wide_histogram(non_buyers, F.col("searchnum"), SEARCH_FREQUENCY_BUCKETS, closed="both")


def _top_searched(intl_searches: DataFrame, airports: DataFrame, code_col: str, k: int) -> DataFrame:
    per_code = intl_searches.groupBy(F.col(code_col).alias("code")).agg(
        F.count_distinct("uid").alias("peoplesnum"), F.count(F.lit(1)).alias("timesnum")
    )
    named = per_code.join(airports, per_code["code"] == airports["airportcode"], "left").select(
        F.coalesce(F.col("cityname"), F.col("code")).alias("cityname"), "peoplesnum", "timesnum"
    )
    per_city = named.groupBy("cityname").agg(
        F.sum("peoplesnum").cast("bigint").alias("peoplesnum"),
        F.sum("timesnum").cast("bigint").alias("timesnum"),
    )
    return top_k(per_city, "peoplesnum", "cityname", k)


def top_searched_destinations(intl_searches: DataFrame, airports: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Destination cities by distinct searching accounts, summed over each city's airports."""
    return _top_searched(intl_searches, airports, "arrcity", k)


def top_searched_origins(intl_searches: DataFrame, airports: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Departure cities by distinct searching accounts, summed over each city's airports."""
    return _top_searched(intl_searches, airports, "depcity", k)


def searches_before_purchase(matches: DataFrame) -> DataFrame:
    """Orders per band of matching searches made before buying."""
    return labelled_histogram(matches, F.col("searchnum"), SEARCH_COUNT_BUCKETS, "sitem", "stimes")


def hesitation_time(matches: DataFrame) -> DataFrame:
    """Orders per band of days from the first matching search to the purchase."""
    gap = F.datediff(F.col("ordertime"), F.col("old_searchtime"))
    return labelled_histogram(matches, gap, HESITATION_BUCKETS, "diffdays", "num", closed="right")


def price_bands(intl: DataFrame) -> DataFrame:
    """(Order, departure airport) groups per band of their summed fare."""
    groups = intl.groupBy("order_id", "dep_code").agg(F.sum("price").alias("orderprice"))
    return labelled_histogram(groups, F.col("orderprice"), PRICE_BUCKETS, "pricearea", "num")


def _top_booked(routes: DataFrame, airports: DataFrame, code_col: str, k: int) -> DataFrame:
    named = routes.select(code_col).join(
        airports, routes[code_col] == airports["airportcode"], "left"
    )
    counts = named.groupBy("cityname").agg(F.count(F.lit(1)).alias("num"))
    return top_k(counts, "num", "cityname", k)


def top_booked_origins(routes: DataFrame, airports: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Departure cities by recently sold route rows (unknown airports give a NULL city)."""
    return _top_booked(routes, airports, "dep_code", k)


def top_booked_destinations(routes: DataFrame, airports: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Arrival cities by recently sold route rows (unknown airports give a NULL city)."""
    return _top_booked(routes, airports, "arr_code", k)


def top_booked_routes(routes: DataFrame, airports: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """City pairs by recently sold route rows."""
    dep = airports.select(F.col("airportcode").alias("dep_code"), F.col("cityname").alias("dep_city"))
    arr = airports.select(F.col("airportcode").alias("arr_code"), F.col("cityname").alias("arr_city"))
    named = routes.select("dep_code", "arr_code").join(dep, "dep_code", "left").join(arr, "arr_code", "left")
    counts = named.groupBy("dep_city", "arr_city").agg(F.count(F.lit(1)).alias("num"))
    return top_k(counts, "num", ["dep_city", "arr_city"], k)


def connecting_share_by_month(intl: DataFrame) -> DataFrame:
    """Per order month (``yyyy-MM``): connecting distinct orders and all distinct orders."""
    conn = connecting_orders(intl).withColumn("connecting", F.lit(1))
    order_months = intl.select("order_id", F.date_format("dt", "yyyy-MM").alias("month")).distinct()
    return (
        order_months.join(conn, "order_id", "left")
        .groupBy("month")
        .agg(F.count("connecting").alias("cnt"), F.count(F.lit(1)).alias("ordernum"))
    )


def average_fare_by_route(intl: DataFrame) -> DataFrame:
    """Per airport pair of sold international legs: leg count, mean, minimum and maximum fare."""
    return (
        intl.where(F.col("dep_code").isNotNull() & F.col("arr_code").isNotNull() & F.col("price").isNotNull())
        .groupBy("dep_code", "arr_code")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.avg(F.col("price").cast("double")).alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def new_vs_returning_buyers(intl: DataFrame) -> DataFrame:
    """Per order month: distinct buyers, first-time buyers and returning buyers."""
    rows = intl.where(F.col("user_id").isNotNull() & F.col("dt").isNotNull()).select(
        "user_id", F.date_format("dt", "yyyy-MM").alias("month")
    )
    buyer_months = rows.distinct()
    first = rows.groupBy("user_id").agg(F.min("month").alias("first_month"))
    return (
        buyer_months.join(first, "user_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count(F.when(F.col("month") == F.col("first_month"), F.lit(1))).alias("new_buyers"),
        )
        .select("month", "buyers", "new_buyers", (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"))
    )


def layover_histogram(layovers: DataFrame) -> DataFrame:
    """Connection hours of connecting passengers in five buckets; zeros on empty input."""
    return layovers.agg(
        *[
            F.count(F.when(in_bucket(F.col("layover_hours"), lo, hi), F.lit(1))).alias(label)
            for label, lo, hi in LAYOVER_BUCKETS
        ]
    )


def sales_cube(intl: DataFrame) -> DataFrame:
    """Orders and revenue per month, trip type and departure airport, with every subtotal.

    A dimension that is summed over is NULL and has its flag set; a NULL without the flag is
    the group of rows that lack the value. Repeated rows of ``intl`` count once. Revenue is
    summed per order first, so only one row per order and group meets the eight groupings.
    """
    dimensions = {"month": "all_months", "triptype": "all_triptypes", "dep_code": "all_airports"}
    per_order = (
        intl.distinct()
        .groupBy(F.date_format("dt", "yyyy-MM").alias("month"), "triptype", "dep_code", "order_id")
        .agg(F.sum("price").alias("price"))
    )
    cube = per_order.cube(*dimensions).agg(
        *[(F.grouping(column) == 1).alias(flag) for column, flag in dimensions.items()],
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(22,2)").alias("revenue"),
    )
    return cube.select(*dimensions, *dimensions.values(), "orders", "revenue")
