"""Searches and purchases brought together as they arrive.

Both jobs give the same result whatever arrives first and however late it comes, so they set no
watermark. What they have to remember lies in Parquet folders beside their checkpoint and is
read by day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.itineraries import international_legs, routes_of
from skyledger.operators.searches import international_searches
from skyledger.plans.workspace import ScratchTables
from skyledger.streaming.stores import BatchStore, DayStore, days_of

ROUTE = ["phoneid", "depcity", "arrcity"]
DAY = _dt.timedelta(days=1)


def _run(rows: DataFrame, write, checkpoint: str, once: bool) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if once else writer).start()


def _complete(*columns: str) -> Column:
    return F.expr(" AND ".join(f"{c} IS NOT NULL" for c in columns))


# Routes that devices gave up ---------------------------------------------------------

_ACTIVITY = "phoneid string, depcity string, arrcity string, first timestamp_ntz, last timestamp_ntz"
_REPORTS = "phoneid string, depcity string, arrcity string, last_search timestamp_ntz"


def purchase_days(routes: DataFrame) -> DataFrame:
    """First and last purchase per buyer, route and day."""
    return (
        routes.where(_complete("user_id", "dep_code", "arr_code", "create_time"))
        .groupBy(
            F.col("user_id").alias("phoneid"), F.col("dep_code").alias("depcity"), F.col("arr_code").alias("arrcity"),
            F.to_date("create_time").alias("day"),
        )
        .agg(F.min("create_time").alias("bought_first"), F.max("create_time").alias("bought_last"))
    )


def _given_up(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    """Last searches of a day that no search or purchase follows within 24 hours.

    A day's earlier searches are followed by its last one. What follows that one lies on the same day,
    if a purchase, or on the next, where the first search or purchase decides.
    """
    key = [*ROUTE, "day"]
    until = F.col("last") + F.lit(DAY)
    before = F.date_sub("day", 1).alias("day")
    searched_next = activity.select(*ROUTE, before, F.col("first").alias("searched_next"))
    bought = purchases.select(*key, "bought_last")
    bought_next = purchases.select(*ROUTE, before, F.col("bought_first").alias("bought_next"))
    followed = (
        (F.col("searched_next") <= until) | (F.col("bought_last") >= F.col("last")) | (F.col("bought_next") <= until)
    )
    joined = activity.join(searched_next, key, "left").join(bought, key, "left").join(bought_next, key, "left")
    # Each comparison is NULL where nothing was found.
    return joined.where(~F.coalesce(followed, F.lit(False))).select(*ROUTE, F.col("last").alias("last_search"), "day")


def abandoned_routes(searches: DataFrame, purchases: DataFrame, folder: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the reports of :func:`read_abandoned_routes` current from a stream of searches.

    ``purchases`` is a written table of :func:`purchase_days`. The stream remembers the first and
    last search per device, route and day, however many there were, and looks again at the days
    that a batch changes and the ones before them.
    """
    spark = searches.sparkSession
    activity = DayStore(spark, f"{folder}/activity", _ACTIVITY)
    reports = DayStore(spark, f"{folder}/reports", _REPORTS)
    totals = [F.min("first").alias("first"), F.max("last").alias("last")]

    def write(batch: DataFrame, batch_id: int) -> None:
        with ScratchTables(spark) as scratch:
            time = [F.to_date("search_time").alias("day"), F.col("search_time").alias("first"), F.col("search_time").alias("last")]
            routes = international_searches(batch).where(_complete(*ROUTE)).select(*ROUTE, *time)
            # All searches, domestic ones too, move the clock: it is kept as a route without names.
            clock = batch.select(*[F.lit(None).cast("string").alias(c) for c in ROUTE], *time)
            found = scratch.save(routes.unionAll(clock).groupBy(*ROUTE, "day").agg(*totals), "found")
            days = days_of(found)
            if not days:
                return
            merged = activity.read(batch_id, days).unionByName(found).groupBy(*ROUTE, "day").agg(*totals)
            merged = scratch.save(merged, "merged")
            activity.replace(merged, days, batch_id)
            changed = sorted({*days, *(d - DAY for d in days)})
            around = sorted({*changed, *(d + DAY for d in changed)} - set(days))
            seen = merged.unionByName(activity.read(batch_id, around)).where(_complete(*ROUTE))
            reports.replace(_given_up(seen, purchases).where(F.col("day").isin(changed)), changed, batch_id)

    return _run(searches, write, checkpoint, once)


def read_abandoned_routes(spark: SparkSession, folder: str) -> DataFrame:
    """(phoneid, depcity, arrcity, last_search): a device's search of a route that nothing followed for a day.

    Neither a search of that route nor its purchase came within 24 hours. Searches are
    reported once the log is a day further; one that arrives late withdraws what it disproves.
    """
    clock = DayStore(spark, f"{folder}/activity", _ACTIVITY).read().where("phoneid IS NULL").agg(F.max("last").alias("now"))
    reports = DayStore(spark, f"{folder}/reports", _REPORTS).read()
    return reports.join(F.broadcast(clock), F.col("last_search") + F.lit(DAY) <= F.col("now")).select(*ROUTE, "last_search")


# Searches that led to a purchase --------------------------------------------------------

# Days before a purchase whose searches count.
LOOK_BACK = 30
_LEGS = (
    "user_id string, order_id bigint, passenger_uid string, triptype string, tripsequency int, dep_code string, arr_code string,"
    " create_time timestamp_ntz"
)
_PURCHASES = (
    "order_id bigint, version bigint, phoneid string, depcity string, arrcity string, purchase_time timestamp_ntz, day date"
)
_SEARCHES = "phoneid string, depcity string, arrcity string, search_time timestamp_ntz, day date"
_PAIRS = (
    "order_id bigint, version bigint, phoneid string, depcity string, arrcity string, search_time timestamp_ntz,"
    " purchase_time timestamp_ntz"
)


def _led_to(purchases: DataFrame, searches: DataFrame) -> DataFrame:
    """Pairs of a purchase and a search of its buyer and route in the days before it.

    Both are cut into periods as long as the look-back, so that a device's searches meet only
    purchases of their own and the next period.
    """
    period = lambda day: F.floor(F.unix_date(day) / LOOK_BACK)
    bought = purchases.where(_complete(*ROUTE, "purchase_time")).withColumn(
        "period", F.explode(F.array(period("day"), period("day") - 1))
    )
    looked = searches.select(*ROUTE, "search_time", period("day").alias("period"))
    earliest = F.col("purchase_time") - F.lit(LOOK_BACK * DAY)
    return (
        bought.join(looked, [*ROUTE, "period"])
        .where(F.col("search_time").between(earliest, F.col("purchase_time")))
        .select("order_id", "version", *ROUTE, "search_time", "purchase_time")
    )


class _Stores:
    def __init__(self, spark: SparkSession, folder: str):
        self.legs = BatchStore(spark, f"{folder}/legs", _LEGS)
        self.purchases = BatchStore(spark, f"{folder}/purchases", _PURCHASES)
        self.searches = BatchStore(spark, f"{folder}/searches", _SEARCHES)
        self.pairs = BatchStore(spark, f"{folder}/pairs", _PAIRS)


def purchases_after_search(
    searches: DataFrame, legs: DataFrame, orders: DataFrame, folder: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep the pairs of :func:`read_purchases_after_search` current from streams of searches and legs.

    An order's route is only known from all its legs. When more of them arrive, the order is
    matched anew under a later version, which replaces what was found for it before. New
    searches are matched with the purchases of the days after them. ``orders`` is a fixed table.
    """
    spark = searches.sparkSession
    stores = _Stores(spark, folder)
    both = searches.select(F.struct("*").alias("search")).unionByName(legs.select(F.struct("*").alias("leg")), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        with ScratchTables(spark) as scratch:
            looked = international_searches(batch.where("search IS NOT NULL").select("search.*")).where(_complete(*ROUTE, "search_time"))
            looked = scratch.save(looked.select(*ROUTE, "search_time", F.to_date("search_time").alias("day")).distinct(), "searches")
            arrived = international_legs(orders, batch.where("leg IS NOT NULL").select("leg.*"))
            arrived = scratch.save(arrived.select(*stores.legs.columns), "legs")
            known = arrived.unionByName(
                stores.legs.read(batch_id).join(arrived.select("order_id").distinct(), "order_id", "left_semi")
            )
            bought = routes_of(known).distinct().select(
                "order_id", F.lit(batch_id).cast("bigint").alias("version"), F.col("user_id").alias("phoneid"),
                F.col("dep_code").alias("depcity"), F.col("arr_code").alias("arrcity"),
                F.col("create_time").alias("purchase_time"), F.to_date("create_time").alias("day"),
            )
            bought = scratch.save(bought, "purchases")
            pairs = _led_to(bought, _between(stores.searches.read(batch_id), bought, -LOOK_BACK, 0).unionByName(looked)).unionByName(
                _led_to(_between(stores.purchases.read(batch_id), looked, 0, LOOK_BACK), looked)
            )
            for store, rows in ((stores.legs, arrived), (stores.purchases, bought), (stores.searches, looked), (stores.pairs, pairs)):
                store.write(rows, batch_id)

    return _run(both, write, checkpoint, once)


def _between(stored: DataFrame, others: DataFrame, earlier: int, later: int) -> DataFrame:
    """Rows of ``stored`` from ``earlier`` days beside the first day of ``others`` to ``later`` beside the last."""
    first, last = others.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return stored.limit(0)
    return stored.where(F.col("day").between(first + earlier * DAY, last + later * DAY))


def read_purchases_after_search(spark: SparkSession, folder: str) -> DataFrame:
    """(order_id, phoneid, depcity, arrcity, search_time, purchase_time): each search in the days before a purchase."""
    stores = _Stores(spark, folder)
    current = stores.purchases.read().groupBy("order_id").agg(F.max("version").alias("version"))
    return stores.pairs.read().join(current, ["order_id", "version"]).drop("version").distinct()
