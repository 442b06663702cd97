"""The reports that move with their date, for a whole range of dates at once.

A report date enters only through the lower bound of its six-month window. So every order
and every buyer is worked out once, together with the bounds for which the result holds.
The results are counted per report row and bounds, and only these few counts are repeated
for each date.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import WINDOW_MONTHS, cutoff
from skyledger.functions.histograms import bucket_label, in_bucket
from skyledger.functions.ranking import DEFAULT_K
from skyledger.operators import itineraries as it
from skyledger.operators import reports as rp
from skyledger.operators import searches as se
from skyledger.plans.catalog import REPORTS
from skyledger.plans.payloads import array_payload, object_payload
from skyledger.plans.workspace import StagingArea
from skyledger.sources.tables import Sources


@dataclass(frozen=True)
class ReportDays:
    """Every report date from ``first`` to ``last``."""

    first: _dt.date
    last: _dt.date

    def _dates(self) -> Column:
        return F.sequence(F.lit(self.first), F.lit(self.last))

    def every_day(self, df: DataFrame) -> DataFrame:
        """Each row once per date, as ``as_of``."""
        return df.withColumn("as_of", F.explode(self._dates()))

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per date."""
        return self.every_day(spark.range(1)).select("as_of")

    def where_valid(self, df: DataFrame, holds: Callable[[Column], Column]) -> DataFrame:
        """Each row once per date whose lower bound satisfies ``holds``."""
        dates = F.filter(self._dates(), lambda day: holds(F.add_months(day, -WINDOW_MONTHS)))
        return df.withColumn("as_of", F.explode(dates))


def orders_by_bound(intl: DataFrame, first: _dt.date) -> DataFrame:
    """Legs of every order as each lower bound leaves them.

    An order's rows may bear several dates, and a bound between them hides the older ones.
    ``order_id`` becomes a struct of the order and its bounds: the rows stand for the order
    where the lower bound is later than ``after`` and not later than ``until``. An order with
    one date, as nearly all have, appears once.
    """
    recent = it.recent_rows(intl, first)
    earlier = F.lag("dt").over(Window.partitionBy("order_id").orderBy("dt"))
    after = F.coalesce(earlier, F.date_sub(cutoff(first), 1)).alias("after")
    bounds = recent.select("order_id", "dt").distinct().select("order_id", after, F.col("dt").alias("until"))
    rows = recent.join(bounds, "order_id").where(F.col("dt") >= F.col("until"))
    return rows.withColumn("order_id", F.struct("order_id", "after", "until")).drop("after", "until")


def _daily_counts(days: ReportDays, df: DataFrame, name: str, count: str) -> DataFrame:
    """Rows of ``df``, keyed by an order with bounds, per date and value of ``name``."""
    counts = df.groupBy("order_id.after", "order_id.until", name).agg(F.count(F.lit(1)).alias("n"))
    dated = days.where_valid(counts, lambda bound: (bound > F.col("after")) & (bound <= F.col("until")))
    return dated.groupBy("as_of", name).agg(F.sum("n").alias(count))


def _top_booked(days: ReportDays, routes: DataFrame, airports: DataFrame, code: str) -> DataFrame:
    per_code = _daily_counts(days, routes, code, "rows")
    named = per_code.join(airports, per_code[code] == airports["airportcode"], "left")
    cities = named.groupBy("as_of", "cityname").agg(F.sum("rows").alias("num"))
    rank = F.row_number().over(
        Window.partitionBy("as_of").orderBy(F.col("num").desc(), F.col("cityname").asc_nulls_last())
    )
    return cities.withColumn("rank", rank).where(F.col("rank") <= DEFAULT_K).drop("rank")


def _devices(days: ReportDays, per_device: DataFrame, intl: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Searching devices split by recent purchases, and search counts of those without."""
    known = intl.where(F.col("user_id").isNotNull())
    purchases = known.groupBy(F.col("user_id").alias("phoneid")).agg(F.max("dt").alias("bought"))
    buckets = [
        F.count(F.when(in_bucket(F.col("searchnum"), low, high, "both"), F.lit(1))).alias(label)
        for label, low, high in rp.SEARCH_FREQUENCY_BUCKETS
    ]
    devices = per_device.join(purchases, "phoneid", "left")
    counts = devices.groupBy("bought").agg(F.count(F.lit(1)).alias("devices"), *buckets)
    dated = days.every_day(counts)
    is_buyer = F.coalesce(F.col("bought") >= F.add_months("as_of", -WINDOW_MONTHS), F.lit(False))
    per_day = dated.groupBy("as_of").agg(
        F.sum(F.when(is_buyer, F.lit(0)).otherwise(F.col("devices"))).alias("nobuyusers"),
        F.sum(F.when(is_buyer, F.col("devices")).otherwise(F.lit(0))).alias("buyusers"),
        *[F.sum(F.when(~is_buyer, F.col(label))).alias(label) for label, _, _ in rp.SEARCH_FREQUENCY_BUCKETS],
    )
    # Without any search there is still a row per date.
    per_day = days.table(intl.sparkSession).join(per_day, "as_of", "left")
    split = per_day.select("as_of", "nobuyusers", F.coalesce("buyusers", F.lit(0)).alias("buyusers"))
    return split, per_day.drop("nobuyusers", "buyusers")


def moving_payloads(staging: StagingArea, sources: Sources, intl: DataFrame, days: ReportDays) -> DataFrame:
    """``(as_of, keyv, payload)`` of the reports that depend on the date, for every date."""
    searches = se.international_searches(sources.searches)
    routes = staging.stage(it.order_routes(orders_by_bound(intl, days.first), days.first), "order_routes")
    matches = staging.stage(se.match_route_searches(routes, se.daily_route_searches(searches)), "search_matches")
    split, frequency = _devices(days, se.search_counts_by_device(searches), intl)
    waiting = F.datediff("ordertime", "old_searchtime")
    by_count = matches.withColumn("sitem", bucket_label(F.col("searchnum"), rp.SEARCH_COUNT_BUCKETS))
    by_wait = matches.withColumn("diffdays", bucket_label(waiting, rp.HESITATION_BUCKETS, "right"))
    reports = {
        "search_conversion": split,
        "non_buyer_search_frequency": frequency,
        "searches_before_purchase": _daily_counts(days, by_count, "sitem", "stimes"),
        "hesitation_time": _daily_counts(days, by_wait, "diffdays", "num"),
        "top_booked_origins": _top_booked(days, routes, sources.airports, "dep_code"),
        "top_booked_destinations": _top_booked(days, routes, sources.airports, "arr_code"),
    }
    payloads = None
    for spec in (r for r in REPORTS if r.uses_as_of):
        report = reports[spec.name]
        if spec.sort is None:
            rows = object_payload(report, spec.key, ["as_of"])
        else:
            rows = array_payload(report, spec.key, spec.sort, ["as_of"])
        payloads = rows if payloads is None else payloads.unionByName(rows)
    # A date on which a list has no entries gets an empty list.
    keys = F.array(*[F.lit(r.key) for r in REPORTS if r.uses_as_of])
    wanted = days.table(intl.sparkSession).withColumn("keyv", F.explode(keys))
    return wanted.join(payloads, ["as_of", "keyv"], "left").withColumn("payload", F.coalesce("payload", F.lit("[]")))
