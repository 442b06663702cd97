"""The nightly ticket report run and its history backfill.

``run_ticket_reports``: read the sources, stage the international legs
(bucketed by ``order_id`` so every per-order aggregate and join reads them
without a shuffle) and the recent order routes, compute all fifteen reports
from one report date and swap their keys into the report store in one atomic
snapshot. Staged tables are dropped at the end, also after a failure; a
failed run leaves the store as it was, and a rerun gives the same store.

``backfill_reports``: the fifteen payloads for every report date of a range,
one written partition per date (rerunning a date replaces its partition).

``run_warehouse_reports``: today's reports between the tables of a catalog database.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import as_date
from skyledger.operators import itineraries as it
from skyledger.operators import searches as se
from skyledger.plans.catalog import REPORTS, build_inputs, report_catalog
from skyledger.plans.current import replace_rows
from skyledger.plans.history import ReportDays, moving_payloads
from skyledger.plans.store import ReportStore, replace_keys
from skyledger.plans.workspace import StagingArea
from skyledger.sources.tables import Sources, scan_sources


def stage_inputs(staging: StagingArea, sources: Sources, as_of: _dt.date):
    """Stage the shared inputs of one run and return them as :class:`ReportInputs`."""
    intl = staging.stage(
        it.international_legs(sources.orders, sources.legs), "international_legs", bucket_by="order_id"
    )
    routes = staging.stage(it.order_routes(intl, as_of), "order_routes")
    intl_searches = se.international_searches(sources.searches)
    per_device = staging.stage(se.search_counts_by_device(intl_searches), "searches_per_device")
    daily = staging.stage(se.daily_route_searches(intl_searches), "daily_route_searches")
    return build_inputs(sources, as_of, intl=intl, routes=routes, per_device=per_device, daily_searches=daily)


def run_ticket_reports(
    spark: SparkSession,
    sources: Sources,
    store: ReportStore,
    as_of: str | _dt.date | None = None,
    staging_root: str | None = None,
) -> int:
    """Compute the fifteen reports for ``as_of`` and publish them; returns the store version.

    When the store has no committed snapshot yet, ``sources.report_kv`` (if
    given) is imported as its first snapshot before publishing.
    """
    d = as_date(as_of)
    if store.current_version() is None:
        if sources.report_kv is None:
            raise ValueError("the report store is empty and no existing report rows were given")
        store.initialize(sources.report_kv)
    with StagingArea(spark, staging_root) as staging:
        inputs = stage_inputs(staging, sources, d)
        return store.publish(report_catalog(inputs))


def run_warehouse_reports(spark: SparkSession, database: str) -> None:
    """Today's reports from a database's tables into its ``report_kv`` table, as a scheduler starts it.

    The report date is the date on which the run starts, in the session's time zone. The
    fifteen keys are replaced in one step; all other rows stay as they are. Let one run at a
    time write to the table.
    """
    today = spark.sql("SELECT current_date()").first()[0]
    sources = scan_sources(spark, database)
    table = f"{database}.report_kv"
    with StagingArea(spark, namespace=f"{database}.skyledger_staging") as staging:
        payloads = staging.stage(report_catalog(stage_inputs(staging, sources, today)), "report_payloads")
        replace_rows(spark, table, replace_keys(spark.table(table), payloads).coalesce(1), "report_kv")


def backfill_reports(
    spark: SparkSession,
    sources: Sources,
    first: str | _dt.date,
    last: str | _dt.date,
    output: str,
    staging_root: str | None = None,
) -> None:
    """Write ``(keyv, payload)`` for every day from ``first`` to ``last`` below ``output``.

    Each date is its own partition folder ``<output>/as_of=<date>``, replaced
    as a whole when that date is rerun. All dates are computed together (see
    :mod:`skyledger.plans.history`), so a longer range takes no more jobs.
    """
    days = ReportDays(as_date(first), as_date(last))
    if days.first > days.last:
        return
    static = tuple(r for r in REPORTS if not r.uses_as_of)
    with StagingArea(spark, staging_root, namespace="skyledger_backfill") as staging:
        intl = staging.stage(
            it.international_legs(sources.orders, sources.legs), "international_legs", bucket_by="order_id"
        )
        fixed = report_catalog(build_inputs(sources, days.first, intl=intl), static)
        payloads = days.every_day(fixed).unionByName(moving_payloads(staging, sources, intl, days))
        (
            payloads.repartition("as_of")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("as_of")
            .parquet(output)
        )


def read_backfill(spark: SparkSession, output: str) -> DataFrame:
    """The backfilled payloads as ``(as_of, keyv, payload)``."""
    df = spark.read.parquet(output)
    return df.select(F.col("as_of").cast("date").alias("as_of"), "keyv", "payload")
