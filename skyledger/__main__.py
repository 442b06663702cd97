"""Command line: run the report job, a backfill, or any single query over a folder of tables.

Examples::

    python -m skyledger report-job --folder /data/tickets --store /warehouse/report_store
    python -m skyledger report-job --database tickets --store /warehouse/report_store
    python -m skyledger warehouse-run --database tickets
    python -m skyledger backfill --folder /data/tickets --first 2017-11-01 --last 2017-11-15 --output /warehouse/history
    python -m skyledger query hesitation_time --folder /data/tickets --output /tmp/hesitation
"""

from __future__ import annotations

import argparse
import datetime
import inspect

from pyspark.sql import SparkSession

from skyledger import jobs
from skyledger.plans.job import backfill_reports, run_ticket_reports, run_warehouse_reports
from skyledger.plans.store import ReportStore
from skyledger.sources.tables import Sources, load_sources, scan_sources


def _query_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _add_source(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="folder of <table>.parquet source tables")
    source.add_argument("--database", help="catalog database with the source tables")


def _sources(spark: SparkSession, args: argparse.Namespace, with_store: bool = False) -> Sources:
    if args.database:
        return scan_sources(spark, args.database, with_store)
    return load_sources(spark, args.folder, with_store)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("report-job", help="compute the fifteen reports and publish them into a report store")
    _add_source(job)
    job.add_argument("--store", required=True, help="report store location")
    job.add_argument("--as-of", default=datetime.date.today().isoformat(), help="report date, today if left out")

    warehouse = sub.add_parser("warehouse-run", help="today's reports into the report_kv table of the same database")
    warehouse.add_argument("--database", required=True, help="catalog database with the five tables")

    back = sub.add_parser("backfill", help="payloads for every report date of a range")
    _add_source(back)
    back.add_argument("--first", required=True)
    back.add_argument("--last", required=True)
    back.add_argument("--output", required=True)

    one = sub.add_parser("query", help="run one query and write its result as Parquet")
    one.add_argument("name", choices=_query_names())
    one.add_argument("--folder", required=True)
    one.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"skyledger-{args.command}").getOrCreate()
    if args.command == "report-job":
        sources = _sources(spark, args, with_store=True)
        version = run_ticket_reports(spark, sources, ReportStore(spark, args.store), args.as_of)
        print(f"published report store version {version}")
    elif args.command == "warehouse-run":
        run_warehouse_reports(spark, args.database)
    elif args.command == "backfill":
        backfill_reports(spark, _sources(spark, args), args.first, args.last, args.output)
    else:
        getattr(jobs, args.name)(spark, args.folder).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
