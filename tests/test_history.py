"""Reports of many dates computed together equal those of each date alone."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans import job
from skyledger.plans.catalog import build_inputs, report_catalog
from tests.compare import assert_same_rows, rows_of
from tests.fixture import fixture_sources


def _per_date(spark, sources, days):
    return [(day, *row) for day in days for row in rows_of(report_catalog(build_inputs(sources, day)))]


def test_dates_equal_single_reports(spark, sf0001):
    got = rows_of(jobs.report_backfill(spark, sf0001, "2017-08-30", "2017-09-01"))
    days = [dt.date(2017, 8, 30), dt.date(2017, 8, 31), dt.date(2017, 9, 1)]
    assert_same_rows(got, [(day, *r) for day in days for r in rows_of(jobs.report_catalog(spark, sf0001, day))])


def test_order_with_dates_around_a_bound(spark, tmp_path):
    # Every order of the fixture gets a second row: half a year before the middle report date.
    sources = fixture_sources(spark)
    older = sources.orders.withColumn("dt", F.lit(dt.date(2017, 5, 10)))
    sources = replace(sources, orders=sources.orders.unionByName(older))
    job.backfill_reports(spark, sources, "2017-11-09", "2017-11-12", str(tmp_path / "out"))
    days = [dt.date(2017, 11, d) for d in range(9, 13)]
    assert_same_rows(rows_of(job.read_backfill(spark, str(tmp_path / "out"))), _per_date(spark, sources, days))


def test_dates_without_any_rows(spark, tmp_path):
    sources = fixture_sources(spark)
    empty = replace(sources, orders=sources.orders.limit(0), searches=sources.searches.limit(0))
    job.backfill_reports(spark, empty, "2017-11-14", "2017-11-15", str(tmp_path / "out"))
    days = [dt.date(2017, 11, 14), dt.date(2017, 11, 15)]
    assert_same_rows(rows_of(job.read_backfill(spark, str(tmp_path / "out"))), _per_date(spark, empty, days))
