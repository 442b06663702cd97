"""Physical plans keep the properties the design relies on at scale."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from skyledger.operators import itineraries as it
from skyledger.operators import reports as rp
from skyledger.operators import searches as se
from skyledger.plans.catalog import report_catalog
from skyledger.plans.job import stage_inputs
from skyledger.plans.workspace import StagingArea
from skyledger.sources.tables import load_sources
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scans(spark):
    s = load_sources(spark, os.path.join(data_root(), "sf0.01"))
    plan = plan_of(rp.search_conversion(se.international_searches(s.searches), it.recent_buyers(
        it.international_legs(s.orders, s.legs), dt.date(2017, 11, 15))))
    assert "PushedFilters: [IsNotNull(interroute), EqualTo(interroute,false)]" in plan
    assert "In(orderstatue" in plan
    assert "ReadSchema: struct<phoneid:string,interroute:string>" in plan


def test_per_order_work_on_staged_legs_does_not_shuffle(spark):
    s = load_sources(spark, os.path.join(data_root(), "sf0.01"))
    with StagingArea(spark, tempfile.mkdtemp(prefix="staging-")) as staging:
        inputs = stage_inputs(staging, s, dt.date(2017, 11, 15))
        durations = plan_of(it.order_durations(inputs.intl))
        flags = plan_of(it.order_connecting_flags(inputs.intl))
    for plan in (durations, flags):
        assert "Bucketed: true" in plan
        assert "Exchange" not in plan


def test_reports_read_the_staged_legs_only(spark):
    s = load_sources(spark, os.path.join(data_root(), "sf0.01"))
    with StagingArea(spark, tempfile.mkdtemp(prefix="staging-")) as staging:
        files = report_catalog(stage_inputs(staging, s, dt.date(2017, 11, 15))).inputFiles()
    assert files and not any("air_order" in f for f in files)


def test_search_log_is_aggregated_before_the_matching_join(spark):
    s = load_sources(spark, os.path.join(data_root(), "sf0.01"))
    intl = it.international_legs(s.orders, s.legs)
    plan = plan_of(se.pre_purchase_searches(it.order_routes(intl, dt.date(2017, 11, 15)),
                                            se.international_searches(s.searches)))
    # The search side of the inequality join is the per (device, route, day) count.
    assert "keys=[phoneid" in plan and "dt" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_does_not_sort_everything(spark):
    s = load_sources(spark, os.path.join(data_root(), "sf0.01"))
    plan = plan_of(rp.top_searched_destinations(se.international_searches(s.searches), s.airports))
    assert "TakeOrderedAndProject" in plan
