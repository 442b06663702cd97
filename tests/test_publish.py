"""Publishing replaces only the given keys, atomically and idempotently; the job cleans up."""

from __future__ import annotations

import os
import tempfile

import pytest

from skyledger.plans import job
from skyledger.plans.catalog import REPORT_KEYS, build_inputs, report_catalog
from skyledger.plans.store import ReportStore
from skyledger.plans.workspace import StagingArea, list_children
from skyledger.sources.schemas import REPORT_KV_SCHEMA
from tests.fixture import AS_OF, REPORT_KV, fixture_sources


def store_rows(store):
    return sorted((tuple(r) for r in store.read().collect()), key=lambda t: (t[0] is None, t[0] or "", t[1] or ""))


def test_publish_replaces_keys_and_keeps_others(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = ReportStore(spark, root)
    store.initialize(spark.createDataFrame(REPORT_KV, REPORT_KV_SCHEMA))
    new = spark.createDataFrame([("obrt", "[]"), ("fresh", "{}")], REPORT_KV_SCHEMA)
    store.publish(new)
    first = store_rows(store)
    assert ("obrt", "[]") in first and ("fresh", "{}") in first
    assert sum(1 for k, _ in first if k == "obrt") == 1
    assert ("other_key", "{'kept':1}") in first and ("", "{'note':'empty key'}") in first
    assert ("null_payload", None) in first
    store.publish(new)
    assert store_rows(store) == first


def test_uncommitted_snapshot_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = ReportStore(spark, root)
    store.initialize(spark.createDataFrame(REPORT_KV, REPORT_KV_SCHEMA))
    before = store_rows(store)
    # A run that died while writing leaves a snapshot folder without its commit marker.
    os.makedirs(os.path.join(root, "v=0000000002"))
    assert store_rows(store) == before
    store.publish(spark.createDataFrame([("obrt", "[]")], REPORT_KV_SCHEMA))
    assert store.current_version() == 3


def test_two_writers_keep_each_others_keys(spark):
    root = tempfile.mkdtemp(prefix="store-")
    other = [spark.createDataFrame([("a", "new a")], REPORT_KV_SCHEMA)]

    class Overtaken(ReportStore):
        """Another writer publishes right after this one has read the store."""

        def read(self):
            rows = super().read()
            if other:
                ReportStore(spark, root).publish(other.pop())
            return rows

    store = ReportStore(spark, root)
    store.initialize(spark.createDataFrame([("a", "old a"), ("b", "old b"), ("c", "c")], REPORT_KV_SCHEMA))
    Overtaken(spark, root).publish(spark.createDataFrame([("b", "new b")], REPORT_KV_SCHEMA))
    assert store_rows(store) == [("a", "new a"), ("b", "new b"), ("c", "c")]
    assert sorted(list_children(spark, root)) == ["v=0000000001", "v=0000000002", "v=0000000003"]


def test_staged_tables_keep_their_names(spark):
    legs = spark.range(3).withColumnRenamed("id", "order_id")
    killed = StagingArea(spark, tempfile.mkdtemp(prefix="staging-"))
    killed.stage(legs, "legs", bucket_by="order_id")
    with StagingArea(spark, tempfile.mkdtemp(prefix="staging-")) as staging:
        assert staging.stage(legs.limit(1), "legs").count() == 1
    assert not spark.catalog.tableExists(killed.table_name("legs"))


def test_report_job_publishes_and_drops_staging(spark):
    sources = fixture_sources(spark)
    root = tempfile.mkdtemp(prefix="store-")
    staging_root = tempfile.mkdtemp(prefix="staging-")
    store = ReportStore(spark, root)
    job.run_ticket_reports(spark, sources, store, AS_OF, staging_root=staging_root)
    got = dict((k, p) for k, p in store.read().collect() if k in REPORT_KEYS)
    expected = dict(report_catalog(build_inputs(sources, AS_OF)).collect())
    assert got == expected
    assert list_children(spark, staging_root) == []
    again = store_rows(store)
    job.run_ticket_reports(spark, sources, store, AS_OF, staging_root=staging_root)
    assert store_rows(store) == again


def test_failed_run_keeps_old_store_and_drops_staging(spark, monkeypatch):
    sources = fixture_sources(spark)
    root = tempfile.mkdtemp(prefix="store-")
    staging_root = tempfile.mkdtemp(prefix="staging-")
    store = ReportStore(spark, root)
    store.initialize(sources.report_kv)
    before = store_rows(store)

    def fail(inputs):
        assert inputs.intl.count() > 0 and list_children(spark, staging_root) != []
        raise RuntimeError("stopped after staging")

    monkeypatch.setattr(job, "report_catalog", fail)
    with pytest.raises(RuntimeError, match="stopped after staging"):
        job.run_ticket_reports(spark, sources, store, AS_OF, staging_root=staging_root)
    assert store_rows(store) == before
    assert list_children(spark, staging_root) == []


def test_backfill_one_partition_per_day(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "out")
    sources = fixture_sources(spark)
    job.backfill_reports(spark, sources, "2017-11-14", "2017-11-15", out)
    df = job.read_backfill(spark, out)
    assert df.count() == 30
    for as_of in ("2017-11-14", "2017-11-15"):
        day = dict((r.keyv, r.payload) for r in df.where(f"as_of = date'{as_of}'").collect())
        assert day == dict(report_catalog(build_inputs(sources, as_of)).collect())
    job.backfill_reports(spark, sources, "2017-11-15", "2017-11-15", out)
    assert job.read_backfill(spark, out).count() == 30
