"""Streaming jobs equal their batch versions, also across a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skyledger.operators import itineraries as it
from skyledger.operators import reports as rp
from skyledger.operators.searches import international_searches
from skyledger.streaming import searches as st
from tests.compare import assert_same_rows, rows_of
from tests.fixture import AS_OF, fixture_sources


def _write_part(df, folder, n):
    df.write.mode("overwrite").parquet(f"{folder}/part{n}")


@pytest.fixture
def table(spark, tmp_path):
    """Name of a table that the stream under test creates."""
    spark.sql(f"CREATE DATABASE streams LOCATION '{tmp_path}'")
    yield "streams.results"
    spark.sql("DROP DATABASE streams CASCADE")


def _run_in_two_parts(spark, start):
    """Run a stream over the fixture's older searches, then again from its checkpoint over the rest."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    checkpoint = tempfile.mkdtemp(prefix="stream-run-")
    whole = fixture_sources(spark).searches
    is_older = F.col("dt") < F.lit("2017-10-01").cast("date")
    for part, rows in enumerate([whole.where(is_older), whole.where(~is_older)]):
        _write_part(rows, src, part)
        start(st.search_stream(spark, f"{src}/*"), checkpoint).awaitTermination()
    return whole, checkpoint


def _replay_last_batch(checkpoint):
    """Forget that the last batch was completed, as after a failure just before that was noted."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_search_counts_resume(spark, table):
    def start(searches, checkpoint):
        return st.international_search_counts(searches, table, checkpoint)

    whole, checkpoint = _run_in_two_parts(spark, start)
    expected = rows_of(
        international_searches(whole)
        .groupBy("arrcity")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("phoneid").alias("devices"))
    )
    assert_same_rows(rows_of(spark.table(table)), expected)


def test_replayed_batch_counts_once(spark, table):
    src = tempfile.mkdtemp(prefix="stream-src-")
    checkpoint = tempfile.mkdtemp(prefix="stream-run-")
    searches = fixture_sources(spark).searches
    _write_part(searches, src, 0)
    st.international_search_counts(st.search_stream(spark, f"{src}/*"), table, checkpoint).awaitTermination()
    before = rows_of(spark.table(table))
    _replay_last_batch(checkpoint)
    st.international_search_counts(st.search_stream(spark, f"{src}/*"), table, checkpoint).awaitTermination()
    assert_same_rows(rows_of(spark.table(table)), before)
    _write_part(searches, src, 1)
    st.international_search_counts(st.search_stream(spark, f"{src}/*"), table, checkpoint).awaitTermination()
    assert_same_rows(rows_of(spark.table(table)), [(city, 2 * n, devices) for city, n, devices in before])


def test_hourly_counts_resume(spark, tmp_path):
    folder = str(tmp_path / "hourly")
    whole, _ = _run_in_two_parts(spark, lambda searches, c: st.hourly_search_counts(searches, folder, c))
    expected = rows_of(
        international_searches(whole)
        .groupBy(F.date_trunc("hour", "search_time").alias("w"), "arrcity")
        .agg(F.count(F.lit(1)))
    )
    assert_same_rows(rows_of(st.read_hourly_counts(spark, folder)), expected)


def test_conversion_resumes(spark, table):
    sources = fixture_sources(spark)
    buyers = it.recent_buyers(it.international_legs(sources.orders, sources.legs), AS_OF)
    whole, _ = _run_in_two_parts(spark, lambda searches, c: st.search_conversion_stream(searches, buyers, table, c))
    assert rows_of(spark.table(table)) == rows_of(rp.search_conversion(international_searches(whole), buyers))


def test_deduplication_resumes(spark, tmp_path):
    output = str(tmp_path / "distinct")
    twice = _run_in_two_parts(spark, lambda searches, c: st.deduplicated_searches(searches.union(searches), output, c))
    assert_same_rows(rows_of(spark.read.parquet(output)), rows_of(twice[0].distinct()))


def test_leg_staging_equals_batch(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    run = tempfile.mkdtemp(prefix="stream-run-")
    sources = fixture_sources(spark)
    legs = sources.legs
    _write_part(legs.where("order_id < 5"), src, 1)
    st.stage_legs(st.leg_stream(spark, f"{src}/*"), sources.orders, f"{run}/l", f"{run}/lc").awaitTermination()
    _write_part(legs.where("order_id >= 5"), src, 2)
    st.stage_legs(st.leg_stream(spark, f"{src}/*"), sources.orders, f"{run}/l", f"{run}/lc").awaitTermination()
    got = rows_of(st.read_staged_legs(spark, f"{run}/l"))
    assert_same_rows(got, rows_of(it.international_legs(sources.orders, legs)))
