"""Streams of searches and legs give one result however the rows are dealt over batches and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyledger.operators import itineraries as it
from skyledger.sources.tables import load_sources
from skyledger.streaming import purchases as sold
from skyledger.streaming import searches as st
from skyledger.streaming.stores import DayStore
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root
from tests.test_streaming import _replay_last_batch


@pytest.fixture(scope="module")
def sources(spark):
    """Twelve days of searches, and the legs sold in it."""
    s = load_sources(spark, os.path.join(data_root(), "sf0.01"))
    late = F.col("search_time").between("2017-10-24", "2017-11-04")
    return s.orders, s.legs.where("create_time BETWEEN '2017-10-24' AND '2017-11-05'").cache(), s.searches.where(late).cache()


def _deal(table, key, n):
    """``table`` in n parts that split every order's legs and every device's searches."""
    return [table.where(F.pmod(F.xxhash64(*key), F.lit(n)) == i) for i in range(n)]


def test_abandoned_routes_withdraw_what_late_searches_disprove(spark, sources, tmp_path):
    orders, legs, searches = sources
    purchases = sold.purchase_days(it.routes_of(it.international_legs(orders, legs))).cache()

    def run(parts, name):
        for i, part in enumerate(parts):
            part.write.parquet(f"{tmp_path}/{name}-in/part{i}")
            stream = st.search_stream(spark, f"{tmp_path}/{name}-in/*")
            sold.abandoned_routes(stream, purchases, f"{tmp_path}/{name}", f"{tmp_path}/{name}/checkpoint").awaitTermination()
        return rows_of(sold.read_abandoned_routes(spark, f"{tmp_path}/{name}"))

    whole = run([searches], "whole")
    assert len(whole) > 20
    assert_same_rows(run(_deal(searches, ["phoneid", "search_time"], 3), "dealt"), whole)
    _replay_last_batch(f"{tmp_path}/dealt/checkpoint")
    stream = st.search_stream(spark, f"{tmp_path}/dealt-in/*")
    sold.abandoned_routes(stream, purchases, f"{tmp_path}/dealt", f"{tmp_path}/dealt/checkpoint").awaitTermination()
    assert_same_rows(rows_of(sold.read_abandoned_routes(spark, f"{tmp_path}/dealt")), whole)


def test_purchases_find_searches_in_any_order(spark, sources, tmp_path):
    orders, legs, searches = sources

    def run(steps, name):
        """Each step adds a part of the searches, of the legs, or of both."""
        for side, table in (("s", searches), ("l", legs)):
            table.limit(0).write.parquet(f"{tmp_path}/{name}-{side}/none")
        for i, (looked, bought) in enumerate(steps):
            for side, part in (("s", looked), ("l", bought)):
                if part is not None:
                    part.write.parquet(f"{tmp_path}/{name}-{side}/part{i}")
            again(name)
        return rows_of(sold.read_purchases_after_search(spark, f"{tmp_path}/{name}"))

    def again(name):
        sold.purchases_after_search(
            st.search_stream(spark, f"{tmp_path}/{name}-s/*"), st.leg_stream(spark, f"{tmp_path}/{name}-l/*"), orders,
            f"{tmp_path}/{name}", f"{tmp_path}/{name}/checkpoint",
        ).awaitTermination()

    whole = run([(searches, legs)], "whole")
    assert len(whole) > 20
    s, l = _deal(searches, ["phoneid", "search_time"], 2), _deal(legs, ["order_id", "tripsequency"], 2)
    assert_same_rows(run([(None, l[0]), (s[0], None), (s[1], l[1])], "dealt"), whole)
    _replay_last_batch(f"{tmp_path}/dealt/checkpoint")
    again("dealt")
    assert_same_rows(rows_of(sold.read_purchases_after_search(spark, f"{tmp_path}/dealt")), whole)


def test_a_day_can_become_empty(spark, tmp_path):
    store = DayStore(spark, str(tmp_path / "days"), "n int")
    rows = spark.createDataFrame([(1, "2017-01-01"), (2, "2017-01-02")], "n int, day string").withColumn("day", F.to_date("day"))
    days = sorted(r.day for r in rows.collect())
    store.replace(rows, days, 0)
    store.replace(rows.limit(0), days[:1], 1)
    assert [r.n for r in store.read().collect()] == [2] and [r.n for r in store.read(before=1, days=days[:1]).collect()] == [1]
