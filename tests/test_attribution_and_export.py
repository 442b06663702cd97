"""Channels of search parameters, and exports that join but name nobody."""

from __future__ import annotations

import hashlib
import hmac
import os

from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators import recommendations
from skyledger.operators.attribution import source_channel
from skyledger.sources.tables import load_sources
from tests.conftest import data_root


def test_channel_is_the_first_part_named_src(spark):
    # Made-up parameters.
    cases = {
        "src=app&x=1": "app", "x=1&src=a=b": "a=b", "xsrc=no&src= web ": " web ", "src=&src=later": None,
        "src&src=later": None, "SRC=app": None, "": None, None: None, "a=src=b": None,
    }
    df = spark.createDataFrame([(q, c) for q, c in cases.items()], "q string, expected string")
    assert df.where(~source_channel(F.col("q")).eqNullSafe(F.col("expected"))).collect() == []


def test_export_keeps_joins_and_hides_ids(spark, tmp_path):
    folder, out = os.path.join(data_root(), "odd"), str(tmp_path / "export")
    exported = jobs.analyst_export(spark, folder, "made-up secret", out).collect()
    s = load_sources(spark, folder)

    def pseudonym(kind, text):
        return None if text is None else hmac.new(b"made-up secret", f"{kind}:{text}".encode(), hashlib.sha256).hexdigest()

    def ordered(rows):
        return sorted(rows, key=repr)

    assert ordered(tuple(r) for r in exported) == ordered(
        (pseudonym("device", r.phoneid), pseudonym("account", r.uid), r.depcity, r.arrcity, r.interroute, r.dt, r.search_time)
        for r in s.searches.collect()
    )
    orders = spark.read.parquet(f"{out}/orders").collect()
    assert ordered(r.user_id for r in orders) == ordered(pseudonym("device", r.user_id) for r in s.orders.collect())
    legs = spark.read.parquet(f"{out}/legs").collect()
    assert ordered(r.passenger_uid for r in legs) == ordered(pseudonym("passenger", r.passenger_uid) for r in s.legs.collect())


def test_recommendations_settle_ties_by_name(spark, monkeypatch):
    searches = [("d1", "AAA"), ("d1", "CCC"), ("d2", "AAA"), ("d2", "BBB"), ("d3", "AAA"), ("d3", "AAA"), ("d4", "ZZZ"), (None, "ZZZ"), ("d3", None)]
    log = spark.createDataFrame(searches, "phoneid string, arrcity string")
    devices = recommendations.searched_destinations(log)
    like = round(1 / 3**0.5, 9)
    # d3 finds two equally likely destinations; BBB and CCC share no device; nobody else searched ZZZ.
    expected = {("d1", 1, "BBB", like), ("d2", 1, "CCC", like), ("d3", 1, "BBB", like), ("d3", 2, "CCC", like)}
    assert {tuple(r) for r in recommendations.recommended_destinations(devices).collect()} == expected
    assert recommendations.recommended_destinations(devices, 1).where("phoneid = 'd3'").first().arrcity == "BBB"
    monkeypatch.setattr(recommendations, "TABLE_DESTINATIONS", 2)
    assert {tuple(r) for r in recommendations.recommended_destinations(devices).collect()} == expected
