"""Price index, audiences, stored payloads, table differences and erasure, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators import approximate as approx
from skyledger.operators import fare_index
from skyledger.operators import itineraries as it
from skyledger.operators import reports as rp
from skyledger.operators.quality import table_differences
from skyledger.operators.trips import searches_during_trips
from skyledger.plans.erasure import erase_people
from skyledger.plans.payloads import array_payload, legacy_quotes, parsed_payloads, payload_figures
from skyledger.sources.tables import load_sources, read_table, table_path
from tests.conftest import data_root
from tests.fixture import fixture_sources


def figures(spark, rows):
    parsed = parsed_payloads(spark.createDataFrame(rows, "keyv string, payload string"))
    broken = {r.keyv for r in parsed.where("items IS NULL").collect()}
    return Counter(tuple(r) for r in payload_figures(parsed).collect()), broken


def test_payloads_of_both_styles(spark):
    good = {
        "new": '[{"city":"Xi\'an","n":3},{"city":null,"n":0.5}]',
        "old": "[{'city':'Xi'an','n':3},{'city':null,'n':0.5}]",
        "one": "{'a':'','b':-1e2}", "spaces": ' {"a": "x, \'y\'"} ', "quote": "{'a':'say \"hi\"'}",
        "empty": "{}", "none": "[]", "missing": None,
    }
    cities = lambda k: [(k, 1, "city", "Xi'an", None), (k, 1, "n", None, 3.0), (k, 2, "n", None, 0.5)]
    expected = cities("new") + cities("old") + [
        ("one", 1, "a", "", None), ("one", 1, "b", None, -100.0), ("spaces", 1, "a", "x, 'y'", None), ("quote", 1, "a", 'say "hi"', None)]
    # Made-up payloads that are cut off, nested, or no objects.
    bad = ["", "text", "null", "5", '{"a":1', '{"a":1} x', '{"a":1},{"b":2}', '{"a":[1]}', '{"a":true}', '[{"a":1},2]', "[[]]", '{"a":1,"a":2}']
    got, broken = figures(spark, [*good.items(), ("new", good["new"]), *((f"bad{i}", p) for i, p in enumerate(bad))])
    assert got == Counter(expected + cities("new")) and broken == {f"bad{i}" for i in range(len(bad))}


def test_report_reads_back(spark):
    report = spark.createDataFrame([("Xi'an", 5), ("Zürich", 2), (None, 1)], "cityname string, num bigint")
    payload = array_payload(report, "k", [("num", True)])
    expected = Counter({
        ("k", 1, "cityname", "Xi'an", None): 1, ("k", 1, "num", None, 5.0): 1, ("k", 2, "cityname", "Zürich", None): 1,
        ("k", 2, "num", None, 2.0): 1, ("k", 3, "num", None, 1.0): 1})
    for style in (payload, legacy_quotes(payload)):
        parsed = parsed_payloads(style)
        assert Counter(tuple(r) for r in payload_figures(parsed).collect()) == expected


def test_stored_payloads_are_read(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    got = Counter(tuple(r) for r in jobs.report_payload_figures(spark, folder, str(tmp_path / "out")).collect())
    expected = Counter()
    for r in load_sources(spark, folder, with_store=True).report_kv.collect():
        items = json.loads((r.payload or "[]").replace("'", '"'))
        for i, item in enumerate([items] if isinstance(items, dict) else items, 1):
            for k, v in item.items():
                expected[(r.keyv, i, k, v, None) if isinstance(v, str) else (r.keyv, i, k, None, float(v))] += 1
    assert got == expected and spark.read.parquet(str(tmp_path / "out" / "broken")).count() == 0


def test_audience_overlap(spark):
    folder = os.path.join(data_root(), "sf0.01")
    devices = defaultdict(set)
    for r in jobs.international_searches(spark, folder).collect():
        if r.phoneid is not None and r.arrcity is not None:
            devices[r.arrcity].add(r.phoneid)
    # Few entries per sketch, so that estimates are needed; their error is about 1/16 of the union at most.
    searches = jobs.international_searches(spark, folder)
    for lg_k, allowed in ((approx.AUDIENCE_LG_K, 0.05), (8, 0.25)):
        rows = approx.audience_overlap(approx.audience_sketches(searches, lg_k)).collect()
        assert {(r.arrcity_a, r.arrcity_b) for r in rows} == set(combinations(sorted(devices), 2)) and len(rows) == len({r[:2] for r in rows})
        for r in rows:
            a, b = devices[r.arrcity_a], devices[r.arrcity_b]
            assert 0 <= r.shared_devices and abs(r.shared_devices - len(a & b)) <= allowed * len(a | b)


def legs_of(spark, rows):
    """International legs with only (order_id, tripsequency, dep_code, arr_code, dt, price) given."""
    intl = it.international_legs(*(getattr(fixture_sources(spark), t) for t in ("orders", "legs"))).limit(0)
    names = ["order_id", "tripsequency", "dep_code", "arr_code", "dt", "price"]
    given = spark.createDataFrame(rows, intl.select(*names).schema)
    return intl.unionByName(given, allowMissingColumns=True)


def test_fare_price_index(spark):
    rng = np.random.default_rng(4)
    rows, cabins = [], []
    for order in range(300):
        month, route = int(rng.integers(1, 7)), int(rng.integers(0, 5))
        price = Decimal(str(round(100 * (route + 1) * 1.1**month * float(rng.uniform(0.8, 1.25)), 2)))
        rows.append((order, 1, "AAA", f"B{route}B", dt.date(2017, month, 3), price))
        if rng.random() < 0.8:
            cabins.append((order, 1, "YC"[int(rng.random() < 0.3)]))
    rows += [rows[0]]  # a repeat counts once
    rows += [(900, 1, "AAA", "ONE", dt.date(2017, 3, 1), Decimal("5"))]  # sold in one month only
    rows += [(901 + i, 1, "FAR", "OFF", dt.date(2017, 8 + i, 1), Decimal("50")) for i in range(2)]  # not linked to the first month
    rows += [(910, 1, None, "B1B", dt.date(2017, 1, 1), Decimal("5")), (911, 1, "AAA", "B1B", None, Decimal("5")), (912, 1, "AAA", "B1B", dt.date(2017, 1, 1), Decimal("0"))]
    leg_cabins = spark.createDataFrame(cabins, "order_id long, tripsequency int, cabin string")
    got = fare_index.fare_price_index(legs_of(spark, rows), leg_cabins).collect()

    used = [r for r in dict.fromkeys(rows) if r[2] and r[4] and r[5] > 0]
    cabin = {(o, t): c for o, t, c in cabins}
    months, groups = sorted({r[4].strftime("%Y-%m") for r in used}), sorted({(r[2], r[3], str(cabin.get(r[:2]))) for r in used})
    design = np.zeros((len(used), len(months) + len(groups)))
    for i, r in enumerate(used):
        design[i, months.index(r[4].strftime("%Y-%m"))] = design[i, len(months) + groups.index((r[2], r[3], str(cabin.get(r[:2]))))] = 1
    levels = np.linalg.lstsq(design, np.log([float(r[5]) for r in used]), rcond=None)[0]
    size = Counter(r[4].strftime("%Y-%m") for r in used)
    assert [(r.month, r.legs) for r in got] == sorted(size.items())
    for r, level in zip(got, levels):
        assert r.price_index == (None if r.month >= "2017-08" else pytest.approx(100 * np.exp(level - levels[0]), rel=1e-9))
    assert fare_index.fare_price_index(legs_of(spark, []), leg_cabins).count() == 0


def test_table_differences(spark):
    schema = "a int, b string"
    left = spark.createDataFrame([(1, "x"), (1, "x"), (1, "x"), (2, None), (3, "z")], schema)
    right = spark.createDataFrame([("x", 1), ("x", 1), (None, 2), ("new", 3)], "b string, a int")
    assert {tuple(r) for r in table_differences(left, right).collect()} == {(1, "x", 3, 2), (3, "z", 1, 0), (3, "new", 0, 1)}
    assert table_differences(left, left).count() == 0


def test_search_at_the_ends_of_a_trip(spark):
    time = lambda text: dt.datetime.fromisoformat(text)
    trips = spark.createDataFrame(
        [(1, "d", time("2017-01-01T23:59:59"), time("2017-01-04T00:00:00")), (2, "d", time("2017-01-02T10:00:00"), time("2017-01-02T10:00:00")),
         (3, "d", time("2017-01-03T10:00:00"), time("2017-01-02T10:00:00")), (4, None, time("2017-01-01T00:00:00"), time("2017-02-01T00:00:00"))],
        "order_id long, user_id string, first_dep_time timestamp_ntz, last_arr_time timestamp_ntz")
    times = ["2017-01-01T23:59:58.999999", "2017-01-01T23:59:59", "2017-01-02T00:00:00", "2017-01-02T10:00:00", "2017-01-02T10:00:00",
             "2017-01-02T10:00:00.000001", "2017-01-03T23:59:59.999999", "2017-01-04T00:00:00", "2017-01-04T00:00:00.000001"]
    searches = spark.createDataFrame([("d", time(t)) for t in times] + [(None, time(times[2]))], "phoneid string, search_time timestamp_ntz")
    got = {r.order_id: tuple(r)[1:] for r in searches_during_trips(trips, searches).collect()}
    assert got == {1: ("d", 7, time(times[1]), time(times[7])), 2: ("d", 2, time(times[3]), time(times[3]))}


def test_searches_are_shuffled_once(spark, capsys):
    trips = spark.createDataFrame([], "order_id long, user_id string, first_dep_time timestamp_ntz, last_arr_time timestamp_ntz")
    searches = spark.createDataFrame([], "phoneid string, search_time timestamp_ntz")
    searches_during_trips(trips.hint("merge"), searches.hint("merge")).explain()
    assert capsys.readouterr().out.count("hashpartitioning(phoneid") == 1


def test_erasure_keeps_the_sales(spark, tmp_path):
    s = load_sources(spark, os.path.join(data_root(), "odd"))
    listed = [r[0] for r in s.orders.where("user_id IS NOT NULL").groupBy(F.trim("user_id")).count().orderBy("count").collect()][-20:]
    devices = spark.createDataFrame([(f" {d} ",) for d in listed] + [("nobody",), (None,)], "id string")
    folder, report = erase_people(spark, s, devices, str(tmp_path))
    rows = {r.device: r for r in report.collect()}
    assert set(rows) == {*listed, "nobody"} and rows["nobody"][1:] == (0, 0, 0)
    searches, orders, legs = (read_table(spark, table_path(folder, t), t) for t in ("flight_search_log", "air_order", "air_order_leg"))
    gone = F.coalesce(F.trim("phoneid").isin(listed), F.lit(False))
    assert table_differences(s.searches.where(~gone), searches).count() == 0
    kept = F.when(~F.coalesce(F.trim("user_id").isin(listed), F.lit(False)), F.col("user_id"))
    assert table_differences(s.orders.withColumn("user_id", kept), orders).count() == 0
    assert table_differences(s.legs.drop("passenger_uid"), legs.drop("passenger_uid")).count() == 0
    cleared = {r.order_id for r in s.orders.where(F.trim("user_id").isin(listed)).collect()}
    before, after = defaultdict(Counter), defaultdict(Counter)
    for table, names in ((s.legs, before), (legs, after)):
        for r in table.collect():
            names[r.order_id][r.passenger_uid] += 1
    for order, names in before.items():
        if order not in cleared:
            assert after[order] == names
        else:
            assert sorted(after[order].values()) == sorted(names.values()) and after[order][None] == names[None]
            assert not set(after[order]) & set(names) - {None}
    share = lambda o, l: rp.transfer_share(it.international_legs(o, l)).collect()
    assert share(orders, legs) == share(s.orders, s.legs)
