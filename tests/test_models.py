"""Models and forecasts: held-out accuracy, and brute-force checks on small built inputs."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import defaultdict
from decimal import Decimal

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators import buyers, demand, fares
from skyledger.sources.tables import load_sources
from tests.conftest import data_root


def test_propensity_beats_chance_on_held_out_devices(spark):
    folder = os.path.join(data_root(), "sf0.01")
    data = buyers.training_set(jobs.international_searches(spark, folder), jobs.international_legs(spark, folder), "2017-11-15")
    train, test = data.randomSplit([0.8, 0.2], seed=3)
    model = buyers.propensity_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.6


def test_every_searching_device_gets_a_score(spark):
    folder = os.path.join(data_root(), "sf0.001")
    scores = jobs.purchase_propensity(spark, folder).collect()
    devices = load_sources(spark, folder).searches.where("phoneid IS NOT NULL").select("phoneid").distinct().collect()
    assert sorted(r.phoneid for r in scores) == sorted(r.phoneid for r in devices)
    assert all(0 <= r.propensity <= 1 for r in scores)


def test_segments_are_nearest_centroids(spark):
    folder = os.path.join(data_root(), "sf0.001")
    segments, model = buyers.traveler_segments(
        jobs.international_legs(spark, folder), jobs.international_searches(spark, folder), k=3
    )
    centers = [np.array(c) for c in model.stages[-1].clusterCenters()]
    scaled = model.stages[1].transform(model.stages[0].transform(segments.drop("segment").join(segments.select("user_id", "segment"), "user_id")))
    for r in scaled.select("segment", "features").collect():
        x = r.features.toArray()
        nearest = int(np.argmin([np.sum((x - c) ** 2) for c in centers]))
        assert nearest == r.segment


def test_forecast_is_weekday_average(spark):
    # Made-up searches and one sold route on a single airport pair.
    end = dt.date(2017, 11, 15)
    rows = []
    for back in range(1, 30):
        day = end - dt.timedelta(days=back)
        for _ in range(back % 3):
            rows.append(("dev", "u", "AAA", "BBB", "false", day, dt.datetime.combine(day, dt.time(9)), None))
    searches = spark.createDataFrame(
        rows,
        "phoneid string, uid string, depcity string, arrcity string, interroute string, dt date, "
        "search_time timestamp_ntz, query_params string",
    )
    routes = spark.createDataFrame(
        [(1, "dev", "AAA", "BBB", dt.datetime(2017, 11, 14, 8))],
        "order_id bigint, user_id string, dep_code string, arr_code string, create_time timestamp_ntz",
    )
    got = {
        r.forecast_date: (r.searches, r.sold_rows)
        for r in demand.route_demand_forecast(spark, searches, routes, end, half_life_weeks=2, horizon_days=14).collect()
    }
    # Brute force: per weekday, all searches up to the report date, weeks fading by half every two.
    weight = [0.5 ** (week / 2) for week in range(5)]
    expected_s = defaultdict(float)
    for back in range(0, 30):
        day = end - dt.timedelta(days=back)
        expected_s[day.isoweekday()] += sum(1 for r in rows if r[5] == day) * weight[back // 7] / sum(weight)
    sold = defaultdict(float)
    sold[dt.date(2017, 11, 14).isoweekday()] += weight[0] / sum(weight)
    assert len(got) == 14
    for day, (s, r) in got.items():
        assert abs(s - expected_s[day.isoweekday()]) < 1e-9
        assert abs(r - sold[day.isoweekday()]) < 1e-9


def test_fare_outliers_brute_force(spark):
    # Made-up legs: one route, one lead band, one fare far from the rest.
    prices = [1000, 1010, 990, 1005, 995, 1002, 5000]
    legs = [
        ("u", i, f"p{i}", "OW", "OW", 1, "X", "Y", "AAA", "BBB", dt.datetime(2017, 6, 10, 8), dt.datetime(2017, 6, 1, 8),
         "A", dt.date(2017, 6, 1), dt.datetime(2017, 6, 10, 10), Decimal(p))
        for i, p in enumerate(prices)
    ]
    intl = spark.createDataFrame(
        legs,
        "user_id string, order_id bigint, passenger_uid string, triptype string, triptype2 string, tripsequency int, "
        "dep_city_name string, arr_city_name string, dep_code string, arr_code string, dep_time timestamp_ntz, "
        "create_time timestamp_ntz, insure_type string, dt date, arr_time timestamp_ntz, price decimal(12,2)",
    )
    searches = spark.createDataFrame(
        [("u", None, "AAA", "BBB", "false", dt.date(2017, 5, 30), dt.datetime(2017, 5, 30, 9), "cabin=Y&adult=1")],
        "phoneid string, uid string, depcity string, arrcity string, interroute string, dt date, "
        "search_time timestamp_ntz, query_params string",
    )
    out = {r.order_id: r for r in fares.fare_outliers(intl, searches).collect()}
    med = statistics.median_low(prices)
    mad = statistics.median_low([abs(p - med) for p in prices])
    for i, p in enumerate(prices):
        r = out[i]
        assert r.cabin == "Y" and r.lead_band == "7-14"
        assert r.median_price == med and r.mad == mad
        assert r.is_outlier == (0.6745 * abs(p - med) / mad > 3.5)
    assert out[6].is_outlier and not out[0].is_outlier

    # Made-up tickets: a repeated row, two cabins on one leg, another leg's cabin and missing values.
    tickets = [(0, 1, "F"), (0, 1, "F"), (1, 1, "C"), (1, 1, "F"), (2, 2, "F"), (3, 1, None), (4, None, "F")]
    cabins = spark.createDataFrame(tickets, "order_id bigint, tripsequency int, cabin string")
    got = fares.fare_outliers(intl, searches, cabins).collect()
    assert sorted((r.order_id, r.cabin) for r in got) == [(0, "F"), (1, "F"), *((i, "Y") for i in range(2, 7))]


def test_most_fares_have_their_ticketed_cabin(spark, sf0001):
    cabins = [r.cabin for r in jobs.fare_outlier_detection(spark, sf0001).select("cabin").collect()]
    assert cabins.count("?") < 0.05 * len(cabins)


def test_fares_of_small_groups_are_judged(spark):
    # Made-up legs: one route, many fares booked early and a single wild one booked late.
    legs = [
        ("u", i, f"p{i}", "OW", "OW", 1, "X", "Y", "AAA", "BBB", dt.datetime(2017, 6, 10, 8), dt.datetime(2017, 6, day, 8),
         "A", dt.date(2017, 6, 1), dt.datetime(2017, 6, 10, 10), Decimal(p))
        for i, (day, p) in enumerate([(1, 1000 + k) for k in range(20)] + [(9, 90000)])
    ]
    intl = spark.createDataFrame(
        legs,
        "user_id string, order_id bigint, passenger_uid string, triptype string, triptype2 string, tripsequency int, "
        "dep_city_name string, arr_city_name string, dep_code string, arr_code string, dep_time timestamp_ntz, "
        "create_time timestamp_ntz, insure_type string, dt date, arr_time timestamp_ntz, price decimal(12,2)",
    )
    searches = spark.createDataFrame(
        [], "phoneid string, uid string, depcity string, arrcity string, interroute string, dt date, "
        "search_time timestamp_ntz, query_params string",
    )
    assert [r.order_id for r in fares.fare_outliers(intl, searches).where("is_outlier").collect()] == [20]
