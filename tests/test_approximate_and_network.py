"""Approximate views within their stated error, exact sampling sizes, and graph results
checked against plain Python computations on small inputs."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators import approximate as ap
from skyledger.operators import network
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_approx_conversion_close(spark, folder):
    exact = jobs.search_conversion(spark, folder).collect()[0]
    approx = jobs.approx_search_conversion(spark, folder).collect()[0]
    for e, a in zip(exact, approx):
        assert abs(a - e) <= max(10, 0.03 * e)


@pytest.mark.parametrize(("searchers", "among", "outside"), [(400_000, 2_000, 40_000), (40_000, 20_000, 0), (40_000, 39_000, 9)])
def test_approx_conversion_of_uneven_sides(spark, searchers, among, outside):
    device = F.col("id").cast("string")
    searches = spark.range(searchers).select(device.alias("phoneid"))
    buyers = spark.range(searchers - among, searchers + outside).select(device.alias("user_id"))
    row = ap.approx_search_conversion(searches.unionByName(searches.limit(1000)), buyers).first()
    assert abs(row.nobuyusers - (searchers - among)) <= 0.03 * (searchers - among)
    assert abs(row.buyusers - among) <= 0.03 * among


def test_approx_top_destinations_close(spark, folder):
    exact = {r.cityname: r.peoplesnum for r in jobs.top_searched_destinations(spark, folder).collect()}
    approx = jobs.approx_top_searched_destinations(spark, folder).collect()
    assert len(approx) == 15
    for r in approx:
        if r.cityname in exact:
            assert abs(r.peoplesnum - exact[r.cityname]) <= 0.05 * exact[r.cityname]


def test_quantile_ranks(spark, folder):
    intl = jobs.international_legs(spark, folder)
    rows = jobs.fare_quantiles_by_origin(spark, folder).collect()
    prices = defaultdict(list)
    for r in intl.where("dep_code is not null and price is not null").select("dep_code", "price").collect():
        prices[r.dep_code].append(r.price)
    for r in rows:
        values = sorted(prices[r.dep_code])
        n = len(values)
        assert r.legs == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_stratified_sample_sizes(spark, folder):
    sample = jobs.stratified_search_sample(spark, folder)
    searches = jobs.international_searches(spark, folder)
    sizes = {r.arrcity: r.n for r in searches.groupBy("arrcity").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.arrcity: r.n for r in sample.groupBy("arrcity").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {k: math.ceil(m / 100) for k, m in sizes.items()}
    # Every sampled row exists in the input at least as often as it was drawn.
    src = Counter(tuple(r) for r in searches.collect())
    for row, n in Counter(tuple(r) for r in sample.collect()).items():
        assert src[row] >= n


def test_sample_many_rows_one_stratum(spark):
    df = spark.range(0, 25_000).select(F.lit("hot").alias("s"), F.col("id"))
    df = df.unionByName(spark.range(0, 7).select(F.lit(None).cast("string").alias("s"), F.col("id")))
    got = {r.s: r.n for r in ap.stratified_sample(df, "s").groupBy("s").count().withColumnRenamed("count", "n").collect()}
    assert got == {"hot": 250, None: 1}


@pytest.mark.parametrize(
    "pairs",
    [
        # Made-up device and account ids: small components, and one long chain in reverse order.
        [("d1", "a1"), ("d2", "a1"), ("d2", "a2"), ("d3", "a3"), ("d0", "a3"), ("d4", "a4"), ("d5", "a2")],
        [(f"d{i:02d}", f"a{i:02d}") for i in range(30)] + [(f"d{i + 1:02d}", f"a{i:02d}") for i in range(29)],
    ],
)
def test_identity_clusters_brute_force(spark, pairs):
    edges = spark.createDataFrame(pairs, "phoneid string, uid string")
    got = {(r.node_type, r.node): r.cluster for r in network.identity_clusters(edges).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for d, a in pairs:
        parent[find(("device", d))] = find(("account", a))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {}
    for members in groups.values():
        label = min(n for t, n in members if t == "device")
        for m in members:
            expected[m] = label
    assert got == expected


def test_min_legs_brute_force(spark):
    routes = [("A", "B"), ("B", "C"), ("C", "D"), ("D", "A"), ("B", "E"), ("E", "E"), ("F", "G")]
    rows = [(1, "p", "OW", 1, "x", "y", a, b, None, None, None, None, None, None) for a, b in routes]
    intl = spark.createDataFrame(
        rows,
        "order_id bigint, passenger_uid string, triptype string, tripsequency int, dep_city_name string, "
        "arr_city_name string, dep_code string, arr_code string, dep_time timestamp_ntz, create_time timestamp_ntz, "
        "price decimal(12,2), user_id string, insure_type string, dt date",
    )
    got = {(r.origin, r.destination): r.legs for r in network.min_legs_between_airports(intl).collect()}
    adj = defaultdict(set)
    for a, b in routes:
        if a != b:
            adj[a].add(b)
    expected = {}
    for src in {a for a, _ in routes} | {b for _, b in routes}:
        dist = {src: 0}
        q = deque([src])
        while q:
            x = q.popleft()
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        expected.update({(src, d): k for d, k in dist.items() if d != src})
    assert got == expected


def test_hub_rank_is_stationary(spark):
    routes = [("A", "B"), ("A", "B"), ("B", "C"), ("C", "A"), ("A", "D"), ("E", "E")]
    rows = [(a, b) for a, b in routes]
    intl = spark.createDataFrame(rows, "dep_code string, arr_code string")
    scores = {r.airport: r.score for r in network.airport_hub_rank(intl).collect()}
    nodes = sorted(scores)
    n = len(nodes)
    w = Counter((a, b) for a, b in routes if a != b)
    out = Counter()
    for (a, _), k in w.items():
        out[a] += k
    dangling = sum(scores[x] for x in nodes if out[x] == 0)
    assert abs(sum(scores.values()) - 1.0) < 1e-9
    for b in nodes:
        inflow = sum(scores[a] * k / out[a] for (a, bb), k in w.items() if bb == b)
        assert abs(scores[b] - (0.15 / n + 0.85 * (inflow + dangling / n))) < 1e-9


def test_lead_time_quantile_ranks(spark, folder):
    intl = jobs.international_legs(spark, folder)
    triples = (
        intl.select(
            "triptype",
            "order_id",
            F.datediff(F.to_date("dep_time"), F.to_date("create_time")).alias("d"),
        )
        .where("d is not null")
        .distinct()
        .collect()
    )
    groups = defaultdict(list)
    for r in triples:
        groups[r.triptype].append(r.d)
    for r in jobs.lead_time_quantiles(spark, folder).collect():
        values = sorted(groups[r.triptype])
        n = len(values)
        assert r.pairs == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n
