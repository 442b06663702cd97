"""Small edge cases: NULLs, bucket edges, empty inputs and report dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from skyledger.functions.dates import cutoff_date
from skyledger.functions.timetext import parse_time_text
from skyledger.operators import itineraries as it
from skyledger.operators import reports as rp
from skyledger.sources.schemas import AIRPORT_SCHEMA, LEG_SCHEMA, ORDER_SCHEMA, SEARCH_SCHEMA
from pyspark.sql import functions as F


def leg(order, pax, seq, dep, arr, dct="M", act="F", dcode="AAA", acode="BBB", price="100", create="2017-06-01 00:00:00"):
    return (order, pax, "OW", seq, "X", "Y", dcode, acode, dep, arr, create, Decimal(price) if price else None, dct, act)


def test_cutoff_clamps_month_end():
    assert cutoff_date("2017-11-15") == dt.date(2017, 5, 15)
    assert cutoff_date("2017-08-31") == dt.date(2017, 2, 28)
    assert cutoff_date("2016-08-31") == dt.date(2016, 2, 29)
    assert cutoff_date("2017-06-30") == dt.date(2016, 12, 30)


def test_strict_time_parsing(spark):
    texts = [("2017-11-04 08:00:00",), ("",), ("null",), ("0000-00-00 00:00:00",), ("2017/06/01 08:00",),
             ("2017-02-30 00:00:00",), ("2017-1-01 00:00:00",), ("2017-11-04 08:00:00\n",),
             (" 2017-11-04 08:00:00",), (None,)]
    df = spark.createDataFrame(texts, "s string").select(parse_time_text(F.col("s")).alias("t"))
    got = [r.t for r in df.collect()]
    assert got[0] == dt.datetime(2017, 11, 4, 8, 0)
    assert got[1:] == [None] * 9


def test_country_flags_and_null_trip_type(spark):
    orders = spark.createDataFrame(
        [(1, "u", "OW", "5", "A", dt.date(2017, 6, 1)), (2, "u", None, "5", "A", dt.date(2017, 6, 1))], ORDER_SCHEMA
    )
    legs = spark.createDataFrame(
        [
            leg(1, "p", 1, "2017-06-02 00:00:00", "2017-06-02 01:00:00", dct=None, act="M"),  # dropped
            leg(1, "p", 2, "2017-06-02 02:00:00", "2017-06-02 03:00:00", dct=None, act="F"),  # kept
            leg(2, "p", 1, "2017-06-02 00:00:00", "2017-06-02 01:00:00"),
            leg(2, "p", 2, "2017-06-02 02:00:00", "2017-06-02 03:00:00"),
        ],
        LEG_SCHEMA,
    )
    intl = it.international_legs(orders, legs)
    assert intl.count() == 3
    # Order 1 has one kept leg; order 2 has a NULL trip type, which never connects.
    assert it.connecting_passengers(intl).count() == 0


def test_duplicates_and_null_passenger_connect(spark):
    orders = spark.createDataFrame([(1, "u", "ow", "5", "A", dt.date(2017, 6, 1))], ORDER_SCHEMA)
    row = leg(1, None, 1, "2017-06-02 00:00:00", "2017-06-02 01:00:00")
    legs = spark.createDataFrame([row, row], LEG_SCHEMA)
    cp = it.connecting_passengers(it.international_legs(orders, legs)).collect()
    assert [(r.order_id, r.passenger_uid, r.max_seq) for r in cp] == [(1, None, 1)]


def test_durations_sum_exact_seconds(spark):
    # 30 + 95 + 55 minutes is exactly 3 hours: the 5hours bucket, not 3hours.
    orders = spark.createDataFrame([(1, "u", "RT", "5", "A", dt.date(2017, 6, 1))], ORDER_SCHEMA)
    legs = spark.createDataFrame(
        [
            leg(1, "p", 1, "2017-06-02 00:00:00", "2017-06-02 00:30:00"),
            leg(1, "p", 2, "2017-06-03 00:00:00", "2017-06-03 01:35:00"),
            leg(1, "p", 3, "2017-06-04 00:00:00", "2017-06-04 00:55:00"),
        ],
        LEG_SCHEMA,
    )
    d = it.order_durations(it.international_legs(orders, legs))
    assert d.collect()[0].ordertime == 3.0
    assert tuple(rp.trip_duration_histogram(d).collect()[0]) == (0, 1, 0, 0, 0, 0)


def test_connecting_route_uses_any_passenger_last_leg(spark):
    orders = spark.createDataFrame([(1, "u", "OW", "5", "A", dt.date(2017, 6, 1))], ORDER_SCHEMA)
    legs = spark.createDataFrame(
        [
            leg(1, "a", 1, "2017-06-02 00:00:00", "2017-06-02 01:00:00", dcode="AAA", acode="BBB"),
            leg(1, "a", 2, "2017-06-02 02:00:00", "2017-06-02 03:00:00", dcode="BBB", acode="CCC"),
            leg(1, "b", 1, "2017-06-02 00:00:00", "2017-06-02 01:00:00", dcode="AAA", acode="BBB"),
            leg(1, "b", 2, "2017-06-02 02:00:00", "2017-06-02 03:00:00", dcode="BBB", acode="CCC"),
            leg(1, "b", 3, "2017-06-02 04:00:00", "2017-06-02 05:00:00", dcode="CCC", acode="ABC"),
        ],
        LEG_SCHEMA,
    )
    routes = it.order_routes(it.international_legs(orders, legs), "2017-11-15").collect()
    # max_seq values are 2 and 3; the greatest arrival code among legs 2 and 3 is CCC.
    assert [(r.dep_code, r.arr_code) for r in routes] == [("AAA", "CCC")]


def test_empty_inputs(spark):
    orders = spark.createDataFrame([], ORDER_SCHEMA)
    legs = spark.createDataFrame([], LEG_SCHEMA)
    searches = spark.createDataFrame([], SEARCH_SCHEMA)
    intl = it.international_legs(orders, legs)
    buyers = it.recent_buyers(intl, "2017-11-15")
    assert tuple(rp.booking_lead_time(intl).collect()[0]) == (None,) * 6
    assert tuple(rp.transfer_share(intl).collect()[0]) == (0, 0)
    assert tuple(rp.search_conversion(searches, buyers).collect()[0]) == (None, 0)
    assert tuple(rp.non_buyer_search_frequency(searches, buyers).collect()[0]) == (None,) * 4
    assert rp.trip_type_mix(intl).count() == 0
    assert tuple(rp.layover_histogram(it.layover_hours(intl)).collect()[0]) == (0,) * 5


def test_duplicate_airport_code_multiplies(spark):
    airports = spark.createDataFrame([("AAA", "One"), ("AAA", "Two"), ("BBB", None)], AIRPORT_SCHEMA)
    routes = spark.createDataFrame(
        [(1, "u", "AAA", "BBB", None), (2, "u", "CCC", "BBB", None)],
        "order_id bigint, user_id string, dep_code string, arr_code string, create_time timestamp_ntz",
    )
    got = [tuple(r) for r in rp.top_booked_origins(routes, airports).collect()]
    assert got == [("One", 1), ("Two", 1), (None, 1)]


def test_top_k_tie_break(spark):
    df = spark.createDataFrame([(f"c{i:02d}", 5) for i in range(20)] + [(None, 5)], "cityname string, num bigint")
    from skyledger.functions.ranking import top_k

    got = [r.cityname for r in top_k(df, "num", "cityname").collect()]
    assert got == [f"c{i:02d}" for i in range(15)]
