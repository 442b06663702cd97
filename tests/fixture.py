"""A hand-built set of nine orders whose report results were worked out by hand.

All ids, names and values are made up for the tests. ``None`` is SQL NULL; the
text ``"NULL"`` is the four-letter string the order table uses for "no insurance".
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from skyledger.sources.schemas import AIRPORT_SCHEMA, LEG_SCHEMA, ORDER_SCHEMA, REPORT_KV_SCHEMA, SEARCH_SCHEMA
from skyledger.sources.tables import Sources

AS_OF = dt.date(2017, 11, 15)

ORDERS = [
    (1, "u1", "OW", "5", "A", dt.date(2017, 11, 1)),
    (2, "u2", "OW", "52", "NULL", dt.date(2017, 10, 1)),
    (3, "u3", "RT", "71", None, dt.date(2017, 9, 1)),
    (4, "u4", "OW", "73", "A", dt.date(2017, 5, 15)),
    (5, "u5", "OW", "75", "A", dt.date(2016, 12, 1)),
    (6, "u6", "OW", "1", "A", dt.date(2017, 11, 1)),
    (7, "u7", "OW", "5", "A", dt.date(2017, 11, 1)),
    (8, "u8", "MP", "74", "NULL", dt.date(2017, 8, 1)),
    (9, "u9", "OW", "53", "A", dt.date(2017, 7, 1)),
]


def _leg(o, p, t, q, dc, ac, dcode, acode, dep, arr, create, price, dct, act):
    return (o, p, t, q, dc, ac, dcode, acode, dep, arr, create, None if price is None else Decimal(price), dct, act)


LEGS = [
    _leg(1, "p1", "OW", 1, "Beijing", "Tokyo", "PEK", "NRT", "2017-11-04 08:00:00", "2017-11-04 11:00:00", "2017-11-01 23:00:00", "1000", "M", "F"),
    _leg(2, "p1", "OW", 1, "Shanghai", "Hong Kong", "PVG", "HKG", "2017-10-02 20:00:00", "2017-10-02 22:30:00", "2017-10-01 09:00:00", "400", "M", "F"),
    _leg(2, "p1", "OW", 2, "Hong Kong", "Singapore", "HKG", "SIN", "2017-10-03 02:00:00", "2017-10-03 06:00:00", "2017-10-01 09:00:00", "1100", "F", "F"),
    _leg(2, "p2", "OW", 1, "Shanghai", "Hong Kong", "PVG", "HKG", "2017-10-02 20:00:00", "2017-10-02 22:30:00", "2017-10-01 09:00:00", "400", "M", "F"),
    _leg(2, "p2", "OW", 2, "Hong Kong", "Singapore", "HKG", "SIN", "2017-10-03 02:00:00", "2017-10-03 06:00:00", "2017-10-01 09:00:00", "1100", "F", "F"),
    _leg(3, "p1", "RT", 1, "Beijing", "Tokyo", "PEK", "NRT", "2017-09-16 08:00:00", "2017-09-16 11:00:00", "2017-09-01 10:00:00", "3000", "M", "F"),
    _leg(3, "p1", "RT", 2, "Tokyo", "Beijing", "NRT", "PEK", "2017-10-31 08:00:00", "2017-10-31 12:00:00", "2017-09-01 10:00:00", "2000", "F", "M"),
    _leg(4, "p1", "OW", 1, "Xi'an", "Los Angeles", "XIY", "LAX", "2017-06-14 00:00:00", "2017-06-14 13:00:00", "2017-05-15 10:00:00", "2000", "M", "F"),
    _leg(4, "p2", "OW", 1, "Xi'an", "Los Angeles", "XIY", "LAX", "2017-06-14 00:00:00", "2017-06-14 13:00:00", "2017-05-15 10:00:00", "2000", "M", "F"),
    _leg(5, "p1", "OW", 1, "Shanghai", "Hong Kong", "SHA", "HKG", "2016-11-30 08:00:00", "2016-11-30 10:00:00", "2016-12-01 10:00:00", None, "M", "F"),
    _leg(6, "p1", "OW", 1, "Beijing", "Tokyo", "PEK", "NRT", "2017-11-04 08:00:00", "2017-11-04 11:00:00", "2017-11-01 10:00:00", "1000", "M", "F"),
    _leg(7, "p1", "OW", 1, "Beijing", "Shanghai", "PEK", "PVG", "2017-11-04 08:00:00", "2017-11-04 10:00:00", "2017-11-01 10:00:00", "600", "M", "M"),
    _leg(8, "p1", "MP", 1, "Beijing", "Hong Kong", "PEK", "HKG", "2017-08-08 08:00:00", "2017-08-08 11:00:00", "2017-08-01 10:00:00", "900", "M", "F"),
    _leg(8, "p1", "MP", 2, "Hong Kong", "Singapore", "HKG", "SIN", "2017-08-08 14:00:00", "2017-08-08 18:00:00", "2017-08-01 10:00:00", "900", "F", "F"),
    _leg(9, "p1", "OW", 1, "Xi'an", "Beijing", "XIY", "PEK", "2017-07-03 06:00:00", "2017-07-03 08:00:00", "2017-07-01 10:00:00", "500", "M", "M"),
    _leg(9, "p1", "OW", 2, "Beijing", "Tokyo", "PEK", "NRT", "2017-07-03 10:00:00", "2017-07-03 13:00:00", "2017-07-01 10:00:00", "1500", "M", "F"),
]

# (phoneid, uid, depcity, arrcity, interroute, dt, repeat): each row is logged `repeat` times.
_SEARCHES = [
    ("u1", "d1", "PEK", "NRT", "false", dt.date(2017, 10, 29), 1),
    ("u1", "d1", "PEK", "NRT", "false", dt.date(2017, 11, 1), 1),
    ("u1", "d1", "PEK", "NRT", "false", dt.date(2017, 11, 2), 1),
    ("u2", "d2", "PVG", "SIN", "false", dt.date(2017, 9, 24), 5),
    ("u2", "d2", "SHA", "HKG", "false", dt.date(2017, 9, 24), 1),
    ("u4", "d4", "XIY", "LAX", "false", dt.date(2017, 1, 1), 25),
    ("u5", "d5", "SHA", "HKG", "false", dt.date(2016, 11, 20), 1),
    ("u6", "d6", "PEK", "NRT", "false", dt.date(2017, 10, 30), 6),
    ("u7", "d7", "PEK", "PVG", "true", dt.date(2017, 10, 30), 1),
    (None, "d8", "LAX", "PEK", "false", dt.date(2017, 10, 30), 11),
]


def _search_rows():
    out = []
    for phone, uid, dep, arr, flag, day, repeat in _SEARCHES:
        when = dt.datetime.combine(day, dt.time(12, 0))
        out.extend([(phone, uid, dep, arr, flag, day, when, "cabin=Y")] * repeat)
    return out


AIRPORTS = [
    ("PEK", "Beijing"),
    ("PVG", "Shanghai"),
    ("SHA", "Shanghai"),
    ("XIY", "Xi'an"),
    ("HKG", "Hong Kong"),
    ("NRT", "Tokyo"),
    ("SIN", "Singapore"),
]

REPORT_KV = [
    ("obrt", "[{'triptype':'OW','cnt':1}]"),
    ("obrt", "[{'triptype':'OW','cnt':2}]"),
    ("other_key", "{'kept':1}"),
    ("", "{'note':'empty key'}"),
    ("null_payload", None),
]


def fixture_sources(spark: SparkSession) -> Sources:
    return Sources(
        orders=spark.createDataFrame(ORDERS, ORDER_SCHEMA),
        legs=spark.createDataFrame(LEGS, LEG_SCHEMA),
        searches=spark.createDataFrame(_search_rows(), SEARCH_SCHEMA),
        airports=spark.createDataFrame(AIRPORTS, AIRPORT_SCHEMA),
        report_kv=spark.createDataFrame(REPORT_KV, REPORT_KV_SCHEMA),
    )
