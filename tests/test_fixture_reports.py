"""The fifteen reports over the hand-built fixture equal the hand-worked results."""

from __future__ import annotations

import json

import pytest

from skyledger.operators import itineraries as it
from skyledger.operators import reports as rp
from skyledger.operators import searches as se
from skyledger.plans.catalog import REPORT_KEYS, build_inputs, report_catalog
from tests.fixture import AS_OF, fixture_sources


@pytest.fixture(scope="module")
def inputs(spark):
    return build_inputs(fixture_sources(spark), AS_OF)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_derived_row_counts(inputs):
    assert inputs.intl.count() == 13
    assert it.connecting_passengers(inputs.intl).count() == 2
    assert inputs.durations.count() == 7
    assert inputs.routes.count() == 9


def test_transfer_share(inputs):
    assert rows(rp.transfer_share(inputs.intl)) == [(1, 7)]


def test_top_transfer_cities(inputs):
    assert rows(rp.top_transfer_cities(inputs.intl)) == [("Hong Kong", 1)]


def test_booking_lead_time(inputs):
    assert rows(rp.booking_lead_time(inputs.intl)) == [(4, 1, 1, 1, 1, 1)]


def test_trip_type_mix(inputs):
    assert sorted(rows(rp.trip_type_mix(inputs.intl))) == [("OW", 5), ("RT", 1)]


def test_insurance_by_year(inputs):
    assert sorted(rows(rp.insurance_by_year(inputs.intl))) == [("2016", 1, 1), ("2017", 6, 3)]


def test_trip_duration_histogram(inputs):
    assert rows(rp.trip_duration_histogram(inputs.durations)) == [(1, 2, 2, 1, 0, 1)]


def test_search_conversion(inputs):
    assert rows(rp.search_conversion(inputs.intl_searches, inputs.buyers)) == [(3, 3)]


def test_non_buyer_search_frequency(inputs):
    assert rows(rp.non_buyer_search_frequency(inputs.intl_searches, inputs.buyers)) == [(1, 0, 1, 1)]


def test_top_searched_destinations(inputs):
    assert rows(rp.top_searched_destinations(inputs.intl_searches, inputs.airports)) == [
        ("Hong Kong", 2, 2),
        ("Tokyo", 2, 9),
        ("Beijing", 1, 11),
        ("LAX", 1, 25),
        ("Singapore", 1, 5),
    ]


def test_top_searched_origins(inputs):
    assert rows(rp.top_searched_origins(inputs.intl_searches, inputs.airports)) == [
        ("Shanghai", 3, 7),
        ("Beijing", 2, 9),
        ("LAX", 1, 11),
        ("Xi'an", 1, 25),
    ]


def test_searches_before_purchase(inputs):
    assert sorted(rows(rp.searches_before_purchase(inputs.matches))) == [("5-10", 1), ("Above50", 1), ("Below5", 1)]


def test_hesitation_time(inputs):
    assert sorted(rows(rp.hesitation_time(inputs.matches))) == [("3DAYS", 1), ("7DAYS", 1), ("above60DAYS", 1)]


def test_price_bands(inputs):
    got = sorted(rows(rp.price_bands(inputs.intl)), key=lambda r: (r[0] is None, r[0] or ""))
    assert got == [("1K-2k", 2), ("2K-3k", 2), ("3K-4k", 1), ("Above4k", 1), ("low1K", 3), (None, 1)]


def test_top_booked_origins(inputs):
    assert rows(rp.top_booked_origins(inputs.routes, inputs.airports)) == [
        ("Beijing", 4),
        ("Xi'an", 2),
        ("Hong Kong", 1),
        ("Shanghai", 1),
        ("Tokyo", 1),
    ]


def test_top_booked_destinations(inputs):
    assert rows(rp.top_booked_destinations(inputs.routes, inputs.airports)) == [
        ("Tokyo", 3),
        ("Singapore", 2),
        (None, 2),
        ("Beijing", 1),
        ("Hong Kong", 1),
    ]


def test_catalog_payloads(inputs):
    payloads = dict(rows(report_catalog(inputs)))
    assert set(payloads) == set(REPORT_KEYS)
    assert payloads["convticket"] == '{"cnt":1,"ordernum":7}'
    assert payloads["obrt"] == '[{"triptype":"OW","cnt":5},{"triptype":"RT","cnt":1}]'
    assert json.loads(payloads["depcitytop"])[1] == {"cityname": "Xi'an", "num": 2}
    # NULL members are omitted; the NULL label sorts last in unranked arrays.
    assert json.loads(payloads["pricearea"])[-1] == {"num": 1}
    assert json.loads(payloads["arrcitytop"])[2] == {"num": 2}
    for payload in payloads.values():
        json.loads(payload)


def test_pre_purchase_matches(inputs):
    got = sorted(rows(inputs.matches))
    assert [r[:2] for r in got] == [(1, 2), (2, 5), (4, 50)]


def test_searches_match_by_day_not_time(spark, inputs):
    # A search later in the purchase day still counts: matching compares calendar days.
    same = se.pre_purchase_searches(inputs.routes, inputs.intl_searches)
    assert dict((r[0], r[1]) for r in same.collect())[1] == 2
