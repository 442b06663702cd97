"""Laws that hold for any input, checked on generated tables (Hypothesis).

All generated ids, codes and times are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.operators import itineraries as it
from skyledger.operators import reports as rp
from skyledger.operators import searches as se
from skyledger.sources.schemas import LEG_SCHEMA, ORDER_SCHEMA, SEARCH_SCHEMA

AS_OF = dt.date(2017, 11, 15)
CODES = ["AAA", "BBB", "CCC", "DDD"]
USERS = ["u1", "u2", "u3", None]

order_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.sampled_from(USERS),
        st.sampled_from(["OW", "RT", "MP", "ow", None]),
        st.sampled_from(["5", "52", "1", None]),
        st.sampled_from(["A", "NULL", "", None]),
        st.dates(dt.date(2017, 3, 1), dt.date(2017, 11, 14)),
    ),
    min_size=1,
    max_size=8,
)

time_text = st.one_of(
    st.datetimes(dt.datetime(2017, 3, 1), dt.datetime(2017, 12, 31)).map(lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    st.sampled_from(["", "null", "0000-00-00 00:00:00", None]),
)

leg_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.sampled_from(["p1", "p2", None]),
        st.sampled_from(["OW", "RT"]),
        st.one_of(st.integers(1, 3), st.none()),
        st.sampled_from(["X", "Y"]),
        st.sampled_from(["X", "Y"]),
        st.sampled_from(CODES + [None]),
        st.sampled_from(CODES + [None]),
        time_text,
        time_text,
        time_text,
        st.one_of(st.integers(0, 5000).map(Decimal), st.none()),
        st.sampled_from(["M", "F", None]),
        st.sampled_from(["M", "F", None]),
    ),
    min_size=1,
    max_size=14,
)

search_rows = st.lists(
    st.tuples(
        st.sampled_from(USERS),
        st.sampled_from(["d1", "d2", None]),
        st.sampled_from(CODES),
        st.sampled_from(CODES),
        st.sampled_from(["false", "true", "False"]),
        st.dates(dt.date(2017, 1, 1), dt.date(2017, 11, 14)),
    ),
    min_size=0,
    max_size=12,
)


def _searches(spark, rows):
    full = [(p, u, d, a, f, day, dt.datetime.combine(day, dt.time(10)), None) for p, u, d, a, f, day in rows]
    return spark.createDataFrame(full, SEARCH_SCHEMA)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(orders=order_rows, legs=leg_rows, searches=search_rows)
def test_report_laws(spark, orders, legs, searches):
    o = spark.createDataFrame(orders, ORDER_SCHEMA)
    lg = spark.createDataFrame(legs, LEG_SCHEMA)
    s = se.international_searches(_searches(spark, searches))
    intl = it.international_legs(o, lg)

    cnt, ordernum = rp.transfer_share(intl).collect()[0]
    assert cnt <= ordernum

    durations = it.order_durations(intl)
    assert durations.count() == durations.select("order_id").distinct().count() == ordernum

    buyers = it.recent_buyers(intl, AS_OF)
    nobuy, _ = rp.search_conversion(s, buyers).collect()[0]
    freq = rp.non_buyer_search_frequency(s, buyers).collect()[0]
    if nobuy is not None and nobuy > 0:
        assert sum(freq) == nobuy

    matches = se.pre_purchase_searches(it.order_routes(intl, AS_OF), s)
    n = matches.count()
    assert sum(r.stimes for r in rp.searches_before_purchase(matches).collect()) == n
    assert sum(r.num for r in rp.hesitation_time(matches).collect()) == n

    by_type = rp.lead_time_by_trip_type(intl).collect()
    total = rp.booking_lead_time(intl).collect()[0]
    if by_type:
        for i in range(6):
            assert sum(r[i + 1] for r in by_type) >= (total[i] or 0)

    # Input row order never matters.
    shuffled = it.international_legs(o.orderBy("dt"), spark.createDataFrame(list(reversed(legs)), LEG_SCHEMA))
    assert sorted(map(tuple, rp.price_bands(shuffled).collect()), key=str) == sorted(
        map(tuple, rp.price_bands(intl).collect()), key=str
    )
