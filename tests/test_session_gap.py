"""Where a search session ends."""

from __future__ import annotations

import datetime as dt

from skyledger.operators.searches import search_sessions


def test_only_gaps_over_thirty_minutes_split(spark):
    # Made-up searches: exactly thirty minutes apart, then one microsecond more.
    start = dt.datetime(2017, 6, 1, 9, 45)
    half_hour = dt.timedelta(minutes=30)
    times = [start, start + half_hour, start + 2 * half_hour + dt.timedelta(microseconds=1)]
    searches = spark.createDataFrame(
        [("device", "AAA", "BBB", t) for t in times], "phoneid string, depcity string, arrcity string, search_time timestamp_ntz"
    )
    assert sorted((r.session_no, r.searches) for r in search_sessions(searches).collect()) == [(1, 2), (2, 1)]
