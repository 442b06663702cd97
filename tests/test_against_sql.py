"""Every query with a SQL statement agrees with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from skyledger import jobs
from skyledger.operators import sql
from tests.compare import assert_same_rows, duckdb_rows, rows_of
from tests.conftest import data_root

# (job, statement, ordered): ordered results are ranked top-k lists.
CASES = [
    (jobs.international_legs, sql.INTERNATIONAL_LEGS_SQL, False),
    (jobs.connecting_passengers, sql.CONNECTING_PASSENGERS_SQL, False),
    (jobs.order_durations, sql.ORDER_DURATIONS_SQL, False),
    (jobs.order_routes, sql.ORDER_ROUTES_SQL, False),
    (jobs.international_searches, sql.INTERNATIONAL_SEARCHES_SQL, False),
    (jobs.recent_buyers, sql.RECENT_BUYERS_SQL, False),
    (jobs.pre_purchase_searches, sql.PRE_PURCHASE_SEARCHES_SQL, False),
    (jobs.transfer_share, sql.TRANSFER_SHARE_SQL, False),
    (jobs.top_transfer_cities, sql.TOP_TRANSFER_CITIES_SQL, True),
    (jobs.top_transfer_airports, sql.TOP_TRANSFER_AIRPORTS_SQL, True),
    (jobs.booking_lead_time, sql.BOOKING_LEAD_TIME_SQL, False),
    (jobs.lead_time_by_trip_type, sql.LEAD_TIME_BY_TRIP_TYPE_SQL, False),
    (jobs.trip_type_mix, sql.TRIP_TYPE_MIX_SQL, False),
    (jobs.insurance_by_year, sql.INSURANCE_BY_YEAR_SQL, False),
    (jobs.trip_duration_histogram, sql.TRIP_DURATION_HISTOGRAM_SQL, False),
    (jobs.search_conversion, sql.SEARCH_CONVERSION_SQL, False),
    (jobs.non_buyer_search_frequency, sql.NON_BUYER_SEARCH_FREQUENCY_SQL, False),
    (jobs.top_searched_destinations, sql.TOP_SEARCHED_DESTINATIONS_SQL, True),
    (jobs.top_searched_origins, sql.TOP_SEARCHED_ORIGINS_SQL, True),
    (jobs.searches_before_purchase, sql.SEARCHES_BEFORE_PURCHASE_SQL, False),
    (jobs.hesitation_time, sql.HESITATION_TIME_SQL, False),
    (jobs.price_bands, sql.PRICE_BANDS_SQL, False),
    (jobs.top_booked_origins, sql.TOP_BOOKED_ORIGINS_SQL, True),
    (jobs.top_booked_destinations, sql.TOP_BOOKED_DESTINATIONS_SQL, True),
    (jobs.top_booked_routes, sql.TOP_BOOKED_ROUTES_SQL, True),
    (jobs.connecting_share_by_month, sql.CONNECTING_SHARE_BY_MONTH_SQL, False),
    (jobs.average_fare_by_route, sql.AVERAGE_FARE_BY_ROUTE_SQL, False),
    (jobs.new_vs_returning_buyers, sql.NEW_VS_RETURNING_BUYERS_SQL, False),
    (jobs.daily_search_volume, sql.DAILY_SEARCH_VOLUME_SQL, False),
    (jobs.search_conversion_by_destination, sql.SEARCH_CONVERSION_BY_DESTINATION_SQL, False),
    (jobs.route_demand_funnel, sql.ROUTE_DEMAND_FUNNEL_SQL, False),
    (jobs.order_itineraries, sql.ORDER_ITINERARIES_SQL, False),
    (jobs.layover_histogram, sql.LAYOVER_HISTOGRAM_SQL, False),
    (jobs.passenger_journeys, sql.PASSENGER_JOURNEYS_SQL, False),
    (jobs.search_sessions, sql.SEARCH_SESSIONS_SQL, False),
    (jobs.parsed_order_legs, sql.PARSED_ORDER_LEGS_SQL, False),
    (jobs.heavy_hitter_search_routes, sql.HEAVY_HITTER_SEARCH_ROUTES_SQL, False),
    (jobs.stream_international_search_counts, sql.SEARCH_COUNTS_BY_DESTINATION_SQL, False),
    (jobs.stream_search_dedup, sql.DISTINCT_SEARCHES_SQL, False),
    (jobs.stream_search_conversion, sql.SEARCH_CONVERSION_SQL, False),
    (jobs.stream_hourly_search_counts, sql.HOURLY_SEARCH_COUNTS_SQL, False),
    (jobs.channel_sales_attribution, sql.CHANNEL_SALES_SQL, False),
    (jobs.destination_recommendations, sql.DESTINATION_RECOMMENDATIONS_SQL, False),
    (jobs.stream_leg_staging, sql.INTERNATIONAL_LEGS_SQL, False),
    (jobs.stream_abandoned_routes, sql.ABANDONED_ROUTES_SQL, False),
    (jobs.stream_purchases_after_search, sql.PURCHASES_AFTER_SEARCH_SQL, False),
    (jobs.sales_cube, sql.SALES_CUBE_SQL, False),
    (jobs.rolling_route_demand, sql.ROLLING_ROUTE_DEMAND_SQL, False),
    (jobs.searches_during_trips, sql.SEARCHES_DURING_TRIPS_SQL, False),
    (jobs.airport_lookup_repair, sql.AIRPORT_LOOKUP_REPAIR_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, statement, ordered, folder_name):
    folder = os.path.join(data_root(), folder_name)
    actual = rows_of(job(spark, folder))
    expected = duckdb_rows(folder, statement)
    assert_same_rows(actual, expected, ordered=ordered)
