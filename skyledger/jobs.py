"""Runnable jobs over a folder of source tables.

Each function here takes a ``SparkSession`` and a folder holding the source
tables as ``<name>.parquet`` (``air_order``, ``air_order_leg``,
``flight_search_log``, ``airport_info``, ``report_kv``), reads them with their
declared schemas and returns the result as a lazy ``DataFrame``; nothing is
collected to the driver. The operators themselves live in
:mod:`skyledger.operators` and take DataFrames, so the same logic runs over
catalog tables (see :func:`skyledger.sources.scan_table`).
"""

from __future__ import annotations

import datetime as _dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import DEFAULT_AS_OF, as_date
from skyledger.operators import approximate as approx
from skyledger.operators import attribution, buyers, demand, fares
from skyledger.operators.airports import repaired_airports
from skyledger.operators.fare_index import fare_price_index as price_index
from skyledger.operators import itineraries as it
from skyledger.operators import network, quality, recommendations
from skyledger.operators import reports as rp
from skyledger.operators import searches as se
from skyledger.operators import trips
from skyledger.operators.pseudonyms import with_pseudonyms
from skyledger.plans import catalog, job, payloads, workspace
from skyledger.plans.current import create_table
from skyledger.plans.store import ReportStore
from skyledger.sources.schemas import LEG_SCHEMA, SEARCH_SCHEMA
from skyledger.sources.tables import Sources, load_sources, read_table, table_path
from skyledger.streaming import purchases as sold
from skyledger.streaming import searches as stream

AsOf = str | _dt.date | None


def _sources(spark: SparkSession, folder: str) -> Sources:
    return load_sources(spark, folder)


def _intl(spark: SparkSession, folder: str) -> DataFrame:
    s = _sources(spark, folder)
    return it.international_legs(s.orders, s.legs)


def _intl_searches(spark: SparkSession, folder: str) -> DataFrame:
    return se.international_searches(_sources(spark, folder).searches)


def _routes(spark: SparkSession, folder: str, as_of: AsOf) -> DataFrame:
    return it.order_routes(_intl(spark, folder), as_of)


def _matches(spark: SparkSession, folder: str, as_of: AsOf) -> DataFrame:
    return se.pre_purchase_searches(_routes(spark, folder, as_of), _intl_searches(spark, folder))


def _buyers(spark: SparkSession, folder: str, as_of: AsOf) -> DataFrame:
    return it.recent_buyers(_intl(spark, folder), as_of)


# Derived datasets ---------------------------------------------------------


def international_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Sold order legs with an end outside the mainland, joined with their order.

    Written as a staging table bucketed by order, which replaces the last run's and whose
    files last as long as the session.
    """
    return workspace.StagingArea(spark).stage(_intl(spark, folder), "international_legs", bucket_by="order_id")


def connecting_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers with several legs on a one-way order (transfer trips)."""
    return it.connecting_passengers(_intl(spark, folder))


def order_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Travel hours per international order."""
    return it.order_durations(_intl(spark, folder))


def order_routes(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Routes sold within six months of ``as_of``, written as a staging table like the legs they come from."""
    routes = it.order_routes(international_legs(spark, folder), as_of)
    return workspace.StagingArea(spark).stage(routes, "order_routes")


def international_searches(spark: SparkSession, folder: str) -> DataFrame:
    """International rows of the search log."""
    return _intl_searches(spark, folder)


def recent_buyers(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Devices that bought an international ticket within six months of ``as_of``."""
    return _buyers(spark, folder, as_of)


def pre_purchase_searches(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per recently sold order: matching searches by its buyer up to the purchase day."""
    return _matches(spark, folder, as_of)


def order_itineraries(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per international order."""
    return it.order_itineraries(_intl(spark, folder))


def passenger_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's legs on an order chained into journeys."""
    return it.passenger_journeys(_intl(spark, folder))


# The fifteen reports --------------------------------------------------------


def transfer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Connecting international orders next to all international orders."""
    return rp.transfer_share(_intl(spark, folder))


def top_transfer_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 cities where connecting orders change planes."""
    return rp.top_transfer_cities(_intl(spark, folder))


def booking_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Booking lead-time histogram."""
    return rp.booking_lead_time(_intl(spark, folder))


def trip_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """One-way and round-trip international orders."""
    return rp.trip_type_mix(_intl(spark, folder))


def insurance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """International orders and insured orders per year."""
    return rp.insurance_by_year(_intl(spark, folder))


def trip_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """International orders by total travel hours."""
    return rp.trip_duration_histogram(it.order_durations(_intl(spark, folder)))


def search_conversion(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Searching devices split by whether they bought recently."""
    return rp.search_conversion(_intl_searches(spark, folder), _buyers(spark, folder, as_of))


def non_buyer_search_frequency(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Search counts of devices that did not buy recently."""
    return rp.non_buyer_search_frequency(_intl_searches(spark, folder), _buyers(spark, folder, as_of))


def top_searched_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 searched destination cities by distinct accounts."""
    return rp.top_searched_destinations(_intl_searches(spark, folder), _sources(spark, folder).airports)


def top_searched_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 searched departure cities by distinct accounts."""
    return rp.top_searched_origins(_intl_searches(spark, folder), _sources(spark, folder).airports)


def searches_before_purchase(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Recent orders by number of matching searches before buying."""
    return rp.searches_before_purchase(_matches(spark, folder, as_of))


def hesitation_time(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Recent orders by days from first matching search to purchase."""
    return rp.hesitation_time(_matches(spark, folder, as_of))


def price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Order departures by band of summed fare."""
    return rp.price_bands(_intl(spark, folder))


def top_booked_origins(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Top 15 departure cities of recently sold routes."""
    return rp.top_booked_origins(_routes(spark, folder, as_of), _sources(spark, folder).airports)


def top_booked_destinations(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Top 15 arrival cities of recently sold routes."""
    return rp.top_booked_destinations(_routes(spark, folder, as_of), _sources(spark, folder).airports)


# Companion reports ----------------------------------------------------------


def connecting_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Connecting and all international orders per order month."""
    return rp.connecting_share_by_month(_intl(spark, folder))


def lead_time_by_trip_type(spark: SparkSession, folder: str) -> DataFrame:
    """Booking lead-time histogram per trip type."""
    return rp.lead_time_by_trip_type(_intl(spark, folder))


def layover_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Connection times of connecting passengers as an hour histogram."""
    return rp.layover_histogram(it.layover_hours(_intl(spark, folder)))


def top_booked_routes(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Top 15 city pairs of recently sold routes."""
    return rp.top_booked_routes(_routes(spark, folder, as_of), _sources(spark, folder).airports)


def top_transfer_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 airports where connecting orders change planes."""
    return rp.top_transfer_airports(_intl(spark, folder))


def average_fare_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Leg fare statistics per airport pair."""
    return rp.average_fare_by_route(_intl(spark, folder))


def new_vs_returning_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """First-time and returning international buyers per month."""
    return rp.new_vs_returning_buyers(_intl(spark, folder))


def daily_search_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Search volume per log day."""
    return se.daily_search_volume(_sources(spark, folder).searches)


def search_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's searches grouped into 30-minute-gap sessions."""
    return se.search_sessions(_sources(spark, folder).searches)


def search_conversion_by_destination(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Searching devices and recent buyers among them per destination airport."""
    return se.search_conversion_by_destination(_intl_searches(spark, folder), _buyers(spark, folder, as_of))


def route_demand_funnel(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Search demand next to recent sales per airport pair."""
    routes = _routes(spark, folder, as_of)
    searches = _intl_searches(spark, folder)
    return se.route_demand_funnel(searches, routes, se.pre_purchase_searches(routes, searches))


def searches_during_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose buyer searched for flights while on the trip."""
    return trips.searches_during_trips(order_itineraries(spark, folder), _sources(spark, folder).searches)


def rolling_route_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per route over the last 28 days and the 28 before, for every day with searches."""
    return se.rolling_route_demand(_intl_searches(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """International orders and revenue by month, trip type and departure airport, with every subtotal."""
    return rp.sales_cube(_intl(spark, folder))


def _cabins(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "air_leg_cabin"), "air_leg_cabin")


def fare_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Price level of international fares per month, whatever routes and cabins sold."""
    return price_index(_intl(spark, folder), _cabins(spark, folder))


# Payloads, publishing and the report run --------------------------------------


def _payloads(spark: SparkSession, folder: str, as_of: AsOf, build) -> DataFrame:
    """The few rows that ``build`` makes of the staged inputs, kept once staging is dropped."""
    with workspace.StagingArea(spark) as staging, workspace.ScratchTables(spark) as scratch:
        inputs = job.stage_inputs(staging, _sources(spark, folder), as_date(as_of))
        return scratch.keep(build(inputs), "report-payloads")


def report_catalog(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """All fifteen reports as keyed JSON payloads."""
    return _payloads(spark, folder, as_of, catalog.report_catalog)


def legacy_report_payloads(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The fifteen payloads in the old single-quoted style."""
    return _payloads(spark, folder, as_of, catalog.legacy_report_payloads)


def _fresh_store(spark: SparkSession, sources: Sources, store_root: str | None) -> ReportStore:
    store = ReportStore(spark, store_root or workspace.new_run_folder(spark, "report-store"))
    if store.current_version() is None:
        store.initialize(sources.report_kv)
    return store


def publish_reports_by_key(
    spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF, store_root: str | None = None
) -> DataFrame:
    """The report store after replacing the fifteen report keys with ``as_of``'s payloads.

    The store lives at ``store_root``; by default a new store below the
    session's checkpoint folder is created from the folder's ``report_kv``.
    """
    s = load_sources(spark, folder, with_store=True)
    store = _fresh_store(spark, s, store_root)
    with workspace.StagingArea(spark) as staging:
        store.publish(catalog.report_catalog(job.stage_inputs(staging, s, as_date(as_of))))
    return store.read()


def ticket_report_job(
    spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF, store_root: str | None = None
) -> DataFrame:
    """Run the nightly report job against a report store and return the store afterwards."""
    s = load_sources(spark, folder, with_store=True)
    store = _fresh_store(spark, s, store_root)
    job.run_ticket_reports(spark, s, store, as_of)
    return store.read()


def report_backfill(
    spark: SparkSession,
    folder: str,
    first: AsOf = "2017-11-01",
    last: AsOf = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """The fifteen payloads for every report date from ``first`` to ``last``."""
    out = output or workspace.new_run_folder(spark, "report-backfill")
    job.backfill_reports(spark, _sources(spark, folder), first, last, out)
    return job.read_backfill(spark, out).where(F.col("as_of").between(as_date(first), as_date(last)))


def report_payload_figures(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The stored report payloads, old and new style, as one typed row per figure.

    Figures go to ``<output>/figures``, and payloads that can't be read, with their key, to
    ``<output>/broken``. Without ``output``, the files last as long as the session.
    """
    out = output or _run_folder(spark, "payload-figures")
    parsed = payloads.parsed_payloads(load_sources(spark, folder, with_store=True).report_kv)
    parsed.where("items IS NULL").select("keyv", "payload").write.parquet(f"{out}/broken")
    figures = payloads.payload_figures(parsed)
    figures.write.parquet(f"{out}/figures")
    return spark.read.schema(figures.schema).parquet(f"{out}/figures")


# Source checks ----------------------------------------------------------------


def airport_lookup_repair(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The airport lookup with one row and, where known, one city per code; also written as a new lookup table.

    The table, with the columns of ``airport_info``, is ``<output>/airport_info.parquet``.
    Without ``output``, it lasts as long as the session.
    """
    s = _sources(spark, folder)
    out = output or _run_folder(spark, "airport-lookup")
    with workspace.ScratchTables(spark) as scratch:
        repaired = scratch.keep(repaired_airports(s.airports, s.legs), "repaired-airports")
    repaired.select("airportcode", "cityname").write.parquet(table_path(out, "airport_info"))
    return repaired


def source_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column profile of the four report sources."""
    s = _sources(spark, folder)
    return quality.source_quality_audit(
        {"air_order": s.orders, "air_order_leg": s.legs, "flight_search_log": s.searches, "airport_info": s.airports}
    )


def parsed_order_legs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed legs with quarantine reasons; clean and quarantined rows are written apart.

    Clean rows go to ``<output>/legs`` with their declared types and
    quarantined rows with their reason to ``<output>/quarantine``; both are
    read back together as the result.
    """
    s = _sources(spark, folder)
    out = output or workspace.new_run_folder(spark, "parsed-legs")
    parsed = quality.parsed_order_legs(s.legs, s.orders)
    quality.write_parsed_legs(parsed, out)
    return quality.read_parsed_legs(spark, out)


# Approximate and sampled views --------------------------------------------------


def approx_top_searched_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Top destination cities by approximate distinct accounts."""
    return approx.approx_top_searched(_intl_searches(spark, folder), _sources(spark, folder).airports, "arrcity")


def approx_search_conversion(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Searcher/buyer split from distinct-count sketches."""
    return approx.approx_search_conversion(_intl_searches(spark, folder), _buyers(spark, folder, as_of))


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated devices shared by each two searched destinations."""
    with workspace.ScratchTables(spark) as scratch:
        sketches = scratch.save(approx.audience_sketches(_intl_searches(spark, folder)), "audiences")
        return scratch.keep(approx.audience_overlap(sketches), "audience-overlap")


def lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lead-time percentiles per trip type."""
    return approx.lead_time_quantiles(_intl(spark, folder))


def fare_quantiles_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate fare percentiles per departure airport."""
    return approx.fare_quantiles_by_origin(_intl(spark, folder))


def heavy_hitter_search_routes(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Airport pairs with at least ``share`` of international searches."""
    return approx.heavy_hitter_routes(_intl_searches(spark, folder), share)


def stratified_search_sample(spark: SparkSession, folder: str, seed: int = 17) -> DataFrame:
    """One percent of international searches per destination airport."""
    return approx.stratified_sample(_intl_searches(spark, folder), "arrcity", 0.01, seed)


# Network analyses ---------------------------------------------------------------


def device_identity_clusters(spark: SparkSession, folder: str, max_accounts: int = 20) -> DataFrame:
    """Devices and accounts linked into identity clusters."""
    edges = network.identity_edges(_sources(spark, folder).searches, max_accounts)
    return network.identity_clusters(edges)


def airport_hub_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Random-walk importance of airports in the sold-leg network."""
    return network.airport_hub_rank(_intl(spark, folder))


def min_legs_between_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest sold legs between every reachable airport pair."""
    return network.min_legs_between_airports(_intl(spark, folder))


# Streaming ----------------------------------------------------------------------


def _run_folder(spark: SparkSession, name: str) -> str:
    """A new folder that lasts as long as the session."""
    run = workspace.new_run_folder(spark, name)
    workspace.delete_at_exit(spark, run)
    return run


def _run_to_folder(spark: SparkSession, name: str, start) -> str:
    """Run a stream from the beginning into a folder of rows."""
    run = _run_folder(spark, name)
    start(f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return f"{run}/table"


def _run_to_table(spark: SparkSession, name: str, schema: str, start) -> str:
    """Run a stream from the beginning into a keyed table, which replaces the last run's."""
    run = _run_folder(spark, f"stream-{name}")
    table = f"skyledger_{name}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_table(spark, table, schema, f"{run}/table")
    start(table, f"{run}/checkpoint").awaitTermination()
    return table


def stream_international_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-destination international searches and devices, maintained from the search-log stream."""
    searches = stream.read_stream(spark, folder, "flight_search_log", SEARCH_SCHEMA)
    return spark.table(
        _run_to_table(
            spark, "search_counts", stream.SEARCH_COUNTS, lambda t, c: stream.international_search_counts(searches, t, c)
        )
    )


def stream_search_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The search-log stream with double-logged rows removed."""
    searches = stream.read_stream(spark, folder, "flight_search_log", SEARCH_SCHEMA)
    table = _run_to_folder(spark, "stream-search-dedup", lambda t, c: stream.deduplicated_searches(searches, t, c))
    return spark.read.schema(SEARCH_SCHEMA).parquet(table) if workspace.path_exists(spark, table) else (
        spark.createDataFrame([], SEARCH_SCHEMA)
    )


def stream_search_conversion(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Searcher/buyer split kept current from the search-log stream."""
    searches = stream.read_stream(spark, folder, "flight_search_log", SEARCH_SCHEMA)
    with workspace.ScratchTables(spark) as scratch:
        buyers = scratch.save(_buyers(spark, folder, as_of), "recent-buyers")
        table = _run_to_table(
            spark,
            "search_conversion",
            stream.SEARCH_CONVERSION,
            lambda t, c: stream.search_conversion_stream(searches, buyers, t, c),
        )
    return stream.read_search_conversion(spark, table)


def stream_hourly_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    """International searches per hour and destination, late rows included."""
    searches = stream.read_stream(spark, folder, "flight_search_log", SEARCH_SCHEMA)
    return stream.read_hourly_counts(
        spark, _run_to_folder(spark, "stream-hourly-searches", lambda t, c: stream.hourly_search_counts(searches, t, c))
    )


def stream_leg_staging(spark: SparkSession, folder: str) -> DataFrame:
    """International legs staged incrementally from the leg stream."""
    legs = stream.read_stream(spark, folder, "air_order_leg", LEG_SCHEMA)
    orders = _sources(spark, folder).orders
    table = _run_to_folder(spark, "stream-leg-staging", lambda t, c: stream.stage_legs(legs, orders, t, c))
    if not workspace.path_exists(spark, table):
        return _intl(spark, folder).limit(0)
    return stream.read_staged_legs(spark, table)


def stream_abandoned_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that searched a route and then neither searched nor bought it for a day."""
    searches = stream.read_stream(spark, folder, "flight_search_log", SEARCH_SCHEMA)
    run = _run_folder(spark, "stream-abandoned-routes")
    with workspace.ScratchTables(spark) as scratch:
        purchases = scratch.save(sold.purchase_days(it.routes_of(_intl(spark, folder))), "purchases")
        sold.abandoned_routes(searches, purchases, run, f"{run}/checkpoint").awaitTermination()
    return sold.read_abandoned_routes(spark, run)


def stream_purchases_after_search(spark: SparkSession, folder: str) -> DataFrame:
    """Searches of the thirty days before each purchase, from the streams of searches and legs."""
    searches = stream.read_stream(spark, folder, "flight_search_log", SEARCH_SCHEMA)
    legs = stream.read_stream(spark, folder, "air_order_leg", LEG_SCHEMA)
    run = _run_folder(spark, "stream-purchases-after-search")
    sold.purchases_after_search(searches, legs, _sources(spark, folder).orders, run, f"{run}/checkpoint").awaitTermination()
    return sold.read_purchases_after_search(spark, run)


# Sales, recommendations and exports ------------------------------------------------


def channel_sales_attribution(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Recently sold orders credited to the channel of the buyer's last search for the route."""
    with workspace.StagingArea(spark) as staging, workspace.ScratchTables(spark) as scratch:
        intl = staging.stage(_intl(spark, folder), "international_legs", bucket_by="order_id")
        routes = staging.stage(it.order_routes(intl, as_of), "order_routes")
        sales = attribution.channel_sales(routes, it.order_itineraries(intl), _intl_searches(spark, folder))
        return scratch.keep(sales, "channel-sales")


def destination_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five destinations that each searching device may like next."""
    with workspace.ScratchTables(spark) as scratch:
        devices = scratch.save(recommendations.searched_destinations(_intl_searches(spark, folder)), "searched-destinations")
        return scratch.keep(recommendations.recommended_destinations(devices), "recommendations")


def analyst_export(spark: SparkSession, folder: str, secret: str | None = None, output: str | None = None) -> DataFrame:
    """Searches, orders and legs written below ``output`` with pseudonyms for ids; returns the searches.

    Exports made with the same ``secret`` join with each other. Without one, a random secret is
    used for this export alone. Without ``output``, the files last as long as the session.
    """
    secret = secret if secret is not None else secrets.token_hex(32)
    out = output or workspace.new_run_folder(spark, "analyst-export")
    s = _sources(spark, folder)
    searches = with_pseudonyms(s.searches.drop("query_params"), secret, {"phoneid": "device", "uid": "account"}).select(
        F.col("phoneid").alias("device"), F.col("uid").alias("account"), "depcity", "arrcity", "interroute", "dt", "search_time"
    )
    searches.write.parquet(f"{out}/searches")
    with_pseudonyms(s.orders, secret, {"user_id": "device"}).write.parquet(f"{out}/orders")
    with_pseudonyms(s.legs, secret, {"passenger_uid": "passenger"}).write.parquet(f"{out}/legs")
    if output is None:
        workspace.delete_at_exit(spark, out)
    return spark.read.schema(searches.schema).parquet(f"{out}/searches")


# Models and forecasts -----------------------------------------------------------


def purchase_propensity(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Learned probability that each searching device buys within thirty days of ``as_of``."""
    scores, _ = buyers.purchase_propensity(_sources(spark, folder).searches, _intl(spark, folder), as_of)
    return scores


def traveler_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Buyers clustered into ``k`` travel segments."""
    segments, _ = buyers.traveler_segments(_intl(spark, folder), _intl_searches(spark, folder), k)
    return segments


def route_demand_forecast(spark: SparkSession, folder: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Daily searches and sold route rows per airport pair for four weeks after ``as_of``."""
    return demand.route_demand_forecast(spark, _intl_searches(spark, folder), _routes(spark, folder, as_of), as_of)


def fare_outlier_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Leg fares flagged when far from their route, cabin and lead-time group."""
    return fares.fare_outliers(_intl(spark, folder), _intl_searches(spark, folder), _cabins(spark, folder))
