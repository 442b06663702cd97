"""All fifteen international ticket reports as keyed payloads, from one report date.

:class:`ReportInputs` holds the shared derived datasets, so each is planned
once and reused by every report that needs it (Spark also reuses identical
exchanges inside the single union plan of the catalog). Only the recent
routes, the recent buyers and the search matches depend on ``as_of``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.dates import as_date
from skyledger.operators import itineraries as it
from skyledger.operators import reports as rp
from skyledger.operators import searches as se
from skyledger.plans.payloads import array_payload, legacy_quotes, object_payload
from skyledger.sources.tables import Sources


@dataclass(frozen=True)
class ReportInputs:
    """Derived datasets shared by the reports of one report date."""

    as_of: _dt.date
    intl: DataFrame
    intl_searches: DataFrame
    airports: DataFrame
    routes: DataFrame
    buyers: DataFrame
    matches: DataFrame
    durations: DataFrame
    # Date-independent reductions of the search log.
    per_device: DataFrame
    daily_searches: DataFrame


def build_inputs(
    sources: Sources,
    as_of: str | _dt.date | None = None,
    intl: DataFrame | None = None,
    routes: DataFrame | None = None,
    per_device: DataFrame | None = None,
    daily_searches: DataFrame | None = None,
) -> ReportInputs:
    """Derive the shared datasets; staged versions of any of them may be passed in."""
    d = as_date(as_of)
    intl = intl if intl is not None else it.international_legs(sources.orders, sources.legs)
    intl_searches = se.international_searches(sources.searches)
    routes = routes if routes is not None else it.order_routes(intl, d)
    per_device = per_device if per_device is not None else se.search_counts_by_device(intl_searches)
    daily = daily_searches if daily_searches is not None else se.daily_route_searches(intl_searches)
    return ReportInputs(
        as_of=d,
        intl=intl,
        intl_searches=intl_searches,
        airports=sources.airports,
        routes=routes,
        buyers=it.recent_buyers(intl, d),
        matches=se.match_route_searches(routes, daily),
        durations=it.order_durations(intl),
        per_device=per_device,
        daily_searches=daily,
    )


@dataclass(frozen=True)
class ReportSpec:
    """One published report: its key, how it is computed and how its payload is shaped."""

    key: str
    name: str
    compute: Callable[[ReportInputs], DataFrame]
    # None: a one-row JSON object. Otherwise the array order as (column, descending) keys.
    sort: tuple[tuple[str, bool], ...] | None
    uses_as_of: bool


REPORTS: tuple[ReportSpec, ...] = (
    ReportSpec("convticket", "transfer_share", lambda i: rp.transfer_share(i.intl), None, False),
    ReportSpec(
        "topcityconv",
        "top_transfer_cities",
        lambda i: rp.top_transfer_cities(i.intl),
        (("city_num", True), ("dep_city_name", False)),
        False,
    ),
    ReportSpec("predaytb", "booking_lead_time", lambda i: rp.booking_lead_time(i.intl), None, False),
    ReportSpec("obrt", "trip_type_mix", lambda i: rp.trip_type_mix(i.intl), (("triptype", False),), False),
    ReportSpec("insure_sum", "insurance_by_year", lambda i: rp.insurance_by_year(i.intl), (("year", False),), False),
    ReportSpec(
        "costhour", "trip_duration_histogram", lambda i: rp.trip_duration_histogram(i.durations), None, False
    ),
    ReportSpec(
        "searchbuy_sum", "search_conversion", lambda i: rp.search_conversion_from_counts(i.per_device, i.buyers), None, True
    ),
    ReportSpec(
        "searchtimes",
        "non_buyer_search_frequency",
        lambda i: rp.non_buyer_search_frequency_from_counts(i.per_device, i.buyers),
        None,
        True,
    ),
    ReportSpec(
        "search_arrcity",
        "top_searched_destinations",
        lambda i: rp.top_searched_destinations(i.intl_searches, i.airports),
        (("peoplesnum", True), ("cityname", False)),
        False,
    ),
    ReportSpec(
        "search_depcity",
        "top_searched_origins",
        lambda i: rp.top_searched_origins(i.intl_searches, i.airports),
        (("peoplesnum", True), ("cityname", False)),
        False,
    ),
    ReportSpec(
        "order_search_sum",
        "searches_before_purchase",
        lambda i: rp.searches_before_purchase(i.matches),
        (("sitem", False),),
        True,
    ),
    ReportSpec(
        "order_search_diffday",
        "hesitation_time",
        lambda i: rp.hesitation_time(i.matches),
        (("diffdays", False),),
        True,
    ),
    ReportSpec("pricearea", "price_bands", lambda i: rp.price_bands(i.intl), (("pricearea", False),), False),
    ReportSpec(
        "depcitytop",
        "top_booked_origins",
        lambda i: rp.top_booked_origins(i.routes, i.airports),
        (("num", True), ("cityname", False)),
        True,
    ),
    ReportSpec(
        "arrcitytop",
        "top_booked_destinations",
        lambda i: rp.top_booked_destinations(i.routes, i.airports),
        (("num", True), ("cityname", False)),
        True,
    ),
)

REPORT_KEYS: tuple[str, ...] = tuple(r.key for r in REPORTS)


def report_payload(spec: ReportSpec, inputs: ReportInputs) -> DataFrame:
    """``(keyv, payload)`` of one report."""
    report = spec.compute(inputs)
    if spec.sort is None:
        return object_payload(report, spec.key)
    return array_payload(report, spec.key, spec.sort)


def report_catalog(inputs: ReportInputs, specs: tuple[ReportSpec, ...] = REPORTS) -> DataFrame:
    """Fifteen rows ``(keyv, payload)``, one per report, as compact JSON."""
    out = None
    for spec in specs:
        p = report_payload(spec, inputs)
        out = p if out is None else out.unionByName(p)
    return out


def legacy_report_payloads(inputs: ReportInputs) -> DataFrame:
    """The catalog in the old single-quoted payload style."""
    return legacy_quotes(report_catalog(inputs))

