"""skyledger: international air-ticket analytics on Spark.

From order, flight-leg, search-log and airport tables this library detects
connecting itineraries, derives trip durations and end-to-end routes, matches
searches to later purchases, computes the fifteen international ticket reports
and publishes them as keyed JSON payloads.

Packages:

* :mod:`skyledger.sources` - declared schemas and table readers;
* :mod:`skyledger.functions` - column helpers (strict time parsing, report
  dates, buckets, top-k);
* :mod:`skyledger.operators` - DataFrame-to-DataFrame operators;
* :mod:`skyledger.plans` - payloads, staging, publishing and the report job;
* :mod:`skyledger.streaming` - incremental versions over a search-log stream;
* :mod:`skyledger.jobs` - each query as a function of a session and a folder.
"""

__version__ = "0.1.0"
