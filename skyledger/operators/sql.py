"""Plain SQL statements of what the operators compute, for cross-checking.

Each constant is one self-contained ``SELECT`` over the source tables
registered as views under their own names (``air_order``, ``air_order_leg``,
``flight_search_log``, ``airport_info``, ``report_kv``), written for DuckDB. They
restate the operators' results independently of Spark, with the default
report date 2017-11-15 (six-month cutoff 2017-05-15); the tests run both and
compare. Names beginning with a digit are quoted.
"""

# Strict 'yyyy-MM-dd HH:mm:ss' parse of a leg time text; anything else is NULL.
_TIME_RE = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _parse(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(d.{col}, {_TIME_RE}) "
        f"THEN try_strptime(d.{col}, '%Y-%m-%d %H:%M:%S') END AS {col}"
    )


# Shared common table expressions: international legs, connecting passengers,
# recent rows (dt on or after 2017-05-15), their routes and the international searches.
_BASE = f"""
WITH intl AS (
  SELECT o.user_id, o.order_id, d.passenger_uid, o.triptype, d.triptype AS triptype2,
         d.tripsequency, d.dep_city_name, d.arr_city_name, d.dep_code, d.arr_code,
         {_parse("dep_time")}, {_parse("create_time")},
         o.insure_type, o.dt, {_parse("arr_time")}, d.price
  FROM air_order o JOIN air_order_leg d ON o.order_id = d.order_id
  WHERE o.orderstatue IN ('5', '52', '53', '71', '73', '74', '75')
    AND (d.dep_country_type <> 'M' OR d.arr_country_type <> 'M')
),
cp AS (
  SELECT order_id, passenger_uid, max(tripsequency) AS max_seq
  FROM intl WHERE triptype NOT IN ('RT', 'MP')
  GROUP BY order_id, passenger_uid HAVING count(*) > 1
),
conn AS (SELECT DISTINCT order_id FROM cp),
recent AS (SELECT * FROM intl WHERE dt >= DATE '2017-05-15'),
rcp AS (
  SELECT order_id, passenger_uid, max(tripsequency) AS max_seq
  FROM recent WHERE triptype NOT IN ('RT', 'MP')
  GROUP BY order_id, passenger_uid HAVING count(*) > 1
),
routes AS (
  SELECT r.order_id, r.user_id, r.dep_code, r.arr_code, r.create_time
  FROM recent r WHERE r.order_id NOT IN (SELECT order_id FROM rcp)
  UNION ALL
  SELECT r.order_id, max(r.user_id), max(CASE WHEN r.tripsequency = 1 THEN r.dep_code END),
         max(CASE WHEN r.tripsequency = t.max_seq THEN r.arr_code END), max(r.create_time)
  FROM recent r JOIN rcp t ON r.order_id = t.order_id GROUP BY r.order_id
),
buyers AS (SELECT DISTINCT user_id FROM recent),
s AS (SELECT * FROM flight_search_log WHERE interroute = 'false'),
matches AS (
  SELECT o.order_id, count(*)::BIGINT AS searchnum, min(s.dt) AS old_searchtime,
         max(CAST(o.create_time AS DATE)) AS ordertime
  FROM routes o JOIN s ON o.user_id = s.phoneid AND o.dep_code = s.depcity
   AND o.arr_code = s.arrcity AND s.dt <= CAST(o.create_time AS DATE)
  GROUP BY o.order_id
),
durations AS (
  SELECT i.order_id,
         (CASE WHEN c.order_id IS NOT NULL
               THEN date_diff('second', min(i.dep_time), max(i.arr_time))
               ELSE sum(date_diff('second', i.dep_time, i.arr_time)) END)::DOUBLE / 3600.0 AS ordertime
  FROM intl i LEFT JOIN conn c ON i.order_id = c.order_id
  GROUP BY i.order_id, c.order_id
)
"""

INTERNATIONAL_LEGS_SQL = _BASE + "SELECT * FROM intl"

CONNECTING_PASSENGERS_SQL = _BASE + "SELECT order_id, passenger_uid, max_seq FROM cp"

ORDER_DURATIONS_SQL = _BASE + "SELECT order_id, ordertime FROM durations"

ORDER_ROUTES_SQL = _BASE + "SELECT order_id, user_id, dep_code, arr_code, create_time FROM routes"

INTERNATIONAL_SEARCHES_SQL = _BASE + "SELECT * FROM s"

RECENT_BUYERS_SQL = _BASE + "SELECT user_id FROM buyers"

PRE_PURCHASE_SEARCHES_SQL = _BASE + "SELECT order_id, searchnum, old_searchtime, ordertime FROM matches"

TRANSFER_SHARE_SQL = (
    _BASE
    + """
SELECT count(DISTINCT c.order_id)::BIGINT AS cnt, count(DISTINCT i.order_id)::BIGINT AS ordernum
FROM intl i LEFT JOIN conn c ON i.order_id = c.order_id
"""
)

TOP_TRANSFER_CITIES_SQL = (
    _BASE
    + """
SELECT dep_city_name, count(DISTINCT order_id)::BIGINT AS city_num
FROM intl WHERE tripsequency > 1 AND order_id IN (SELECT order_id FROM conn)
GROUP BY dep_city_name ORDER BY city_num DESC, dep_city_name ASC NULLS LAST LIMIT 15
"""
)

TOP_TRANSFER_AIRPORTS_SQL = (
    _BASE
    + """
SELECT dep_code, count(DISTINCT order_id)::BIGINT AS orders
FROM intl WHERE tripsequency > 1 AND order_id IN (SELECT order_id FROM conn)
GROUP BY dep_code ORDER BY orders DESC, dep_code ASC NULLS LAST LIMIT 15
"""
)

BOOKING_LEAD_TIME_SQL = (
    _BASE
    + """
, p AS (SELECT DISTINCT order_id, date_diff('day', CAST(create_time AS DATE), CAST(dep_time AS DATE)) AS d FROM intl)
SELECT sum(CASE WHEN d < 3 THEN 1 ELSE 0 END)::BIGINT AS "3days",
       sum(CASE WHEN d >= 3 AND d < 7 THEN 1 ELSE 0 END)::BIGINT AS "7days",
       sum(CASE WHEN d >= 7 AND d < 15 THEN 1 ELSE 0 END)::BIGINT AS "15days",
       sum(CASE WHEN d >= 15 AND d < 30 THEN 1 ELSE 0 END)::BIGINT AS "30days",
       sum(CASE WHEN d >= 30 AND d < 60 THEN 1 ELSE 0 END)::BIGINT AS "60days",
       sum(CASE WHEN d >= 60 THEN 1 ELSE 0 END)::BIGINT AS above60days
FROM p
"""
)

LEAD_TIME_BY_TRIP_TYPE_SQL = (
    _BASE
    + """
, p AS (SELECT DISTINCT triptype, order_id, date_diff('day', CAST(create_time AS DATE), CAST(dep_time AS DATE)) AS d FROM intl)
SELECT triptype,
       count(CASE WHEN d < 3 THEN 1 END)::BIGINT AS "3days",
       count(CASE WHEN d >= 3 AND d < 7 THEN 1 END)::BIGINT AS "7days",
       count(CASE WHEN d >= 7 AND d < 15 THEN 1 END)::BIGINT AS "15days",
       count(CASE WHEN d >= 15 AND d < 30 THEN 1 END)::BIGINT AS "30days",
       count(CASE WHEN d >= 30 AND d < 60 THEN 1 END)::BIGINT AS "60days",
       count(CASE WHEN d >= 60 THEN 1 END)::BIGINT AS above60days
FROM p GROUP BY triptype
"""
)

TRIP_TYPE_MIX_SQL = (
    _BASE
    + """
SELECT triptype, count(DISTINCT order_id)::BIGINT AS cnt
FROM intl WHERE triptype IN ('OW', 'RT') GROUP BY triptype
"""
)

INSURANCE_BY_YEAR_SQL = (
    _BASE
    + """
, t AS (SELECT DISTINCT order_id, insure_type, substr(CAST(dt AS VARCHAR), 1, 4) AS year FROM intl)
SELECT year, count(DISTINCT order_id)::BIGINT AS order_num,
       count(CASE WHEN insure_type <> 'NULL' THEN 1 END)::BIGINT AS insure_num
FROM t GROUP BY year
"""
)

TRIP_DURATION_HISTOGRAM_SQL = (
    _BASE
    + """
SELECT sum(CASE WHEN ordertime < 3 THEN 1 ELSE 0 END)::BIGINT AS "3hours",
       sum(CASE WHEN ordertime >= 3 AND ordertime < 5 THEN 1 ELSE 0 END)::BIGINT AS "5hours",
       sum(CASE WHEN ordertime >= 5 AND ordertime < 10 THEN 1 ELSE 0 END)::BIGINT AS "10hours",
       sum(CASE WHEN ordertime >= 10 AND ordertime < 15 THEN 1 ELSE 0 END)::BIGINT AS "15hours",
       sum(CASE WHEN ordertime >= 15 AND ordertime < 24 THEN 1 ELSE 0 END)::BIGINT AS "24hours",
       sum(CASE WHEN ordertime >= 24 THEN 1 ELSE 0 END)::BIGINT AS above24hours
FROM durations
"""
)

SEARCH_CONVERSION_SQL = (
    _BASE
    + """
, dev AS (SELECT DISTINCT phoneid FROM s)
SELECT sum(CASE WHEN b.user_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS nobuyusers,
       count(b.user_id)::BIGINT AS buyusers
FROM dev LEFT JOIN buyers b ON dev.phoneid = b.user_id
"""
)

NON_BUYER_SEARCH_FREQUENCY_SQL = (
    _BASE
    + """
, pd AS (SELECT phoneid, count(*) AS n FROM s GROUP BY phoneid),
nb AS (
  SELECT pd.n FROM pd LEFT JOIN buyers b ON pd.phoneid = b.user_id WHERE b.user_id IS NULL
)
SELECT sum(CASE WHEN n = 1 THEN 1 ELSE 0 END)::BIGINT AS "1times",
       sum(CASE WHEN n >= 2 AND n <= 5 THEN 1 ELSE 0 END)::BIGINT AS "5times",
       sum(CASE WHEN n >= 6 AND n <= 10 THEN 1 ELSE 0 END)::BIGINT AS "10times",
       sum(CASE WHEN n > 10 THEN 1 ELSE 0 END)::BIGINT AS above10times
FROM nb
"""
)


def _top_searched_sql(code: str) -> str:
    return (
        _BASE
        + f"""
, t AS (SELECT {code} AS code, count(DISTINCT uid) AS peoplesnum, count(*) AS timesnum FROM s GROUP BY {code})
SELECT coalesce(a.cityname, t.code) AS cityname, sum(t.peoplesnum)::BIGINT AS peoplesnum,
       sum(t.timesnum)::BIGINT AS timesnum
FROM t LEFT JOIN airport_info a ON a.airportcode = t.code
GROUP BY coalesce(a.cityname, t.code)
ORDER BY peoplesnum DESC, cityname ASC NULLS LAST LIMIT 15
"""
    )


TOP_SEARCHED_DESTINATIONS_SQL = _top_searched_sql("arrcity")

TOP_SEARCHED_ORIGINS_SQL = _top_searched_sql("depcity")

SEARCHES_BEFORE_PURCHASE_SQL = (
    _BASE
    + """
SELECT CASE WHEN searchnum < 5 THEN 'Below5' WHEN searchnum < 10 THEN '5-10'
            WHEN searchnum < 20 THEN '10-20' WHEN searchnum < 50 THEN '20-50' ELSE 'Above50' END AS sitem,
       count(*)::BIGINT AS stimes
FROM matches GROUP BY 1
"""
)

HESITATION_TIME_SQL = (
    _BASE
    + """
, g AS (SELECT date_diff('day', old_searchtime, ordertime) AS g FROM matches)
SELECT CASE WHEN g <= 3 THEN '3DAYS' WHEN g <= 7 THEN '7DAYS' WHEN g <= 15 THEN '15DAYS'
            WHEN g <= 30 THEN '30DAYS' WHEN g <= 60 THEN '60DAYS' WHEN g > 60 THEN 'above60DAYS' END AS diffdays,
       count(*)::BIGINT AS num
FROM g GROUP BY 1
"""
)

PRICE_BANDS_SQL = (
    _BASE
    + """
, g AS (SELECT order_id, dep_code, sum(price) AS orderprice FROM intl GROUP BY order_id, dep_code)
SELECT CASE WHEN orderprice < 1000 THEN 'low1K' WHEN orderprice < 2000 THEN '1K-2k'
            WHEN orderprice < 3000 THEN '2K-3k' WHEN orderprice < 4000 THEN '3K-4k'
            WHEN orderprice >= 4000 THEN 'Above4k' END AS pricearea,
       count(*)::BIGINT AS num
FROM g GROUP BY 1
"""
)


def _top_booked_sql(code: str) -> str:
    return (
        _BASE
        + f"""
SELECT a.cityname AS cityname, count(*)::BIGINT AS num
FROM routes o LEFT JOIN airport_info a ON o.{code} = a.airportcode
GROUP BY a.cityname ORDER BY num DESC, cityname ASC NULLS LAST LIMIT 15
"""
    )


TOP_BOOKED_ORIGINS_SQL = _top_booked_sql("dep_code")

TOP_BOOKED_DESTINATIONS_SQL = _top_booked_sql("arr_code")

TOP_BOOKED_ROUTES_SQL = (
    _BASE
    + """
SELECT a.cityname AS dep_city, b.cityname AS arr_city, count(*)::BIGINT AS num
FROM routes o LEFT JOIN airport_info a ON o.dep_code = a.airportcode
LEFT JOIN airport_info b ON o.arr_code = b.airportcode
GROUP BY a.cityname, b.cityname
ORDER BY num DESC, dep_city ASC NULLS LAST, arr_city ASC NULLS LAST LIMIT 15
"""
)

CONNECTING_SHARE_BY_MONTH_SQL = (
    _BASE
    + """
SELECT strftime(i.dt, '%Y-%m') AS month, count(DISTINCT c.order_id)::BIGINT AS cnt,
       count(DISTINCT i.order_id)::BIGINT AS ordernum
FROM intl i LEFT JOIN conn c ON i.order_id = c.order_id GROUP BY 1
"""
)

AVERAGE_FARE_BY_ROUTE_SQL = (
    _BASE
    + """
SELECT dep_code, arr_code, count(*)::BIGINT AS legs, avg(price::DOUBLE) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM intl WHERE dep_code IS NOT NULL AND arr_code IS NOT NULL AND price IS NOT NULL
GROUP BY dep_code, arr_code
"""
)

NEW_VS_RETURNING_BUYERS_SQL = (
    _BASE
    + """
, r AS (SELECT DISTINCT user_id, strftime(dt, '%Y-%m') AS month FROM intl WHERE user_id IS NOT NULL AND dt IS NOT NULL),
f AS (SELECT user_id, min(month) AS first_month FROM r GROUP BY user_id)
SELECT r.month, count(*)::BIGINT AS buyers,
       count(CASE WHEN r.month = f.first_month THEN 1 END)::BIGINT AS new_buyers,
       count(CASE WHEN r.month <> f.first_month THEN 1 END)::BIGINT AS returning_buyers
FROM r JOIN f ON r.user_id = f.user_id GROUP BY r.month
"""
)

DAILY_SEARCH_VOLUME_SQL = """
SELECT dt, count(*)::BIGINT AS searches,
       count(CASE WHEN interroute = 'false' THEN 1 END)::BIGINT AS international,
       count(DISTINCT phoneid)::BIGINT AS devices, count(DISTINCT uid)::BIGINT AS accounts,
       count(CASE WHEN dt > CAST(search_time AS DATE) THEN 1 END)::BIGINT AS late_rows
FROM flight_search_log GROUP BY dt
"""

SEARCH_CONVERSION_BY_DESTINATION_SQL = (
    _BASE
    + """
, p AS (SELECT DISTINCT arrcity, phoneid FROM s WHERE arrcity IS NOT NULL)
SELECT p.arrcity, count(p.phoneid)::BIGINT AS devices, count(b.user_id)::BIGINT AS buyers
FROM p LEFT JOIN buyers b ON p.phoneid = b.user_id GROUP BY p.arrcity
"""
)

ROUTE_DEMAND_FUNNEL_SQL = (
    _BASE
    + """
, sp AS (
  SELECT depcity AS dep_code, arrcity AS arr_code, count(*) AS searches, count(DISTINCT phoneid) AS devices
  FROM s WHERE depcity IS NOT NULL AND arrcity IS NOT NULL GROUP BY 1, 2),
rp AS (
  SELECT dep_code, arr_code, count(*) AS sold_rows,
         count(DISTINCT CASE WHEN order_id IN (SELECT order_id FROM matches) THEN order_id END) AS matched_orders
  FROM routes WHERE dep_code IS NOT NULL AND arr_code IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(sp.dep_code, rp.dep_code) AS dep_code, coalesce(sp.arr_code, rp.arr_code) AS arr_code,
       coalesce(sp.searches, 0)::BIGINT AS searches, coalesce(sp.devices, 0)::BIGINT AS devices,
       coalesce(rp.sold_rows, 0)::BIGINT AS sold_rows, coalesce(rp.matched_orders, 0)::BIGINT AS matched_orders
FROM sp FULL OUTER JOIN rp ON sp.dep_code = rp.dep_code AND sp.arr_code = rp.arr_code
"""
)

ORDER_ITINERARIES_SQL = (
    _BASE
    + """
, d AS (SELECT DISTINCT * FROM intl),
last AS (SELECT order_id, max(tripsequency) AS last_seq FROM d GROUP BY order_id)
SELECT d.order_id, max(d.user_id) AS user_id, count(DISTINCT d.passenger_uid)::BIGINT AS passengers,
       count(DISTINCT d.tripsequency)::BIGINT AS legs, min(d.dep_time) AS first_dep_time,
       max(d.arr_time) AS last_arr_time,
       max(CASE WHEN d.tripsequency = 1 THEN d.dep_code END) AS origin,
       max(CASE WHEN d.tripsequency = l.last_seq THEN d.arr_code END) AS destination,
       sum(d.price) AS total_price,
       d.order_id IN (SELECT order_id FROM conn) AS connecting
FROM d JOIN last l ON d.order_id = l.order_id GROUP BY d.order_id
"""
)

LAYOVER_HISTOGRAM_SQL = (
    _BASE
    + """
, r AS (
  SELECT DISTINCT * FROM intl i
  WHERE tripsequency IS NOT NULL AND dep_time IS NOT NULL AND arr_time IS NOT NULL
    AND EXISTS (SELECT 1 FROM cp WHERE cp.order_id = i.order_id
                AND cp.passenger_uid IS NOT DISTINCT FROM i.passenger_uid)
),
h AS (
  SELECT date_diff('second', a.arr_time, b.dep_time) / 3600.0 AS hours
  FROM r b JOIN r a ON a.order_id = b.order_id AND a.passenger_uid IS NOT DISTINCT FROM b.passenger_uid
   AND a.tripsequency = b.tripsequency - 1
)
SELECT count(CASE WHEN hours < 2 THEN 1 END)::BIGINT AS under2h,
       count(CASE WHEN hours >= 2 AND hours < 4 THEN 1 END)::BIGINT AS h2to4,
       count(CASE WHEN hours >= 4 AND hours < 8 THEN 1 END)::BIGINT AS h4to8,
       count(CASE WHEN hours >= 8 AND hours < 24 THEN 1 END)::BIGINT AS h8to24,
       count(CASE WHEN hours >= 24 THEN 1 END)::BIGINT AS over24h
FROM h
"""
)

PASSENGER_JOURNEYS_SQL = (
    _BASE
    + """
, r AS (
  SELECT order_id, passenger_uid, tripsequency, dep_code, arr_code, dep_time, arr_time
  FROM (SELECT DISTINCT * FROM intl)
  WHERE passenger_uid IS NOT NULL AND dep_time IS NOT NULL AND arr_time IS NOT NULL
),
o AS (
  SELECT *, row_number() OVER w AS pos,
         lag(arr_code) OVER w AS prev_code, lag(arr_time) OVER w AS prev_arr
  FROM r
  WINDOW w AS (PARTITION BY order_id, passenger_uid
               ORDER BY dep_time, tripsequency, dep_code, arr_code, arr_time)
),
m AS (
  SELECT *, sum(CASE WHEN prev_arr IS NULL OR prev_code IS NULL OR dep_code IS NULL OR dep_code <> prev_code
                       OR date_diff('second', prev_arr, dep_time) > 86400 THEN 1 ELSE 0 END)
             OVER (PARTITION BY order_id, passenger_uid ORDER BY pos) AS journey_no
  FROM o
)
SELECT order_id, passenger_uid, journey_no::INTEGER AS journey_no,
       first(dep_code ORDER BY pos) AS origin, last(arr_code ORDER BY pos) AS destination,
       count(*)::INTEGER AS legs, first(dep_time ORDER BY pos) AS start_time,
       last(arr_time ORDER BY pos) AS end_time
FROM m GROUP BY order_id, passenger_uid, journey_no
"""
)

SEARCH_SESSIONS_SQL = """
WITH r AS (
  SELECT phoneid, search_time, depcity, arrcity,
         lag(search_time) OVER (PARTITION BY phoneid ORDER BY search_time) AS prev
  FROM flight_search_log WHERE phoneid IS NOT NULL
),
m AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR search_time > prev + INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
             OVER (PARTITION BY phoneid ORDER BY search_time) AS session_no
  FROM r
)
SELECT phoneid, session_no::INTEGER AS session_no, min(search_time) AS start_time,
       max(search_time) AS end_time, count(*)::BIGINT AS searches,
       count(DISTINCT CASE WHEN depcity IS NOT NULL AND arrcity IS NOT NULL
                           THEN depcity || '|' || arrcity END)::BIGINT AS routes
FROM m GROUP BY phoneid, session_no
"""

SEARCH_COUNTS_BY_DESTINATION_SQL = """
SELECT arrcity, count(*)::BIGINT AS searches, count(DISTINCT phoneid)::BIGINT AS devices
FROM flight_search_log WHERE interroute = 'false' GROUP BY arrcity
"""

DISTINCT_SEARCHES_SQL = "SELECT DISTINCT * FROM flight_search_log"

HOURLY_SEARCH_COUNTS_SQL = """
SELECT date_trunc('hour', search_time) AS window_start, arrcity, count(*)::BIGINT AS searches
FROM flight_search_log WHERE interroute = 'false' GROUP BY 1, 2
"""

HEAVY_HITTER_SEARCH_ROUTES_SQL = """
WITH p AS (
  SELECT depcity, arrcity, count(*) AS searches FROM flight_search_log
  WHERE interroute = 'false' AND depcity IS NOT NULL AND arrcity IS NOT NULL GROUP BY 1, 2
)
SELECT depcity, arrcity, searches::BIGINT AS searches FROM p
WHERE searches >= 0.001 * (SELECT sum(searches) FROM p)
"""

PARSED_ORDER_LEGS_SQL = f"""
SELECT d.order_id, d.passenger_uid, d.triptype, d.tripsequency, d.dep_city_name, d.arr_city_name,
       d.dep_code, d.arr_code, {_parse("dep_time")}, {_parse("arr_time")}, {_parse("create_time")},
       d.price, d.dep_country_type, d.arr_country_type,
       CASE WHEN NOT (coalesce(regexp_full_match(d.dep_time, {_TIME_RE}) AND try_strptime(d.dep_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
                  AND coalesce(regexp_full_match(d.arr_time, {_TIME_RE}) AND try_strptime(d.arr_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
                  AND coalesce(regexp_full_match(d.create_time, {_TIME_RE}) AND try_strptime(d.create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))
            THEN 'bad_time'
            WHEN d.order_id NOT IN (SELECT order_id FROM air_order) THEN 'no_order' END AS reason
FROM air_order_leg d
"""

CHANNEL_SALES_SQL = (
    _BASE
    + """
, parts AS (
  SELECT *, list_filter(string_split(query_params, '&'), lambda p: string_split(p, '=')[1] = 'src')[1] AS part FROM s
), named AS (
  SELECT phoneid, depcity, arrcity, search_time, nullif(substr(part, 5), '') AS channel FROM parts
), bought AS (
  SELECT order_id, max(create_time) AS bought FROM routes GROUP BY order_id
), credited AS (
  SELECT order_id, search_time, channel
  FROM routes r JOIN bought b USING (order_id)
  JOIN named n ON n.phoneid = r.user_id AND n.depcity = r.dep_code AND n.arrcity = r.arr_code AND n.search_time <= b.bought
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY search_time DESC, channel NULLS LAST) = 1
), prices AS (
  SELECT order_id, sum(price) AS total_price FROM (SELECT DISTINCT * FROM intl) GROUP BY order_id
)
SELECT search_time IS NOT NULL AS searched, channel, count(*) AS orders, sum(total_price) AS revenue,
       avg(epoch_us(bought - search_time) / 3600e6) AS avg_hours
FROM bought LEFT JOIN credited USING (order_id) LEFT JOIN prices USING (order_id)
GROUP BY 1, 2
"""
)

DESTINATION_RECOMMENDATIONS_SQL = """
WITH p AS (
  SELECT DISTINCT phoneid, arrcity FROM flight_search_log
  WHERE interroute = 'false' AND phoneid IS NOT NULL AND arrcity IS NOT NULL
), n AS (SELECT arrcity, count(*) AS n FROM p GROUP BY arrcity),
pairs AS (
  SELECT x.arrcity AS a, y.arrcity AS b, count(*) AS n FROM p x JOIN p y USING (phoneid) WHERE x.arrcity != y.arrcity GROUP BY 1, 2
), likeness AS (
  SELECT a, b, pairs.n / sqrt(na.n::DOUBLE * nb.n) AS l
  FROM pairs JOIN n na ON na.arrcity = a JOIN n nb ON nb.arrcity = b
), scores AS (
  SELECT phoneid, b AS arrcity, round(sum(l), 9) AS score FROM p JOIN likeness ON p.arrcity = a
  WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.phoneid = p.phoneid AND q.arrcity = b)
  GROUP BY 1, 2
)
SELECT phoneid, row_number() OVER (PARTITION BY phoneid ORDER BY score DESC, arrcity) AS rank, arrcity, score
FROM scores WHERE score > 0 QUALIFY rank <= 5
"""

SALES_CUBE_SQL = (
    _BASE
    + """
, rows AS (SELECT DISTINCT * FROM intl)
SELECT strftime(dt, '%Y-%m') AS month, triptype, dep_code,
       grouping(strftime(dt, '%Y-%m')) = 1 AS all_months, grouping(triptype) = 1 AS all_triptypes,
       grouping(dep_code) = 1 AS all_airports, count(DISTINCT order_id) AS orders, sum(price) AS revenue
FROM rows GROUP BY CUBE (strftime(dt, '%Y-%m'), triptype, dep_code)
"""
)

ROLLING_ROUTE_DEMAND_SQL = """
WITH d AS (
  SELECT depcity, arrcity, dt, count(*) AS n FROM flight_search_log
  WHERE interroute = 'false' AND depcity IS NOT NULL AND arrcity IS NOT NULL GROUP BY 1, 2, 3
)
SELECT x.depcity, x.arrcity, x.dt, x.n, sum(y.n) FILTER (y.dt > x.dt - 28) AS last_28_days,
       coalesce(sum(y.n) FILTER (y.dt <= x.dt - 28), 0) AS previous_28_days
FROM d x JOIN d y ON x.depcity = y.depcity AND x.arrcity = y.arrcity AND y.dt BETWEEN x.dt - 55 AND x.dt
GROUP BY ALL
"""

SEARCHES_DURING_TRIPS_SQL = (
    _BASE
    + """
, trips AS (
  SELECT order_id, max(user_id) AS user_id, min(dep_time) AS first_dep_time, max(arr_time) AS last_arr_time
  FROM intl GROUP BY order_id
)
SELECT order_id, user_id, count(*) AS searches, min(search_time) AS first_search, max(search_time) AS last_search
FROM trips JOIN flight_search_log ON phoneid = user_id AND search_time BETWEEN first_dep_time AND last_arr_time
GROUP BY order_id, user_id
"""
)

AIRPORT_LOOKUP_REPAIR_SQL = """
WITH ends AS (
  SELECT dep_code AS code, nullif(trim(dep_city_name), '') AS name FROM air_order_leg
  UNION ALL SELECT arr_code, nullif(trim(arr_city_name), '') FROM air_order_leg
), counted AS (SELECT code, name, count(*) AS n FROM ends WHERE name IS NOT NULL GROUP BY code, name),
recorded AS (SELECT code, name FROM counted QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, name DESC) = 1),
listed AS (
  SELECT airportcode AS code, count(DISTINCT nullif(trim(cityname), '')) AS names, min(nullif(trim(cityname), '')) AS name
  FROM airport_info GROUP BY airportcode
), codes AS (SELECT code FROM ends UNION SELECT code FROM listed)
SELECT c.code, CASE WHEN names = 1 THEN l.name ELSE coalesce(r.name, l.name) END AS cityname,
       CASE WHEN names = 1 THEN 'lookup' WHEN r.name IS NOT NULL THEN 'legs' WHEN l.name IS NOT NULL THEN 'lookup' END AS source
FROM codes c LEFT JOIN recorded r ON r.code = c.code LEFT JOIN listed l ON l.code = c.code WHERE c.code IS NOT NULL
"""

# The same tables with the routes of all orders, whatever their date.
_ALL_DATES = _BASE.replace(" WHERE dt >= DATE '2017-05-15'", "")

ABANDONED_ROUTES_SQL = (
    _ALL_DATES
    + """
, times AS (
  SELECT DISTINCT phoneid, depcity, arrcity, search_time FROM s
  WHERE phoneid IS NOT NULL AND depcity IS NOT NULL AND arrcity IS NOT NULL
),
followed AS (
  SELECT *, lead(search_time) OVER (PARTITION BY phoneid, depcity, arrcity ORDER BY search_time) AS next FROM times
)
SELECT phoneid, depcity, arrcity, search_time AS last_search FROM followed f
WHERE (next IS NULL OR next > search_time + INTERVAL 24 HOUR)
  AND search_time + INTERVAL 24 HOUR <= (SELECT max(search_time) FROM flight_search_log)
  AND NOT EXISTS (
    SELECT 1 FROM routes r WHERE r.user_id = f.phoneid AND r.dep_code = f.depcity AND r.arr_code = f.arrcity
      AND r.create_time BETWEEN f.search_time AND f.search_time + INTERVAL 24 HOUR)
"""
)

PURCHASES_AFTER_SEARCH_SQL = (
    _ALL_DATES
    + """
SELECT DISTINCT r.order_id, s.phoneid, s.depcity, s.arrcity, s.search_time, r.create_time AS purchase_time
FROM routes r JOIN s ON s.phoneid = r.user_id AND s.depcity = r.dep_code AND s.arrcity = r.arr_code
 AND s.search_time BETWEEN r.create_time - INTERVAL 30 DAY AND r.create_time
"""
)
