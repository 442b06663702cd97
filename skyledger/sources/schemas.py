"""Declared schemas of the source tables.

Every source is read with an explicit schema. A column of another type fails at
the scan; one that a Parquet file lacks reads as NULL. Times on the
leg table stay text here: they are parsed strictly, in one place, by
:func:`skyledger.functions.timetext.parse_time_text`.
"""

from pyspark.sql import types as T

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("triptype", T.StringType()),
        T.StructField("orderstatue", T.StringType()),
        T.StructField("insure_type", T.StringType()),
        T.StructField("dt", T.DateType()),
    ]
)

LEG_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("passenger_uid", T.StringType()),
        T.StructField("triptype", T.StringType()),
        T.StructField("tripsequency", T.IntegerType()),
        T.StructField("dep_city_name", T.StringType()),
        T.StructField("arr_city_name", T.StringType()),
        T.StructField("dep_code", T.StringType()),
        T.StructField("arr_code", T.StringType()),
        T.StructField("dep_time", T.StringType()),
        T.StructField("arr_time", T.StringType()),
        T.StructField("create_time", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("dep_country_type", T.StringType()),
        T.StructField("arr_country_type", T.StringType()),
    ]
)

LEG_CABIN_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("tripsequency", T.IntegerType()),
        T.StructField("cabin", T.StringType()),
    ]
)

SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("phoneid", T.StringType()),
        T.StructField("uid", T.StringType()),
        T.StructField("depcity", T.StringType()),
        T.StructField("arrcity", T.StringType()),
        T.StructField("interroute", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("search_time", T.TimestampNTZType()),
        T.StructField("query_params", T.StringType()),
    ]
)

AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("airportcode", T.StringType()),
        T.StructField("cityname", T.StringType()),
    ]
)

REPORT_KV_SCHEMA = T.StructType(
    [
        T.StructField("keyv", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "air_order": ORDER_SCHEMA,
    "air_order_leg": LEG_SCHEMA,
    "air_leg_cabin": LEG_CABIN_SCHEMA,
    "flight_search_log": SEARCH_SCHEMA,
    "airport_info": AIRPORT_SCHEMA,
    "report_kv": REPORT_KV_SCHEMA,
}
