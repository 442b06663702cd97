"""Buyer modelling: purchase propensity of searching devices and traveller segments.

Features are per-device or per-buyer aggregates built with partial
aggregation, so even the shared default device collapses to one feature row.
Models are Spark ML estimators (logistic regression, k-means) that train on
the distributed feature table; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import as_date
from skyledger.functions.timetext import days_between
from skyledger.operators.searches import international_searches

# Days after the feature snapshot in which a purchase counts as a conversion.
HORIZON_DAYS = 30

PROPENSITY_FEATURES = [
    "searches",
    "active_days",
    "routes",
    "accounts",
    "recent_searches",
    "recency",
    "bought_before",
]


def earlier_buyers(intl: DataFrame, snapshot: _dt.date) -> DataFrame:
    """Devices that bought an international ticket before ``snapshot``."""
    return (
        intl.where(F.col("user_id").isNotNull() & (F.col("dt") < F.lit(snapshot)))
        .select(F.col("user_id").alias("phoneid"))
        .distinct()
        .withColumn("bought_before", F.lit(1.0))
    )


def device_search_features(intl_searches: DataFrame, intl: DataFrame, snapshot: _dt.date) -> DataFrame:
    """Per device, features of its international searches and purchases before ``snapshot``."""
    d = F.lit(snapshot)
    s = intl_searches.where(F.col("phoneid").isNotNull() & (F.col("dt") < d))
    route = F.when(F.col("depcity").isNotNull() & F.col("arrcity").isNotNull(), F.concat_ws("-", "depcity", "arrcity"))
    feats = s.groupBy("phoneid").agg(
        F.count(F.lit(1)).cast("double").alias("searches"),
        F.count_distinct("dt").cast("double").alias("active_days"),
        F.count_distinct(route).cast("double").alias("routes"),
        F.count_distinct("uid").cast("double").alias("accounts"),
        F.count(F.when(F.col("dt") >= F.date_sub(d, 7), F.lit(1))).cast("double").alias("recent_searches"),
        F.datediff(d, F.max("dt")).alias("days_since_last"),
        (1 / F.datediff(d, F.max("dt"))).alias("recency"),
    )
    return feats.join(earlier_buyers(intl, snapshot), "phoneid", "left").fillna(0.0, ["bought_before"])


def conversion_labels(intl: DataFrame, snapshot: _dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Devices that bought an international ticket within ``horizon_days`` from ``snapshot``."""
    d = F.lit(snapshot)
    return (
        intl.where(F.col("user_id").isNotNull() & (F.col("dt") >= d) & (F.col("dt") < F.date_add(d, horizon_days)))
        .select(F.col("user_id").alias("phoneid"))
        .distinct()
        .withColumn("label", F.lit(1.0))
    )


def training_set(intl_searches: DataFrame, intl: DataFrame, as_of, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Features at ``as_of - horizon`` labelled with a purchase in the following ``horizon`` days."""
    snapshot = as_date(as_of) - _dt.timedelta(days=horizon_days)
    feats = device_search_features(intl_searches, intl, snapshot)
    labels = conversion_labels(intl, snapshot, horizon_days)
    return feats.join(labels, "phoneid", "left").fillna(0.0, ["label"])


def _fit(pipeline: Pipeline, data: DataFrame):
    """Fit ``pipeline``; its several passes read one persisted copy of ``data``, released after the fit."""
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(data)
    finally:
        data.unpersist()


def propensity_pipeline() -> Pipeline:
    """Assemble, standardise and fit a regularised logistic regression."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=25),
        ]
    )


def purchase_propensity(searches: DataFrame, intl: DataFrame, as_of, horizon_days: int = HORIZON_DAYS):
    """Score every device of the search log by its learned probability of buying within ``horizon_days``.

    The model learns from the window ending at ``as_of`` (features up to
    ``as_of - horizon``, labels in the following ``horizon`` days) and scores
    each device's features as of ``as_of``. Returns the scores and the model.
    """
    intl_searches = international_searches(searches)
    model = _fit(propensity_pipeline(), training_set(intl_searches, intl, as_of, horizon_days))
    devices = searches.where("phoneid IS NOT NULL").select("phoneid").distinct()
    features = device_search_features(intl_searches, intl, as_date(as_of)).drop("bought_before")
    # Devices without an earlier international search have zeros, and no days since the last one.
    current = (
        devices.join(features, "phoneid", "left")
        .join(earlier_buyers(intl, as_date(as_of)), "phoneid", "left")
        .fillna(0.0, PROPENSITY_FEATURES)
    )
    scored = model.transform(current)
    return (
        scored.select(
            "phoneid",
            vector_to_array("probability")[1].alias("propensity"),
            F.col("searches").cast("bigint").alias("searches"),
            F.col("routes").cast("bigint").alias("routes"),
            "days_since_last",
            (F.col("bought_before") > 0).alias("bought_before"),
        ),
        model,
    )


SEGMENT_FEATURES = ["orders", "avg_lead_days", "round_trip_share", "avg_order_fare", "destinations", "searches_per_order"]


def buyer_features(intl: DataFrame, intl_searches: DataFrame) -> DataFrame:
    """Per buyer: orders, mean lead days, round-trip share, mean fare per order, destinations, searches per order."""
    per_order = intl.where(F.col("user_id").isNotNull()).groupBy("user_id", "order_id").agg(
        F.max("triptype").alias("triptype"),
        F.avg(days_between(F.col("create_time"), F.col("dep_time"))).alias("lead_days"),
        F.sum("price").cast("double").alias("fare"),
    )
    per_buyer = per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.coalesce(F.avg("lead_days"), F.lit(0.0)).alias("avg_lead_days"),
        F.avg(F.when(F.col("triptype") == "RT", 1.0).otherwise(0.0)).alias("round_trip_share"),
        F.coalesce(F.avg("fare"), F.lit(0.0)).alias("avg_order_fare"),
    )
    dests = (
        intl.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("arr_code").cast("double").alias("destinations"))
    )
    searches = intl_searches.groupBy(F.col("phoneid").alias("user_id")).agg(
        F.count(F.lit(1)).cast("double").alias("searches")
    )
    return (
        per_buyer.join(dests, "user_id", "left")
        .join(searches, "user_id", "left")
        .fillna(0.0, ["destinations", "searches"])
        .withColumn("searches_per_order", F.col("searches") / F.col("orders"))
        .drop("searches")
    )


def traveler_segments(intl: DataFrame, intl_searches: DataFrame, k: int = 5, seed: int = 7):
    """Cluster buyers into ``k`` travel segments with k-means on standardised features.

    Returns one row per buyer (``user_id``, ``segment`` and the features) and the fitted model.
    """
    feats = buyer_features(intl, intl_searches)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40),
        ]
    )
    model = _fit(pipeline, feats)
    out = model.transform(feats).select("user_id", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES)
    return out, model
