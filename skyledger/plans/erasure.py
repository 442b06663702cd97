"""Forgetting people: tables written anew without their searches and without their names on sales."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.pseudonyms import with_pseudonyms
from skyledger.plans.workspace import new_run_folder
from skyledger.sources.tables import Sources, table_path


def erase_people(spark: SparkSession, sources: Sources, devices: DataFrame, output: str) -> tuple[str, DataFrame]:
    """Write searches, orders and legs without the people behind ``devices`` (one column of device ids).

    Returns the new folder below ``output``, which holds the three tables, and per listed id the
    searches deleted, the orders cleared and the legs of those orders. Listed buyers' orders
    and legs stay, so sales reports don't change: the buyer becomes NULL, and each passenger
    gets a text that is the same within the order and that nobody can trace back, since its
    key is forgotten with the run. Ids are compared without spaces at either end.

    The sources aren't touched and each run has a folder of its own, so a run that stopped half
    way is simply started again; ``erased.parquet``, the result, is written last.
    """
    folder = new_run_folder(spark, "erasure", output)
    listed = devices.select(F.trim(F.col(devices.columns[0])).alias("device")).where("device IS NOT NULL").distinct()

    def write(table: DataFrame, name: str) -> None:
        table.write.parquet(table_path(folder, name))

    searches, orders, legs = sources.searches, sources.orders, sources.legs
    write(searches.join(listed, F.trim("phoneid") == F.col("device"), "left_anti"), "flight_search_log")

    marked = orders.join(listed, F.trim("user_id") == F.col("device"), "left")
    buyer = F.when(F.col("device").isNull(), F.col("user_id"))
    write(marked.withColumn("user_id", buyer).select(*orders.columns), "air_order")

    theirs = marked.where("device IS NOT NULL").groupBy("device", "order_id").agg(F.count(F.lit(1)).alias("rows"))
    cleared = theirs.select("order_id").distinct().withColumn("cleared", F.lit(True))
    # NULL where the order isn't cleared or the leg has no passenger.
    stranger = F.when(F.col("cleared"), F.concat(F.col("order_id").cast("string"), F.lit(":"), "passenger_uid"))
    keyed = legs.join(cleared, "order_id", "left").withColumn("stranger", stranger)
    renamed = with_pseudonyms(keyed, secrets.token_hex(32), {"stranger": "passenger"})
    passenger = F.coalesce("stranger", "passenger_uid")
    write(renamed.withColumn("passenger_uid", passenger).select(*legs.columns), "air_order_leg")

    deleted = searches.groupBy(F.trim("phoneid").alias("device")).agg(F.count(F.lit(1)).alias("searches"))
    legs_per_order = legs.groupBy("order_id").agg(F.count(F.lit(1)).alias("legs"))
    sold = (
        theirs.join(legs_per_order, "order_id", "left").groupBy("device").agg(F.sum("rows").alias("orders"), F.sum("legs").alias("legs"))
    )
    report = listed.join(deleted, "device", "left").join(sold, "device", "left").fillna(0, ["searches", "orders", "legs"])
    report.write.parquet(f"{folder}/erased.parquet")
    return folder, spark.read.schema(report.schema).parquet(f"{folder}/erased.parquet")
