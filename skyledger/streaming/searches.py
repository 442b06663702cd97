"""Incremental versions of the search-log and leg-staging jobs (Structured Streaming).

Sources are Parquet folders read as append-only streams. Every query keeps
its progress and state in a checkpoint location, so a restart after a stop
resumes from the last committed micro-batch without losing or repeating rows.

Small keyed results are kept in catalog tables that hold one current row per key. Each
micro-batch merges its changes into the table and swaps the result in as a whole, so
these tables are for results that stay small however long the log grows; what grows
with the days is kept by day (:mod:`skyledger.streaming.stores`). The folder
name of a table's rows tells the batch they include: a batch replayed after a failure
changes nothing twice. A table belongs to one checkpoint location; start both anew
together.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators import itineraries as it
from skyledger.operators.reports import search_conversion_from_counts
from skyledger.operators.searches import international_searches
from skyledger.plans.current import create_table, replace_rows, table_location
from skyledger.plans.workspace import ScratchTables, delete_owned, is_folder
from skyledger.sources.schemas import LEG_SCHEMA, SEARCH_SCHEMA
from skyledger.streaming.stores import DayStore, days_of


def read_stream(spark: SparkSession, folder: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the files of ``<folder>/<table>.parquet`` (a file or a folder of part files)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    base = folder.rstrip("/")
    location = f"{base}/{table}.parquet"
    if is_folder(spark, location):
        return reader.parquet(location)
    # A single file: stream the folder, admitting only that file name.
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base)


def search_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files below ``path`` with the search-log schema."""
    reader = spark.readStream.schema(SEARCH_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def leg_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files below ``path`` with the leg schema."""
    reader = spark.readStream.schema(LEG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# Tasks, and so files, among which a micro-batch spreads the staged legs of one date.
FILES_PER_DATE = 4


def _last_batch(location: str) -> int:
    """The newest batch in a table's rows, from the name of their folder; -1 before the first."""
    found = re.search(r"/batch-([0-9]+)-[0-9a-f]+$", location)
    return int(found.group(1)) if found else -1


def _merging(spark: SparkSession, table: str, merge: Callable[[DataFrame, DataFrame], DataFrame]):
    """Write each micro-batch by replacing the table's rows with ``merge(rows, batch)``.

    ``spark`` is the session that started the stream, not the batch's own copy of it, so
    that its later reads find the new rows. Other applications have to refresh the table.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if _last_batch(table_location(spark, table)) >= batch_id:
            # Replayed after the swap: only the stream's own state still has to catch up.
            batch.write.format("noop").mode("overwrite").save()
            return
        written.append(replace_rows(spark, table, merge(spark.table(table), batch), f"batch-{batch_id}"))
        # The rows before the present ones stay for readers that have just begun.
        if len(written) > 2:
            delete_owned(spark, written.pop(0))

    return write


def _start(df: DataFrame, mode: str, checkpoint: str, once: bool, batch_writer=None, configure=None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(batch_writer) if batch_writer is not None else configure(writer)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


SEARCH_COUNTS = "arrcity string, searches bigint, devices bigint"


def international_search_counts(
    searches: DataFrame, table: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Maintain a table of international searches and distinct devices per destination.

    State holds one counter per destination and one per (destination, device), so no set
    of devices is ever held per destination. A device is new in the batch whose time is
    that of its first search.
    """
    create_table(searches.sparkSession, table, SEARCH_COUNTS)
    everyone = F.lit(None).cast("string")
    counters = (
        international_searches(searches)
        .select("arrcity", F.explode(F.array_distinct(F.array(everyone, "phoneid"))).alias("device"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("arrcity", "device")
        .agg(F.count(F.lit(1)).alias("n"), F.min("batch_time").alias("since"))
        .withColumn("is_new", F.col("since") == F.current_timestamp())
    )

    def merge(current: DataFrame, changed: DataFrame) -> DataFrame:
        is_device = F.col("device").isNotNull()
        changes = changed.groupBy("arrcity").agg(
            F.max(F.when(~is_device, F.col("n"))).alias("searches"),
            F.count(F.when(is_device & F.col("is_new"), F.lit(1))).alias("devices"),
        )
        # Counters only rise, so the greater count of searches is the newer one.
        merged = current.unionByName(changes).groupBy("arrcity")
        return merged.agg(F.max("searches").alias("searches"), F.sum("devices").alias("devices")).coalesce(1)

    return _start(counters, "update", checkpoint, once, batch_writer=_merging(searches.sparkSession, table, merge))


SEARCH_COLUMNS = [f.name for f in SEARCH_SCHEMA.fields]


def deduplicated_searches(searches: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every distinct search row once to a Parquet table (NULLs compare equal).

    The file sink commits each micro-batch with its own log, so a replayed
    batch never appends twice. State holds every distinct row's short columns and a
    digest of its request parameters.
    """
    short = [c for c in SEARCH_COLUMNS if c != "query_params"]
    digest = F.sha2("query_params", 256)
    distinct = searches.withColumn("digest", digest).dropDuplicates([*short, "digest"]).select(*SEARCH_COLUMNS)
    return _start(
        distinct, "append", checkpoint, once, configure=lambda w: w.format("parquet").option("path", output)
    )


SEARCH_CONVERSION = "nobuyusers bigint, buyusers bigint"


def search_conversion_stream(
    searches: DataFrame, buyers: DataFrame, table: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep the one-row searcher/buyer split in a table current.

    ``buyers`` is read in every batch, so pass a written table. State holds each searching
    device once; a batch adds the devices that it is the first to show.
    """
    create_table(searches.sparkSession, table, SEARCH_CONVERSION)
    devices = international_searches(searches).select("phoneid").dropDuplicates()

    def merge(current: DataFrame, new_devices: DataFrame) -> DataFrame:
        return _total_split(current.unionByName(search_conversion_from_counts(new_devices, buyers)))

    return _start(devices, "append", checkpoint, once, batch_writer=_merging(searches.sparkSession, table, merge))


def _total_split(splits: DataFrame) -> DataFrame:
    return splits.agg(
        F.sum("nobuyusers").alias("nobuyusers"), F.coalesce(F.sum("buyusers"), F.lit(0)).alias("buyusers")
    )


def read_search_conversion(spark: SparkSession, table: str) -> DataFrame:
    """The table of :func:`search_conversion_stream`, with its one row also before any search."""
    return _total_split(spark.table(table))


HOURLY_COUNTS = "window_start timestamp_ntz, arrcity string, searches bigint"


def hourly_search_counts(searches: DataFrame, folder: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Maintain international searches per (hour of search_time, arrcity) in a :class:`DayStore` of ``HOURLY_COUNTS``.

    An hour stays open for rows that arrive days later. A batch writes only the days anew
    of which it holds searches, so its work doesn't grow with the history.
    """
    store = DayStore(searches.sparkSession, folder, HOURLY_COUNTS)
    key = ["window_start", "arrcity", "day"]

    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "search_time").cast("timestamp_ntz").alias("window_start")
        rows = international_searches(batch).where(F.col("search_time").isNotNull())
        counts = rows.groupBy(hour, "arrcity", F.to_date("search_time").alias("day")).agg(F.count(F.lit(1)).alias("searches"))
        with ScratchTables(searches.sparkSession) as scratch:
            found = scratch.save(counts, "found")
            if days := days_of(found):
                both = store.read(batch_id, days).unionByName(found)
                store.replace(both.groupBy(*key).agg(F.sum("searches").alias("searches")), days, batch_id)

    return _start(searches, "append", checkpoint, once, batch_writer=write)


def read_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The present counts of :func:`hourly_search_counts`."""
    return DayStore(spark, folder, HOURLY_COUNTS).read().drop("day")


def stage_legs(
    legs: DataFrame, orders: DataFrame, output: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Append international legs to a staging table partitioned by ``dt`` as legs arrive.

    Each streamed leg joins the fixed order table (a stream-static join, no
    state), so every row is written exactly once through the file sink's
    commit log.
    """
    # A few tasks write each date's files: new legs mostly belong to the latest dates.
    staged = it.international_legs(orders, legs).repartition("dt", F.pmod(F.hash("order_id"), F.lit(FILES_PER_DATE)))
    return _start(
        staged,
        "append",
        checkpoint,
        once,
        configure=lambda w: w.format("parquet").option("path", output).partitionBy("dt"),
    )


def read_staged_legs(spark: SparkSession, output: str) -> DataFrame:
    """The staged legs in their declared column order."""
    df = spark.read.parquet(output)
    return df.select(
        *[F.col(c).cast("date").alias(c) if c == "dt" else F.col(c) for c in it.INTERNATIONAL_LEG_COLUMNS]
    )

