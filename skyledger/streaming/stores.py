"""What a stream has written so far, kept as one folder of Parquet files per micro-batch.

Each attempt at a micro-batch writes a folder of its own, which counts once it is complete.
A batch replayed after a failure therefore repeats and loses nothing: it reads what batches
before it wrote, and of several attempts at one batch only one is read.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.workspace import delete_owned, list_children, path_exists


class BatchStore:
    """Rows appended by each micro-batch. A filter on a time column skips the files of other times."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.columns = spark.createDataFrame([], schema).columns

    def write(self, rows: DataFrame, batch: int, partition_by: Sequence[str] = ()) -> str:
        path = f"{self.folder}/batch={batch:012d}-{uuid.uuid4().hex}"
        rows.select(*self.columns).write.partitionBy(*partition_by).parquet(path)
        return path

    def batches(self, before: int | None = None) -> dict[int, str]:
        """The complete folder of each batch, of those earlier than ``before`` if given."""
        found = {}
        for name in sorted(list_children(self.spark, self.folder)):
            batch = int(name.removeprefix("batch=").split("-")[0])
            if (before is None or batch < before) and path_exists(self.spark, f"{self.folder}/{name}/_SUCCESS"):
                found[batch] = f"{self.folder}/{name}"
        return dict(sorted(found.items()))

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*paths).select(*self.columns)

    def read(self, before: int | None = None) -> DataFrame:
        return self._load(list(self.batches(before).values()))


class DayStore(BatchStore):
    """Rows by ``day``, of which each micro-batch writes those days anew that it changes.

    The newest version of a day counts. Versions that this run wrote itself and that two later
    ones replace are removed; others stay for readers that have just begun.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(spark, folder, f"{schema}, day date")
        self._own: dict[str, list[str]] = {}

    def replace(self, rows: DataFrame, days: list[_dt.date], batch: int) -> None:
        """Make ``rows`` the whole content of ``days``; a day without rows becomes empty."""
        # An all-NULL row per day marks it as written.
        marks = self.spark.createDataFrame([(d,) for d in days], "day date")
        # A given number of partitions, so that the first batch of a long log writes its many days side by side.
        spread = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        path = self.write(rows.unionByName(marks, allowMissingColumns=True).repartition(spread, "day"), batch, ["day"])
        for day in map(str, days):
            versions = self._own.setdefault(day, [])
            versions.append(f"{path}/day={day}")
            if len(versions) > 2:
                delete_owned(self.spark, versions.pop(0))

    def read(self, before: int | None = None, days: list[_dt.date] | None = None) -> DataFrame:
        held = {
            path: {name.removeprefix("day=") for name in list_children(self.spark, path) if name.startswith("day=")}
            for path in self.batches(before).values()
        }
        newest = {day: path for path, own in held.items() for day in own}
        paths: list[str] = []
        for path, own in held.items():
            current = {day for day in own if newest[day] == path}
            # A folder of which nothing is outdated is read as a whole.
            paths += [path] if current and current == own else [f"{path}/day={day}" for day in sorted(current)]
        rows = self._load(paths)
        rows = rows if days is None else rows.where(F.col("day").isin(list(days)))
        return rows.dropna("all", subset=[c for c in self.columns if c != "day"])


def days_of(rows: DataFrame) -> list[_dt.date]:
    """The distinct days of ``rows``: a calendar's worth at most."""
    return [r.day for r in rows.select("day").where(F.col("day").isNotNull()).distinct().collect()]
