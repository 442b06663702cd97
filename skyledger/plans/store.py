"""The report store: a key/value table whose report keys are replaced atomically.

The store is a folder of immutable snapshots ``v=<n>``. Publishing writes a
complete new snapshot (every row whose key is not being replaced, unchanged
and with its repeats, plus one row per new key) to a folder of its own and
renames it to the next number once all of it is in place. Readers always open
the newest snapshot, so they see either the whole old set of keys or the
whole new one. Of two writers that started from the same snapshot one gets the
number; the other starts again from the new snapshot, so neither loses keys.
A run that stops midway leaves a folder that readers ignore; publishing the
same rows again yields the same content.

The store is bounded by the number of report keys, so each snapshot is
written as a single file.

:func:`publish_jdbc` does the same for a relational database: rows go to a
staging table first, then one transaction swaps them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.workspace import (
    ScratchTables,
    delete_owned,
    list_children,
    new_run_folder,
    path_exists,
    rename_to_new,
)
from skyledger.sources.schemas import REPORT_KV_SCHEMA

_PREFIX = "v="


def replace_keys(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Rows of ``current`` whose key is not in ``new_rows``, plus ``new_rows``.

    Keys compare exactly; NULL keys in ``current`` are never replaced.
    """
    new_keys = new_rows.select("keyv").distinct()
    kept = current.join(new_keys, current["keyv"].eqNullSafe(new_keys["keyv"]), "left_anti")
    return kept.select("keyv", "payload").unionByName(new_rows.select("keyv", "payload"))


class ReportStore:
    """Versioned key/value store of report payloads at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        """Every snapshot number below the root, committed or not, ascending."""
        names = list_children(self.spark, self.root)
        return sorted(
            int(name[len(_PREFIX) :])
            for name in names
            if name.startswith(_PREFIX) and name[len(_PREFIX) :].isdigit()
        )

    def _path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:010d}"

    def current_version(self) -> int | None:
        """The newest committed snapshot; checks markers from the newest down, so a long history costs one listing."""
        for v in reversed(self._versions()):
            if path_exists(self.spark, f"{self._path(v)}/_SUCCESS"):
                return v
        return None

    def read(self) -> DataFrame:
        """The newest committed snapshot."""
        v = self.current_version()
        if v is None:
            raise FileNotFoundError(f"no committed report store snapshot under {self.root}")
        return self.spark.read.schema(REPORT_KV_SCHEMA).parquet(self._path(v))

    def _commit(self, rows: DataFrame, version: int) -> bool:
        """Write a snapshot aside, then give it its number; false when another writer took that number."""
        aside = new_run_folder(self.spark, "unpublished", self.root)
        rows.select("keyv", "payload").coalesce(1).write.parquet(aside)
        if rename_to_new(self.spark, aside, self._path(version)):
            return True
        delete_owned(self.spark, aside)
        return False

    def _next_version(self) -> int:
        return max(self._versions(), default=0) + 1

    def initialize(self, rows: DataFrame) -> int:
        """Import existing store rows as the first snapshot, unless one is committed already."""
        while (version := self.current_version()) is None:
            self._commit(rows, self._next_version())
        return version

    def publish(self, new_rows: DataFrame) -> int:
        """Replace the given keys in one atomic snapshot switch; returns the new version.

        ``new_rows`` is computed once. When another writer publishes in the meantime, its
        snapshot is read and the keys are replaced there.
        """
        with ScratchTables(self.spark) as scratch:
            rows = scratch.save(new_rows.select("keyv", "payload"), "payloads")
            while True:
                # The number comes first: a snapshot published after it was taken blocks it.
                version = self._next_version()
                if self._commit(replace_keys(self.read(), rows), version):
                    return version


def publish_jdbc(new_rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace the given keys of a database table in one transaction.

    ``new_rows`` is first written to ``<table>_staging`` by the executors;
    then a single transaction on the driver deletes the old rows of those
    keys and inserts the staged ones, so a failure at any point leaves either
    the old or the new payloads, never neither.
    """
    staging = f"{table}_staging"
    new_rows.select("keyv", "payload").write.jdbc(url, staging, mode="overwrite", properties=properties)
    spark = new_rows.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"DELETE FROM {table} WHERE keyv IN (SELECT keyv FROM {staging})")
        stmt.executeUpdate(f"INSERT INTO {table} (keyv, payload) SELECT keyv, payload FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
