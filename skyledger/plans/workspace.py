"""Where intermediate tables go, and staged tables that live for one run.

Intermediate data is written under the shared folder the cluster names in
``spark.checkpoint.dir`` (never a machine-local temporary folder), so a lost
executor costs only recomputation of unfinished tasks and never the staged
data itself. A run removes only the folders it created itself.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for intermediate tables")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str, root: str | None = None) -> str:
    """A fresh, not yet existing folder below ``root`` (default: :func:`work_root`)."""
    base = (root or work_root(spark)).rstrip("/")
    return f"{base}/{prefix}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def delete_owned(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this run created itself."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself when the session's JVM ends."""
    fs, p = _hadoop_path(spark, path)
    fs.deleteOnExit(p)


def rename_to_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename folder ``source`` to ``target``; false, with nothing changed, when ``target`` exists.

    One atomic step on HDFS, so of several writers that want the same name one succeeds.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, old = _hadoop_path(spark, source)
    _, new = _hadoop_path(spark, target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(old), fs.makeQualified(new), no_options)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True


class ScratchTables:
    """Parquet tables that one job writes for itself below the shared checkpoint folder.

    Use as a context manager: every table goes when the block ends, so a result built
    on them must be written or checkpointed inside it. :meth:`keep` is for results that
    are read later: such a table goes when the session's JVM ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_run_folder(spark, "scratch")

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it read back."""
        df.write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a folder of its own that outlives this block."""
        path = new_run_folder(self.spark, name)
        df.write.parquet(path)
        delete_at_exit(self.spark, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc) -> None:
        delete_owned(self.spark, self.folder)


class StagingArea:
    """Staged tables of one run, dropped together at the end, also after a failure.

    Use as a context manager. ``stage`` writes a DataFrame as an external
    Parquet table below a fresh run folder, optionally bucketed (and sorted)
    by a key: a bucketed table scans as hash-partitioned on that key, so later
    aggregations and joins on it plan without another shuffle. One task reads a
    bucket: ``buckets`` (by default ``spark.sql.shuffle.partitions``) must rise with the data.

    Tables are called ``<namespace>_<name>`` in every run, so a run replaces what a killed
    one left in the catalog. ``namespace`` may start with a database (``staging.nightly``);
    runs that share a catalog at the same time need one each.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        buckets: int | None = None,
        namespace: str = "skyledger_staging",
    ):
        self.spark = spark
        self.folder = new_run_folder(spark, "staging", root)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.namespace = namespace
        self._tables: list[str] = []

    def table_name(self, name: str) -> str:
        return f"{self.namespace}_{name}"

    def stage(
        self,
        df: DataFrame,
        name: str,
        bucket_by: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write ``df`` as staged table ``name`` (replacing it) and return it read back."""
        table = self.table_name(name)
        writer = df.write.mode("overwrite").format("parquet").option("path", f"{self.folder}/{name}")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        if bucket_by:
            writer = writer.bucketBy(self.buckets, bucket_by).sortBy(bucket_by)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        writer.saveAsTable(table)
        delete_at_exit(self.spark, self.folder)
        self._tables.append(table)
        return self.spark.table(table)

    def drop(self, name: str) -> None:
        """Drop one staged table of this run and delete its files."""
        table = self.table_name(name)
        if table in self._tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self._tables.remove(table)
            delete_owned(self.spark, f"{self.folder}/{name}")

    def drop_all(self) -> None:
        for table in self._tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._tables.clear()
        delete_owned(self.spark, self.folder)

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *exc) -> None:
        self.drop_all()
