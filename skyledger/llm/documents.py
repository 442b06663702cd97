"""What the corpus operators share: reading documents, and ids that may be missing.

Operators take a table with ``doc_id`` and ``text`` and ignore every other column, so
columns with clashing names do no harm. A null text counts as empty. A null ``doc_id``
counts as one more id, smaller than all others; results show it as null again.

Results find their way back to rows by id. Where rows share one or several have none,
:func:`with_own_ids` gives them ids of their own for the time of the work.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.workspace import ScratchTables

NO_ID = -(2**63)


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) without nulls."""
    return docs.select(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(docs["text"], F.lit("")).alias("text"),
    )


def shown_id(column: str) -> Column:
    """``column`` with the stand-in for a missing id turned back into null."""
    return F.nullif(F.col(column), F.lit(NO_ID)).alias(column)


def with_own_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``docs`` with a different ``doc_id`` in every row, and what new ids stand for.

    One row of each id keeps it, the missing id included; further rows get new ones, greater
    than all others. A table without such rows comes back as it is, with None. Otherwise the
    rows are written with their ids, which must leave room above the greatest one (up to 2 ** 62).
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs, None
    with ScratchTables(docs.sparkSession) as scratch:
        rows = scratch.save(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
        given = F.col("doc.doc_id")
        shared = rows.groupBy(given.alias("id")).agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first")).where("n > 1")
        above = rows.agg(F.greatest(F.max(given), F.lit(0)).cast("long")).first()[0] + 1
        own = F.when(F.col("row") > F.col("first"), F.col("row") + F.lit(above))
        renamed = rows.join(shared, given.eqNullSafe(F.col("id")), "left").select("doc", own.alias("own"))
        keyed = scratch.keep(renamed, "own-ids")
    names = keyed.where("own IS NOT NULL").select("own", F.col("doc.doc_id").alias("given"))
    unique = F.col("doc").withField("doc_id", F.coalesce("own", "doc.doc_id"))
    return keyed.select(unique.alias("doc")).select("doc.*"), names


def with_given_ids(result: DataFrame, names: DataFrame | None, *columns: str) -> DataFrame:
    """``result`` with the ids that the table came with in ``columns``."""
    for column in columns if names is not None else ():
        known = names.select(F.col("own").alias("__own"), F.col("given").alias("__given"))
        shown = F.when(F.col("__own").isNotNull(), F.col("__given")).otherwise(result[column]).alias(column)
        joined = result.join(known, result[column] == F.col("__own"), "left")
        result = joined.select(*(shown if c == column else result[c] for c in result.columns))
    return result


def each_row_by_itself(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a function that returns rows of its documents tell those apart that share an id or have none."""

    @wraps(stage)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        own, names = with_own_ids(docs)
        return with_given_ids(stage(own, *args, **kwargs), names, "doc_id")

    return run
