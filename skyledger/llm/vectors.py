"""What the operators on embedding tables share: usable vectors as whole numbers, and sums over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.workspace import ScratchTables

# Components beyond this on either side aren't usable: sums of their squares could leave 64 bits.
LARGEST = 4096.0


def load_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")


def integer_vectors(
    vectors: DataFrame, columns: list[str], component: Callable[[Column], Column], scratch: ScratchTables
) -> tuple[DataFrame, int]:
    """``columns`` and the vector ``x`` of whole numbers of every usable row, and the length of ``x``.

    ``component`` turns a component, as a double, into a long. A row is usable if ``embedding``
    is as long as most others (of two equally frequent lengths, the greater counts) and holds
    only finite numbers of at most ``LARGEST``.
    """
    value = F.col("embedding")
    usable = F.forall(value, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    whole = vectors.where(usable & (F.size(value) > 0)).select(
        *columns, F.transform(value, lambda c: component(c.cast("double"))).alias("x")
    )
    whole = scratch.save(whole, "vectors")
    usual = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    return whole.where(F.size("x") == size), size


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of lists of ``size`` numbers as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def summed(table: DataFrame, of: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: type) -> np.ndarray:
    """Sum of ``of(batch)``, an array of ``shape``, over all rows; tasks add up their own and Spark the rest."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            total += of(batch)
        flat = total.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["cell", "value"])

    schema = f"cell int, value {'long' if kind is np.int64 else 'double'}"
    out = np.zeros(int(np.prod(shape)), kind)
    for cell, value in table.mapInArrow(cells, schema).groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value
    return out.reshape(shape)
