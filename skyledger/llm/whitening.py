"""Whitening of embeddings: uncorrelated components of unit variance.

Mean and covariance are taken over each distinct vector once, so that copies don't weigh
more. Tasks add up their own rows and Spark adds up the tasks; only sums of the size of one
covariance matrix reach the driver, where :mod:`skyledger.llm.spectrum` finds the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.spectrum import leading_components
from skyledger.llm.vectors import integer_vectors, load_embeddings, matrix, summed
from skyledger.plans.workspace import ScratchTables

COMPONENTS = 16
# Vectors are worked on as whole multiples of one part in so many, moved to be positive.
STEPS, MOVED = 64, 1_000_000

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of every usable row of ``vectors``.

    A row per component, numbered from 1 by falling variance: ``whitened`` is the row's value,
    ``explained`` the component's share of all variance. ``n`` is the number of distinct
    vectors and ``deviation`` the squared distance from their mean times n squared, exact, or
    null where it exceeds a long. ``identity_error`` is the greatest difference between the
    covariance of the whitened vectors, measured over all of them, and the identity.

    Rows with a null vector, null or non-finite components or an unusual length are left out
    (see :func:`integer_vectors`), and so are components without variance: one distinct
    vector, or none, gives no rows. Rows with equal or missing ids are whitened each by itself.
    """
    with ScratchTables(vectors.sparkSession) as scratch:
        whole, size = integer_vectors(vectors, ["vec_id"], lambda c: F.floor(c * STEPS) + MOVED, scratch)
        distinct = scratch.save(whole.select("x").distinct(), "distinct")
        n = distinct.count()
        sums = summed(distinct, lambda b: matrix(b.column("x"), size).sum(axis=0), (size,), np.int64)

        def centred(batch: pa.RecordBatch) -> np.ndarray:
            """Whole numbers: n times each vector's distance from the mean."""
            return n * matrix(batch.column("x"), size) - sums

        def products(batch: pa.RecordBatch) -> np.ndarray:
            x = centred(batch) / n
            return x.T @ x

        covariance = summed(distinct, products, (size, size), np.float64) / max(n, 1)
        values, directions = leading_components(covariance, components)
        k, explained = len(values), values / max(np.trace(covariance), np.finfo(float).tiny)
        projection = directions / np.sqrt(values)

        def whitened_products(batch: pa.RecordBatch) -> np.ndarray:
            x = centred(batch) / n @ projection
            return x.T @ x

        measured = summed(distinct, whitened_products, (k, k), np.float64) / max(n, 1)
        error = float(np.abs(measured - np.eye(k)).max(initial=0))

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = centred(batch)
                # Sums of 64-bit squares are right as long as the true total fits, even if steps on the way don't.
                fits = (x.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((x * x).sum(axis=1), mask=~fits)
                each = np.repeat(np.arange(len(x)), k)
                columns = [
                    batch.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    deviation.take(pa.array(each)),
                    pa.array((x / n @ projection).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCHEMA.split(", ")])

        return scratch.keep(whole.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(rows, SCHEMA), "whitened")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of the folder's embeddings."""
    return whitened_vectors(load_embeddings(spark, folder))
