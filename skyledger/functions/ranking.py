"""Top-k with a deterministic tie-break.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every partition
keeps its own k best rows and only those reach the final merge, so no full
sort or large shuffle happens however big the input is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_K = 15


def top_k(df: DataFrame, measure: str, names: Sequence[str] | str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by ``names`` ascending, NULL last.

    Strings compare by code point, which is Spark's binary collation.
    """
    if isinstance(names, str):
        names = [names]
    order = [F.col(measure).desc()] + [F.col(n).asc_nulls_last() for n in names]
    return df.orderBy(*order).limit(k)
