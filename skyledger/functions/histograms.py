"""Bucketing helpers shared by the histogram reports.

Two shapes are used:

* a *wide* histogram is one row with a column per bucket
  (``sum(CASE WHEN ... THEN 1 ELSE 0 END)``), so an empty input gives NULLs;
* a *labelled* histogram is a label column followed by ``groupBy(label)``,
  giving one row per non-empty bucket.

Bucket bounds are given as ``(label, low, high)`` with ``None`` for an open
end. ``closed`` says which end of each interval is inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Bucket = tuple[str, float | None, float | None]


def in_bucket(value: Column, low: float | None, high: float | None, closed: str = "left") -> Column:
    """Membership test of ``value`` in one bucket; NULL values belong nowhere."""
    if closed not in ("left", "right", "both"):
        raise ValueError(f"closed must be 'left', 'right' or 'both', not {closed!r}")
    conds = []
    if low is not None:
        conds.append(value >= F.lit(low) if closed in ("left", "both") else value > F.lit(low))
    if high is not None:
        conds.append(value <= F.lit(high) if closed in ("right", "both") else value < F.lit(high))
    if not conds:
        return value.isNotNull()
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def wide_histogram(df: DataFrame, value: Column, buckets: Sequence[Bucket], closed: str = "left") -> DataFrame:
    """One row, one BIGINT column per bucket; every column is NULL on empty input."""
    return df.agg(
        *[
            F.sum(F.when(in_bucket(value, lo, hi, closed), F.lit(1)).otherwise(F.lit(0)))
            .cast("bigint")
            .alias(label)
            for label, lo, hi in buckets
        ]
    )


def bucket_label(value: Column, buckets: Sequence[Bucket], closed: str = "left") -> Column:
    """The label of the first bucket holding ``value``; NULL when none does."""
    expr = None
    for label, lo, hi in buckets:
        cond = in_bucket(value, lo, hi, closed)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def labelled_histogram(
    df: DataFrame,
    value: Column,
    buckets: Sequence[Bucket],
    label_name: str,
    count_name: str,
    closed: str = "left",
) -> DataFrame:
    """One row per non-empty bucket (NULL label included): label and row count."""
    return (
        df.select(bucket_label(value, buckets, closed).alias(label_name))
        .groupBy(label_name)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
