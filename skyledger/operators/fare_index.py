"""A monthly price index of fares that isn't moved by which routes and cabins happen to sell."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.fares import ticketed_cabins


def _levels(months: int, overlap: np.ndarray, surplus: np.ndarray) -> np.ndarray:
    """Least-squares level of each month against month 0; NaN where no chain of shared groups leads to it."""
    linked = np.arange(months) == 0
    while (more := linked | (overlap[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = more
    levels = np.full(months, np.nan)
    levels[0] = 0.0
    rest = np.flatnonzero(linked)[1:]
    if len(rest):
        equations = np.diag(overlap.sum(axis=1)) - overlap
        levels[rest] = np.linalg.solve(equations[np.ix_(rest, rest)], surplus[rest])
    return levels


def fare_price_index(intl: DataFrame, leg_cabins: DataFrame) -> DataFrame:
    """(month, legs, price_index): the price level of each order month, the first one being 100.

    Every month and every group of legs with equal route and ticketed cabin (none being one
    too) has a level, and the levels fit the logarithms of all fares best. Group levels are
    eliminated in Spark, which leaves one number per pair of months that share groups; only
    that table, bounded by the calendar, is solved on the driver. Months that no shared groups link to the
    first, directly or through others, have a NULL index. Repeated legs count once; legs
    without a route, order date or positive fare are left out.
    """
    legs = intl.distinct().where("dep_code IS NOT NULL AND arr_code IS NOT NULL AND dt IS NOT NULL AND price > 0")
    per_month = (
        legs.join(ticketed_cabins(leg_cabins), ["order_id", "tripsequency"], "left")
        .groupBy("dep_code", "arr_code", "ticketed", F.date_format("dt", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln(F.col("price").cast("double"))).alias("logs"))
    )
    groups = per_month.groupBy("dep_code", "arr_code", "ticketed").agg(
        F.collect_list(F.struct("month", "n", "logs")).alias("months"), F.sum("n").alias("size"),
        F.sum("logs").alias("total"),
    )
    pairs = groups.select("months", "size", "total", F.explode("months").alias("a")).select("size", "total", "a", F.explode("months").alias("b"))
    own = F.col("a.month") == F.col("b.month")
    shared = (
        pairs.groupBy(F.col("a.month").alias("month"), F.col("b.month").alias("other"))
        .agg(
            F.sum(F.col("a.n") * F.col("b.n") / F.col("size")).alias("overlap"),
            F.sum(F.when(own, F.col("a.n"))).alias("legs"),
            F.sum(F.when(own, F.col("a.logs") - F.col("a.n") * F.col("total") / F.col("size"))).alias("surplus"),
        )
        .collect()
    )
    own_rows = {r.month: r for r in shared if r.month == r.other}
    months = sorted(own_rows)
    place = {month: i for i, month in enumerate(months)}
    overlap = np.zeros((len(months), len(months)))
    for r in shared:
        if r.month != r.other:
            overlap[place[r.month], place[r.other]] = r.overlap
    levels = _levels(len(months), overlap, np.array([own_rows[m].surplus for m in months])) if months else []
    rows = [(m, own_rows[m].legs, None if np.isnan(x) else float(100 * np.exp(x))) for m, x in zip(months, levels)]
    return intl.sparkSession.createDataFrame(rows, "month string, legs bigint, price_index double")
