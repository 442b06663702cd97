"""Destinations recommended to searching devices from what similar devices search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Most destinations whose table of likeness, a number per pair, goes to every task: 32 MB.
TABLE_DESTINATIONS = 2048


def searched_destinations(intl_searches: DataFrame) -> DataFrame:
    """(phoneid, known): every device with the sorted destinations that it searched."""
    return (
        intl_searches.where("phoneid IS NOT NULL AND arrcity IS NOT NULL")
        .groupBy("phoneid")
        .agg(F.sort_array(F.collect_set("arrcity")).alias("known"))
    )


def _likeness(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Destinations with their numbers of devices, and the cosine of every two that share devices."""
    members = sets.select("known", "devices", F.explode("known").alias("a"))
    both = members.select("a", "devices", F.explode("known").alias("b")).groupBy("a", "b").agg(F.sum("devices").alias("n"))
    single = both.where("a = b")
    likeness = (
        both.where("a != b")
        .join(single.select("a", F.col("n").alias("n_a")), "a")
        .join(single.select("b", F.col("n").alias("n_b")), "b")
        .select("a", F.col("b").alias("arrcity"), (F.col("n") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("likeness"))
    )
    return single, likeness


def _best_from_table(sets: DataFrame, likeness: DataFrame, names: list[str], k: int) -> DataFrame:
    """The ``k`` best destinations of each set, worked out beside the rows."""
    index = {name: i for i, name in enumerate(names)}
    table = np.zeros((len(names), len(names)))
    for a, b, value in likeness.collect():
        table[index[a], index[b]] = value

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ranks, found, scores = [], [], [], []
            for row, known in enumerate(batch.column("known").to_pylist()):
                own = [index[name] for name in known]
                score = np.round(table[own].sum(axis=0), 9)
                score[own] = 0
                # Names are sorted, so a stable sort settles ties by name.
                for rank, i in enumerate(np.argsort(-score, kind="stable")[:k].tolist(), 1):
                    if score[i] > 0:
                        rows.append(row), ranks.append(rank), found.append(names[i]), scores.append(score[i])
            yield pa.RecordBatch.from_arrays(
                [batch.column("known").take(pa.array(rows, pa.int64())), pa.array(ranks, pa.int32()), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                ["known", "rank", "arrcity", "score"],
            )

    return sets.select("known").mapInArrow(best, "known array<string>, rank int, arrcity string, score double")


def _best_by_join(sets: DataFrame, likeness: DataFrame, k: int) -> DataFrame:
    """The same by joining each set to all destinations like its own."""
    scores = (
        sets.select("known", F.explode("known").alias("a"))
        .join(likeness, "a")
        .where(~F.array_contains("known", F.col("arrcity")))
        .groupBy("known", "arrcity")
        .agg(F.round(F.sum("likeness"), 9).alias("score"))
        .where("score > 0")
    )
    best = Window.partitionBy("known").orderBy(F.desc("score"), "arrcity")
    return scores.select("known", F.row_number().over(best).alias("rank"), "arrcity", "score").where(F.col("rank") <= k)


def recommended_destinations(devices: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` destinations per device that it hasn't searched, by likeness to those it has.

    ``devices`` is a written table of :func:`searched_destinations`. Likeness of two
    destinations is the cosine of their sets of devices. Devices that searched the same
    destinations get the same answer, so scores are worked out once per distinct set. There are as many
    destinations as airports, so their table of likeness usually fits every task; with more
    than ``TABLE_DESTINATIONS`` it is joined instead.
    """
    sets = devices.groupBy("known").agg(F.count(F.lit(1)).alias("devices"))
    single, likeness = _likeness(sets)
    names = sorted(r.a for r in single.select("a").limit(TABLE_DESTINATIONS + 1).collect())
    top = _best_from_table(sets, likeness, names, k) if len(names) <= TABLE_DESTINATIONS else _best_by_join(sets, likeness, k)
    return devices.join(top, "known").select("phoneid", "rank", "arrcity", "score")
