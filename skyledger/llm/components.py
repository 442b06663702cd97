"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.workspace import ScratchTables


def connected_components(links: DataFrame, scratch: ScratchTables) -> DataFrame:
    """(node, component) of every node of ``links`` (a, b); the component is its smallest node.

    Each round hangs a node's larger neighbours, then its smaller ones, on the smallest of
    them, until every component is a star; rounds grow with the logarithm of the longest
    chain. Every round is a table of its own, so a lost executor never replays earlier ones.
    """
    edges = scratch.save(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links"
    )
    state, i = None, 0
    while True:
        i += 1
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("root"))
        larger = (
            edges.join(least, edges["low"] == least["node"]).select("high", F.col("root").alias("low")).distinct()
        )
        larger = scratch.save(larger, f"larger-{i}")
        least = larger.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        smaller = larger.join(least, larger["high"] == least["node"])
        edges = scratch.save(
            smaller.select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
            .where("high != low")
            .distinct(),
            f"smaller-{i}",
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
