"""Graph analyses over sold routes and identity links, as iterated DataFrame joins.

Each iteration is a join plus a partially aggregated ``groupBy``; iterations
run until nothing changes (no cap). Every few iterations the working set is
checkpointed to the session's checkpoint folder, which cuts the growing
lineage so a lost executor never forces a replay of all earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Iterations between lineage cuts.
CHECKPOINT_EVERY = 4
# Power iterations of the hub rank planned lazily between two checkpoints. Each step
# reads the previous vector three times, so the plan grows as 3 ** this number.
RANK_STEPS_PER_CHECKPOINT = 2


def _cut(df: DataFrame, i: int) -> DataFrame:
    return df.checkpoint() if i % CHECKPOINT_EVERY == 0 else df


def identity_edges(searches: DataFrame, max_accounts: int = 20) -> DataFrame:
    """Distinct (phoneid, uid) links; devices linked to over ``max_accounts`` accounts are shared and dropped."""
    pairs = searches.where(F.col("phoneid").isNotNull() & F.col("uid").isNotNull()).select("phoneid", "uid").distinct()
    per_device = pairs.groupBy("phoneid").agg(F.count(F.lit(1)).alias("accounts"))
    kept = per_device.where(F.col("accounts") <= max_accounts).select("phoneid")
    return pairs.join(kept, "phoneid", "left_semi")


def identity_clusters(edges: DataFrame) -> DataFrame:
    """Connected components of the device/account graph, labelled by their smallest device id.

    Min-label propagation on the bipartite graph: accounts take the smallest
    label of their devices, devices the smallest label of their accounts.
    Each round also lets a device adopt the label of its label (labels are
    device ids), which shortcuts long chains so rounds grow with the log of
    the component diameter rather than with the diameter. Rounds repeat until
    no device label changes.
    """
    edges = edges.select("phoneid", "uid").checkpoint()
    devices = edges.select("phoneid").distinct().select("phoneid", F.col("phoneid").alias("label"))
    while True:
        accounts = edges.join(devices, "phoneid").groupBy("uid").agg(F.min("label").alias("label"))
        proposed = edges.join(accounts, "uid").groupBy("phoneid").agg(F.min("label").alias("proposed"))
        stepped = devices.join(proposed, "phoneid").select(
            "phoneid", "label", F.least("label", "proposed").alias("next")
        )
        hop = stepped.select(F.col("phoneid").alias("next"), F.col("next").alias("next_of_next"))
        updated = stepped.join(hop, "next", "left").select(
            "phoneid",
            F.least("next", F.coalesce("next_of_next", "next")).alias("new_label"),
            "label",
        ).select(
            "phoneid", F.col("new_label").alias("label"), (F.col("new_label") < F.col("label")).alias("moved")
        ).checkpoint()
        changed = updated.where("moved").limit(1).count()
        devices = updated.select("phoneid", "label")
        if changed == 0:
            break
    accounts = edges.join(devices, "phoneid").groupBy("uid").agg(F.min("label").alias("label"))
    return devices.select(
        F.lit("device").alias("node_type"), F.col("phoneid").alias("node"), F.col("label").alias("cluster")
    ).unionByName(
        accounts.select(F.lit("account").alias("node_type"), F.col("uid").alias("node"), F.col("label").alias("cluster"))
    )


def route_weights(intl: DataFrame) -> DataFrame:
    """Directed edge weights: legs per (dep_code, arr_code), both set and different."""
    return (
        intl.where(
            F.col("dep_code").isNotNull() & F.col("arr_code").isNotNull() & (F.col("dep_code") != F.col("arr_code"))
        )
        .groupBy(F.col("dep_code").alias("src"), F.col("arr_code").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def airport_hub_rank(intl: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Stationary random-walk score of airports over sold legs (weighted PageRank).

    ``score(b) = (1 - d) / N + d * (sum_a score(a) w(a, b) / out(a) + D / N)``
    with ``D`` the score held by airports without outgoing legs. Power
    iteration runs until the L1 change falls below ``tolerance``.
    """
    nodes = (
        intl.select(F.col("dep_code").alias("airport"))
        .unionByName(intl.select(F.col("arr_code").alias("airport")))
        .where(F.col("airport").isNotNull())
        .distinct()
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("airport", F.lit(0.0).alias("score"))
    edges = route_weights(intl)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    links = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    has_out = out.select(F.col("src").alias("airport"), F.lit(True).alias("has_out"))
    nodes = nodes.join(has_out, "airport", "left").select(
        "airport", F.coalesce("has_out", F.lit(False)).alias("has_out")
    ).checkpoint()
    rank = nodes.select("airport", "has_out", F.lit(1.0 / n).alias("score"))

    def step(r: DataFrame) -> DataFrame:
        flow = (
            links.join(r.select(F.col("airport").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("airport"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        dangling = r.where(~F.col("has_out")).agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("dangling"))
        return (
            r.join(flow, "airport", "left")
            .withColumn("__one", F.lit(1))
            .join(dangling.withColumn("__one", F.lit(1)), "__one")
            .select(
                "airport",
                "has_out",
                F.col("score").alias("old"),
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.col("dangling") / F.lit(n))
                ).alias("score"),
            )
        )

    while True:
        # A few lazy iterations per round, then one lineage cut and one convergence check.
        for _ in range(RANK_STEPS_PER_CHECKPOINT - 1):
            rank = step(rank).select("airport", "has_out", "score")
        new = step(rank).checkpoint()
        delta = new.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0]
        rank = new.select("airport", "has_out", "score")
        if delta is None or delta < tolerance:
            break
    return rank.select("airport", "score")


def min_legs_between_airports(intl: DataFrame) -> DataFrame:
    """Fewest sold legs from each airport to every airport reachable from it (breadth-first, all sources)."""
    routes = (
        intl.where(
            F.col("dep_code").isNotNull() & F.col("arr_code").isNotNull() & (F.col("dep_code") != F.col("arr_code"))
        )
        .select(F.col("dep_code").alias("mid"), F.col("arr_code").alias("destination"))
        .distinct()
        .checkpoint()
    )
    reached = routes.select(F.col("mid").alias("origin"), "destination", F.lit(1).alias("legs")).checkpoint()
    frontier = reached
    legs = 1
    while True:
        legs += 1
        step = (
            frontier.select("origin", F.col("destination").alias("mid"))
            .join(routes, "mid")
            .where(F.col("origin") != F.col("destination"))
            .select("origin", "destination")
            .distinct()
        )
        fresh = step.join(reached, ["origin", "destination"], "left_anti").select(
            "origin", "destination", F.lit(legs).alias("legs")
        ).checkpoint()
        if fresh.limit(1).count() == 0:
            break
        reached = reached.unionByName(fresh)
        reached = _cut(reached, legs)
        frontier = fresh
    return reached.select("origin", "destination", F.col("legs").cast("int").alias("legs"))
