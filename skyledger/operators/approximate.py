"""Cheaper, approximate variants for very large inputs, and stratified sampling.

Approximate distinct counts use HyperLogLog++ (``approx_count_distinct``) or
mergeable HLL and theta sketches (``hll_sketch_agg``, ``theta_sketch_agg``): each task builds
sketches of fixed size, and those are shuffled.
Quantiles use Spark's mergeable percentile summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.ranking import DEFAULT_K, top_k
from skyledger.functions.timetext import days_between

# Relative standard deviation of the per-airport distinct-account estimate.
DISTINCT_RSD = 0.01
# HLL sketch size (log2 of registers) for the searcher/buyer split: about 0.4% error, 32 KB.
SKETCH_LG_K = 16
# Theta sketch size (log2 of entries) per destination: an intersection is off by less than 0.8% of
# the union on average, 32 KB.
AUDIENCE_LG_K = 12
# Most bytes of sketches that go to every task.
AUDIENCE_BROADCAST = 256 << 20
# Groups in which the sketches of all tasks are merged first.
SKETCH_GROUPS = 256
# Rank accuracy of percentile summaries: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_top_searched(
    intl_searches: DataFrame, airports: DataFrame, code_col: str = "arrcity", k: int = DEFAULT_K
) -> DataFrame:
    """Top cities by approximate distinct accounts per airport (summed per city); exact counts of searches."""
    per_code = intl_searches.groupBy(F.col(code_col).alias("code")).agg(
        F.approx_count_distinct("uid", DISTINCT_RSD).alias("peoplesnum"), F.count(F.lit(1)).alias("timesnum")
    )
    named = per_code.join(airports, per_code["code"] == airports["airportcode"], "left").select(
        F.coalesce(F.col("cityname"), F.col("code")).alias("cityname"), "peoplesnum", "timesnum"
    )
    per_city = named.groupBy("cityname").agg(
        F.sum("peoplesnum").cast("bigint").alias("peoplesnum"),
        F.sum("timesnum").cast("bigint").alias("timesnum"),
    )
    return top_k(per_city, "peoplesnum", "cityname", k)


def approx_search_conversion(intl_searches: DataFrame, buyers: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated searcher split into recent buyers and others, from one HLL sketch for each.

    Each side is counted by itself, never as a difference of larger estimates, so its error
    doesn't depend on the other's size. Sketches are merged in two steps: first in
    ``SKETCH_GROUPS`` groups of input partitions, then those. Each task reduces its searches to
    distinct devices before they meet the buyers. The NULL device, if present,
    counts as one more non-buyer.
    """
    recent = buyers.select(F.col("user_id").alias("phoneid")).distinct().withColumn("bought", F.lit(True))
    device, bought = F.col("phoneid"), F.col("bought").isNotNull()
    partial = (
        intl_searches.select("phoneid")
        .distinct()
        .join(recent, "phoneid", "left")
        .withColumn("part", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("part")
        .agg(
            F.hll_sketch_agg(F.when(~bought, device), lg_k).alias("others"),
            F.hll_sketch_agg(F.when(bought, device), lg_k).alias("buyers"),
            F.max(device.isNull().cast("int")).alias("has_null"),
        )
    )
    others, buying = (F.hll_sketch_estimate(F.hll_union_agg(c)) for c in ("others", "buyers"))
    return partial.agg(
        (others + F.max("has_null")).cast("bigint").alias("nobuyusers"),
        F.coalesce(buying, F.lit(0)).cast("bigint").alias("buyusers"),
    )


def lead_time_quantiles(intl: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per trip type: exact count of distinct (order, lead days) values and approximate p50/p90/p99."""
    triples = (
        intl.select("triptype", "order_id", days_between(F.col("create_time"), F.col("dep_time")).alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (
        triples.groupBy("triptype")
        .agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
        .select(
            "triptype",
            "pairs",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def fare_quantiles_by_origin(intl: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per departure airport: exact leg count and approximate median and 90th percentile fare."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        intl.where(F.col("dep_code").isNotNull() & F.col("price").isNotNull())
        .groupBy("dep_code")
        .agg(F.count(F.lit(1)).alias("legs"), q.alias("q"))
        .select(
            "dep_code",
            "legs",
            F.col("q")[0].cast("decimal(12,2)").alias("p50"),
            F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        )
    )


def heavy_hitter_routes(intl_searches: DataFrame, share: float = 0.001) -> DataFrame:
    """Airport pairs drawing at least ``share`` of the international searches with both codes set.

    Counts are exact: a partial aggregation per pair (bounded by the number
    of airport pairs) followed by a total over those pair counts.
    """
    pairs = (
        intl_searches.where(F.col("depcity").isNotNull() & F.col("arrcity").isNotNull())
        .groupBy("depcity", "arrcity")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    total = pairs.agg(F.sum("searches").alias("n")).withColumn("__one", F.lit(1))
    return (
        pairs.withColumn("__one", F.lit(1))
        .join(total, "__one")
        .where(F.col("searches") >= F.lit(share) * F.col("n"))
        .select("depcity", "arrcity", "searches")
    )


# Equal-width bins of the random key per stratum at least, and rows per bin on average at most.
_SAMPLE_BINS = 1024
_BIN_ROWS = 100_000


def stratified_sample(
    df: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 17, bins: int = _SAMPLE_BINS
) -> DataFrame:
    """Exactly ``ceil(m * fraction)`` rows of every stratum of ``m`` rows, at random, without replacement.

    Every row gets a pseudo-random key ``u`` in [0, 1). The sample is the
    ``k`` rows with the smallest ``u`` of each stratum, found without sorting
    a whole stratum: all rows are counted per (stratum, bin of ``u``); running
    totals over the bins, ``bins`` or more in a large stratum, locate the bin
    holding the ``k``-th key; rows of lower bins are taken whole and only that
    one bin is ranked. A stratum holding a third of all
    rows therefore never meets a single task.
    """
    cols = df.columns
    s = F.col(stratum)
    # rand(seed) is reproducible for a given scan: it is seeded per input split.
    keyed = df.withColumn("__u", F.rand(seed))
    sizes = (
        keyed.groupBy(s.alias("__s"))
        .agg(F.count(F.lit(1)).alias("__m"))
        .withColumn("__k", F.ceil(F.col("__m") * F.lit(fraction)))
        .withColumn("__bins", F.greatest(F.lit(bins), F.ceil(F.col("__m") / F.lit(_BIN_ROWS))))
    )
    cand = (
        keyed.join(sizes, s.eqNullSafe(sizes["__s"]))
        .withColumn("__bin", F.floor(F.col("__u") * F.col("__bins")))
    )
    per_bin = cand.groupBy("__s", "__k", "__bin").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("__s").orderBy("__bin")
    bounds = (
        per_bin.withColumn("__cum", F.sum("__n").over(w))
        .where(F.col("__cum") >= F.col("__k"))
        .withColumn("__first", F.row_number().over(w))
        .where(F.col("__first") == 1)
        .select(
            "__s",
            F.col("__bin").alias("__edge"),
            (F.col("__k") - (F.col("__cum") - F.col("__n"))).alias("__take"),
        )
    )
    b = bounds.withColumnRenamed("__s", "__bs")
    marked = cand.drop("__k").join(b, cand["__s"].eqNullSafe(b["__bs"]), "left")
    below = marked.where(F.col("__edge").isNull() | (F.col("__bin") < F.col("__edge")))
    edge = marked.where(F.col("__bin") == F.col("__edge"))
    rank = F.row_number().over(Window.partitionBy("__s", "__bin").orderBy("__u"))
    edge_taken = edge.withColumn("__r", rank).where(F.col("__r") <= F.col("__take"))
    out = [F.col(f"`{c}`") for c in cols]
    return below.select(*out).unionByName(edge_taken.select(*out))


def audience_sketches(intl_searches: DataFrame, lg_k: int = AUDIENCE_LG_K) -> DataFrame:
    """(arrcity, devices): a theta sketch of the devices that searched each destination."""
    seen = intl_searches.where(F.col("phoneid").isNotNull() & F.col("arrcity").isNotNull())
    return seen.groupBy("arrcity").agg(F.theta_sketch_agg("phoneid", lg_k).alias("devices"))


def audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimated devices shared by every two destinations of written :func:`audience_sketches`.

    The log is read once for the sketches, whose number is that of destinations. The estimate is
    off by less than 0.8% of the devices that searched either destination (standard error), and exact
    while a sketch isn't full.
    """
    size = sketches.agg(F.sum(F.octet_length("devices"))).first()[0] or 0
    side = F.broadcast(sketches) if size <= AUDIENCE_BROADCAST else sketches
    names = sketches.agg(F.sort_array(F.collect_list("arrcity")).alias("names"))
    pairs = names.select("names", F.explode("names").alias("arrcity_a")).select(
        "arrcity_a", F.explode(F.filter("names", lambda b: b > F.col("arrcity_a"))).alias("arrcity_b")
    )
    first = side.select(F.col("arrcity").alias("arrcity_a"), F.col("devices").alias("a"))
    second = side.select(F.col("arrcity").alias("arrcity_b"), F.col("devices").alias("b"))
    return (
        pairs.repartition("arrcity_a", "arrcity_b")
        .join(first, "arrcity_a")
        .join(second, "arrcity_b")
        .select("arrcity_a", "arrcity_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared_devices"))
    )
