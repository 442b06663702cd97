"""SimHash near-duplicates: 64-bit fingerprints linked at a few differing bits.

Candidate search follows the generalised pigeonhole principle. The 64 bits are divided
into m groups, correlated bits together, and each group i gets a threshold t_i with
sum(t_i) = distance - m + 1; then any two fingerprints within ``distance`` differ in at most
t_i bits of some group i (a threshold of -1 leaves a group out). Dynamic programming picks
the thresholds, and with them m, that promise the fewest candidates and probes on the
fingerprints at hand. Candidates are verified on all 64 bits.

Copies share one fingerprint and take part once. Buckets with many fingerprints are cut
into blocks that meet pairwise in separate rows, so no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.documents import NO_ID, each_row_by_itself, load_documents, shown_id, texts
from skyledger.plans.workspace import ScratchTables

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Most fingerprints of one bucket compared in one row.
BLOCK_SIZE = 1024
# A shuffled probe costs about as much as comparing this many candidates.
PROBE_COST = 20.0


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the XXH64 hashes of all word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, shingles)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i : i + 4096].view(np.uint8), bitorder="little").reshape(-1, BITS)
        votes += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed long."""

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_buffer().to_pybytes(), shingle_words) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    return texts(docs).mapInArrow(batches_of, "doc_id long, fingerprint long")


def _bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of bits is set together, of one task's fingerprints."""
    together = np.zeros((BITS, BITS))
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy(zero_copy_only=False)
        for i in range(0, len(prints), 65536):
            part = np.ascontiguousarray(prints[i : i + 65536])
            bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            together += bits.T @ bits
    cells = np.arange(BITS * BITS, dtype=np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(together.ravel().astype(np.int64))], ["cell", "n"])


def correlated_groups(correlation: np.ndarray, m: int) -> list[list[int]]:
    """Divide the bits into m groups of about equal size, each grown around its most correlated bits."""
    free, groups = set(range(BITS)), []
    strength = np.abs(correlation)
    for g in range(m):
        size = len(free) // (m - g)
        left = sorted(free)
        group = [left[int(np.argmax(strength[np.ix_(left, left)].sum(axis=1)))]]
        free.remove(group[0])
        while len(group) < size:
            left = sorted(free)
            group.append(left[int(np.argmax(strength[np.ix_(left, group)].sum(axis=1)))])
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds, -1 or more each and ``total`` in sum, of least cost; ``costs[i][t]`` is group i's at t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, len(own)):
                option = (cost + (own[t] if t >= 0 else 0.0), [*chosen, t])
                if spent + t not in step or option < step[spent + t]:
                    step[spent + t] = option
        best = step
    return best[total]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    """The signed long with just these bits set."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def _part(group: list[int]) -> F.Column:
    """The bits of ``group`` of the fingerprint, all others zero."""
    return F.col("fingerprint").bitwiseAND(F.lit(_signed(group)))


def plan_probes(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each group to probe, from counts over all distinct fingerprints."""
    cells = prints.mapInArrow(_bit_pairs, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    together = np.zeros(BITS * BITS)
    for cell, n in cells.collect():  # 64 x 64 numbers
        together[cell] = n
    together = together.reshape(BITS, BITS)
    total = prints.count()
    share = np.diag(together) / max(total, 1)
    spread = np.sqrt(np.outer(share * (1 - share), share * (1 - share))) + 1e-9
    correlation = (together / max(total, 1) - np.outer(share, share)) / spread
    # Odds that two fingerprints differ in a bit rather than agree.
    odds = 2 * share * (1 - share) / (share**2 + (1 - share) ** 2)

    divisions = {m: correlated_groups(correlation, m) for m in range(2, distance + 2)}
    groups = [(m, g, bits) for m, own in divisions.items() for g, bits in enumerate(own)]
    keys = prints.select(
        F.explode(F.array(*(F.struct(F.lit(i).alias("i"), _part(bits).alias("part")) for i, (_, _, bits) in enumerate(groups)))).alias("k")
    )
    sizes = keys.groupBy("k.i", "k.part").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = dict(sizes.groupBy("i").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).collect())

    options = []
    for m, own in divisions.items():
        costs = []
        for g, bits in enumerate(own):
            differing = np.zeros(distance + 1)
            differing[0] = 1.0
            for b in bits:
                differing[1:] += differing[:-1] * odds[b]
            probes = np.cumsum([comb(len(bits), t) for t in range(distance + 1)])
            equal = max(pairs.get(groups.index((m, g, bits)), 0.0), 1.0)
            costs.append(list(equal * np.cumsum(differing) + PROBE_COST * total * probes))
        cost, thresholds = allocate(costs, distance - m + 1)
        options.append((cost, m, thresholds))
    _, m, thresholds = min(options)
    return [(bits, t) for bits, t in zip(divisions[m], thresholds) if t >= 0]


def _probe_keys(groups: list[tuple[list[int], int]]) -> F.Column:
    """Every (group, part) under which a fingerprint is looked up: its own part and those a few flips away."""

    def own_keys(i: int, bits: list[int], t: int) -> F.Column:
        flips = F.lit([_signed(flipped) for k in range(t + 1) for flipped in combinations(bits, k)])
        return F.transform(
            flips,
            lambda flip: F.struct(
                F.lit(i).alias("group"), _part(bits).bitwiseXOR(flip).alias("part"), (flip == 0).alias("home")
            ),
        )

    return F.concat(*(own_keys(i, bits, t) for i, (bits, t) in enumerate(groups)))


def _links_within(prints: np.ndarray, nodes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """One link per fingerprint at most, which together join what all links of this bucket join."""
    n = len(prints)
    label = np.arange(n)
    near = np.zeros((n, n), bool)
    for i in range(0, n, 256):
        near[i : i + 256] = np.bitwise_count(prints[i : i + 256, None] ^ prints[None, :]) <= distance
    while True:
        lowest = np.where(near, label[None, :], n).min(axis=1)
        lowest = np.minimum(lowest, lowest[lowest])
        if (lowest == label).all():
            break
        label = lowest
    linked = np.flatnonzero(label != np.arange(n))
    return nodes[linked], nodes[label[linked]]


def _bucket_links(distance: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            offsets = members.offsets.to_numpy().astype(np.int64)
            flat = members.values
            prints = flat.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            nodes = flat.field("node").to_numpy(zero_copy_only=False)
            sizes = np.diff(offsets)
            found = []
            for size in np.unique(sizes):
                firsts = offsets[:-1][sizes == size]
                if size > 32:
                    for first in firsts:
                        found.append(_links_within(prints[first : first + size], nodes[first : first + size], distance))
                    continue
                for a, b in combinations(range(size), 2):
                    near = np.bitwise_count(prints[firsts + a] ^ prints[firsts + b]) <= distance
                    found.append((nodes[firsts[near] + a], nodes[firsts[near] + b]))
            a, b = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return links


def near_links(prints: DataFrame, distance: int, groups: list[tuple[list[int], int]]) -> DataFrame:
    """Links (a, b) between nodes of ``prints`` (fingerprint, node) that join all within ``distance`` bits."""
    keys = prints.select("fingerprint", "node", F.explode(_probe_keys(groups)).alias("k")).select(
        "fingerprint", "node", "k.group", "k.part", "k.home"
    )
    # Visitors only matter where someone is at home; large buckets are cut into blocks.
    large = (
        keys.groupBy("group", "part").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK_SIZE)
        .select("group", "part", F.ceil(F.col("size") / BLOCK_SIZE).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, own).alias("x"), F.greatest(x, own).alias("y"))
    )
    placed = keys.join(large, ["group", "part"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).select(
        "fingerprint", "node", "group", "part", "home", F.explode(meetings).alias("block")
    )
    buckets = (
        placed.groupBy("group", "part", "block")
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"), F.bool_or("home").alias("home"))
        .where(F.col("home") & (F.size("members") > 1))
        .select("members")
    )
    return buckets.mapInArrow(_bucket_links(distance), "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest id reachable over links of at most ``distance``
    differing bits. Texts without words have fingerprint 0 and are linked like any other;
    an empty table gives no rows.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        own = scratch.keep(fingerprints(docs, shingle_words), "fingerprints")
        prints = scratch.save(own.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct")
        links = near_links(prints, distance, plan_probes(prints, distance))
        labels = connected_components(links, scratch)
        named = scratch.keep(
            prints.join(labels, "node").select("fingerprint", "component"), "linked-fingerprints"
        )
        lone = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        names = lone.join(named, "fingerprint", "left").select(
            "fingerprint", F.coalesce("component", "first_id").alias("component_id")
        )
        return own.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its SimHash of three-word shingles and the group it is linked to."""
    groups = near_duplicate_groups(load_documents(spark, folder))
    return groups.select(
        shown_id("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        shown_id("component_id"),
    )


@each_row_by_itself
def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id of each group of near-duplicates.

    Further rows of an id rank behind all other documents.
    """
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)) == copies["copy_id"], "left_anti")
