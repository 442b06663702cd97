"""SimHash groups against all pairs, and the parts of the candidate search."""

from __future__ import annotations

import random

import xxhash

from skyledger.llm import simhash_dedup as simhash
from skyledger.llm.components import connected_components
from skyledger.plans.workspace import ScratchTables
from tests.llm.samples import documents, invented, save


def slow_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, near) -> dict:
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_groups_match_all_pairs(spark, tmp_path):
    rows = invented(250, seed=3)
    prints = {i: slow_fingerprint(t or "") for i, t in rows}
    component = roots(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash.near_duplicates(spark, save(documents(spark, rows).repartition(4), tmp_path)).collect()
    assert {tuple(r) for r in got} == {(i, f"{prints[i]:016x}", component[i]) for i in prints}


def test_every_near_pair_is_linked_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 40)
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) & (2**64 - 1) for _ in range(500)}
    prints |= {rng.getrandbits(64) for _ in range(500)}
    prints = sorted(prints)
    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p, i) for i, p in enumerate(prints)], "fingerprint long, node long")
    expected = roots(list(range(len(prints))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    for groups in (simhash.plan_probes(table, 3), [(list(range(32)), 1), (list(range(32, 64)), 1)]):
        with ScratchTables(spark) as scratch:
            found = dict(connected_components(simhash.near_links(table, 3, groups), scratch).collect())
        assert {i: found.get(i, i) for i in expected} == expected


def test_thresholds_have_the_least_cost():
    assert simhash.allocate([[5.0, 9.0], [1.0, 2.0], [7.0, 8.0]], 0) == (2.0 + 5.0, [0, 1, -1])


def test_odd_tables(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
    rows = [(None, "a b c d"), (5, "A b c d"), (5, "A b c d"), (6, None), (7, " "), (8, "w " * 50000)]
    kept = simhash.without_near_copies(documents(spark, rows)).collect()
    assert sorted((r.doc_id is not None, r.doc_id) for r in kept) == [(False, None), (True, 6), (True, 8)]
