"""Benchmark passages against a brute-force search."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from skyledger.llm import decontamination
from skyledger.llm.decontamination import benchmark_hits, contaminated_documents, without_benchmark
from tests.llm.samples import documents, invented, save

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

UPPER = {b: a for a, b in LOWER.items()}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(rows, items, window=10):
    out, grams = [], []
    for item_id, passage in items:
        whole = words(passage)
        n = min(window, len(whole))
        grams.append((str(item_id), n, {tuple(whole[i : i + n]) for i in range(len(whole) - n + 1)} if whole else set()))
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for item_id, n, known in grams:
            for i in range(len(own) - n + 1) if known else ():
                if tuple(own[i : i + n]) in known:
                    hit |= set(range(i, i + n))
                    found.add(item_id)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(own), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=repr)


def sample():
    """Made-up documents, and items that quote them, repeat one another or are very short."""
    rng = random.Random(5)
    rows = invented(150, seed=4) + [(None, "Ünder ÉCOLE école"), (None, None), (1, "a b c"), (1, "one-two THREE")]
    long = [t for _, t in rows if t and len(words(t)) > 30]
    items = [(i, " / ".join(words(rng.choice(long))[5:25]).translate(UPPER)) for i in range(20)]
    items += [(30, items[0][1]), (31, "One two"), (32, ""), (33, None), (34, "école")]
    return rows, items


def test_hits_match_brute_force(spark, tmp_path, monkeypatch):
    rows, items = sample()
    folder = save(documents(spark, rows).repartition(5), tmp_path)
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    expected = brute_force(rows, items)
    assert sum(r[5] for r in expected) > 20
    assert sorted(map(tuple, contaminated_documents(spark, folder).collect()), key=repr) == expected
    # The same with a benchmark that is too large to be broadcast at once.
    monkeypatch.setattr(decontamination, "GRAM_BYTES", 4000)
    assert sorted(map(tuple, contaminated_documents(spark, folder).collect()), key=repr) == expected


def test_passages_are_cut_out(spark):
    quote = "The quick brown fox jumps over the lazy dog, then sleeps"
    rows = [(1, f"(Before) it: {quote.upper()}! And after."), (1, "nothing  to see"), (None, None), (2, quote), (None, "")]
    items = spark.createDataFrame([(7, quote)], "item_id long, text string")
    kept = {(r.doc_id, r.text, r.label) for r in without_benchmark(documents(spark, rows), items).collect()}
    assert kept == {(1, "(Before) it: And after.", "x"), (1, "nothing  to see", "x"), (None, None, "x"), (2, "", "x"), (None, "", "x")}
    whole = without_benchmark(documents(spark, rows), items, whole=True)
    assert sorted((r.text for r in whole.collect()), key=str) == ["", None, "nothing  to see"]
    clean = without_benchmark(documents(spark, rows), items.limit(0))
    assert {(r.doc_id, r.text) for r in clean.collect()} == set(rows)


def test_odd_tables(spark):
    items = spark.createDataFrame([(7, "a"), (8, "a")], "item_id long, text string")
    assert benchmark_hits(documents(spark, []), items).count() == 0
    docs = documents(spark, [(1, "A a " * 3000 + "b")]).withColumns({"row": F.lit(1), "words": F.lit(2), "gram": F.lit(3)})
    (row,) = benchmark_hits(docs, items).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (6001, 6000, ["7", "8"])
