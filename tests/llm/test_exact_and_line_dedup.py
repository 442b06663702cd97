"""Exact and line de-duplication against brute-force versions."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from skyledger.llm.exact_dedup import exact_duplicates, repeated_texts, without_copies
from skyledger.llm.line_dedup import deduplicated_lines, repeated_line_bitmaps
from tests.llm.samples import documents, invented, save

SPACES = " \t\n\r\x0b\x0c"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_copies(rows):
    groups = defaultdict(list)
    plain = {i: "".join(c for c in t or "" if c not in SPACES) for i, t in rows}
    for i, t in rows:
        groups[plain[i]].append((-len(t or ""), i))
    return {
        (i, min(groups[plain[i]])[1], len(groups[plain[i]]), min(groups[plain[i]])[1] == i, sha(plain[i]))
        for i, _ in rows
    }


def expected_lines(rows):
    first, found = {}, defaultdict(set)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = {i: [line.strip(SPACES).translate(lower) for line in (t or "").split("\n")] for i, t in rows}
    for i, own in keys.items():
        for key in own:
            found[key].add(i)
            first[key] = min(first.get(key, i), i)
    out = set()
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x, k in zip(lines, keys[i]) if len(k) < 10 or first[k] == i]
        out.add((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return out


def test_copies_match_brute_force(spark, tmp_path):
    rows = invented(300)
    got = exact_duplicates(spark, save(documents(spark, rows).repartition(5), tmp_path)).collect()
    assert {tuple(r) for r in got} == expected_copies(rows) and len(got) == len(rows)


def test_copies_odd_tables(spark):
    assert repeated_texts(documents(spark, [])).count() == 0
    rows = [(None, "a b"), (None, "ab"), (2, "ab"), (2, "ab"), (3, None), (4, "")]
    kept = without_copies(documents(spark, rows)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept) == [(False, 3, None), (True, 0, "a b")]
    assert "label" in kept[0]


def test_lines_match_brute_force(spark, tmp_path):
    rows = invented(300, seed=2)
    got = deduplicated_lines(spark, save(documents(spark, rows).repartition(5), tmp_path)).collect()
    assert {tuple(r) for r in got} == expected_lines(rows) and len(got) == len(rows)


def test_a_line_found_everywhere_spans_partitions(spark, tmp_path):
    rows = [(i, "The same line again\nown line number %d\nTHE SAME LINE AGAIN " % i) for i in range(2000)]
    got = deduplicated_lines(spark, save(documents(spark, rows).repartition(7), tmp_path)).collect()
    assert {(r.doc_id, r.n_dropped) for r in got} == {(i, 2 if i else 0) for i in range(2000)}


def test_lines_odd_tables(spark):
    assert repeated_line_bitmaps(documents(spark, [])).count() == 0
    rows = [(None, "a longer line"), (1, "a longer line"), (1, "a longer line"), (2, None)]
    assert {r.doc_id for r in repeated_line_bitmaps(documents(spark, rows)).collect()} == {1}
