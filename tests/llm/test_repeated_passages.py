"""Removed bytes against a table of every 200-byte window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import repeated_passages as passages
from tests.llm.samples import documents, invented, save


def expected(rows) -> set[tuple]:
    texts = [(i, (t or "").encode()) for i, t in rows]
    times = Counter(t[p : p + 200] for _, t in texts for p in range(len(t) - 199))
    out = set()
    for i, t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for p in range(len(t) - 199):
            if times[t[p : p + 200]] > 1:
                gone[p + 1 : p + 201] = True
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        out.add((i, len(t), len(t) - len(kept), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("task_spans", [20_000, 3])
def test_removed_bytes_match_all_windows(spark, tmp_path, monkeypatch, task_spans):
    monkeypatch.setattr(passages, "TASK_SPANS", task_spans)
    monkeypatch.setattr(passages, "COMPARED_BYTES", 2000)
    rng = random.Random(9)
    rows = invented(200, seed=6)
    passage = "".join(rng.choice("abc défg") for _ in range(400))
    for i in range(40):
        a = rng.randrange(250)
        rows.append((9000 + i, f"{i} before " + passage[a : a + rng.randint(120, 400)] + f" after {i}"))
    rows += [(9900, "y" * 203), (9901, "ab" * 150 + "q"), (9902, "z" * 200), (9903, passage[:199]), (9904, "é" * 99 + "è" * 120)]
    got = passages.documents_without_repeats(spark, save(documents(spark, rows).repartition(4), tmp_path)).collect()
    assert {tuple(r) for r in got} == expected(rows)


def test_odd_tables(spark):
    assert passages.without_repeated_passages(documents(spark, [])).count() == 0
    long = " ".join(map(str, range(300)))
    rows = [(None, "only here " + long), (1, long + " x"), (1, long + " x"), (2, None), (3, "short")]
    got = passages.without_repeated_passages(documents(spark, rows)).collect()
    assert {(r.text, r.n_chars) for r in got} == {(None, None), ("", 0), ("only here ", 10), ("short", 5)} and len(got) == 5
