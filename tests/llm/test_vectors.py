"""Whitening and compression of embeddings against plain numpy versions."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from skyledger.llm.cover_tree import build, nearest, squared_distances, sums_per_entry
from skyledger.llm.spectrum import leading_components
from skyledger.llm.vector_codes import coded_embeddings, compressed_vectors, restored
from skyledger.llm.whitening import whitened_embeddings, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, x string, error int, component int"


def table(spark, rows):
    """(vec_id, embedding, label), with columns whose names clash with what operators compute."""
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)


def sample(n=700, size=20):
    """Made-up vectors in loose groups, with copies, missing labels and rows that can't be used."""
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(6)]
    rows = []
    for i in range(n):
        label = rng.randrange(6)
        vector = [c + rng.gauss(0, 0.1 + 0.02 * j) for j, c in enumerate(centres[label])]
        if rng.random() < 0.2 and rows:
            vector = rng.choice(rows)[1]
        rows.append((n - i, vector, label if rng.random() < 0.9 else None))
    odd = [None, [], [0.5] * (size - 1), [0.5] * (size - 1) + [None], [math.nan] * size, [math.inf] + [0.0] * (size - 1), [1e30] * size]
    return rows, [(10_000 + i, v, 1) for i, v in enumerate(odd)]


def save(spark, rows, folder):
    table(spark, rows).repartition(4).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_whitened_matches_eigh(spark, tmp_path):
    rows, odd = sample()
    got = whitened_embeddings(spark, save(spark, rows + odd, tmp_path)).collect()
    x = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) + 1_000_000 for i, v, _ in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 16 * len(rows)
    sign = {}
    for r in got:
        apart = n * x[r.vec_id] - sums
        k = r.component - 1
        expected = apart / n @ vectors[:, k] / np.sqrt(values[k])
        assert r.n == n and r.deviation == sum(int(a) ** 2 for a in apart)
        assert abs(abs(r.whitened) - abs(expected)) < 1e-8
        if abs(expected) > 1e-6:
            assert sign.setdefault(k, r.whitened * expected > 0) == (r.whitened * expected > 0)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_whitened_odd_tables(spark):
    assert whitened_vectors(table(spark, [])).count() == 0
    assert whitened_vectors(table(spark, sample()[1][:2])).count() == 0
    assert whitened_vectors(table(spark, [(1, [1.0, 2.0], 1)] * 3)).count() == 0
    # Two distinct vectors differ along one component only; a missing and a repeated id keep their rows.
    two = whitened_vectors(table(spark, [(None, [1.0, 2.0], 1), (1, [0.0, 0.0], 1), (1, [1.0, 2.0], None)])).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0, r.component, round(r.whitened, 9)) for r in two) == [
        (False, 1, 1, -1.0), (False, 1, 1, 1.0), (True, 0, 1, 1.0)]


def test_leading_components():
    rng = np.random.default_rng(1)
    for _ in range(60):
        size = int(rng.integers(1, 30))
        x = rng.integers(-3, 4, (int(rng.integers(1, 60)), size)).astype(float)
        a = np.cov(x.T, bias=True).reshape(size, size)
        values, vectors = leading_components(a, 16)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][: len(values)], atol=1e-11)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
        assert np.allclose(a @ vectors, vectors * values, atol=1e-10)
    values, vectors = leading_components(np.diag([2.0, 5, 5, 5, 0]), 16)
    assert np.allclose(values, [5, 5, 5, 2]) and np.allclose(vectors.T @ vectors, np.eye(4))


def lloyd(rows, parts=8, entries=16, rounds=6):
    """The plain method: every part compared with every entry in every round."""
    x = {i: np.floor(4096 * np.float32(v).astype(float)).astype(int) for i, v, _ in rows}
    x = {i: x[i] for i in sorted(x)}
    bounds = np.linspace(0, len(next(iter(x.values()))), parts + 1).astype(int)
    all_x = np.array(list(x.values()))
    codes, error, books = [], 0, []
    for a, b in zip(bounds, bounds[1:]):
        part, book = all_x[:, a:b], all_x[:entries, a:b].copy()
        near = lambda: ((part[:, None] - book[None]) ** 2).sum(axis=2)
        for _ in range(rounds):
            label = near().argmin(axis=1)
            for k in set(label.tolist()):
                book[k] = part[label == k].sum(axis=0) // (label == k).sum()
        codes.append(near().argmin(axis=1))
        error = error + near().min(axis=1)
        books.append(book)
    return {i: ("".join(f"{c[j]:02x}" for c in codes), int(error[j])) for j, i in enumerate(x)}, books


def test_codes_match_plain_lloyd(spark, tmp_path):
    rows, odd = sample()
    expected, books = lloyd(rows)
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel().tolist()).encode()).hexdigest()
    got = coded_embeddings(spark, save(spark, rows + odd, tmp_path)).collect()
    per_label = defaultdict(int)
    label = {i: k for i, _, k in rows}
    for i, (_, error) in expected.items():
        per_label[label[i]] += error
    assert {tuple(r) for r in got} == {(i, c, e, per_label[label[i]], digest) for i, (c, e) in expected.items()}
    assert len(got) == len(rows)


def test_codes_odd_tables(spark):
    codes, books = compressed_vectors(table(spark, sample()[1][:2]))
    assert codes.count() == 0 and books == []
    rows = [(None, [0.5, -0.25, 1.0], 1), (1, [0.0, 0.0, 0.0], 2), (1, [0.5, -0.25, 1.0], None)]
    codes, books = compressed_vectors(table(spark, rows))
    got = codes.collect()
    back = restored(np.array([list(r.code) for r in got]), books)
    assert sorted(map(tuple, back)) == sorted(tuple(v) for _, v, _ in rows) and {r.error for r in got} == {0}


def test_trees_settle_whole_groups():
    rng = np.random.default_rng(2)
    for points in (rng.integers(-900, 900, (3000, 5)), rng.integers(0, 3, (3000, 3)), np.zeros((50, 4), int)):
        nodes, order = build(points)
        placed, entries = points[order], np.vstack([points[:9], points[:2]])
        labels = nearest(nodes, placed, entries)
        assert sorted(order.tolist()) == list(range(len(points)))
        assert (labels == squared_distances(placed, entries).argmin(axis=1)).all()
        sums = sums_per_entry(labels, placed, len(entries))
        assert all((sums[k] == [(labels == k).sum(), *placed[labels == k].sum(axis=0)]).all() for k in range(len(entries)))
