"""Compression of embeddings to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds over every vector. Blocks of vectors are put into
cover trees once, a tree per part, and written as a table; each round reads the trees, gives
whole subtrees to an entry where the triangle inequality settles it, and compares point by
point only where it doesn't. A round brings back sums per entry, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.cover_tree import NODE, build, nearest, squared_distances, sums_per_entry
from skyledger.llm.lexicon import in_slices
from skyledger.llm.vectors import integer_vectors, load_embeddings, matrix, summed
from skyledger.plans.workspace import ScratchTables

PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Components are worked on as whole multiples of one part in so many.
STEPS = 4096
# Vectors per tree.
BLOCK = 8192

# Codebooks: for each part of the vectors, its entries as rows.
Codebooks = list[np.ndarray]


def _planted(columns: list[str], bounds: np.ndarray):
    """Turn vectors into one row per block: ``columns`` as lists, and per part a tree, its order and its points."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_slices(batches, BLOCK):
            if rows.num_rows == 0:
                continue
            x = matrix(rows.column("x"), bounds[-1])
            trees = []
            for start, end in zip(bounds, bounds[1:]):
                nodes, order = build(x[:, start:end])
                trees.append(
                    {"nodes": nodes.tobytes(), "order": order.astype("i4").tobytes(), "points": x[order, start:end].astype("i4").tobytes()}
                )
            carried = [pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(c)) for c in columns]
            kind = pa.list_(pa.struct([(name, pa.binary()) for name in ("nodes", "order", "points")]))
            yield pa.RecordBatch.from_arrays([*carried, pa.array([trees], kind)], [*columns, "trees"])

    return blocks


def _trees(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(row of the batch, nodes, order, points) of every tree, part by part."""
    for row, trees in enumerate(batch.column("trees")):
        for tree in trees:
            nodes, order, points = (tree[name].as_buffer() for name in ("nodes", "order", "points"))
            order = np.frombuffer(order, "i4")
            yield row, np.frombuffer(nodes, NODE), order, np.frombuffer(points, "i4").reshape(len(order), -1).astype(np.int64)


def _round(blocks: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Each entry moved to the mean of the parts nearest to it; unused entries stay."""
    entries, width = len(codebooks[0]), max(c.shape[1] for c in codebooks)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((len(codebooks), entries, 1 + width), np.int64)
        for i, (_, nodes, _, points) in enumerate(_trees(batch)):
            book = codebooks[i % len(codebooks)]
            own = sums_per_entry(nearest(nodes, points, book), points, entries)
            out[i % len(codebooks), :, : own.shape[1]] += own
        return out

    total = summed(blocks, sums, (len(codebooks), entries, 1 + width), np.int64)
    moved = []
    for book, own in zip(codebooks, total):
        used = own[:, :1] > 0
        moved.append(np.where(used, own[:, 1 : 1 + book.shape[1]] // np.maximum(own[:, :1], 1), book))
    return moved


def _coded(columns: list[str], codebooks: Codebooks):
    """Blocks back to rows: ``columns``, the code of each vector and its squared error."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes: list[np.ndarray] = []
            errors: list[np.ndarray] = []
            for i, (row, nodes, order, points) in enumerate(_trees(batch)):
                part = i % len(codebooks)
                if part == 0:
                    codes.append(np.empty((len(order), len(codebooks)), np.uint8))
                    errors.append(np.zeros(len(order), np.int64))
                labels = nearest(nodes, points, codebooks[part])
                codes[row][order, part] = labels
                apart = points - codebooks[part][labels]
                errors[row][order] += (apart * apart).sum(axis=1)
            if codes:
                flat = [batch.column(c).flatten() for c in columns]
                code = pa.array([c.tobytes() for block in codes for c in block], pa.binary())
                yield pa.RecordBatch.from_arrays([*flat, code, pa.array(np.concatenate(errors))], [*columns, "code", "error"])

    return rows


def compressed_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, columns: tuple[str, ...] = ("vec_id",)
) -> tuple[DataFrame, Codebooks]:
    """``columns``, ``code`` and ``error`` of every usable row of ``vectors``, and the codebooks.

    ``code`` has a byte per part, the number of the nearest entry (at most 256 entries), and
    ``error`` is the squared distance between the vector and what the code stands for, both in
    multiples of 1 / ``STEPS``. Codebooks start as the vectors of the smallest ids, fewer if
    there are fewer; of equally near entries the first is taken. Vectors whose length isn't a
    multiple of ``parts`` are cut into parts of nearly equal length. Rows with a null vector,
    null or non-finite components or an unusual length are left out (see
    :func:`integer_vectors`); a table without usable rows gives no rows and no codebooks. Rows
    with equal or missing ids are coded each by itself.
    """
    with ScratchTables(vectors.sparkSession) as scratch:
        whole, size = integer_vectors(vectors, list(columns), lambda c: F.floor(c * STEPS), scratch)
        types = {f.name: f.dataType.simpleString() for f in whole.schema}
        plain = ", ".join(f"`{c}` {types[c]}" for c in columns)
        lists = ", ".join(f"`{c}` array<{types[c]}>" for c in columns)
        coded = f"{plain}, code binary, error long"
        first = np.array([r.x for r in whole.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).collect()])
        if not len(first):
            return vectors.sparkSession.createDataFrame([], coded), []
        bounds = np.linspace(0, size, min(parts, size) + 1).astype(int)
        blocks = scratch.save(
            whole.mapInArrow(
                _planted(list(columns), bounds), f"{lists}, trees array<struct<nodes: binary, order: binary, points: binary>>"
            ),
            "trees",
        )
        codebooks = [first[:, start:end] for start, end in zip(bounds, bounds[1:])]
        for _ in range(rounds):
            codebooks = _round(blocks, codebooks)
        return scratch.keep(blocks.mapInArrow(_coded(list(columns), codebooks), coded), "codes"), codebooks


def restored(codes: np.ndarray, codebooks: Codebooks) -> np.ndarray:
    """The vectors that ``codes``, a row of bytes each, stand for."""
    return np.hstack([book[codes[:, part]] for part, book in enumerate(codebooks)]) / STEPS


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding of the folder its code and error, the error of its label, and a digest of the codebooks."""
    codes, codebooks = compressed_vectors(load_embeddings(spark, folder), columns=("vec_id", "label"))
    digest = hashlib.sha256(",".join(str(v) for book in codebooks for v in book.ravel().tolist()).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
