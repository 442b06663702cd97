"""Line de-duplication across documents by range-partitioned hashes.

Lines are reduced to 128-bit hashes of their normalised form, range-partitioned by
(hash, document, position) and sorted, so that a stream over each partition sees the
first document of every repeated line before all others. A very common line spreads over
as many partitions as its share of all lines; a run that may have begun in an earlier
partition is settled afterwards from one summary row per end of a partition. What comes
back is a compressed bitmap per document, never text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import load_documents, shown_id, texts, with_given_ids, with_own_ids
from skyledger.plans.workspace import ScratchTables

SPACES = b" \t\n\r\x0b\x0c"
# Shorter keys (in code points) are never duplicates.
MIN_CHARS = 10

LINES = "high long, low long, doc_id long, position int"
EVENTS = "kind int, high long, low long, doc_id long, position int"
# A dropped line; a line whose run may have begun in an earlier partition; the first document of such a run.
DROPPED, PENDING, FIRST = 0, 1, 2


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, ids, positions = [], [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            for position, line in enumerate(text.as_buffer().to_pybytes().split(b"\n")):
                key = line.strip(SPACES).lower()
                if len(key) >= MIN_CHARS and (len(key) >= 4 * MIN_CHARS or len(key.decode()) >= MIN_CHARS):
                    hashes.append(xxhash.xxh3_128_digest(key))
                    ids.append(doc_id)
                    positions.append(position)
        parts = np.frombuffer(b"".join(hashes), ">i8").astype("i8").reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts[:, 0]), pa.array(parts[:, 1]), pa.array(ids, pa.int64()), pa.array(positions, pa.int32())],
            ["high", "low", "doc_id", "position"],
        )


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition; ``run`` is the hash and first document of the run being read."""
    run, in_head, head = None, True, None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        high, low, doc_id, position = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        starts = np.empty(len(high), bool)
        starts[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        starts[0] = run is None or (high[0], low[0]) != run[:2]
        if head is None:
            head = (high[0], low[0], doc_id[0])
        elif starts[0]:
            in_head = False
        run_of_row = np.cumsum(starts)
        first_docs = np.concatenate([[run[2] if run else 0], doc_id[starts]])
        first = first_docs[run_of_row]
        pending = np.zeros(len(high), bool)
        if in_head:
            pending = run_of_row == run_of_row[0]
            in_head = bool(pending.all())
        chosen = pending | (doc_id != first)
        run = (high[-1], low[-1], first[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(pending, PENDING, DROPPED)[chosen].astype("i4"))]
            + [pa.array(x[chosen]) for x in (high, low, doc_id, position)],
            ["kind", "high", "low", "doc_id", "position"],
        )
    if run:
        ends = np.array([head, run])
        yield pa.RecordBatch.from_arrays(
            [pa.array([FIRST] * 2, pa.int32()), *(pa.array(ends[:, i], pa.int64()) for i in range(3)), pa.nulls(2, pa.int32())],
            ["kind", "high", "low", "doc_id", "position"],
        )


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for positions in batch.column("positions"):
            dropped = positions.values.to_numpy()
            keep = np.ones((dropped.max() // 8 + 1) * 8, bool)
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(maps, pa.binary())], ["doc_id", "keep_bitmap"])


def repeated_line_bitmaps(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_bitmap) of every document that loses lines.

    A line's key is the line without ASCII white space at both ends and with A-Z in lower
    case. A key of at least ten characters found in several documents stays in the one
    with the smallest id only. Bit i (highest bit first) of the zlib-compressed bitmap is 1
    if line i stays; lines beyond its end stay, and so do all lines of documents without a
    row. Ids have to be unique. An empty table gives no rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["high", "low", "doc_id", "position"]
    with ScratchTables(spark) as scratch:
        lines = scratch.save(texts(docs).mapInArrow(_line_hashes, LINES), "lines")
        events = scratch.save(
            lines.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_later_lines, EVENTS),
            "events",
        )
        # At most two rows per partition.
        firsts = (
            events.where(F.col("kind") == FIRST).groupBy("high", "low").agg(F.min("doc_id").alias("first_id"))
        )
        settled = (
            events.where(F.col("kind") == PENDING)
            .join(F.broadcast(firsts), ["high", "low"])
            .where("doc_id != first_id")
            .select("doc_id", "position")
        )
        dropped = events.where(F.col("kind") == DROPPED).select("doc_id", "position").unionByName(settled)
        per_document = dropped.groupBy("doc_id").agg(F.collect_list("position").alias("positions"))
        return scratch.keep(per_document.mapInArrow(_bitmaps, "doc_id long, keep_bitmap binary"), "line-bitmaps")


def kept_lines(text: bytes, keep_bitmap: bytes | None) -> tuple[list[bytes], int]:
    """The lines of ``text`` that stay, and how many lines it had."""
    lines = text.split(b"\n")
    if keep_bitmap is None:
        return lines, len(lines)
    keep = np.unpackbits(np.frombuffer(zlib.decompress(keep_bitmap), np.uint8))[: len(lines)].tolist()
    return [line for line, stays in zip(lines, keep) if stays] + lines[len(keep) :], len(lines)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, dropped, digests = [], [], []
        for text, keep_bitmap in zip(batch.column("text"), batch.column("keep_bitmap").to_pylist()):
            kept, n_lines = kept_lines(text.as_buffer().to_pybytes(), keep_bitmap)
            counts.append(n_lines)
            dropped.append(n_lines - len(kept))
            digests.append(hashlib.sha256(b"\n".join(kept)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digests, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
        )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its lines, how many repeat earlier documents, and the digest of the rest."""
    docs, names = with_own_ids(load_documents(spark, folder))
    # The bitmaps grow with the corpus, so they are never broadcast, not even where they would still fit.
    marked = texts(docs).join(repeated_line_bitmaps(docs).hint("merge"), "doc_id", "left")
    out = marked.mapInArrow(_digests, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
    return with_given_ids(out.select(shown_id("doc_id"), "n_lines", "n_dropped", "kept_sha256"), names, "doc_id")
