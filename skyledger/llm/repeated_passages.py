"""Removal of long byte strings that stand more than once in a corpus.

Every byte covered by a ``WINDOW``-byte string that also starts elsewhere is removed, as
de-duplication over a suffix array does. Instead of sorting all suffixes, each window is
filed under its least ``GRAM``-byte hash, its anchor: equal windows have equal anchors, and
the neighbouring windows under one anchor form a run. Four steps, each on less data:

1. one row per run (about one per 80 bytes), sorted by anchor; runs without a neighbour of
   the same anchor leave;
2. the others are counted by a hash of all the bytes they span; runs spanning equal bytes
   are repeated as a whole;
3. one run of each span whose anchor also has other spans is compared window by window with
   those: within one task for an anchor with up to ``TASK_SPANS`` spans, else as rows;
4. the removed bytes are merged into spans per document.

Sorting and counting spread a passage over tasks by its share of all rows, so one found in a
third of all documents holds up no single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import (
    NO_ID,
    each_row_by_itself,
    load_documents,
    shown_id,
    texts,
    with_given_ids,
    with_own_ids,
)
from skyledger.llm.text_blocks import TextBlock, span_hashes, text_blocks
from skyledger.plans.workspace import ScratchTables

WINDOW = 200
GRAM = 40
# Different spans under one anchor that one task compares at most.
TASK_SPANS = 20_000
# Bytes of spans compared at once.
COMPARED_BYTES = 8 << 20


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    table = padded.reshape(rows, width)
    left = np.minimum.accumulate(table, axis=1).ravel()
    right = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def anchored_runs(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each run of neighbouring windows with the same anchor."""
    n = len(block.data)
    if n < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n - GRAM + 1)
    grams = span_hashes(block.data, at, at + GRAM)
    least = _sliding_minimum(grams, WINDOW - GRAM + 1)
    room = np.repeat(block.offsets[1:], np.diff(block.offsets))[: len(least)] - np.arange(len(least))
    fits = room >= WINDOW
    # A run ends where the anchor's value changes or its place leaves the window.
    begins = fits.copy()
    begins[1:] &= ~fits[:-1] | (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1])
    first = np.flatnonzero(begins)
    stops = np.flatnonzero(begins | ~fits)
    after = np.append(stops, len(least))[np.searchsorted(stops, first, side="right")]
    return least[first].view(np.int64), first, after - first


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column("text")):
            anchor, first, count = anchored_runs(block)
            span = span_hashes(block.data, first, first + count - 1 + WINDOW).view(np.int64)
            document = block.document_of(first)
            columns = (anchor, span, ids[block.first + document], first - block.offsets[document], count.astype(np.int32))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "span", "doc_id", "start", "windows"])


def _neighboured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs without those whose anchor stands alone; the ends of a batch always stay."""
    for batch in batches:
        anchor = batch.column("anchor").to_numpy(zero_copy_only=False)
        same = anchor[1:] == anchor[:-1]
        yield batch.filter(pa.array(np.append(True, same) | np.append(same, True))) if len(anchor) else batch


def _windows_of(data: np.ndarray, at: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run, place within the run and hash of each of the ``count`` windows that start at ``at``."""
    run = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    first = at[run] + within
    return run, within, span_hashes(data, first, first + WINDOW)


ROWS = ["anchor", "doc_id", "start", "windows", "bytes", "window"]


def _span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each run to compare, or one row per window where its anchor has too many spans for one task."""
    for batch in batches:
        runs = batch.column("runs")
        offsets, flat = runs.offsets.to_numpy(), runs.flatten()
        anchor, start, windows, many = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("anchor", "start", "windows", "many"))
        offsets = offsets - offsets[0]
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column("text")):
            own = slice(offsets[block.first], offsets[block.first + block.n])
            document = np.repeat(np.arange(block.n), np.diff(offsets[block.first : block.first + block.n + 1]))
            key, place, count, split = anchor[own], start[own], windows[own].astype(np.int64), many[own].astype(bool)
            owner, at = ids[block.first + document], block.offsets[document] + place
            text = block.data.tobytes()
            whole = [text[a : a + n - 1 + WINDOW] for a, n in zip(at[~split].tolist(), count[~split].tolist())]
            run, within, hashes = _windows_of(block.data, at[split], count[split])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(key[~split], key[split][run])),
                    pa.array(np.append(owner[~split], owner[split][run])),
                    pa.array(np.append(place[~split], place[split][run] + within)),
                    pa.array(np.append(count[~split], np.ones(len(run), np.int64)).astype(np.int32)),
                    pa.concat_arrays([pa.array(whole, pa.binary()), pa.nulls(len(run), pa.binary())]),
                    pa.concat_arrays([pa.nulls(len(whole), pa.int64()), pa.array(hashes.view(np.int64))]),
                ],
                ROWS,
            )


def _compared(table: pa.Table) -> pa.RecordBatch:
    """(doc_id, start, end) of what the runs of a few anchors share."""
    anchor, doc_id, start, windows = (table.column(c).to_numpy() for c in ROWS[:4])
    spans = table.column("bytes").to_pylist()
    at = np.cumsum([0, *map(len, spans)])[:-1]
    run, within, hashes = _windows_of(np.frombuffer(b"".join(spans), np.uint8), at, windows.astype(np.int64))
    hashes ^= anchor.view(np.uint64)[run]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    found = np.zeros(len(hashes), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    # Neighbouring windows of a run make one span.
    joined = np.append(False, found[:-1]) & (within > 0)
    first = np.flatnonzero(found & ~joined)
    last = np.flatnonzero(found & ~np.append((found & joined)[1:], False))
    columns = (doc_id[run[first]], start[run[first]] + within[first], start[run[last]] + within[last] + WINDOW)
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc_id", "start", "end"])


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare runs sorted by anchor, some whole anchors at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("bytes").nbytes
        if size < COMPARED_BYTES:
            continue
        table = pa.Table.from_batches(held)
        anchor = table.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1]))
        if cut:
            yield _compared(table.slice(0, cut))
        held = table.slice(cut).combine_chunks().to_batches()
        size = sum(b.column("bytes").nbytes for b in held)
    if held:
        yield _compared(pa.Table.from_batches(held))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping and touching spans of each document."""
    for batch in batches:
        spans = []
        for own in batch.column("found"):
            starts = own.values.field("start").to_numpy(zero_copy_only=False)
            ends = own.values.field("end").to_numpy(zero_copy_only=False)
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], np.maximum.accumulate(ends[order])
            gap = np.flatnonzero(starts[1:] > ends[:-1])
            first, last = np.append(0, gap + 1), np.append(gap, len(ends) - 1)
            spans.append(np.stack([starts[first], ends[last]], axis=1).ravel())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(pa.int64()))], ["doc_id", "spans"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every document with repeated passages.

    ``spans`` lists start and end of each maximal run of removed bytes in turn, as offsets
    into the UTF-8 text. Matches never cross documents; every occurrence is removed, the
    first included. Texts under ``WINDOW`` bytes, empty and null texts lose nothing. Ids have
    to be unique.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        source = texts(docs)
        parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        columns = "anchor long, span long, doc_id long, start long, windows int"
        order = ["anchor", "span", "doc_id", "start"]
        runs = scratch.save(
            source.mapInArrow(_run_rows, columns)
            .repartitionByRange(parts, *order)
            .sortWithinPartitions(*order)
            .mapInArrow(_neighboured, columns),
            "runs",
        )
        spans = scratch.save(
            runs.groupBy("anchor", "span").agg(
                F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("run")
            ),
            "spans",
        )
        whole = runs.join(spans.where("copies > 1").select("anchor", "span"), ["anchor", "span"]).select(
            "doc_id", "start", (F.col("start") + F.col("windows") - 1 + WINDOW).alias("end")
        )
        varied = spans.groupBy("anchor").count().where("count > 1")
        cut = (
            spans.join(varied.select("anchor", (F.col("count") > TASK_SPANS).cast("int").alias("many")), "anchor")
            .groupBy("run.doc_id")
            .agg(F.collect_list(F.struct("anchor", "run.start", "run.windows", "many")).alias("runs"))
        )
        compared = scratch.save(
            source.join(cut, "doc_id").mapInArrow(
                _span_rows, "anchor long, doc_id long, start long, windows int, bytes binary, window long"
            ),
            "compared",
        )
        few = (
            compared.where("bytes IS NOT NULL").repartition(parts, "anchor").sortWithinPartitions("anchor")
            .mapInArrow(_compare_runs, "doc_id long, start long, end long")
        )
        windows = compared.where("window IS NOT NULL").select("anchor", "window", "doc_id", "start")
        again = windows.groupBy("anchor", "window").count().where("count > 1").select("anchor", "window")
        many = windows.join(again, ["anchor", "window"], "left_semi").select(
            "doc_id", "start", (F.col("start") + WINDOW).alias("end")
        )
        single = few.unionByName(many)
        found = whole.unionByName(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
        return scratch.keep(found.mapInArrow(_merged, "doc_id long, spans array<long>"), "repeated-spans")


def without_spans(text: bytes, spans: list[int] | None) -> bytes:
    """``text`` without the bytes of ``spans`` (start, end, start, end ...)."""
    if not spans:
        return text
    bounds = [0, *spans, len(text)]
    return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            text = text.as_buffer().to_pybytes()
            kept = without_spans(text, spans)
            rows.append((len(text), len(text) - len(kept), len(spans or ()) // 2, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its size, what repeated passages take from it, and the digest of the rest."""
    docs, names = with_own_ids(load_documents(spark, folder))
    marked = texts(docs).join(repeated_spans(docs), "doc_id", "left")
    out = marked.mapInArrow(_digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return with_given_ids(out.select(shown_id("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256"), names, "doc_id")


@each_row_by_itself
def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` counted anew.

    Bytes of a character that was cut in two go as well. A document left without text stays, empty.
    """
    spans = repeated_spans(docs).select(F.col("doc_id").alias("spans_id"), "spans")

    @F.pandas_udf("string")
    def kept(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [t if s is None else without_spans(t.encode(), s.tolist()).decode(errors="ignore") for t, s in zip(text, spans)],
            dtype=object,
        )

    joined = docs.join(spans, F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)) == spans["spans_id"], "left")
    cut = joined.select(*(kept(docs["text"], spans["spans"]).alias("text") if c == "text" else docs[c] for c in docs.columns))
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut
