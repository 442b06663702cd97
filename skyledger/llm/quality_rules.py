"""Quality rules: fixed rules on a text's shape, then a learned score.

The learned part is a logistic regression on hashed word, word-pair and character n-gram
frequencies. It is trained on a bounded sample of labelled documents, calibrated on
another part of that sample (Platt scaling), and applied to every document in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import NO_ID, each_row_by_itself, load_documents, shown_id, texts
from skyledger.llm.text_blocks import SPACE, TextBlock, span_hashes, text_blocks

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Documents less likely to be good than this are rejected.
MIN_PROBABILITY = 0.5
# Labelled documents the classifier is fitted on at most; those with the lowest id hashes are taken.
SAMPLE_ROWS = 2500

BUCKET_BITS = 16
FAMILIES = 3
NGRAM_BYTES = 4

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
# Bytes that continue a code point.
CONTINUES = (np.arange(256) & 0xC0) == 0x80

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the keys found more than once, and of those equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated, later


def _in_document(hashes: np.ndarray, document: np.ndarray) -> np.ndarray:
    return hashes ^ (document.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


def shape_counts(block: TextBlock, words: tuple, hashes: np.ndarray) -> np.ndarray:
    """The columns ``COUNTS`` of each document."""
    starts, ends, document = words
    data, n = block.data, block.n

    newlines = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([block.offsets[:-1], newlines + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_starts = line_starts[data[line_starts] != 10]
    limits = np.unique(np.concatenate([newlines, block.offsets[1:]]))
    line_ends = limits[np.searchsorted(limits, line_starts, side="right")]
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_document = block.document_of(line_starts)
    _, later = _repeats(_in_document(span_hashes(data, line_starts, line_ends), line_document))

    repeat_words = np.zeros(len(starts), bool)
    if len(starts) > 2:
        whole = document[2:] == document[:-2]
        windows = hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(0x1F85EBCA6B) + hashes[2:] * np.uint64(0x27D4EB2F165667C5)
        first = np.flatnonzero(whole)
        repeated = first[_repeats(_in_document(windows[first], document[first]))[0]]
        for i in range(3):
            repeat_words[repeated + i] = True
    return np.stack(
        [
            np.bincount(document, minlength=n),
            block.totals(~(SPACE[data] | CONTINUES[data])),
            block.totals(SYMBOL[data]),
            np.bincount(line_document[later], minlength=n),
            np.bincount(document[repeat_words], minlength=n),
        ]
    ).astype(np.int64)


def _grams(block: TextBlock, words: tuple, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, document) of the words, word pairs and character n-grams, each family in buckets of its own."""
    shift = np.uint64(64 - BUCKET_BITS)
    document = words[2]
    yield (hashes >> shift).astype(np.int64), document
    pair = np.flatnonzero(document[1:] == document[:-1])
    pairs = (hashes[pair] * np.uint64(3) + hashes[pair + 1]) * np.uint64(0x9E3779B97F4A7C15)
    yield (pairs >> shift).astype(np.int64) + (1 << BUCKET_BITS), document[pair]
    size = max(len(block.data) - NGRAM_BYTES + 1, 0)
    codes = np.zeros(size, np.uint32)
    for i in range(NGRAM_BYTES):
        codes |= block.data[i : i + size].astype(np.uint32) << np.uint32(8 * i)
    codes = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    owner = np.repeat(np.arange(block.n), np.diff(block.offsets))
    within = owner[:size] == owner[len(block.data) - size :]
    yield codes[within].astype(np.int64) + (2 << BUCKET_BITS), owner[:size][within]


@dataclass
class QualityModel:
    """Weights per bucket, and the calibration of their sum as a probability of good quality."""

    weights: np.ndarray
    slope: float
    offset: float

    def probabilities(self, block: TextBlock, words: tuple, hashes: np.ndarray) -> np.ndarray:
        score = np.zeros(block.n)
        for buckets, document in _grams(block, words, hashes):
            n = np.maximum(np.bincount(document, minlength=block.n), 1)
            score += np.bincount(document, self.weights[buckets], minlength=block.n) / n
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -50, 50)))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, values = [], []
        for block in text_blocks(batch.column("text")):
            words = block.words()
            own: list[list] = [[] for _ in range(block.n)]
            for bucket, document in _grams(block, words, span_hashes(block.data, *words[:2])):
                keys, counts = np.unique(document * (FAMILIES << BUCKET_BITS) + bucket, return_counts=True)
                document_of, bucket_of = np.divmod(keys, FAMILIES << BUCKET_BITS)
                shares = counts / np.maximum(np.bincount(document, minlength=block.n), 1)[document_of]
                cuts = np.searchsorted(document_of, np.arange(1, block.n))
                for i, (b, v) in enumerate(zip(np.split(bucket_of, cuts), np.split(shares, cuts))):
                    own[i].append((b, v))
            buckets += [np.concatenate([b for b, _ in x]).astype(np.int32) for x in own]
            values += [np.concatenate([v for _, v in x]).astype(np.float32) for x in own]
        yield pa.RecordBatch.from_arrays(
            [batch.column("quality"), pa.array(buckets, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
            ["quality", "buckets", "values"],
        )


def _descend(rows, columns, values, good, width, steps=150, rate=2.0, decay=1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by full-batch Adam steps, both classes weighted alike."""
    weights, bias = np.zeros(width), 0.0
    balance = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        score = np.bincount(rows, values * weights[columns], minlength=len(good)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - good) * balance
        slope = np.append(np.bincount(columns, values * error[rows], minlength=width) + decay * weights / width, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights -= move[:-1]
        bias -= move[-1]
    return weights, bias


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit and calibrate on at most ``sample_rows`` labelled documents; None if one of the two labels is absent."""
    sample = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
    )
    rows = (
        texts(docs).join(F.broadcast(sample), "doc_id").select("quality", "text")
        .mapInArrow(_feature_rows, "quality int, buckets array<int>, values array<float>")
        .toArrow()
    )
    good = rows.column("quality").to_numpy() == 1
    if good.all() or not good.any():
        return None
    buckets, values = (rows.column(c).combine_chunks() for c in ("buckets", "values"))
    sizes = np.diff(buckets.offsets.to_numpy())
    row = np.repeat(np.arange(len(good)), sizes)
    column, value = buckets.flatten().to_numpy(), values.flatten().to_numpy().astype(np.float64)
    # Every fourth document of either label is kept for the calibration.
    aside = np.zeros(len(good), bool)
    for own in (np.flatnonzero(good), np.flatnonzero(~good)):
        aside[own[::4]] = True
    fitted = ~aside[row]
    place = np.cumsum(~aside) - 1
    width = FAMILIES << BUCKET_BITS
    weights, _ = _descend(place[row[fitted]], column[fitted], value[fitted], good[~aside], width, rate=1.0)
    score = np.bincount(row, value * weights[column], minlength=len(good))[aside]
    centre, spread = score.mean(), score.std() + 1e-9
    slope, offset = _descend(
        np.arange(len(score)), np.zeros(len(score), int), (score - centre) / spread, good[aside], 1, rate=0.1, steps=400
    )
    return QualityModel(weights, float(slope[0]) / spread, float(offset - slope[0] * centre / spread))


def assess_quality(docs: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The shape counts, the rules' verdict and the learned probability of every row.

    Columns: doc_id, ``COUNTS``, base_failed, probability, kept. Null and empty texts have
    no words and fail the rules. Without a model every probability is 1 and the rules alone
    decide. Every row is judged by itself; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, probabilities = [np.zeros((len(COUNTS), 0), np.int64)], [np.zeros(0)]
            for block in text_blocks(batch.column("text")):
                words = block.words()
                hashes = span_hashes(block.data, *words[:2])
                counts.append(shape_counts(block, words, hashes))
                probabilities.append(shared.value.probabilities(block, words, hashes) if shared.value else np.ones(block.n))
            columns, probability = np.concatenate(counts, axis=1), np.concatenate(probabilities)
            n_words, repeat_words = columns[0], columns[-1]
            failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * n_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (*columns, failed, probability, ~failed & (probability >= min_probability)))],
                ["doc_id", *COUNTS, "base_failed", "probability", "kept"],
            )

    columns = ", ".join(f"{c} long" for c in COUNTS)
    return texts(docs).mapInArrow(judged, f"doc_id long, {columns}, base_failed boolean, probability double, kept boolean")


def load_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: word and repetition counts, and whether quality rules keep it."""
    docs = load_documents(spark, folder)
    judged = assess_quality(docs, train_quality_model(docs, load_labels(spark, folder)))
    return judged.select(shown_id("doc_id"), *COUNTS, "base_failed", "kept", "probability")


@each_row_by_itself
def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules and the classifier trained on ``labels``.

    Of rows that share an id, one has the id's label; each is judged by its own text.
    """
    rejected = (
        assess_quality(docs, train_quality_model(docs, labels)).where("NOT kept").select(F.col("doc_id").alias("bad_id")).distinct()
    )
    return docs.join(rejected, F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)) == rejected["bad_id"], "left_anti")
