"""Values per word for a corpus with an open vocabulary.

Words are known by 64-bit hashes. The most frequent ones, a fixed number however large the
corpus, go to every task as sorted arrays and settle nearly all occurrences on the spot; the
others leave the task as rows and meet the full table in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words whose values every task holds, about.
FREQUENT_WORDS = 1 << 19
# Words are ranked by frequency in steps of 4 %; within a step, their hashes decide.
STEPS_PER_DOUBLING = 16


def hash_counts(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all arrays and how often each occurs."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)


def most_frequent(words: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows of ``words``, those of greatest ``n``.

    Only the number of words per step of frequency is gathered, a few hundred rows for any
    corpus; the words themselves are then filtered where they are, not sorted.
    """
    step = F.floor(F.log2("n") * STEPS_PER_DOUBLING)
    left = limit
    for edge, size in sorted(words.groupBy(step).count().collect(), reverse=True):
        if size > left:
            share = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(left / size * (1 << 30))
            return words.where((step > edge) | ((step == edge) & share))
        left -= size
    return words


class Frequent:
    """Columns of the most frequent words of a written table, looked up by hash."""

    def __init__(self, words: DataFrame, columns: list[str], limit: int = FREQUENT_WORDS):
        rows = most_frequent(words, limit).select("word", *columns).toArrow()
        keys = rows.column("word").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        # One more entry stands for every absent word.
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.columns = {c: np.append(rows.column(c).to_numpy()[order], 0) for c in columns}

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash in the columns, and whether it is there at all."""
        place = np.searchsorted(self.keys[:-1], hashes)
        found = (self.keys[place] == hashes) & (place < len(self.keys) - 1)
        return np.where(found, place, len(self.keys) - 1), found


def batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def with_row(docs: DataFrame) -> DataFrame:
    """Number the rows of a scan, so that what one task makes of a row can be put together again."""
    return docs.withColumn("row", F.monotonically_increasing_id())


Batches = Iterator[pa.RecordBatch]


def in_slices(batches: Batches, n: int) -> Batches:
    """The same rows in batches of at most ``n``, so that what is made of one takes little memory."""
    for rows in batches:
        for first in range(0, rows.num_rows, n):
            yield rows.slice(first, n)
