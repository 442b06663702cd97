"""Vectorised work on many texts at once: the UTF-8 bytes of an Arrow column as numpy arrays.

A block holds whole documents, about ``BLOCK_BYTES`` of text or one longer document, so
that the arrays beside the text stay small whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x2545F4914F6CDD1D
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2 ** 64 for i < n, kept for the next block."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``, the same for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts])


@dataclass
class TextBlock:
    """Documents ``first`` to ``first + n`` of a batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and document of each run of bytes other than ASCII white space."""
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(SPACE[self.data], out=inside[:-1])
        starts = inside[:-1].copy()
        starts[1:] &= ~inside[:-2]
        ends = inside[:-1] & ~inside[1:]
        # A text's end also ends its last word.
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        joined = edges[inside[edges] & inside[edges - 1]]
        starts[joined] = True
        ends[joined - 1] = True
        first = np.flatnonzero(starts)
        return first, np.flatnonzero(ends) + 1, self.document_of(first)

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each document."""
        sums = np.concatenate([[0], np.cumsum(per_byte, dtype=np.float64 if per_byte.dtype.kind == "f" else np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def text_blocks(column: pa.Array) -> Iterator[TextBlock]:
    """Cut a string column without nulls into blocks of whole documents."""
    if len(column) == 0:
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first)
        first = last
