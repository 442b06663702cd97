"""Cutting texts where a byte-level BPE tokenizer always cuts, and encoding what lies between.

Such tokenizers join a single space to the word behind it and never merge across the cut
before it. A text's pre-tokens are therefore the stretches from one such space to the next,
and its ids are those of its pre-tokens in turn. Where the cut isn't certain, before other
white space, bytes that may begin some, or a special token, the stretch goes on.

A run of letters also always ends before the punctuation of sentences, and a single line
feed before a letter. Cutting there too leaves far fewer distinct stretches to encode.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from skyledger.llm.text_blocks import TextBlock, span_hashes

CERTAIN = np.ones(256, bool)
CERTAIN[[*range(9, 14), *range(28, 33), ord("<"), 0x85, 0xC2, 0xE1, 0xE2, 0xE3]] = False
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[list(b'!"(),.:;?')] = True
# Second bytes of the letters from U+00C0 to U+00FF, whose first byte is 0xC3.
LATIN = np.zeros(256, bool)
LATIN[0x80:0xC0] = True
LATIN[[0x97, 0xB7]] = False


def pretokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens of all documents of a block."""
    data = block.data
    cuts = np.zeros(len(data) + 1, bool)
    cuts[:-2] = (data[:-1] == 32) & CERTAIN[data[1:]]
    # A space that ends a text isn't followed by the next text's first byte.
    cuts[np.maximum(block.offsets[1:] - 1, 0)] = False
    letter = LETTER[data]
    ends = letter.copy()
    ends[1:] |= LATIN[data[1:]] & (data[:-1] == 0xC3)
    cuts[1:-1] |= ends[:-1] & PUNCTUATION[data[1:]]
    cuts[2:-1] |= (data[1:-1] == 10) & letter[2:] & (data[:-2] > 32) & (data[:-2] < 127)
    cuts[block.offsets] = True
    starts = np.flatnonzero(cuts[:-1])
    return starts, np.append(starts[1:], len(data))[: len(starts)]


def pretoken_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = pretokens(block)
    return starts, ends, span_hashes(block.data, starts, ends)


class Encoder:
    """A tokenizer file, opened once per process, that remembers no text."""

    _open: dict[str, Tokenizer] = {}

    def __init__(self, path: str):
        self.path = path

    def encode(self, texts: list[str]) -> list[list[int]]:
        if self.path not in self._open:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._open[self.path] = Tokenizer.from_file(self.path)
        return [e.ids for e in self._open[self.path].encode_batch_fast(texts, add_special_tokens=False)]


def tokenizer_file(name: str) -> str:
    """``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
