"""Packing keeps every unit, respects the permitted lengths and leaves little padding."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import packing
from skyledger.llm.pretokens import tokenizer_file
from tests.llm.samples import documents, save

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


def length(text: str | None) -> int:
    return len(Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids) + 1


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=80))
def test_every_piece_once_and_sequences_fit(lengths):
    packed = packing.pack(lengths, [16, 32, 64])
    assert sorted(i for _, own in packed for i in own) == list(range(len(lengths)))
    for capacity, own in packed:
        used = sum(lengths[i] for i in own)
        assert capacity == min(c for c in (16, 32, 64) if c >= used)


def test_new_sequences_take_the_length_that_fills_best():
    assert packing.best_capacity([1, 1, 20], 12, [16, 32, 64]) == 32
    assert packing.best_capacity([], 12, [16, 32, 64]) == 16


def test_documents_are_covered_without_overlap(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counted = packing.token_lengths(docs, TOKENIZER).cache()
    lengths = {r.doc_id: r.length for r in counted.collect()}
    sequences = packing.packed_sequences(counted, shard_pieces=300).collect()
    pieces = sorted((p.doc_id, p.start, p.length) for s in sequences for p in s.pieces)
    ends = dict.fromkeys(lengths, 0)
    for doc_id, start, length in pieces:
        assert ends[doc_id] == start
        ends[doc_id] += length
    assert ends == lengths
    assert sum(s.used for s in sequences) > 0.97 * sum(s.capacity for s in sequences)


def test_sequences_hold_tokens(spark, tmp_path):
    """A text of more bytes than the longest sequence has units stays whole if its tokens fit."""
    rows = [(1, "the house " * 2000), (2, "1 x " * 7500)]
    sequences = packing.packed_documents(spark, save(documents(spark, rows), tmp_path)).collect()
    pieces = sorted((p.doc_id, p.start, p.length) for s in sequences for p in s.pieces)
    assert len(rows[0][1]) > 8192 > length(rows[0][1])
    assert pieces[0] == (1, 0, length(rows[0][1]))
    assert len(pieces) > 2 and sum(n for i, _, n in pieces if i == 2) == length(rows[1][1]) > 8192


def test_odd_tables(spark):
    assert packing.packed_sequences(packing.token_lengths(documents(spark, []), TOKENIZER)).count() == 0
    rows = [(None, "abc"), (1, None), (1, None), (2, "x" * 30000)]
    sequences = packing.packed_sequences(packing.token_lengths(documents(spark, rows), TOKENIZER)).collect()
    assert sum(s.used for s in sequences) == sum(length(text) for _, text in rows)
    assert None in {p.doc_id for s in sequences for p in s.pieces}
