"""Token counts and token files against the tokenizer library."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import lexicon, token_counts, token_files
from skyledger.llm.documents import load_documents
from skyledger.llm.lexicon import most_frequent
from skyledger.llm.pretokens import tokenizer_file
from tests.llm.samples import documents, invented, save

ODD = [
    "", " ", "  ", " a", "a ", "a  b", "a \n b", "a\n\nb", "a  b", "a  b", "a   b", "a　 b 　 ", "it's we'll  'x",
    "x<|endoftext|>y", "x  <|endoftext|> y", "x <|endoftext|>", "\x1c a \x1d\x1eb \x85 c", "漢字 かな 🙂 é", "a\tb \tc\r\n d", "1 22 a1 $5 !? ...", "x" * 5000,
    "Yes.\nNo,\n\nwell.\n", "\nStart", "\n", "é.\nÀ", "a×.b÷,c", "don't. 'S.' we'Ll;", "(a)(b),c.d?!e", "a.\n", "x<|endoftext|>.\ny", "¡Así!\nß:\tq",
]


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    own = [(i, t) for i, (t,) in enumerate(load_documents(spark, sf0001).select("text").collect())]
    return own + [(1000 + i, t) for i, t in enumerate(ODD)] + [(5000 + i, t) for i, t in invented(100, seed=8)]


@pytest.fixture(scope="module")
def expected(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}


@pytest.mark.parametrize("frequent", [lexicon.FREQUENT_WORDS, 50])
def test_counts_equal_the_library(spark, tmp_path, monkeypatch, rows, expected, frequent):
    monkeypatch.setattr(lexicon.Frequent.__init__, "__defaults__", (frequent,))
    got = token_counts.counted_documents(spark, save(documents(spark, rows).repartition(4), tmp_path)).collect()
    assert {tuple(r) for r in got} == {(i, len((t or "").encode()), len(expected[i]), len(expected[i]) > 1024) for i, t in rows}


def test_files_hold_the_library_ids(spark, tmp_path, rows, expected):
    got = token_files.encoded_documents(spark, save(documents(spark, rows).repartition(4), tmp_path)).collect()
    start, wanted = 0, set()
    for i in sorted(expected):
        ids = np.array(expected[i] + [0], "<u4")
        wanted.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in got} == wanted


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1))
def test_codes_round_trip(ranks):
    control, data = token_files.pack_ranks(np.array(ranks, np.uint32))
    assert token_files.unpack_ranks(control, data, len(ranks)).tolist() == ranks


def test_odd_tables(spark, tmp_path):
    empty = save(documents(spark, []), tmp_path / "empty")
    assert token_counts.counted_documents(spark, empty).count() == token_files.encoded_documents(spark, empty).count() == 0
    odd = save(documents(spark, [(None, "a b"), (1, "c"), (1, "c"), (2, None)]), tmp_path / "odd")
    assert sorted(r.n_tokens for r in token_counts.counted_documents(spark, odd).collect()) == [0, 1, 1, 2]
    assert sorted((r.start, r.n_tokens) for r in token_files.encoded_documents(spark, odd).collect()) == [(0, 3), (3, 2), (5, 2), (7, 1)]


def test_most_frequent_words_without_sorting(spark):
    words = spark.range(20_000).select(F.col("id").alias("word"), (1 + F.pmod("id", F.lit(100)) ** 2).cast("long").alias("n"))
    chosen = most_frequent(words, 2_500).collect()
    assert 2_300 < len(chosen) < 2_700 and {r.n for r in chosen if r.n > 8_000} == {1 + i * i for i in range(90, 100)}
    assert sum(r.n > 8_000 for r in chosen) == 2_000 and min(r.n for r in chosen) > 7_000
    assert most_frequent(words, 30_000).count() == 20_000 and most_frequent(words.limit(0), 5).count() == 0
