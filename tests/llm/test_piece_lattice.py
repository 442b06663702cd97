"""Lattice encoding against the SentencePiece library, and back again."""

from __future__ import annotations

import pytest
import sentencepiece

from skyledger.llm import lexicon
from skyledger.llm import piece_lattice as lattice
from skyledger.llm.documents import load_documents
from skyledger.llm.pretokens import tokenizer_file
from tests.llm.samples import documents, invented, save

ODD = ["", " ", "   ", " a", "a ", "a  b", "a\n\nb\tc", "<s>x</s> <0x41>", "漢字🙂 é", "a ▁b", "z" * 3000, "the " * 5000]


@pytest.mark.parametrize("frequent", [lexicon.FREQUENT_WORDS, 50])
def test_pieces_equal_the_library_and_decode(spark, tmp_path, monkeypatch, sf0001, frequent):
    monkeypatch.setattr(lexicon.Frequent.__init__, "__defaults__", (frequent,))
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [(i, t) for i, (t,) in enumerate(load_documents(spark, sf0001).select("text").collect())]
    rows += [(1000 + i, t) for i, t in enumerate(ODD)] + [(5000 + i, t) for i, t in invented(100, seed=12)]
    docs = documents(spark, rows).repartition(4)
    got = lattice.pieces_of_documents(spark, save(docs, tmp_path)).collect()
    assert {(r.doc_id, r.n_pieces) for r in got} == {(i, len(library.encode(t or ""))) for i, t in rows}
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        assert r.ids == library.encode(texts[r.doc_id] or "")
        assert r.decoded == (texts[r.doc_id] or "").replace(lattice.MARK, " ")

    pieces = lattice.piece_table(spark, model)
    words = lattice.distinct_pretokens(lattice.marked_texts(docs), lattice.spaced_words)
    encoded = lattice.encode_words(words, pieces).cache()
    for r in encoded.limit(3000).collect():
        assert r.ids == library.encode(r.text[1:]), r.text
    assert lattice.decode_ids(encoded, pieces).where("NOT decoded <=> text").count() == 0


def test_odd_tables(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    assert lattice.encode_texts(documents(spark, []), model).count() == 0
    assert sorted(len(r.ids) for r in lattice.encode_texts(documents(spark, [(None, "a"), (1, "a b"), (1, "a b"), (2, None)]), model).collect()) == [0, 1, 2, 2]


def test_documents_are_neither_shuffled_nor_written_on_the_way(spark, tmp_path, capsys):
    docs = load_documents(spark, save(documents(spark, invented(50, seed=3)), tmp_path))
    encoded = lattice.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"), decode=True)
    capsys.readouterr()
    encoded.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "hashpartitioning" not in plan, plan
