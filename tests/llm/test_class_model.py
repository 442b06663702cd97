"""The frequency score against a plain version, and the class model on held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import class_model, lexicon
from skyledger.llm.documents import load_documents
from skyledger.llm.text_blocks import text_blocks
from skyledger.plans.workspace import ScratchTables
from tests.llm.samples import documents, invented

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text: str | None) -> list:
    return re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER)) + [None]


@pytest.mark.parametrize("frequent", [lexicon.FREQUENT_WORDS, 40])
def test_frequency_score_matches_plain_version(spark, monkeypatch, frequent):
    monkeypatch.setattr(lexicon.Frequent.__init__, "__defaults__", (frequent,))
    rows = invented(200, seed=11)
    out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    counts = Counter(w for i, t in rows if not out[i] for w in tokens(t))
    total = sum(counts.values())
    got = class_model.score_texts(documents(spark, rows).repartition(3)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_score_matches_plain_version(spark, monkeypatch):
    """Few first movers and a small table of frequent words, so that all ways to a word's class are taken."""
    monkeypatch.setattr(class_model, "FIRST_MOVERS", 50)
    monkeypatch.setattr(lexicon.Frequent.__init__, "__defaults__", (150,))
    rows = invented(200, seed=12)
    docs = documents(spark, rows).repartition(3)
    training = [tokens(t) for i, t in rows if zlib.crc32(str(i).encode()) % 5 != 1]
    with ScratchTables(spark) as scratch:
        learned = {r["word"]: (r["n"], r["class"]) for r in class_model.learn_classes(docs.where(~class_model.held_out(docs.doc_id)).na.fill(""), scratch).collect()}
    counts = Counter(w for text in training for w in text[:-1])
    distinct = sorted({w for _, t in rows for w in tokens(t)[:-1]})
    block = next(text_blocks(pa.array([" ".join(distinct)])))
    keys = class_model._keyed(*class_model._words(block)[:2]).view(np.int64).tolist()
    length = {w: min(len(w.encode()), class_model.LENGTH_CLASSES) for w in distinct}
    classes = {w: learned.get(k, (0, length[w]))[1] for w, k in zip(distinct, keys)} | {None: 0}
    assert {w: learned[k][0] for w, k in zip(distinct, keys) if k in learned} == counts
    assert all((classes[w] >= class_model.FIRST_CLASS) == (counts[w] > 1) for w in distinct)

    pairs = Counter((classes[a], classes[b]) for text in training for a, b in zip([None, *text], text))
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    sizes, kinds = Counter(), Counter()
    for w, n in counts.items():
        sizes[classes[w]] += n
        kinds[classes[w]] += 1

    def log_probability(before, word):
        a, b = classes[before], classes[word]
        share = (second[b] + 0.5) / (sum(pairs.values()) + 0.5 * class_model.ALL_CLASSES)
        result = math.log10((pairs[a, b] + class_model.PRIOR * share) / (first[a] + class_model.PRIOR))
        if b >= class_model.FIRST_CLASS:
            result += math.log10(counts[word] / sizes[b])
        elif b:
            result += math.log10((counts[word] + 0.5) / (sizes[b] + 0.5 * (kinds[b] + 1)))
        return result

    texts = dict(rows)
    for r in class_model.score_texts(docs).collect():
        own = tokens(texts[r.doc_id])
        assert r.score == pytest.approx(sum(log_probability(a, b) for a, b in zip([None, *own], own)))


def test_classes_predict_word_order(spark):
    """Made-up sentences alternate between two kinds of words, which single frequencies can't tell."""
    rng = random.Random(3)
    kinds = [[f"{k}{i}" for i in range(60)] for k in "ab"]
    rows = [(i, " ".join(rng.choice(kinds[k % 2]) for k in range(40))) for i in range(400)]
    scores = class_model.score_texts(documents(spark, rows)).where("held_out").collect()
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores) + 8 * len(scores)


def test_held_out_texts_are_likelier_than_by_frequency(spark, sf001):
    scores = class_model.score_texts(load_documents(spark, sf001)).where("held_out AND n_tokens > 20").collect()
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores)


def test_odd_tables(spark):
    assert class_model.score_texts(documents(spark, [])).count() == 0
    rows = [(None, "a b"), (1, "c"), (1, "c"), (2, None), (3, "w " * 30000)]
    assert sorted(r.n_tokens for r in class_model.score_texts(documents(spark, rows)).collect()) == [1, 2, 2, 3, 30001]
