"""Shape counts against a plain version; the classifier on labels held out from its sample."""

from __future__ import annotations

import re
from collections import Counter

from skyledger.llm import quality_rules as quality
from skyledger.llm.documents import load_documents
from tests.llm.samples import documents, invented

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text: str) -> tuple:
    words = WORD.findall(text)
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeated), failed


def test_counts_match_plain_version(spark, sf0001):
    rows = invented(300, seed=4) + [(5000, "a b c a b c a b c\n\na\na\n \n <#|*>"), (5001, "same line\nsame line\nsame line\n")]
    rows += [(6000 + i, t) for i, (t,) in enumerate(load_documents(spark, sf0001).select("text").collect())]
    got = quality.assess_quality(documents(spark, rows).repartition(3), None).collect()
    assert {tuple(r)[:7] for r in got} == {(i, *plain_counts(t or "")) for i, t in rows}


def test_classifier_separates_held_out_labels(spark, sf001):
    docs, labels = load_documents(spark, sf001), quality.load_labels(spark, sf001)
    model = quality.train_quality_model(docs, labels, sample_rows=200)
    learned = labels.orderBy("doc_id")
    judged = quality.assess_quality(docs, model).join(learned, "doc_id").where("not base_failed").collect()
    right = [(r.probability >= 0.5) == (r.quality == 1) for r in judged]
    assert len(right) > 100 and sum(right) / len(right) > 0.97


def test_odd_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    rows = [(None, "w%d " * 3), (1, " ".join(map(str, range(60)))), (1, None), (2, ""), (3, " ".join(map(str, range(200000))))]
    assert quality.train_quality_model(documents(spark, rows), labels) is None
    assert {r.doc_id for r in quality.good_documents(documents(spark, rows), labels).collect()} == {1, 3}
    assert quality.good_documents(documents(spark, []), labels).count() == 0
