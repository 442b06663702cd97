"""Rows that share an id, or have none, are judged each by itself."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from skyledger.llm.documents import with_own_ids
from skyledger.llm.exact_dedup import exact_duplicates, without_copies
from skyledger.llm.line_dedup import deduplicated_lines
from skyledger.llm.quality_rules import good_documents
from skyledger.llm.repeated_passages import documents_without_repeats, without_repeated_passages
from skyledger.llm.simhash_dedup import without_near_copies
from tests.llm.samples import documents, save

NUMBERS = " ".join(map(str, range(300)))
OTHER = " ".join(map(str, range(1000, 1300)))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_unique_ids_stay(spark):
    docs = documents(spark, [(1, "a"), (None, "b"), (2, None)])
    assert with_own_ids(docs) == (docs, None)
    own, names = with_own_ids(documents(spark, [(None, "a"), (None, "b"), (7, "c"), (7, "d"), (7, "e"), (8, "f")]))
    ids = [r.doc_id for r in own.collect()]
    assert len(set(ids)) == 6 and sum(i is not None and i > 8 for i in ids) == 3 and own.columns == docs.columns
    assert sorted((r.given for r in names.collect()), key=str) == [7, 7, None]


def test_rules_reject_the_bad_row_only(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(None, NUMBERS), (None, "too short"), (None, OTHER), (None, NUMBERS + " x"), (1, NUMBERS), (1, None)]
    assert kept(good_documents(documents(spark, rows), labels)) == kept(documents(spark, [r for r in rows if r[1] and len(r[1]) > 20]))


def test_copies(spark, tmp_path):
    rows = [(1, "one text"), (2, "one text"), (2, "unique")]
    assert kept(without_copies(documents(spark, rows))) == [(1, "one text"), (2, "unique")]
    got = exact_duplicates(spark, save(documents(spark, rows), tmp_path)).collect()
    assert {tuple(r) for r in got} == {
        (1, 1, 2, True, sha("onetext")), (2, 1, 2, False, sha("onetext")), (2, 2, 1, True, sha("unique"))}


def test_near_copies(spark):
    rows = [(1, NUMBERS), (2, NUMBERS + " 300"), (2, OTHER), (None, OTHER[::-1]), (None, NUMBERS)]
    got = [text for _, text in kept(without_near_copies(documents(spark, rows)))]
    assert OTHER in got and OTHER[::-1] in got and len(got) == 3


def test_lines(spark, tmp_path):
    rows = [(1, "a repeated line"), (2, "a repeated line"), (2, "a line of its own")]
    got = deduplicated_lines(spark, save(documents(spark, rows), tmp_path)).collect()
    assert {tuple(r) for r in got} == {
        (1, 1, 0, sha("a repeated line")), (2, 1, 1, sha("")), (2, 1, 0, sha("a line of its own"))}


def test_passages(spark, tmp_path):
    rows = [(1, NUMBERS), (2, NUMBERS), (2, OTHER)]
    docs = documents(spark, rows).withColumn("spans", F.lit("a column of the table"))
    assert kept(without_repeated_passages(docs)) == [(1, ""), (2, ""), (2, OTHER)]
    got = documents_without_repeats(spark, save(docs, tmp_path)).collect()
    assert {(r.doc_id, r.n_removed) for r in got} == {(1, len(NUMBERS)), (2, len(NUMBERS)), (2, 0)}
