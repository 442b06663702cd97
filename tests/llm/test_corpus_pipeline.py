"""The stages one after another over the test documents."""

from __future__ import annotations

from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm.pretokens import tokenizer_file


def test_every_stage_keeps_columns_and_removes_its_own(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before
    packed = corpus_pipeline.run(spark, sf0001).agg({"used": "sum"}).first()[0]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert packed == sum(len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in docs.collect())
