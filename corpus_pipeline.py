"""Prepare a corpus for training: filter, de-duplicate three ways, then pack into sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is written as
Parquet and read again as the next stage's documents. All but the last stage return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.documents import load_documents
from skyledger.llm.exact_dedup import without_copies
from skyledger.llm.packing import packed_sequences, token_lengths
from skyledger.llm.pretokens import tokenizer_file
from skyledger.llm.quality_rules import good_documents, load_labels
from skyledger.llm.repeated_passages import without_repeated_passages
from skyledger.llm.simhash_dedup import without_near_copies
from skyledger.plans.workspace import ScratchTables


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs, load_labels(spark, folder))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_copies(docs)


def passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that stand elsewhere too."""
    return without_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences, each a list of token ranges of the remaining documents."""
    return packed_sequences(token_lengths(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("repeated passages", passages),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = load_documents(spark, folder)
    with ScratchTables(spark) as scratch:
        for i, (_, stage) in enumerate(STAGES[:-1]):
            docs = scratch.save(stage(spark, docs, folder), f"stage-{i}")
        return scratch.keep(STAGES[-1][1](spark, docs, folder), "sequences")
