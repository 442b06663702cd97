"""Exact de-duplication by progressive refinement, in DataFrame operations only.

Texts are equal when they are identical after deleting ASCII white space. Documents are
first grouped by normalised length, then by a hash of the normalised text's first
characters; only documents that still share a group are read in full and grouped by the
SHA-256 of the whole normalised text. Most documents leave after the first two steps,
whose rows are a few numbers each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import (
    NO_ID,
    each_row_by_itself,
    load_documents,
    shown_id,
    texts,
    with_given_ids,
    with_own_ids,
)
from skyledger.plans.workspace import ScratchTables

# Characters of normalised text that the second step hashes.
PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """``text`` without any character of ``[\\x20\\x09-\\x0D]``."""
    for space in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the normalised text in UTF-8."""
    return F.sha2(normalised(text), 256)


def repeated_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size) of every document whose text occurs more than once.

    ``keep_id`` is the document that stays: the one with the most characters in its
    original text, then the smallest id. Ids have to be unique. An empty table gives no rows.
    """
    spark, source = docs.sparkSession, texts(docs)
    with ScratchTables(spark) as scratch:
        plain = source.select("doc_id", normalised(F.col("text")).alias("plain"))
        outlines = scratch.save(
            plain.select(
                "doc_id",
                F.length("plain").alias("length"),
                F.xxhash64(F.left("plain", F.lit(PREFIX_CHARS))).alias("prefix"),
            ),
            "outlines",
        )
        by_length = outlines.groupBy("length").count().where("count > 1").select("length")
        by_prefix = (
            outlines.join(by_length, "length", "left_semi")
            .groupBy("length", "prefix").count().where("count > 1").select("length", "prefix")
        )
        left = outlines.join(by_prefix, ["length", "prefix"], "left_semi").select("doc_id").distinct()
        digests = scratch.save(
            source.join(left, "doc_id", "left_semi").select(
                "doc_id", F.length("text").alias("chars"), text_digest(F.col("text")).alias("digest")
            ),
            "digests",
        )
        groups = (
            digests.groupBy("digest")
            .agg(
                F.max(F.struct(F.col("chars"), (-1 - F.col("doc_id")).alias("rank"))).alias("best"),
                F.count(F.lit(1)).alias("group_size"),
            )
            .where("group_size > 1")
            .select("digest", (-1 - F.col("best.rank")).alias("keep_id"), "group_size")
        )
        members = digests.join(groups, "digest").select("doc_id", "keep_id", "group_size")
        return scratch.keep(members, "repeated-texts")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its group of equal texts, which member stays, and the text's digest."""
    docs, names = with_own_ids(load_documents(spark, folder))
    groups = repeated_texts(docs)
    keep_id = F.coalesce("keep_id", "doc_id")
    result = (
        texts(docs)
        .select("doc_id", text_digest(F.col("text")).alias("text_sha256"))
        .join(groups, "doc_id", "left")
        .select(
            shown_id("doc_id"),
            F.nullif(keep_id, F.lit(NO_ID)).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )
    return with_given_ids(result, names, "doc_id", "keep_id")


@each_row_by_itself
def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts.

    Further rows of an id rank behind all other documents of equal length.
    """
    copies = repeated_texts(docs).where("doc_id != keep_id").select(F.col("doc_id").alias("copy_id"))
    own_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID))
    return docs.join(copies, own_id == copies["copy_id"], "left_anti")
