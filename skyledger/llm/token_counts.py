"""Token counts per document without encoding documents.

Every distinct pre-token of the corpus is encoded once. A document's count is the sum over
its pre-tokens, found in a table of the frequent ones or by a join with all of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import load_documents, shown_id, texts
from skyledger.llm.lexicon import Batches, Frequent, batch, in_slices, with_row
from skyledger.llm.pretokens import Encoder, pretokens, tokenizer_file
from skyledger.llm.text_blocks import TextBlock, span_hashes, text_blocks
from skyledger.plans.workspace import ScratchTables

TOKEN_LIMIT = 1024


Cut = Callable[[TextBlock], tuple[np.ndarray, np.ndarray]]


def distinct_pretokens(source: DataFrame, cut: Cut, at_once: int = 10_000) -> DataFrame:
    """(word, n, text): hash, occurrences and text of every distinct pre-token that ``cut`` finds.

    A task gathers those of ``at_once`` documents before it hands them on.
    """

    def distinct(batches: Batches) -> Batches:
        for rows in in_slices(batches, at_once):
            data, hashes, places = [], [np.zeros(0, np.uint64)], [np.zeros((0, 4), np.int64)]
            for i, block in enumerate(text_blocks(rows.column("text"))):
                starts, ends = cut(block)
                own, first, n = np.unique(span_hashes(block.data, starts, ends), return_index=True, return_counts=True)
                data.append(block.data.tobytes())
                hashes.append(own)
                places.append(np.stack([np.full(len(own), i), starts[first], ends[first], n], axis=1))
            place = np.concatenate(places)
            words, first, inverse = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            n = np.bincount(inverse, place[:, 3], minlength=len(words)).astype(np.int64)
            text = [data[i][a:b].decode() for i, a, b in place[first, :3].tolist()]
            yield batch({"word": words.view(np.int64), "n": n, "text": np.array(text, object)})

    rows = source.select("text").mapInArrow(distinct, "word long, n long, text string")
    return rows.groupBy("word").agg(F.sum("n").alias("n"), F.first("text").alias("text"))


def pretoken_sizes(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(word, n, tokens): hash, occurrences and number of tokens of every distinct pre-token."""
    encoder = Encoder(tokenizer)

    def sizes(batches: Batches) -> Batches:
        for rows in batches:
            tokens = [len(ids) for ids in encoder.encode(rows.column("text").to_pylist())]
            yield batch({"word": rows.column("word"), "n": rows.column("n"), "tokens": np.array(tokens, np.int64)})

    return distinct_pretokens(texts(docs), pretokens).mapInArrow(sizes, "word long, n long, tokens long")


def add_up(source: DataFrame, words: DataFrame, cut: Cut, scratch: ScratchTables) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``source``, from the ``tokens`` of its pre-tokens in ``words``."""
    frequent = source.sparkSession.sparkContext.broadcast(Frequent(words, ["tokens"]))

    def partial_counts(batches: Batches) -> Batches:
        """One row per document with what is known here, and one per pre-token that isn't."""
        for rows in batches:
            row, doc_id = (rows.column(c).to_numpy() for c in ("row", "doc_id"))
            for block in text_blocks(rows.column("text")):
                starts, ends = cut(block)
                hashes, document = span_hashes(block.data, starts, ends), block.document_of(starts)
                place, found = frequent.value.find(hashes)
                known = np.bincount(document, frequent.value.columns["tokens"][place], minlength=block.n)
                own, rest = slice(block.first, block.first + block.n), hashes[~found]
                yield batch(
                    {
                        "row": np.append(row[own], row[block.first + document[~found]]),
                        "doc_id": np.append(doc_id[own], np.zeros(len(rest), np.int64)),
                        "n_bytes": np.append(np.diff(block.offsets), np.full(len(rest), -1)),
                        "tokens": np.append(known.astype(np.int64), rest.view(np.int64)),
                    }
                )

    parts = scratch.save(
        with_row(source).mapInArrow(partial_counts, "row long, doc_id long, n_bytes long, tokens long"), "parts"
    )
    rare = (
        parts.where("n_bytes < 0").select("row", F.col("tokens").alias("word"))
        .join(words.select("word", "tokens"), "word")
        .groupBy("row").agg(F.sum("tokens").alias("rare"))
    )
    counted = parts.where("n_bytes >= 0").join(rare, "row", "left").select(
        "doc_id", "n_bytes", (F.col("tokens") + F.coalesce("rare", F.lit(0))).alias("n_tokens")
    )
    return scratch.keep(counted, "token-counts")


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row, as the tokenizer file's library counts them.

    Null and empty texts have no tokens. Rows that repeat a ``doc_id`` are counted each by
    itself; an empty table gives no rows.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        words = scratch.save(pretoken_sizes(docs, tokenizer), "pretokens")
        return add_up(texts(docs), words, pretokens, scratch)


def counted_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per document of the folder: bytes, tokens, and whether it exceeds the token limit."""
    counts = count_tokens(load_documents(spark, folder), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return counts.select(shown_id("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
