"""SentencePiece encoding as a join: a lattice of pieces per word.

A word is cut into all its substrings up to the longest piece's length; those that join the
piece table are the edges of the word's lattice. The edges of a word are then folded in the
order of the model's merges: the best-scored edge over two neighbouring pieces replaces them,
until none is left. This is how byte-pair models encode; the highest-scoring path (Viterbi)
would be right for unigram models only. Characters without a piece become their UTF-8 bytes.

A document's ids are those of its words in turn. The most frequent words of the corpus are
encoded once, and every task holds their ids. The lattices of all other words are made where
the words stand, between the rows of their documents, so that no document is ever shuffled or
written on the way.
"""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from skyledger.llm.documents import load_documents, shown_id, texts
from skyledger.llm.lexicon import FREQUENT_WORDS, Batches, Frequent, batch, in_slices, most_frequent
from skyledger.llm.pretokens import tokenizer_file
from skyledger.llm.text_blocks import TextBlock, span_hashes, text_blocks
from skyledger.llm.token_counts import Cut, distinct_pretokens
from skyledger.plans.workspace import ScratchTables

# Stands for a space inside pieces.
MARK = "▁"
# Words of more pieces than this are encoded where they stand, however frequent, so that the table every task holds stays small.
LONG_WORD = 32
# Characters of the words that are folded side by side; longer ones are folded each by itself.
SHORT_WORD = 64
# Documents whose distinct words, and whose ids and text, a task makes at once.
WORD_ROWS = 2000
SLICE_ROWS = 256


def piece_table(spark: SparkSession, model: str) -> DataFrame:
    """(piece, id, score) of the model's ordinary pieces and (<0x..>, id, null) of its bytes."""
    file = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = [i for i in range(file.get_piece_size()) if not (file.is_control(i) or file.is_unknown(i) or file.is_unused(i))]
    rows = [(file.id_to_piece(i), i, None if file.is_byte(i) else file.get_score(i)) for i in ids]
    return spark.createDataFrame(rows, "piece string, id int, score double")


def marked_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) as the model reads texts: one more space in front, its own mark read as a space."""
    text = F.replace("text", F.lit(MARK), F.lit(" "))
    return texts(docs).select("doc_id", F.when(F.col("text") != "", F.concat(F.lit(" "), text)).otherwise("").alias("text"))


def spaced_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words with the spaces before them; no piece reaches from a word into the next space."""
    space = block.data == 32
    cuts = np.zeros(len(block.data) + 1, bool)
    cuts[1:-1] = space[1:] & ~space[:-1]
    cuts[block.offsets] = True
    starts = np.flatnonzero(cuts[:-1])
    return starts, np.append(starts[1:], len(block.data))[: len(starts)]


def uncrossed(pieces: DataFrame) -> Cut:
    """Cuts words also between characters that stand side by side in no piece, since no merge ever crosses there."""
    joined = np.zeros((256, 256), bool)
    # Bytes that go on a character.
    joined[:, 0x80:0xC0] = True
    for (piece,) in pieces.where("score IS NOT NULL").select("piece").collect():
        data = np.frombuffer(piece.replace(MARK, " ").encode(), np.uint8)
        joined[data[:-1], data[1:]] = True

    def cut(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        cuts = np.zeros(len(block.data), bool)
        cuts[1:] = ~joined[block.data[:-1], block.data[1:]]
        cuts[spaced_words(block)[0]] = True
        starts = np.flatnonzero(cuts)
        return starts, np.append(starts[1:], len(block.data))[: len(starts)]

    return cut


def merge(length: int, scores: dict[tuple[int, int], float]) -> list[tuple[int, int]]:
    """(start, end) of the pieces left when the best edge over two neighbours has replaced them, again and again."""
    after, before = list(range(1, length + 1)), list(range(-1, length))
    queue = [(-scores[i, i + 2], i, i + 2) for i in range(length - 1) if (i, i + 2) in scores]
    heapify(queue)
    while queue:
        _, start, end = heappop(queue)
        middle = after[start]
        if middle < 0 or middle >= end or after[middle] != end:
            continue
        after[start], after[middle] = end, -1
        if end < length:
            before[end] = start
            if (start, after[end]) in scores:
                heappush(queue, (-scores[start, after[end]], start, after[end]))
        if start > 0 and (before[start], end) in scores:
            heappush(queue, (-scores[before[start], end], before[start], end))
    pieces, start = [], 0
    while start < length:
        pieces.append((start, after[start]))
        start = after[start]
    return pieces


def merge_side_by_side(word: np.ndarray, edge: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`merge` does, for many short words at once: (start, length) of the pieces left.

    ``word`` numbers the word of each character, ascending. ``edge[length, start]`` is the place in ``score``
    of the edge over these characters, or -1. Every round merges the best two neighbours of each word.
    """
    start, size = np.arange(len(word)), np.ones(len(word), np.int64)
    left = [(start[:0], size[:0])]
    while len(start):
        both = size[:-1] + size[1:]
        place = np.where((word[:-1] == word[1:]) & (both < len(edge)), edge[np.minimum(both, len(edge) - 1), start[:-1]], -1)
        value = np.append(np.where(place >= 0, score[place], -np.inf), -np.inf)
        firsts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.repeat(np.maximum.reduceat(value, firsts), np.diff(firsts, append=len(word)))
        done = best == -np.inf
        left.append((start[done], size[done]))
        merged = np.flatnonzero((value == best) & ~done)
        merged = merged[np.append(True, word[merged[1:]] != word[merged[:-1]])[: len(merged)]]
        size[merged] = both[merged]
        done[merged + 1] = True
        start, size, word = start[~done], size[~done], word[~done]
    start, size = (np.concatenate(x) for x in zip(*left))
    return start, size


def word_lattices(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """(start, end, score, id) of the edges of every ``text``, and of each single character.

    Those of a text follow each other, its first character first; only that row has the columns
    of ``words``, which are null in all others. An empty text has one row without a piece.
    """
    spelt = F.replace("piece", F.lit(MARK), F.lit(" "))
    ordinary = pieces.where("score IS NOT NULL").select(spelt.alias("piece"), F.xxhash64(spelt).alias("hash"), "score", "id")
    longest = ordinary.agg(F.max(F.length("piece"))).first()[0]
    size, start, end = F.greatest(F.length("text"), F.lit(1)), F.col("start"), F.col("end")
    starts = words.select("*", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    spans = starts.select("*", F.explode(F.sequence(start + 1, F.least(start + longest, size))).alias("end"))
    single = end == start + 1
    # The piece table is as large as the model's vocabulary. A broadcast join keeps the edges of a word together,
    # so that grouping them takes neither a shuffle nor a sort. Looking up numbers takes half the time of strings.
    joined = (
        spans.withColumn("part", F.substring("text", start + 1, end - start))
        .withColumn("hash", F.xxhash64("part"))
        .join(F.broadcast(ordinary), "hash", "left")
    )
    found = F.col("part") == F.col("piece")
    return joined.where(found | single).select(
        *(F.when(single & (start == 0), F.col(c)).alias(c) for c in words.columns),
        "start",
        "end",
        *(F.when(found, F.col(c)).alias(c) for c in ("score", "id")),
    )


def folding(pieces: DataFrame, columns: list[str]) -> Callable[[Batches], Batches]:
    """What turns the rows of :func:`word_lattices` into one per text: ``columns`` and ``ids``."""
    byte_ids = {int(piece[1:-1], 16): i for piece, i in pieces.where("score IS NULL").select("piece", "id").collect()}

    def folded(batches: Batches) -> Batches:
        """Fold the edges of one word after another."""
        held: list[pa.RecordBatch] = []
        for rows in batches:
            firsts = np.flatnonzero(rows.column("text").is_valid())
            if len(firsts):
                # What is held begins with the first row of a word, and has no other.
                before = sum(r.num_rows for r in held)
                own = np.append(np.zeros(int(before > 0), np.int64), firsts + before)
                whole = pa.Table.from_batches([*held, rows.slice(0, firsts[-1])]).combine_chunks()
                if len(own) > 1:
                    yield encoded(whole, own)
                held = [rows.slice(firsts[-1])]
            elif rows.num_rows:
                held.append(rows)
        if held:
            whole = pa.Table.from_batches(held).combine_chunks()
            yield encoded(whole, np.array([0, whole.num_rows]))

    def encoded(rows: pa.Table, firsts: np.ndarray) -> pa.RecordBatch:
        start, end, score = (rows.column(c).to_numpy() for c in ("start", "end", "score"))
        ids = rows.column("id").fill_null(-1).to_numpy()
        heads = rows.take(pa.array(firsts[:-1]))
        # The edges from a character begin with that over itself.
        length, single = end - start, end == start + 1
        at, chars = np.cumsum(single) - 1, np.add.reduceat(single, firsts[:-1], dtype=np.int64)
        word, begin = np.repeat(np.arange(len(chars)), chars), np.cumsum(chars) - chars
        edge = np.full((length.max() + 1, len(word)), -1)
        edge[length[ids >= 0], at[ids >= 0]] = np.flatnonzero(ids >= 0)

        short = np.flatnonzero(chars[word] <= SHORT_WORD)
        place, size = merge_side_by_side(word[short], edge[:, short], score)
        left = [(short[place], size)]
        for i in np.flatnonzero(chars > SHORT_WORD).tolist():
            own = firsts[i] + np.flatnonzero(ids[firsts[i] : firsts[i + 1]] >= 0)
            scores = dict(zip(zip(start[own].tolist(), end[own].tolist()), score[own].tolist()))
            spans = np.array(merge(int(chars[i]), scores))
            left.append((begin[i] + spans[:, 0], spans[:, 1] - spans[:, 0]))
        place, size = (np.concatenate(x) for x in zip(*left))
        order = np.argsort(place)
        place, found = place[order], edge[size[order], place[order]]

        # Characters without a piece become their bytes.
        own, n, text = np.where(found >= 0, ids[found], -1), np.ones(len(found), np.int64), heads.column("text").to_pylist()
        unknown = np.flatnonzero(found < 0)
        which = word[place[unknown]]
        spelt = [text[i][k : k + 1].encode() for i, k in zip(which.tolist(), (place[unknown] - begin[which]).tolist())]
        n[unknown] = [len(x) for x in spelt]
        flat = np.repeat(own, n)
        flat[flat < 0] = [byte_ids[x] for x in b"".join(spelt)]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(word[place], n, minlength=len(chars)))]).astype(np.int32)
        column = pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.astype(np.int32)))
        return batch({c: heads.column(c).combine_chunks() for c in columns} | {"ids": column})

    return folded


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """``words`` with one more column ``ids``: those of each row's ``text``."""
    schema = StructType([*words.schema.fields, StructField("ids", ArrayType(IntegerType()))])
    return word_lattices(words, pieces).mapInArrow(folding(pieces, words.columns), schema)


def decoder(pieces: DataFrame) -> Callable[[Batches], Batches]:
    """What adds ``decoded`` to batches with ``ids``."""
    letters = {
        i: bytes([int(piece[1:-1], 16)]) if score is None else piece.replace(MARK, " ").encode()
        for piece, i, score in pieces.select("piece", "id", "score").collect()
    }
    shared = pieces.sparkSession.sparkContext.broadcast(letters)

    def decoded(batches: Batches) -> Batches:
        spell = shared.value.__getitem__
        for rows in in_slices(batches, SLICE_ROWS):
            own = [b"".join(map(spell, ids.values.to_numpy().tolist())).decode() for ids in rows.column("ids")]
            yield rows.append_column("decoded", pa.array(own, pa.string()))

    return decoded


def decode_ids(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """``encoded`` with one more column ``decoded``: the text that the ``ids`` of each row stand for."""
    return encoded.mapInArrow(decoder(pieces), StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


class FrequentIds:
    """Ids of the most frequent words; every other word has the single id ``hole``."""

    def __init__(self, words: DataFrame, hole: int):
        self.table = Frequent(words.where(F.size("ids") <= LONG_WORD), ["ids"])
        ids = [*self.table.columns.pop("ids")[:-1], np.array([hole])]
        self.size = np.fromiter(map(len, ids), np.int64, len(ids))
        self.first = np.cumsum(self.size) - self.size
        self.ids = np.concatenate(ids).astype(np.min_scalar_type(hole))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in turn, how many belong to each word, and whether it is known here."""
        place, found = self.table.find(hashes)
        first, size = self.first[place], self.size[place]
        return self.ids[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())], size, found


def encode_texts(docs: DataFrame, model: str, decode: bool = False) -> DataFrame:
    """(doc_id, ids) of every row, as the model file's library encodes its text.

    With ``decode`` the same tasks add ``decoded``, as :func:`decode_ids` does. Null and empty texts have no ids. Rows that repeat a ``doc_id`` are encoded each by itself.
    """
    spark, source, pieces = docs.sparkSession, marked_texts(docs), piece_table(docs.sparkSession, model)
    hole = pieces.agg(F.max("id")).first()[0] + 1
    kind, cut = np.min_scalar_type(hole), uncrossed(pieces)
    with ScratchTables(spark) as scratch:
        words = scratch.save(distinct_pretokens(source, cut, WORD_ROWS), "words")
        common = scratch.save(encode_words(most_frequent(words, FREQUENT_WORDS), pieces), "word-ids")
        frequent = spark.sparkContext.broadcast(FrequentIds(common, hole))

    def known_ids(batches: Batches) -> Batches:
        """A row per document, with a hole for each word that isn't known here; before it, a row with the text of each such word."""
        for rows in batches:
            doc_id = rows.column("doc_id").to_numpy()
            for block in text_blocks(rows.column("text")):
                starts, ends = cut(block)
                document = block.document_of(starts)
                ids, size, found = frequent.value.look_up(span_hashes(block.data, starts, ends))
                rest = np.flatnonzero(~found)
                word_rows = np.arange(len(rest)) + document[rest]
                doc_rows = np.arange(block.n) + np.searchsorted(document[rest], np.arange(block.n), side="right")

                own, text, known = (np.zeros(block.n + len(rest), t) for t in (np.int64, object, np.int64))
                own[doc_rows] = doc_id[block.first : block.first + block.n]
                data = block.data.tobytes()
                text[doc_rows] = ""
                text[word_rows] = [data[a:b].decode() for a, b in zip(starts[rest].tolist(), ends[rest].tolist())]
                known[doc_rows] = np.bincount(document, size, minlength=block.n)
                bounds = np.concatenate([[0], np.cumsum(known)]) * kind.itemsize
                column = pa.Array.from_buffers(
                    pa.binary(), len(known), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)]
                )
                yield batch({"doc_id": own, "text": pa.array(text, pa.string()), "known": column})

    def filled(batches: Batches) -> Batches:
        """Put the ids of the words before each document, in the order of the text, into its holes."""
        rare: list[pa.Array] = []
        for rows in in_slices(batches, SLICE_ROWS):
            doc_rows, done, out = np.flatnonzero(pc.equal(rows.column("text"), "")), 0, []
            for at in doc_rows.tolist():
                ids = np.frombuffer(rows.column("known")[at].as_buffer(), kind).astype(np.int32)
                words = pa.concat_arrays([*rare, rows.column("ids").slice(done, at - done)])
                if len(words):
                    size = np.ones(len(ids), np.int64)
                    size[ids == hole] = words.value_lengths().to_numpy()
                    ids = np.repeat(ids, size)
                    ids[ids == hole] = words.flatten().to_numpy()
                out.append(ids)
                rare, done = [], at + 1
            rare.append(rows.column("ids").slice(done))
            if out:
                yield batch({"doc_id": rows.column("doc_id").take(pa.array(doc_rows)), "ids": pa.array(out, pa.list_(pa.int32()))})

    lattices = word_lattices(source.mapInArrow(known_ids, "doc_id long, text string, known binary"), pieces)
    folded = folding(pieces, ["doc_id", "text", "known"])
    if not decode:
        return lattices.mapInArrow(lambda batches: filled(folded(batches)), "doc_id long, ids array<int>")
    decoded = decoder(pieces)
    return lattices.mapInArrow(lambda batches: decoded(filled(folded(batches))), "doc_id long, ids array<int>, decoded string")


def pieces_of_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Per document of the folder: its SentencePiece ids, their number, and the text decoded from them."""
    model = model or tokenizer_file("piece_bpe_32k.model")
    encoded = encode_texts(load_documents(spark, folder), model, decode=True)
    # The first space is the one that the model puts before every text.
    return encoded.select(shown_id("doc_id"), F.size("ids").cast("long").alias("n_pieces"), "ids", F.expr("substring(decoded, 2)").alias("decoded"))
