"""Token ids as files of variable-length codes.

Ids are replaced by their rank in the corpus, most frequent first, and each rank takes one
to four bytes. Four lengths share a control byte; control bytes stand apart from the data
bytes, so a reader finds all lengths by one table lookup and never tests a byte.

A file is a Parquet table in ascending document order, a row per document: ``first`` (ids
before it in its part), ``n_ids``, ``control`` and ``data``; ``part`` numbers the parts in
document order. The table of ids by rank lies beside it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.documents import load_documents, shown_id, texts
from skyledger.llm.lexicon import Batches, batch
from skyledger.llm.pretokens import Encoder, pretoken_hashes, tokenizer_file
from skyledger.llm.text_blocks import text_blocks
from skyledger.plans.workspace import ScratchTables, new_run_folder

END_ID = 0
# Pre-tokens whose ids a process remembers before it starts anew.
REMEMBERED = 2_500_000
# Error of the quantiles between parts, as a share of all documents, however many parts there are.
FINEST_QUANTILE = 1e-4

# Lengths of the four codes that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


class _Memory:
    """Ids of the pre-tokens met so far, as arrays sorted by hash."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self.clear()

    def clear(self) -> None:
        self.keys, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, keys: np.ndarray, spans: tuple[np.ndarray, np.ndarray], data: np.ndarray) -> None:
        """Encode those of the sorted, distinct ``keys`` that aren't known; ``spans`` says where one of each stands."""
        new = ~self._known(keys)
        if len(self.keys) + new.sum() > REMEMBERED and len(self.keys):
            self.clear()
            new[:] = True
        if not new.any():
            return
        keys, text = keys[new], data.tobytes()
        found = self.encoder.encode([text[a:b].decode() for a, b in zip(*(x[new].tolist() for x in spans))])
        size = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, size.sum())])
        place = np.searchsorted(self.keys, keys)
        self.keys, self.first, self.size = (
            np.insert(old, place, new) for old, new in ((self.keys, keys), (self.first, first), (self.size, size))
        )

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[place] == keys

    def look_up(self, keys: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``keys[which]`` in turn, and how many belong to each."""
        place = np.searchsorted(self.keys, keys)
        first, size = self.first[place][which], self.size[place][which]
        ends = np.cumsum(size)
        return self.ids[np.repeat(first - ends + size, size) + np.arange(size.sum())], size


_memories: dict[str, _Memory] = {}


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of every row: little-endian unsigned 32-bit ids, the end id last."""
    encoder = Encoder(tokenizer)

    def encoded(batches: Batches) -> Batches:
        memory = _memories.setdefault(encoder.path, _Memory(encoder))
        for rows in batches:
            for block in text_blocks(rows.column("text")):
                starts, ends, hashes = pretoken_hashes(block)
                keys, at, which = np.unique(hashes, return_index=True, return_inverse=True)
                memory.learn(keys, (starts[at], ends[at]), block.data)
                ids, size = memory.look_up(keys, which)
                per_text = np.bincount(block.document_of(starts), size, minlength=block.n).astype(np.int64)
                ids = np.insert(ids, np.cumsum(per_text), END_ID).astype("<u4")
                bounds = np.concatenate([[0], np.cumsum(per_text + 1)]) * 4
                column = pa.Array.from_buffers(
                    pa.binary(), block.n, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)]
                )
                yield batch({"doc_id": rows.column("doc_id").slice(block.first, block.n), "ids": column})

    return texts(docs).mapInArrow(encoded, "doc_id long, ids binary")


def _id_counts(batches: Batches) -> Batches:
    total = np.zeros(0, np.int64)
    for rows in batches:
        for ids in rows.column("ids"):
            own = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
            if len(own) > len(total):
                own[: len(total)] += total
                total = own
            else:
                total[: len(own)] += own
    used = np.flatnonzero(total)
    yield batch({"id": used, "n": total[used]})


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of the ranks of one document."""
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    lengths = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    lengths[: len(ranks)] = size - 1
    control = (lengths.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    wanted = np.arange(4) < size[:, None]
    return control.tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[wanted].tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


@dataclass
class TokenFiles:
    """Where a corpus's ids were written."""

    folder: str

    def ids(self, spark: SparkSession) -> np.ndarray:
        """Ids by rank."""
        table = spark.read.parquet(f"{self.folder}/ranks").orderBy("rank").toArrow()
        return table.column("id").to_numpy().astype("<u4")

    def documents(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/documents")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> TokenFiles:
    """Encode ``docs`` and write ids and rank table below ``folder``, which must not exist yet.

    Null and empty texts have the end id only. Rows that repeat a ``doc_id`` follow each other.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with ScratchTables(spark) as scratch:
        encoded = scratch.save(encode_documents(docs, tokenizer), "ids")
        counts = encoded.mapInArrow(_id_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
        # As many rows as the vocabulary at most.
        ids = counts.orderBy(F.desc("n"), "id").toArrow().column("id").to_numpy()
        ranks = np.zeros(ids.max() + 1 if len(ids) else 0, np.uint32)
        ranks[ids] = np.arange(len(ids))
        shared = spark.sparkContext.broadcast(ranks)
        spark.createDataFrame(batch_table(ids)).write.parquet(f"{folder}/ranks")

        # Parts are ranges of doc_id, cut by its quantiles so that nothing is packed just to be sampled.
        shares = [i / parts for i in range(1, parts)]
        bounds = np.unique(encoded.approxQuantile("doc_id", shares, max(0.1 / parts, FINEST_QUANTILE)) if shares else [])

        def packed(batches: Batches) -> Batches:
            for rows in batches:
                own = [np.frombuffer(ids.as_buffer(), "<u4") for ids in rows.column("ids")]
                codes = [pack_ranks(shared.value[ids]) for ids in own]
                yield batch(
                    {
                        "part": np.searchsorted(bounds, rows.column("doc_id").to_numpy().astype(np.float64)).astype(np.int32),
                        "doc_id": rows.column("doc_id"),
                        "n_ids": np.array([len(ids) for ids in own], np.int64),
                        "control": pa.array([c for c, _ in codes], pa.binary()),
                        "data": pa.array([d for _, d in codes], pa.binary()),
                    }
                )

        def placed(batches: Batches) -> Batches:
            first = 0
            for rows in batches:
                n = rows.column("n_ids").to_numpy()
                yield rows.append_column("first", pa.array(first + np.cumsum(n) - n))
                first += int(n.sum())

        columns = "part int, doc_id long, n_ids long, control binary, data binary"
        (
            encoded.mapInArrow(packed, columns)
            .repartitionById(parts, "part")
            .sortWithinPartitions("doc_id", "n_ids")
            .mapInArrow(placed, f"{columns}, first long")
            .write.parquet(f"{folder}/documents")
        )
    return TokenFiles(folder)


def batch_table(ids: np.ndarray) -> pa.Table:
    return pa.table({"rank": np.arange(len(ids)), "id": ids.astype(np.int64)})


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, decoded from the files."""
    ids = spark.sparkContext.broadcast(files.ids(spark))

    def checked(batches: Batches) -> Batches:
        for rows in batches:
            sums = [
                zlib.crc32(ids.value[unpack_ranks(control.as_buffer(), data.as_buffer(), n)].tobytes())
                for control, data, n in zip(rows.column("control"), rows.column("data"), rows.column("n_ids").to_pylist())
            ]
            kept = {c: rows.column(c) for c in ("part", "doc_id", "first", "n_ids")}
            yield batch(kept | {"ids_crc32": np.array(sums, np.int64)})

    documents = files.documents(spark)
    # One row per part.
    sizes = documents.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    starts = sizes.select("part", before.alias("before"))
    return (
        documents.mapInArrow(checked, "part int, doc_id long, first long, n_ids long, ids_crc32 long")
        .join(F.broadcast(starts), "part")
        .select("doc_id", (F.col("before") + F.col("first")).alias("start"), F.col("n_ids").alias("n_tokens"), "ids_crc32")
    )


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the folder's documents as token files and return what reading them back gives."""
    files = write_token_files(
        load_documents(spark, folder), tokenizer or tokenizer_file("byte_bpe_50k.json"), new_run_folder(spark, "token-files")
    )
    with ScratchTables(spark) as scratch:
        checked = scratch.keep(read_token_files(spark, files), "token-checks")
    return checked.select(shown_id("doc_id"), "start", "n_tokens", "ids_crc32")
