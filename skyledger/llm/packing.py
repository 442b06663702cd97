"""Best-fit packing of documents into training sequences of several permitted lengths.

Lengths count tokens, and a piece is a range of its document's tokens, the end token last.
Documents longer than the longest sequence are cut into full sequences and a rest. Pieces
are dealt at random to shards of bounded size, and every shard is packed by itself: longest
piece first, each into the open sequence it fills best. A new sequence gets the length that
promises the least cost per packed unit, judged by filling it with the pieces still to come,
and in the end every sequence shrinks to the shortest length that holds its contents. Shards
hold so many pieces that packing them together would hardly leave less padding.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import load_documents, shown_id
from skyledger.llm.pretokens import tokenizer_file
from skyledger.llm.token_counts import count_tokens

SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192)
SHARD_PIECES = 20_000

SEQUENCES = (
    "sequence_id string, capacity int, used int, "
    "pieces array<struct<doc_id: long, start: long, length: int>>"
)


def best_capacity(rising: Sequence[int], piece: int, capacities: Sequence[int]) -> int:
    """The length with the least padding once ``piece`` and the best-fitting of the ``rising`` pieces are in."""
    best = None
    for capacity in capacities:
        if capacity < piece:
            continue
        room, last = capacity - piece, len(rising)
        while room > 0 and last > 0:
            last = bisect_right(rising, room, 0, last) - 1
            if last < 0:
                break
            room -= rising[last]
        option = (room / capacity, -capacity)
        best = min(best or option, option)
    return -best[1]


def pack(lengths: Sequence[int], capacities: Sequence[int]) -> list[tuple[int, list[int]]]:
    """(capacity, indices into ``lengths``) of each sequence; no length may exceed the largest capacity."""
    order = sorted(range(len(lengths)), key=lambda i: lengths[i])
    rising = [lengths[i] for i in order]
    capacities = sorted(capacities)
    sequences: list[list[int]] = []
    rooms: list[tuple[int, int]] = []  # (room left, sequence) of open sequences
    used: list[int] = []
    while order:
        i, length = order.pop(), rising.pop()
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, sequence = rooms.pop(at)
        else:
            room, sequence = best_capacity(rising, length, capacities), len(sequences)
            sequences.append([])
            used.append(0)
        sequences[sequence].append(i)
        used[sequence] += length
        if room > length:
            insort(rooms, (room - length, sequence))
    return [(capacities[bisect_left(capacities, used[s])], own) for s, own in enumerate(sequences)]


def packed_sequences(
    lengths: DataFrame, capacities: Sequence[int] = SEQUENCE_LENGTHS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Pack the documents of ``lengths`` (doc_id, length) into sequences; every unit lands in exactly one.

    Documents of length 0 or null take no room and appear in no sequence; rows repeating a
    ``doc_id`` are packed once each. An empty table gives no sequences.
    """
    longest = max(capacities)
    pieces = (
        lengths.where("length > 0")
        .select("doc_id", F.col("length").cast("long").alias("length"))
        .select("doc_id", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(longest).cast("long"))).alias("start"))
        .select("doc_id", "start", F.least(F.lit(longest), F.col("length") - F.col("start")).cast("int").alias("length"))
    )
    total = lengths.where("length > 0").agg(F.sum(F.ceil(F.col("length") / longest))).first()[0] or 0
    shards = max(1, -(-int(total) // shard_pieces))

    def sequences_of(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = list(zip(*(table.column(c).to_pylist() for c in ("doc_id", "start", "length"))))
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))  # the same packing again if a task is repeated
        packed = pack([r[2] for r in rows], capacities)
        out = [
            {
                "sequence_id": f"{key[0].as_py()}-{n}",
                "capacity": capacity,
                "used": sum(rows[i][2] for i in own),
                "pieces": [dict(zip(("doc_id", "start", "length"), rows[i])) for i in own],
            }
            for n, (capacity, own) in enumerate(packed)
        ]
        piece = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32())])
        return pa.Table.from_pylist(
            out,
            pa.schema([("sequence_id", pa.string()), ("capacity", pa.int32()), ("used", pa.int32()), ("pieces", pa.list_(piece))]),
        )

    shard = F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)).alias("shard")
    return pieces.select(shard, "*").groupBy("shard").applyInArrow(sequences_of, SEQUENCES)


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, length): the tokens of every row's text and one end token."""
    return count_tokens(docs, tokenizer).select(shown_id("doc_id"), (F.col("n_tokens") + 1).alias("length"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The folder's documents packed into sequences of tokens."""
    return packed_sequences(token_lengths(load_documents(spark, folder), tokenizer or tokenizer_file("byte_bpe_50k.json")))
