"""A class-based language model that scores how usual a text is.

Every word that repeats in the training texts belongs to a class found by exchange: it moves
to the class under which its neighbours are likeliest. The most frequent words move first, in
several sweeps, because they are most of every word's neighbours; then each other word
finds its class beside them, however many there are. Words seen once or never belong to
classes by length. A word's probability is that of its class after the previous word's
class times its own within the class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import load_documents, shown_id, texts
from skyledger.llm.lexicon import Batches, Frequent, batch, hash_counts, with_row
from skyledger.llm.text_blocks import LOWER, TextBlock, span_hashes, text_blocks
from skyledger.plans.workspace import ScratchTables

# About how many words move in the first sweeps; the driver holds their neighbours' classes.
FIRST_MOVERS = 8192
CLASSES = 64
SWEEPS = 6
# Words seen once or never by length in bytes, up to this many classes; class 0 is the end of a text.
LENGTH_CLASSES = 12
FIRST_CLASS = 1 + LENGTH_CLASSES
ALL_CLASSES = FIRST_CLASS + CLASSES
# Weight, in observations, of the class frequencies against the transitions seen.
PRIOR = 5.0


def held_out(doc_id: F.Column) -> F.Column:
    """Whether the model leaves this document out when it learns."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, length class and document of each word, A-Z in lower case."""
    starts, ends, document = block.words()
    return span_hashes(LOWER[block.data], starts, ends), np.minimum(ends - starts, LENGTH_CLASSES), document


def _word_rows(batches: Batches) -> Batches:
    for rows in batches:
        # The length class rides in the four lowest bits of the hash, here and wherever words are counted.
        words, n = hash_counts([_keyed(*_words(block)[:2]) for block in text_blocks(rows.column("text"))])
        yield batch({"word": words.view(np.int64), "n": n.astype(np.int64)})


def _keyed(hashes: np.ndarray, length: np.ndarray) -> np.ndarray:
    return hashes & ~np.uint64(15) | length.astype(np.uint64)


def word_counts(training: DataFrame) -> DataFrame:
    """(word, n) of every distinct word; the lowest four bits of ``word`` are its length class."""
    return training.select("text").mapInArrow(_word_rows, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _sequence(block: TextBlock, document: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A zero, then the ids of each text's words and a zero for its end."""
    return np.insert(ids, np.append(0, np.cumsum(np.bincount(document, minlength=block.n))), 0)


def _pairs(first: Frequent, entry: np.ndarray):
    """Neighbouring entries (word, other, side, n), seen from either one; side 0: ``other`` stands before."""

    def counted(batches: Batches) -> Batches:
        for rows in batches:
            codes = [np.zeros(0, np.int64)]
            for block in text_blocks(rows.column("text")):
                hashes, length, document = _words(block)
                place, found = first.find(_keyed(hashes, length))
                ids = _sequence(block, document, np.where(found, entry[place], length))
                codes.append(ids[:-1] << 16 | ids[1:])
            pairs, n = np.unique(np.concatenate(codes), return_counts=True)
            before, after = pairs >> 16, pairs & 0xFFFF
            yield batch(
                {
                    "word": np.append(after, before).astype(np.int32),
                    "other": np.append(before, after).astype(np.int32),
                    "side": np.repeat(np.array([0, 1], np.int32), len(pairs)),
                    "n": np.append(n, n).astype(np.int64),
                }
            )

    return counted


def _neighbour_classes(classes: np.ndarray):
    """Sum the classes around each word: (word, side, class, n)."""

    def summed(batches: Batches) -> Batches:
        for rows in batches:
            word, other, side, n = (rows.column(c).to_numpy() for c in ("word", "other", "side", "n"))
            cell = (word.astype(np.int64) * 2 + side) * ALL_CLASSES + classes[other]
            cells, inverse = np.unique(cell, return_inverse=True)
            yield batch({"cell": cells, "n": np.bincount(inverse, n, minlength=len(cells)).astype(np.int64)})

    return summed


def _likely_neighbours(after: np.ndarray) -> list[np.ndarray]:
    """Log probability, for each learned class, of every class before and after it."""
    return [np.log((x + 0.1) / (x + 0.1).sum(axis=1, keepdims=True))[FIRST_CLASS:] for x in (after.T, after)]


def cluster(pairs: DataFrame, entries: int, sweeps: int = SWEEPS) -> tuple[np.ndarray, np.ndarray]:
    """Class of each of ``entries`` vocabulary entries, and the transitions between classes.

    The driver holds neighbour classes per entry: about ``FIRST_MOVERS`` times the number of
    classes, whatever the size of the corpus. Half of the words may move in a sweep, so that
    two words that attract each other don't swap places for ever.
    """
    classes = np.arange(entries)
    clustered = np.arange(FIRST_CLASS, entries)
    classes[clustered] = FIRST_CLASS + (clustered - FIRST_CLASS) % CLASSES
    for sweep in range(sweeps + 1):
        rows = pairs.mapInArrow(_neighbour_classes(classes), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        around = np.zeros(entries * 2 * ALL_CLASSES)
        around[rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
        around = around.reshape(entries, 2, ALL_CLASSES)
        member = np.zeros((ALL_CLASSES, entries))
        member[classes, np.arange(entries)] = 1
        after = member @ around[:, 1]  # by class, the classes that follow
        if sweep == sweeps:
            return classes, after
        likely = _likely_neighbours(after)
        fit = around[:, 0] @ likely[0].T + around[:, 1] @ likely[1].T
        moving = clustered[clustered % 2 == sweep % 2]
        classes[moving] = FIRST_CLASS + np.argmax(fit[moving], axis=1)
    raise AssertionError("unreachable")


def _contexts(first: Frequent, class_of: np.ndarray):
    """(word, context) of each occurrence of a word that hasn't moved yet; the context holds the classes around it."""

    def around(batches: Batches) -> Batches:
        for rows in batches:
            for block in text_blocks(rows.column("text")):
                hashes, length, document = _words(block)
                keys = _keyed(hashes, length)
                place, found = first.find(keys)
                classes = _sequence(block, document, np.where(found, class_of[place], length))
                others = np.flatnonzero(~found)
                at = others + document[others] + 1
                context = classes[at - 1] * ALL_CLASSES + classes[at + 1]
                yield batch({"word": keys[others].view(np.int64), "context": context.astype(np.int16)})

    return around


def _chosen_classes(after: np.ndarray):
    """(word, n, class) of sorted rows of (word, context): the class under which a word's contexts are likeliest.

    Only sums are held, so a word may have any number of contexts. They are sums of whole numbers, which
    don't depend on the order of rows: a task that runs again chooses the same classes.
    """
    likely = [np.rint(x.T * 65536).astype(np.int64) for x in _likely_neighbours(after)]
    fit = (likely[0][:, None] + likely[1][None]).reshape(-1, CLASSES)

    def result(word: np.ndarray, n: np.ndarray, fits: np.ndarray) -> pa.RecordBatch:
        learned = FIRST_CLASS + np.argmax(fits, axis=1)
        return batch({"word": word, "n": n, "class": np.where(n > 1, learned, word & 15).astype(np.int32)})

    def chosen(batches: Batches) -> Batches:
        word, n, fits = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, CLASSES), np.int64)
        for rows in batches:
            if not rows.num_rows:
                continue
            own = rows.column("word").to_numpy()
            starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            sizes = np.diff(np.append(starts, len(own)))
            sums = np.add.reduceat(fit[rows.column("context").to_numpy()], starts)
            if len(word) and word[0] == own[0]:
                sizes[0] += n[0]
                sums[0] += fits[0]
            elif len(word):
                yield result(word, n, fits)
            yield result(own[starts[:-1]], sizes[:-1], sums[:-1])
            # The last word may go on in the next batch.
            word, n, fits = own[starts[-1:]], sizes[-1:], sums[-1:]
        yield result(word, n, fits)

    return chosen


def learn_classes(training: DataFrame, scratch: ScratchTables) -> DataFrame:
    """(word, n, class) of every distinct word of the ``text`` column, written to ``scratch``.

    Words that aren't among the first movers meet in tasks by word. Each of them is rarer than
    every first mover, so none makes up more than a small share of the texts.
    """
    spark = training.sparkSession
    words = scratch.save(word_counts(training), "words")
    first = Frequent(words.where("n > 1"), ["n"], FIRST_MOVERS)
    n = first.columns["n"][:-1]
    order = np.lexsort((first.keys[:-1], -n))
    entry = np.zeros(len(first.keys), np.int64)
    entry[order] = FIRST_CLASS + np.arange(len(order))
    pairs = scratch.save(
        training.select("text")
        .mapInArrow(_pairs(first, entry), "word int, other int, side int, n long")
        .groupBy("word", "other", "side").agg(F.sum("n").alias("n")),
        "pairs",
    )
    classes, after = cluster(pairs, FIRST_CLASS + len(order))
    class_of = classes[entry]
    others = (
        training.select("text")
        .mapInArrow(_contexts(first, class_of), "word long, context short")
        .repartition("word").sortWithinPartitions("word")
        .mapInArrow(_chosen_classes(after), "word long, n long, class int")
    )
    moved = pa.table({"word": first.keys[:-1].view(np.int64), "n": n.astype(np.int64), "class": class_of[:-1].astype(np.int32)})
    return scratch.save(others.union(spark.createDataFrame(moved)), "classes")


def _transitions(after: np.ndarray) -> np.ndarray:
    """log10 probability of each class (column) after each class (row)."""
    share = (after.sum(axis=0) + 0.5) / (after.sum() + 0.5 * ALL_CLASSES)
    return np.log10((after + PRIOR * share) / (after.sum(axis=1, keepdims=True) + PRIOR))


def _follow_ups(batches: Batches) -> Batches:
    """(cell, n): how often each class follows each other one."""
    total = np.zeros(ALL_CLASSES**2, np.int64)
    for rows in batches:
        for ids in rows.column("classes"):
            own = np.frombuffer(ids.as_buffer(), np.uint8).astype(np.int64)
            total += np.bincount(np.append(0, own[:-1]) * ALL_CLASSES + own, minlength=len(total))
    cells = np.flatnonzero(total)
    yield batch({"cell": cells, "n": total[cells]})


def _completed(batches: Batches) -> Batches:
    """Put the classes that a join found into their places."""
    for rows in batches:
        sequences = []
        for ids, late in zip(rows.column("classes"), rows.column("late")):
            own = np.frombuffer(ids.as_buffer(), np.uint8)
            if late.is_valid:
                own, found = own.copy(), late.values.to_numpy()
                own[found >> 8] = found & 255
            sequences.append(own.tobytes())
        names = [c for c in rows.schema.names if c not in ("classes", "late")]
        yield batch({c: rows.column(c) for c in names} | {"classes": pa.array(sequences, pa.binary())})


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the documents that aren't held out and score every row.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score (each token by its
    frequency alone) and score. A text's tokens are its words and one end, so null and empty
    texts have one token. Rows that repeat a ``doc_id`` are scored each by itself. With
    nothing to learn from, every token is unknown; an empty table gives no rows.
    """
    spark = docs.sparkSession
    source = with_row(texts(docs)).withColumn("held_out", held_out(shown_id("doc_id")))
    source = source.withColumn("held_out", F.coalesce("held_out", F.lit(False)))
    with ScratchTables(spark) as scratch:
        words = learn_classes(source.where("NOT held_out"), scratch)
        ends = source.where("NOT held_out").count()
        # One row per class.
        sizes = words.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect()
        train_tokens = sum(n for _, n, _ in sizes) + ends
        base_total = train_tokens + 0.5 * (sum(distinct for _, _, distinct in sizes) + (ends > 0) + 1)
        # Classes by length keep some room for words never seen.
        room = np.where(np.arange(ALL_CLASSES) < FIRST_CLASS, 0.5, 0.0)
        totals = room.copy()
        for at, n, distinct in sizes:
            totals[at] += n + room[at] * distinct
        shared = spark.sparkContext.broadcast(Frequent(words, ["n", "class"]))

        def encoded(batches: Batches) -> Batches:
            """A row per document with what is known here, and one per word outside the table of frequent ones."""
            table = shared.value
            for rows in batches:
                row, doc_id = (rows.column(c).to_numpy() for c in ("row", "doc_id"))
                out = rows.column("held_out").to_numpy(zero_copy_only=False)
                for block in text_blocks(rows.column("text")):
                    hashes, length, document = _words(block)
                    keys = _keyed(hashes, length)
                    place, found = table.find(keys)
                    n, classes = table.columns["n"][place], table.columns["class"][place]
                    per_text = np.bincount(document, minlength=block.n)
                    base = np.where(found, np.log10((n + 0.5) / base_total), 0.0)
                    within = np.log10(np.where(found, n + room[classes], 1.0) / np.where(found, totals[classes], 1.0))
                    sequence = _sequence(block, document, classes)[1:].astype(np.uint8)
                    bounds = np.append(0, np.cumsum(per_text + 1)).astype(np.int32)
                    column = pa.Array.from_buffers(pa.binary(), block.n, [None, pa.py_buffer(bounds), pa.py_buffer(sequence)])
                    own, rest = slice(block.first, block.first + block.n), np.flatnonzero(~found)
                    nothing = np.zeros(len(rest))
                    sums = [np.bincount(document, x, minlength=block.n) for x in (found, base, within)]
                    # Where in its text each word stands that isn't found here.
                    at = rest - (np.cumsum(per_text) - per_text)[document[rest]]
                    yield batch(
                        {
                            "row": np.append(row[own], row[block.first + document[rest]]),
                            "word": pa.concat_arrays([pa.nulls(block.n, pa.int64()), pa.array(keys[rest].view(np.int64))]),
                            "at": np.append(np.zeros(block.n, np.int64), at),
                            "doc_id": np.append(doc_id[own], np.zeros(len(rest), np.int64)),
                            "held_out": np.append(out[own], nothing.astype(bool)),
                            "n_tokens": np.append(per_text + 1, nothing.astype(np.int64)),
                            "n_known": np.append(sums[0], nothing).astype(np.int64),
                            "base": np.append(sums[1], nothing),
                            "within": np.append(sums[2], nothing),
                            "classes": pa.concat_arrays([column, pa.nulls(len(rest), pa.binary())]),
                        }
                    )

        figures = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, within double"
        parts = scratch.save(source.mapInArrow(encoded, f"row long, word long, at long, {figures}, classes binary"), "parts")
        n = F.coalesce("n", F.lit(0))
        own_class = F.coalesce("class", F.col("word").bitwiseAND(F.lit(15)).cast("int"))
        by_class = [F.get(F.lit(x.tolist()), own_class) for x in (room, totals)]
        others = (
            parts.where("word IS NOT NULL").select("row", "at", "word").join(words, "word", "left")
            .groupBy("row")
            .agg(
                F.count("n").alias("more_known"),
                F.sum(F.log10((n + 0.5) / F.lit(base_total))).alias("more_base"),
                F.sum(F.log10((n + by_class[0]) / by_class[1])).alias("more_within"),
                F.collect_list(F.col("at") * 256 + own_class).alias("late"),
            )
        )
        more = lambda column: (F.col(column) + F.coalesce(f"more_{column.removeprefix('n_')}", F.lit(0))).alias(column)
        sequences = scratch.save(
            parts.where("word IS NULL").join(others, "row", "left")
            .select("doc_id", "held_out", "n_tokens", more("n_known"), more("base"), more("within"), "classes", "late")
            .mapInArrow(_completed, f"{figures}, classes binary"),
            "sequences",
        )
        follow_ups = sequences.where("NOT held_out").select("classes").mapInArrow(_follow_ups, "cell long, n long")
        after = np.zeros(ALL_CLASSES**2)
        for cell, times in follow_ups.groupBy("cell").agg(F.sum("n")).collect():
            after[cell] = times
        transitions = _transitions(after.reshape(ALL_CLASSES, ALL_CLASSES))

        def scored(batches: Batches) -> Batches:
            for rows in batches:
                scores = []
                for ids in rows.column("classes"):
                    own = np.frombuffer(ids.as_buffer(), np.uint8)
                    scores.append(transitions[np.append(0, own[:-1]), own].sum())
                kept = {c: rows.column(c) for c in ("doc_id", "held_out", "n_tokens", "n_known", "base", "within")}
                yield batch(kept | {"between": np.array(scores, np.float64)})

        end_score = float(np.log10((ends + 0.5) / base_total))
        result = sequences.mapInArrow(scored, f"{figures}, between double").select(
            shown_id("doc_id"),
            "held_out",
            "n_tokens",
            (F.col("n_known") + (1 if ends else 0)).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("base") + end_score).alias("base_score"),
            (F.col("between") + F.col("within")).alias("score"),
        )
        return scratch.keep(result, "text-scores")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its log10 probability by word frequencies and by the class model."""
    return score_texts(load_documents(spark, folder))
