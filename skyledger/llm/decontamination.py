"""Finding and removing benchmark passages in training texts, in DataFrame operations only.

A benchmark item is known by its n-grams: every run of ``window`` words, or all its words if
it has fewer. Their hashes go to every task as a broadcast table; documents are scanned
window by window against it, and a window counts as a hit once its words equal the n-gram's.
What leaves the scan is one row per document and one per hit.

The broadcast table is bounded: a benchmark beyond ``GRAM_BYTES`` is divided by hash, and the
documents are scanned once for each part.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import load_documents
from skyledger.plans.workspace import ScratchTables

WINDOW = 10
# Most n-gram text, in bytes, that is broadcast at once.
GRAM_BYTES = 64 << 20

# ASCII characters other than digits and letters stand between words; all others are part of one.
BETWEEN_WORDS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words_of(text: Column) -> Column:
    """The words of ``text``, without those left empty at its ends."""
    return F.array_remove(F.split(text, f"[{BETWEEN_WORDS}]+"), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def with_row_key(docs: DataFrame) -> DataFrame:
    """(row, doc): every row of ``docs`` whole, under a number of its own."""
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))


def _starts(words: str, length: Column) -> Column:
    """Every place where a run of ``length`` words begins."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last))


def _grams(benchmark: DataFrame, window: int, scratch: ScratchTables) -> tuple[DataFrame, DataFrame]:
    """Distinct n-grams (gram_id, key, gram), and the items (gram_id, item_id) in which they stand."""
    items = benchmark.select(F.col("item_id").cast("string"), words_of(lower_ascii(F.col("text"))).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    found = items.where(F.size("words") > 0).select(
        "item_id", "words", length.alias("length"), F.explode(_starts("words", length)).alias("start")
    )
    found = scratch.save(found.select("item_id", F.slice("words", F.col("start") + 1, F.col("length")).alias("gram")), "items")
    distinct = found.select("gram").distinct()
    grams = scratch.save(
        distinct.select(F.monotonically_increasing_id().alias("gram_id"), F.xxhash64("gram").alias("key"), "gram"), "grams"
    )
    return grams, grams.join(found, "gram").select("gram_id", "item_id").distinct()


def _scan(source: DataFrame, grams: DataFrame, lengths: list[int], mark: bool) -> DataFrame:
    """A row (gram_id, start, stop) per hit in the words of ``source``, and if ``mark`` one per document without them."""
    # A run of no words equals no n-gram; it is there to bring every document through the join.
    runs = source.select("*", F.explode(F.lit([0] * mark + lengths)).alias("length"))
    starts = F.when(F.col("length") == 0, F.array(F.lit(0))).otherwise(_starts("words", F.col("length")))
    run = F.slice("words", F.col("start") + 1, F.col("length"))
    windows = runs.select("*", F.explode(starts).alias("start")).withColumn("hash", F.xxhash64(run))
    hits = windows.join(F.broadcast(grams), (F.col("hash") == F.col("key")) & (run == F.col("gram")), "left")
    return hits.where(F.col("gram_id").isNotNull() | (F.col("length") == 0)).select(
        "row", "doc_id", F.size("words").alias("n_words"), "gram_id", "start", (F.col("start") + F.col("length")).alias("stop")
    )


def _covered(spans: str) -> Column:
    """Words inside any of the sorted ``spans``."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], a["end"]))).alias("n"),
            F.greatest(a["end"], s["stop"]).alias("end"),
        ),
        lambda a: a["n"],
    )


def _hits(source: DataFrame, benchmark: DataFrame, window: int, scratch: ScratchTables) -> DataFrame:
    """Per row of ``source`` (row, doc_id, text): n_words, n_hit, the spans of its hits and their item_ids."""
    grams, items = _grams(benchmark, window, scratch)
    size = F.sum(F.aggregate("gram", F.lit(0).cast("long"), lambda n, word: n + F.octet_length(word) + 16))
    parts = 1 + (grams.agg(size).first()[0] or 0) // GRAM_BYTES
    lengths = sorted(n for n, in grams.select(F.size("gram")).distinct().collect())  # at most ``window`` numbers
    if parts > 1:
        source = scratch.save(source, "source")
    texts = source.select("row", "doc_id", words_of(lower_ascii(F.coalesce("text", F.lit("")))).alias("words"))
    scans = [_scan(texts, grams.where(F.pmod("key", F.lit(parts)) == i), lengths, i == 0) for i in range(parts)]
    found = scratch.save(
        reduce(DataFrame.unionAll, scans)
        .groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").cast("long").alias("n_words"),
            F.sort_array(F.collect_set(F.when(F.col("gram_id").isNotNull(), F.struct("start", "stop")))).alias("spans"),
            F.collect_set("gram_id").alias("gram_ids"),
        ),
        "found",
    )
    named = (
        found.select("row", F.explode("gram_ids").alias("gram_id"))
        .join(items, "gram_id")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return found.join(named, "row", "left").select(
        "row", "doc_id", "n_words", _covered("spans").alias("n_hit"), "spans",
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, spans, item_ids) of every row of ``docs``.

    ``spans`` are the word positions [start, stop) of all n-grams found, in order; they may
    overlap. ``n_hit`` counts the words that they cover, and ``item_ids`` names the items
    (``item_id``, ``text``) they come from, as sorted texts. Items without words match nothing,
    and one of the same text as another is named with it. Null and empty documents have no
    words; rows with equal or missing ids are judged each by itself. Other columns are ignored.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        source = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        return scratch.keep(_hits(source, benchmark, window, scratch).drop("row"), "benchmark-hits")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, whole: bool = False) -> DataFrame:
    """``docs`` without the words of benchmark passages, or if ``whole`` without the documents that hold any.

    A removed word takes the characters up to the next word with it. Rows without hits, null
    texts and all other columns stay as they are.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        keyed = scratch.save(with_row_key(docs), "documents")
        source = keyed.select("row", "doc.doc_id", "doc.text")
        hits = _hits(source, benchmark, window, scratch).where("n_hit > 0").select("row", "n_words", "spans")
        if whole:
            return scratch.keep(keyed.join(hits, "row", "left_anti").select("doc.*"), "clean-documents")
        text = F.col("doc.text")
        between = F.split(text, f"[^{BETWEEN_WORDS}]+")
        taken = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["stop"] - 1)))
        kept = F.array_except(F.sequence(F.lit(0), F.col("n_words").cast("int") - 1), taken)
        cut = (
            keyed.join(hits, "row")
            .select("row", kept.alias("kept"), words_of(text).alias("words"), between.alias("between"))
            .select("row", F.concat(
                F.col("between")[0],
                F.array_join(F.transform("kept", lambda i: F.concat(F.get("words", i), F.get("between", i + 1))), ""),
            ).alias("rest"))
        )
        out = keyed.join(cut, "row", "left")
        changed = F.when(F.col("rest").isNotNull(), F.col("rest")).otherwise(text)
        return scratch.keep(out.select(F.col("doc").withField("text", changed).alias("doc")).select("doc.*"), "clean-documents")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: how many of its words stand in benchmark passages, and a digest of the items found."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return benchmark_hits(load_documents(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
