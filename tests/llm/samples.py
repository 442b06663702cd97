"""Small document tables that tests build, odd rows included."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long, label string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table of (doc_id, text), with columns whose names clash with what operators compute."""
    return spark.createDataFrame([(i, t, "en", "web", None, 7, "x") for i, t in rows], SCHEMA)


def save(df: DataFrame, folder) -> str:
    df.write.mode("overwrite").parquet(os.path.join(str(folder), "documents.parquet"))
    return str(folder)


def invented(n: int, seed: int = 1) -> list[tuple]:
    """Made-up texts: copies, near copies, shared lines and passages, odd white space, empty and null rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéßñ漢XYZ") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    line = lambda k: " ".join(rng.choice(words) for _ in range(k))
    shared = [line(12) for _ in range(5)]
    passage = line(80)
    rows: list[tuple] = []
    for i in range(n):
        lines = [rng.choice(shared) if rng.random() < 0.2 else line(rng.randint(1, 30)) for _ in range(rng.randint(1, 9))]
        text = rng.choice(["\n", "\n\n", "\r\n", " \n\t"]).join(lines)
        kind = rng.random()
        if kind < 0.15 and rows:
            text = rng.choice(rows)[1] or ""
        elif kind < 0.25 and rows:
            text = (rng.choice(rows)[1] or "").replace(" ", "  ", 3)
        elif kind < 0.35 and rows:
            text = (rng.choice(rows)[1] or "").replace(rng.choice(words), "changed", 1)
        elif kind < 0.45:
            text = line(5) + " " + passage + line(3)
        elif kind < 0.5:
            text = rng.choice(["", " ", "\n", "one", "one two", " ", " a  b   c ", "x" * 700])
        rows.append((i * 3 + 1, text))
    rows[n // 2] = (rows[n // 2][0], None)
    return rows
