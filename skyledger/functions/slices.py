"""Tables in slices small enough for steps that hold many rows in memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def in_slices(df: DataFrame, *keys: str | Column) -> DataFrame:
    """``df`` spread by ``keys`` over ``spark.sql.shuffle.partitions`` tasks, however few bytes each gets.

    Spark merges small shuffle partitions by their compressed size. Where one task then joins,
    removes repeats and counts, each step holding whole rows, that is too much for its memory.
    Steps that group or join by ``keys`` need no further shuffle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
