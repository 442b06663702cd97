"""Exports in which personal ids are replaced by keyed pseudonyms."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 64


def with_pseudonyms(df: DataFrame, secret: str, kinds: dict[str, str]) -> DataFrame:
    """``df`` with each column of ``kinds`` replaced by a pseudonym of its kind of id.

    A pseudonym is the HMAC-SHA256 of kind and text under ``secret``, in hexadecimal: equal
    texts of one kind agree in all tables and runs, and nobody can test a guess without the
    secret. NULL stays NULL; an empty text is a value. The key comes from a one-row table, not
    from a literal, so that it doesn't show in query plans and event logs.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (bytearray(b ^ mask for b in key) for mask in (0x36, 0x5C))
    keys = df.sparkSession.createDataFrame([(inner, outer)], "__inner binary, __outer binary")

    def pseudonym(column: str, kind: str) -> Column:
        message = F.concat(F.lit(f"{kind}:"), F.col(column)).cast("binary")
        return F.sha2(F.concat("__outer", F.unhex(F.sha2(F.concat("__inner", message), 256))), 256)

    return df.crossJoin(F.broadcast(keys)).select(
        *(pseudonym(c, kinds[c]).alias(c) if c in kinds else F.col(c) for c in df.columns)
    )
