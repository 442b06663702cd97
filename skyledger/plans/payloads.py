"""Turning report DataFrames into keyed JSON payloads.

A payload is built on the executors with ``to_json``; no report rows are
collected to the driver. One-row reports become a JSON object, the others a
JSON array of objects in a fixed order (rank order for ranked reports, first
column ascending with NULL last for the rest). ``to_json`` omits NULL members,
so an all-NULL row is ``{}`` and an empty report ``[]``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sort key: (column, descending). Ascending keys put NULL last.
SortKey = tuple[str, bool]


def _members(report: DataFrame, by: Sequence[str]) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in report.columns if c not in by])


def object_payload(report: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """``(keyv, payload)`` with the one-row ``report`` as a JSON object.

    With ``by``, the report has one row per value of these columns, and so has the result.
    """
    return report.select(*by, F.lit(key).alias("keyv"), F.to_json(_members(report, by)).alias("payload"))


def _sort_struct(sort: Sequence[SortKey]) -> Column:
    fields = []
    for i, (name, descending) in enumerate(sort):
        c = F.col(f"`{name}`")
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append((-c if descending else c).alias(f"v{i}"))
    return F.struct(*fields)


def array_payload(report: DataFrame, key: str, sort: Sequence[SortKey], by: Sequence[str] = ()) -> DataFrame:
    """``(keyv, payload)`` with the report rows as a JSON array ordered by ``sort``.

    The rows are gathered with one ``collect_list``, or one per value of the columns
    ``by``; callers pass only bounded reports (top-k lists and bucket histograms), never
    raw data.
    """
    row = _members(report, by).alias("row")
    items = F.array_sort(F.collect_list(F.struct(_sort_struct(sort).alias("k"), row)))
    payload = F.to_json(F.transform(items, lambda x: x.getField("row"))).alias("payload")
    return report.groupBy(*by).agg(payload).select(*by, F.lit(key).alias("keyv"), "payload")


def legacy_quotes(payloads: DataFrame) -> DataFrame:
    """Payloads in the old single-quoted style: every ``"`` replaced by ``'``, nothing escaped."""
    return payloads.select("keyv", F.translate(F.col("payload"), '"', "'").alias("payload"))


def _from_old_style(payload: Column) -> Column:
    """A single-quoted payload as JSON.

    A quote delimits a text if it stands directly behind ``{ [ , :`` or before ``} ] , :``;
    other quotes belong to the text.
    """
    text = F.regexp_replace(payload, r'(?<!\\)"', r'\\"')
    text = F.regexp_replace(text, r"(?<=[{\[,:])'|'(?=[}\],:])", '"')
    return F.replace(text, F.lit("\\'"), F.lit("'"))


def _parsed(payload: Column) -> Column:
    """``payload`` as a variant, NULL unless all of it is one JSON value."""
    # The parser stops behind the first value; here that is the whole array, end mark included.
    framed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(', "end"]')))
    return F.when(F.try_variant_get(framed, "$[1]", "string") == "end", F.try_variant_get(framed, "$[0]", "variant"))


def _is(value: Column, *kinds: str) -> Column:
    return F.regexp_like(F.schema_of_variant(value), F.lit(f"^({'|'.join(kinds)})"))


NUMBERS = ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT")


def parsed_payloads(store: DataFrame) -> DataFrame:
    """(keyv, payload, items): each non-NULL payload with its objects, or NULL if it can't be read.

    Readable is one object, or an array of objects, whose values are texts, numbers or null;
    what isn't valid JSON is read in the old single-quoted style. A member named twice in an
    object makes a payload unreadable.
    """
    value = F.coalesce(_parsed(F.col("payload")), _parsed(_from_old_style(F.col("payload"))))
    rows = store.where("payload IS NOT NULL").select("keyv", "payload", value.alias("value"))
    items = F.when(_is(F.col("value"), "ARRAY"), F.try_variant_get("value", "$", "array<variant>")).when(
        _is(F.col("value"), "OBJECT"), F.array("value")
    )
    rows = rows.select("keyv", "payload", items.alias("items"))
    known = ("STRING", "VOID", *NUMBERS)
    readable = F.forall("items", lambda i: _is(i, "OBJECT")) & F.forall(
        F.flatten(F.transform("items", lambda i: F.map_values(F.try_variant_get(i, "$", "map<string, variant>")))),
        lambda v: _is(v, *known),
    )
    return rows.withColumn("items", F.when(readable, F.transform("items", lambda i: F.try_variant_get(i, "$", "map<string, variant>"))))


def payload_figures(parsed: DataFrame) -> DataFrame:
    """(keyv, item, field, text_value, number_value): every non-null value of the readable payloads."""
    fields = parsed.select("keyv", F.posexplode("items").alias("item", "members")).select(
        "keyv", (F.col("item") + 1).alias("item"), F.explode("members").alias("field", "value")
    )
    value = F.col("value")
    return fields.where(~F.is_variant_null(value)).select(
        "keyv",
        "item",
        "field",
        F.when(_is(value, "STRING"), F.try_variant_get(value, "$", "string")).alias("text_value"),
        F.when(_is(value, *NUMBERS), F.try_variant_get(value, "$", "double")).alias("number_value"),
    )
