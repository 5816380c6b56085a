"""Decoding, checking and unwrapping report envelopes.

A well-formed answer is an envelope ``{success, error, count, data}``. The feeds treat
it in six different ways (the unwrap modes below); all of them are plain column
expressions over the decoded VARIANT, evaluated in one projection per page.

Derived variants are added as columns (``with_json``) before they are typed or tested,
so that each value is computed once per row and expression trees stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions.json import (
    barrier,
    json_type,
    member,
    text_type,
    truthy,
    unwrap_strict,
    with_json,
    wrapped_json,
)

# Message used when an upstream failure carries no usable error text.
DEFAULT_UPSTREAM_MESSAGE = "the report service answered success: false without an error message"

# Failure kinds, in the order the checks apply to a page.
KINDS = ("transport", "http", "invalid_json", "upstream", "bad_shape", "page_cap", "missing_page")

UNWRAP_MODES = ("nullish", "falsy", "strict", "wrap", "list", "identity")


def page_status(http_status: Column, doc: Column) -> Column:
    """transport / http / invalid_json / ok for one landed response."""
    return (
        F.when(http_status.isNull(), F.lit("transport"))
        .when((http_status < 200) | (http_status > 299), F.lit("http"))
        .when(doc.isNull(), F.lit("invalid_json"))
        .otherwise(F.lit("ok"))
    )


def decode(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (VARIANT), ``doc_type``, ``status``, ``data`` and ``data_type``.

    The body is parsed only for 2xx answers. ``doc_type`` comes from the body text, so a
    large document is not walked again to learn its type. ``data`` is the document's
    ``data`` member when the document is an object.
    """
    ok_http = F.col("http_status").between(200, 299)
    df = (
        responses.withColumn("_wrapped", F.when(ok_http, wrapped_json(F.col("body"))))
        .withColumn("doc", unwrap_strict(F.col("_wrapped")))
        .drop("_wrapped")
        .withColumn("status", page_status(F.col("http_status"), F.col("doc")))
        .withColumn("doc_type", F.when(F.col("status") == "ok", text_type(F.col("body"))))
    )
    df = with_json(df, "data", F.when(F.col("doc_type") == "object", member(F.col("doc"), "data")))
    return barrier(df)


def with_second_decode(df: DataFrame) -> DataFrame:
    """Decode string documents once more (twice-encoded bodies).

    Adds ``doc2`` / ``doc2_type`` (the inner value for string documents, else the
    document) and ``doc2_valid`` (false when a string document is not strict JSON).
    """
    is_string = F.col("doc_type") == "string"
    df = df.withColumn(
        "_inner_w", F.when(is_string, wrapped_json(F.try_variant_get(F.col("doc"), "$", "string")))
    ).withColumn("_inner", unwrap_strict(F.col("_inner_w")))
    df = with_json(df, "doc2", F.when(is_string, F.col("_inner")).otherwise(F.col("doc")))
    return df.withColumn(
        "doc2_valid", F.when(is_string, F.col("_inner").isNotNull()).otherwise(F.lit(True))
    ).drop("_inner_w", "_inner")


def success_failed(doc: Column, doc_type: Column) -> Column:
    """True only when the document is an object whose ``success`` is boolean false."""
    s = member(doc, "success")
    return F.coalesce(
        (doc_type == "object") & (json_type(s) == "boolean") & ~F.try_variant_get(s, "$", "boolean"),
        F.lit(False),
    )


def upstream_message(doc: Column) -> Column:
    """The failure text of an envelope: its ``error`` text, JSON text, or a default."""
    e = member(doc, "error")
    et = json_type(e)
    return (
        F.when(~truthy(e, et), F.lit(DEFAULT_UPSTREAM_MESSAGE))
        .when(et == "string", F.try_variant_get(e, "$", "string"))
        .otherwise(F.to_json(e))
    )


def _unwrapped(mode: str, doc: Column, data: Column, wrapped: Column, listed: Column, empty: Column) -> Column:
    """An unwrap rule's choice among a document, its data, and the data as a list."""
    dt, d, ddt = F.col("doc_type"), F.col("data"), F.col("data_type")
    if mode == "identity":
        return doc
    if mode == "nullish":
        out = F.when(d.isNull() | (ddt == "null"), doc).otherwise(data)
    elif mode == "falsy":
        out = F.when(truthy(d, ddt), data).otherwise(doc)
    elif mode == "strict":
        out = data
    elif mode == "wrap":
        out = wrapped
    elif mode == "list":
        out = F.when(~truthy(d, ddt), empty).when(ddt == "array", listed)
    else:
        raise ValueError(f"unknown unwrap mode {mode!r}")
    return F.when(F.col("doc").isNotNull() & (dt != "null"), out)


def unwrap(mode: str) -> Column:
    """One unwrap rule over decoded columns, as VARIANT (``list``: array<variant>).

    * ``nullish``: data, or the document when data is missing or null
    * ``falsy``: data when truthy, else the document
    * ``strict``: data with no fallback (NULL when missing)
    * ``wrap``: a one-element array holding data (null when missing)
    * ``list``: data when an array, empty when data is falsy, NULL when truthy non-array
    * ``identity``: the document

    A JSON null document gives NULL in every mode but ``identity``.
    """
    d = F.col("data")
    wrapped = F.array(F.coalesce(d, F.parse_json(F.lit("null"))))
    return _unwrapped(mode, F.col("doc"), d, wrapped, F.try_variant_get(d, "$", "array<variant>"), F.array().cast("array<variant>"))


def unwrapped_texts(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and every unwrap rule's result as JSON text, in ``<mode>_payload``.

    The document and its data are each written as text once, and all rules choose among the two.
    """
    texts = decoded.withColumn("_doc", F.to_json("doc")).withColumn("_data", F.to_json("data"))
    doc, data = F.col("_doc"), F.col("_data")
    wrapped = F.concat(F.lit("["), F.coalesce(data, F.lit("null")), F.lit("]"))
    return texts.select(*keep, *[_unwrapped(m, doc, data, wrapped, data, F.lit("[]")).alias(f"{m}_payload") for m in UNWRAP_MODES])
