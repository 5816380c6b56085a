"""Column expressions for strict JSON decoding and JavaScript-style value tests.

Report bodies arrive as text. They are decoded once into Spark's VARIANT type and every
later rule (truthiness, types, integer checks) reads the variant with built-in
expressions, so the work stays inside whole-stage code generation.

Conventions used across the package:

* ``json_type`` is one of ``object``, ``array``, ``string``, ``number``, ``boolean``,
  ``null``; it is SQL NULL when the value is missing.
* *Falsy* values are missing, ``null``, ``false``, ``0`` and ``""``. Empty arrays and
  objects, ``"0"`` and ``"false"`` are truthy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string that ends the wrapped document. The parser ignores trailing text after the
# first JSON value, so the body is parsed as the first element of a two-element array
# and the second element must be exactly this marker.
END_MARKER = "\u0001feedforge:end"
_END_MARKER_JSON = "\\u0001feedforge:end"

# Spark settings the decoding rules rely on: a repeated object key keeps its last
# value (as JavaScript's JSON.parse does) and timestamps are read in UTC.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}


def wrapped_json(body: Column) -> Column:
    """``body`` parsed as the first element of ``[body, END_MARKER]`` (see :func:`strict_json`)."""
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"' + _END_MARKER_JSON + '"]')))


def unwrap_strict(wrapped: Column) -> Column:
    """The document of a :func:`wrapped_json` value when nothing followed it, else NULL.

    ``wrapped`` should be a column reference: it is read three times.
    """
    closed = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARKER)) & F.variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(closed, F.variant_get(wrapped, "$[0]", "variant"))


def strict_json(body: Column) -> Column:
    """Variant of ``body`` when it is exactly one strict JSON value, else NULL.

    Strict means double-quoted strings only, no NaN or Infinity, no comments and nothing
    but white space after the value. Empty and NULL bodies give NULL. The parser ignores
    text after the first value, so the body is parsed inside a two-element array whose
    second element must be the end marker.
    """
    return unwrap_strict(wrapped_json(body))


def barrier(df, keep: tuple[str, ...] = ("extract_id", "page")):
    """Fence decoded columns off from predicate pushdown and projection collapsing.

    Filters on derived columns (``status == 'ok'``) would otherwise be pushed below the
    projections that compute them, inlining (and re-running) the JSON parse inside the
    filter. A one-row ``inline`` makes the other columns generator outputs, which the
    optimizer does not push predicates through. The ``keep`` key columns pass through
    unchanged, so the existing hash partitioning by extract is still recognised and no
    second shuffle of the decoded pages is planned.
    """
    kept = [c for c in keep if c in df.columns]
    rest = [F.col(c) for c in df.columns if c not in kept]
    return df.select(*kept, F.inline(F.array(F.struct(*rest))))


def with_json(df, name: str, value: Column):
    """Add variant column ``name`` and its JSON type as ``name_type``.

    Typing reads the value several times; materializing it first keeps expression
    trees small (Catalyst will not inline a non-trivial value it would duplicate).
    """
    return df.withColumn(name, value).withColumn(name + "_type", json_type(F.col(name)))


def json_type(v: Column) -> Column:
    """JSON type name of a variant value (NULL when the value is missing).

    A variant's schema describes all that is in it, so it is only asked for where it is short:
    arrays and objects are known by what they can be read as. No member or element is looked up,
    since Spark takes much longer to miss one than to find one.
    """
    scalar = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit("object"))
        .when(F.try_variant_get(v, "$", "array<struct<>>").isNotNull(), F.lit("array"))
        .when(scalar == "STRING", F.lit("string"))
        .when(scalar == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def text_type(body: Column) -> Column:
    """JSON type of a strict JSON text, read from its first non-blank character.

    Only meaningful for text already accepted by :func:`strict_json`; it avoids walking
    a large document to learn its type.
    """
    first = F.regexp_extract(body, r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .when(first != "", F.lit("number"))
    )


def truthy(v: Column, vtype: Column | None = None) -> Column:
    """JavaScript truthiness of a variant value; missing is falsy. Never NULL."""
    t = json_type(v) if vtype is None else vtype
    return (
        F.when(v.isNull(), F.lit(False))
        .when(t == "null", F.lit(False))
        .when(t == "boolean", F.try_variant_get(v, "$", "boolean"))
        .when(t == "number", F.try_variant_get(v, "$", "double") != F.lit(0.0))
        .when(t == "string", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .otherwise(F.lit(True))
    )


def member(v: Column, name: str) -> Column:
    """The variant member ``name`` of an object value; NULL when absent or not an object."""
    escaped = name.replace("\\", "\\\\").replace('"', '\\"')
    return F.variant_get(v, '$["' + escaped + '"]', "variant")


def as_array(v: Column, members: Iterable[str] | None = None) -> Column:
    """``array<variant>`` when the value is a JSON array, else NULL.

    With ``members``, an array of structs (see :func:`as_members`).
    """
    return F.try_variant_get(v, "$", f"array<{_members_type(members)}>")


def as_members(v: Column, members: Iterable[str] | None) -> Column:
    """A struct of an object's named members as variants, taken out in one pass.

    Members that are absent are NULL, and all of a value that is no object. Without ``members``,
    the value itself.
    """
    return v if members is None else F.try_variant_get(v, "$", _members_type(members))


def _members_type(members: Iterable[str] | None) -> str:
    return "variant" if members is None else f"struct<{', '.join(f'`{m}`: variant' for m in members)}>"


def as_object(v: Column) -> Column:
    """``map<string,variant>`` when the value is a JSON object, else NULL."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def json_string(v: Column, vtype: Column | None = None) -> Column:
    """The text of a JSON string value; NULL for any other type."""
    is_string = F.schema_of_variant(v) == "STRING" if vtype is None else vtype == "string"
    return F.when(is_string, F.try_variant_get(v, "$", "string"))


def text_or_json(v: Column, vtype: Column | None = None) -> Column:
    """Strings as they are, other JSON values as JSON text, missing or null as NULL."""
    missing = v.isNull() | F.is_variant_null(v) if vtype is None else vtype.isNull() | (vtype == "null")
    return (
        F.when(missing, F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING" if vtype is None else vtype == "string", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def json_int(v: Column, vtype: Column | None = None) -> Column:
    """A JSON number with an integral value that fits a BIGINT, else NULL.

    The exact decimal is tested, since a double holds integers only up to 2^53.
    """
    t = json_type(v) if vtype is None else vtype
    exact = F.try_variant_get(v, "$", "decimal(38,18)")
    return F.when((t == "number") & (exact == F.floor(exact)), exact.try_cast("bigint"))


# A JSON text's tokens: strings, numbers, and what lies between them. Possessive repeats keep
# Java from going one call deeper for every character, which a long string has no stack for.
_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'


def _number_by_value(text: Column) -> Column:
    exact = text.try_cast("decimal(38,18)")
    wide = text.try_cast("decimal(38,0)")
    same = text.try_cast("double")
    return (
        F.when(exact.cast("double") == same, F.regexp_replace(exact.cast("string"), r"\.?0+$", ""))
        .when(wide.cast("double") == same, wide.cast("string"))
        .otherwise(text)
    )


def canonical_json(v: Column) -> Column:
    """JSON text that is equal for equal values: keys sorted, ``1e3`` and ``1000`` alike.

    A variant's text already sorts keys and drops the zeros of decimals. Only numbers sent with
    an exponent are kept as doubles and look different, so only texts that may hold one are
    taken apart.
    """
    text = F.to_json(v)
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))
    by_value = F.array_join(
        F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), _number_by_value(t)).otherwise(t)), ""
    )
    return F.when(text.rlike(r"[0-9](\.0([^0-9]|$)|E)"), by_value).otherwise(text)
