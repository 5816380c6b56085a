"""Money and number rules of the reports.

``round_money`` rounds the exact binary value of a double to two places, halves away
from zero (1.005 -> 1.0, 2.675 -> 2.67, 0.125 -> 0.13). Spark's ``round`` and decimal
casts round the shortest decimal text instead, which differs on many ties. The fraction
``x - floor(x)`` of a double is exact, and the exact error of ``fraction * 100`` is recovered
with Dekker's two-product split (T. J. Dekker, "A floating-point technique for extending the
available precision", 1971), so amounts of any size are rounded alike.

``decimal_3`` reads an amount as an exact decimal rounded half away from zero to three
places, from a JSON number or from plain decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedforge.functions.json import json_type

# 2**27 + 1: splits a double into two halves of at most 26 significant bits each.
_SPLITTER = 134217729.0
# Doubles from here on are whole numbers: there is nothing to round.
_ALL_WHOLE = 2.0**52


def round_money(x: Column) -> Column:
    """Round a double to 2 places, exact binary value, halves away from zero, no -0.0."""
    a = F.abs(x)
    whole = F.floor(F.least(a, F.lit(_ALL_WHOLE)))
    part = a - whole.cast("double")
    p = part * F.lit(100.0)
    c = part * F.lit(_SPLITTER)
    hi = c - (c - part)
    err = (hi * F.lit(100.0) - p) + (part - hi) * F.lit(100.0)
    cents = F.floor(p)
    rest = p - cents.cast("double")
    up = (rest > F.lit(0.5)) | ((rest == F.lit(0.5)) & (err >= F.lit(0.0)))
    total = whole * F.lit(100) + cents + F.when(up, F.lit(1)).otherwise(F.lit(0))  # below 2**59
    rounded = (total.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("double")
    return F.when(a >= F.lit(_ALL_WHOLE), x).when(x.isNotNull(), F.signum(x) * rounded + F.lit(0.0))


_BLANK = r"[\s\u00a0\ufeff\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def js_trim(s: Column) -> Column:
    """Trim white space at both ends as JavaScript's String.prototype.trim does."""
    return F.regexp_replace(s, "^" + _BLANK + "+|" + _BLANK + "+$", "")


_PLAIN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_SHORT = r"^-?[0-9]{1,17}(\.[0-9]{1,3})?\z"
_NUMERIC = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def decimal_text_3(t: Column, precision: int = 20) -> Column:
    """Exact decimal of a numeric text, half away from zero to 3 places, else NULL.

    Half away from zero at 3 places depends only on the 4th fractional digit, so plain
    texts are cut after 4 fractional digits before the exact decimal cast. Exponent forms
    (which only come from JSON numbers) are cast through 18 fractional digits. Most texts have
    at most 3 fractional digits and need no rounding.
    """
    exact = f"decimal({precision},3)"
    cut = F.regexp_extract(t, r"^([+-]?[0-9]*(\.[0-9]{0,4})?)", 1)
    cut = F.regexp_replace(F.regexp_replace(cut, r"^([+-]?)\.", "${1}0."), r"\.$", "")
    as_plain = cut.try_cast("decimal(38,4)")
    as_exp = t.try_cast("decimal(38,18)")
    rounded = F.when(t.rlike(_PLAIN), F.round(as_plain, 3)).when(t.rlike(_NUMERIC), F.round(as_exp, 3))
    return F.when(t.rlike(_SHORT), t.try_cast(exact)).otherwise(rounded.try_cast(exact))


def decimal_3(v: Column, vtype: Column | None = None, precision: int = 20) -> Column:
    """A variant amount as ``decimal(precision,3)``: JSON numbers or plain decimal text."""
    t = json_type(v) if vtype is None else vtype
    text = (
        F.when(t == "number", F.to_json(v))
        .when(t == "string", js_trim(F.try_variant_get(v, "$", "string")))
    )
    number_ok = (t == "number") | ((t == "string") & text.rlike(_PLAIN))
    return F.when(number_ok, decimal_text_3(text, precision))


def half_up(d: Column, scale: int, precision: int) -> Column:
    """Round an exact decimal half away from zero and fit it to ``decimal(precision,scale)``."""
    return F.round(d, scale).try_cast(f"decimal({precision},{scale})")
