"""Weekly cash-inflow series: unpivot periods into cells and pivot cells into a matrix.

A weekly answer holds ``periods``: a list of one-key objects ``{week: measures}``. Each
period becomes one cell per category:

==============  ==================  ====================
category_order  measure             label (categoriaCuenta)
==============  ==================  ====================
1               accountsReceivable  Cuentas por Cobrar
2               salesOrders         Órdenes de Venta
3               totalInflow         Total
==============  ==================  ====================

The week is the period's *first key in document order*. VARIANT sorts object keys, so
where a period has several the order comes from the JSON text (``json_object_keys``), while
types and values come from the VARIANT. A falsy or absent measure is 0, a truthy non-number is
a shape error, and the total is read as sent, never summed. A repeated week keeps the later period.

An answer's cells stay in its row as an array until its shape is judged, so a series is
neither exploded for the check nor joined back to its answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.functions.json import as_array, as_object, barrier, json_type, member, truthy, with_json
from feedforge.functions.money import round_money
from feedforge.operators.envelope import unwrap

# The report's three categories: measure key and row label, in row order.
CATEGORIES = [
    (1, "accountsReceivable", "Cuentas por Cobrar"),
    (2, "salesOrders", "Órdenes de Venta"),
    (3, "totalInflow", "Total"),
]
LABEL_COLUMN = "categoriaCuenta"


def with_periods(pages: DataFrame) -> DataFrame:
    """Add the ``periods`` list of decoded answers (``body``, ``doc``, ``data`` and their types).

    Adds ``periods`` (array<variant>, NULL unless an array), ``period_texts`` (the periods' JSON
    texts, only for lists in which a period has several keys) and ``periods_bad`` (a truthy
    ``periods`` that is not an array, or a JSON null document).
    """
    df = with_json(pages, "_payload", unwrap("falsy"))
    df = with_json(df, "_per", F.when(F.col("_payload_type") == "object", member(F.col("_payload"), "periods")))
    df = df.withColumn("periods", F.when(F.col("_per_type") == "array", as_array(F.col("_per"))))
    several_keys = F.exists("periods", lambda v: F.size(as_object(v)) > 1)
    use_data = (F.col("doc_type") == "object") & truthy(F.col("data"), F.col("data_type"))
    df = df.withColumn(
        "_ptext",
        F.when(several_keys & use_data, F.from_json(F.col("body"), "struct<data:string>").getField("data")).when(
            several_keys, F.col("body")
        ),
    )
    periods_text = F.from_json(F.col("_ptext"), "struct<periods:string>").getField("periods")
    return (
        df.withColumn(
            "periods_bad",
            F.coalesce(
                (F.col("doc_type") == "null")
                | (truthy(F.col("_per"), F.col("_per_type")) & (F.col("_per_type") != "array")),
                F.lit(False),
            ),
        )
        .withColumn("period_texts", F.from_json(periods_text, "array<string>"))
        .drop("_payload", "_payload_type", "_per", "_per_type", "_ptext")
    )


def with_cells(pages: DataFrame) -> DataFrame:
    """Add each answer's ``cells`` and whether its series is ``series_bad``.

    ``cells`` has one ``(pos, week, category_order, categoriaCuenta, value)`` per period and
    category, with ``value`` unrounded and 0 when falsy. A series is bad when its ``periods``
    is, or when a period breaks the shape rules: null or keyless, a null week value, a week
    named ``categoriaCuenta``, or a truthy non-number measure.
    """
    df = with_periods(pages)
    keyed = F.transform(
        "periods",
        lambda v, i: F.struct(
            i.alias("pos"),
            as_object(v).alias("members"),
            F.json_object_keys(F.get(F.col("period_texts"), i)).alias("ordered"),
        ),
    )
    named = F.transform(
        keyed,
        lambda p: F.struct(
            p["pos"].alias("pos"),
            p["members"].alias("members"),
            F.get(F.coalesce(p["ordered"], F.map_keys(p["members"])), F.lit(0)).alias("week"),
        ),
    )
    weeks = F.transform(
        named,
        lambda p: F.struct(
            p["pos"].alias("pos"), p["week"].alias("week"), F.try_element_at(p["members"], p["week"]).alias("v")
        ),
    )
    measured = F.flatten(
        F.transform(
            weeks,
            lambda p: F.array(
                *[
                    F.struct(
                        p["pos"].alias("pos"),
                        p["week"].alias("week"),
                        F.lit(order).alias("category_order"),
                        F.lit(label).alias(LABEL_COLUMN),
                        (p["v"].isNull() | F.is_variant_null(p["v"]) | (p["week"] == F.lit(LABEL_COLUMN))).alias("bad"),
                        member(p["v"], key).alias("m"),
                    )
                    for order, key, label in CATEGORIES
                ]
            ),
        )
    )
    typed = F.transform(measured, lambda c: F.struct(c.alias("c"), json_type(c["m"]).alias("t")))
    df = barrier(df.withColumn("_typed", typed).drop("periods", "period_texts"))

    def not_a_number(x):
        return truthy(x["c"]["m"], x["t"]) & (x["t"] != "number")

    bad = F.exists("_typed", lambda x: x["c"]["bad"] | F.coalesce(not_a_number(x), F.lit(False)))
    cells = F.transform(
        "_typed",
        lambda x: F.struct(
            *[x["c"][name].alias(name) for name in ("pos", "week", "category_order", LABEL_COLUMN)],
            F.when(x["t"] == "number", F.try_variant_get(x["c"]["m"], "$", "double")).otherwise(F.lit(0.0)).alias("value"),
        ),
    )
    return (
        df.withColumn("series_bad", F.col("periods_bad") | F.coalesce(bad, F.lit(False)))
        .withColumn("cells", cells)
        .drop("_typed", "periods_bad")
    )


def cell_rows(answers: DataFrame) -> DataFrame:
    """One row per period and category of sound answers, with the rounded ``amount``."""
    cells = answers.select("extract_id", F.inline("cells"))
    return cells.withColumn("amount", round_money(F.col("value"))).drop("value")


def week_matrix(answers: DataFrame, *keep: str) -> DataFrame:
    """Long category x week matrix of sound answers; the later period of a repeated week wins.

    Columns named in ``keep`` stay with their answer's cells. Adds ``first_pos``, where the week came first. An answer without periods gives its three
    labels with NULL week, amount and position.
    """
    no_week = [
        F.struct(
            F.lit(None).cast("int").alias("pos"),
            F.lit(None).cast("string").alias("week"),
            F.lit(order).alias("category_order"),
            F.lit(label).alias(LABEL_COLUMN),
            F.lit(None).cast("double").alias("value"),
        )
        for order, _, label in CATEGORIES
    ]
    filled = F.when(F.size("cells") > 0, F.col("cells")).otherwise(F.array(*no_week))
    collapsed = answers.select("extract_id", *keep, F.inline(filled)).groupBy(
        "extract_id", *keep, "category_order", LABEL_COLUMN, "week"
    ).agg(F.max_by("value", "pos").alias("value"), F.min("pos").alias("first_pos"))
    return collapsed.select(
        "extract_id", *keep, "category_order", LABEL_COLUMN, "week", round_money(F.col("value")).alias("amount"), "first_pos"
    )


def wide_matrix(matrix: DataFrame, key: str = "extract_id") -> DataFrame:
    """The matrix as its readers get it: one row per key and category, one column per week.

    The weeks of one extract keep the order in which it sent them (``first_pos``); weeks of
    several are sorted. Every week gets a column: the column names, not the rows, go through
    the driver, and a series has one name per week of its time span. A week that a row's
    series lacks is NULL.
    """
    weeks = matrix.where(F.col("week").isNotNull()).groupBy("week")
    single = len(matrix.select(key).distinct().take(2)) < 2
    order = [F.col("place"), F.col("week")] if single and "first_pos" in matrix.columns else [F.col("week")]
    place = F.min("first_pos") if "first_pos" in matrix.columns else F.lit(0)
    names = [r["week"] for r in weeks.agg(place.alias("place")).orderBy(*order).collect()]
    cells = F.map_from_entries(
        F.collect_list(F.when(F.col("week").isNotNull(), F.struct("week", "amount")))
    )
    rows = matrix.groupBy(key, "category_order", LABEL_COLUMN).agg(cells.alias("_cells"))
    return rows.select(
        key, "category_order", LABEL_COLUMN, *[F.try_element_at("_cells", F.lit(w)).alias(w) for w in names]
    )


def wide_lines(matrix: DataFrame) -> DataFrame:
    """The matrix in wide lines: ``extract_id, category_order, categoriaCuenta, weeks, amounts``.

    ``weeks`` holds the extract's own week columns in the order in which they first came, and
    ``amounts`` the line's values in that order. Column names stay data, so there may be any
    number of weeks and each extract has its own.
    """
    cell = F.when(F.col("week").isNotNull(), F.struct("first_pos", "week", "amount"))
    lines = matrix.groupBy("extract_id", "category_order", LABEL_COLUMN).agg(F.array_sort(F.collect_list(cell)).alias("cells"))
    values = lambda name: F.transform("cells", lambda c: c[name]).alias({"week": "weeks", "amount": "amounts"}[name])
    return lines.select("extract_id", "category_order", LABEL_COLUMN, values("week"), values("amount"))
