import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from feedforge.functions.json import as_array, as_members, json_type, strict_json, text_or_json, truthy
from feedforge.functions.money import decimal_3, round_money


def _one(spark, rows, expr, schema="s string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_strict_json_rejects_loose_text(spark):
    # Deliberately malformed bodies, made up for this test.
    bad = ["", "   ", "<html>", "{'a':1}", '{"a":NaN}', '{"a":1} x', '{"a":1}]', "[1,/*c*/2]", None]
    got = _one(spark, [(b,) for b in bad], strict_json(F.col("s")).isNull())
    assert got == [True] * len(bad)


def test_strict_json_accepts_values_and_keeps_last_repeated_key(spark):
    good = ['{"a":1,"a":2}', " [1,2] ", "null", '"x"', "1.5", "true"]
    got = _one(spark, [(b,) for b in good], F.to_json(strict_json(F.col("s"))))
    assert got == ['{"a":2}', "[1,2]", "null", '"x"', "1.5", "true"]


def test_types_and_truthiness(spark):
    docs = ['{"v":0}', '{"v":""}', '{"v":"0"}', '{"v":[]}', '{"v":{}}', '{"v":false}', '{"v":null}', "{}",
            '{"v":0.00}', '{"v":"false"}', '{"v":-2.5}']
    df = spark.createDataFrame([(d,) for d in docs], "s string").select(
        F.variant_get(F.parse_json("s"), "$.v", "variant").alias("v"))
    rows = df.select(json_type(F.col("v")).alias("t"), truthy(F.col("v")).alias("b")).collect()
    assert [r.t for r in rows] == ["number", "string", "string", "array", "object", "boolean", "null", None,
                                   "number", "string", "number"]
    assert [r.b for r in rows] == [False, False, True, True, True, False, False, False, False, True, True]


def test_members_are_taken_out_in_one_pass(spark):
    records = ['{"Línea": 1, "b": null, "c": [1]}', '{"b": "x"}', "[]", '"text"', "null"]
    doc = F.parse_json(F.lit("[" + ",".join(records) + "]"))
    taken = as_array(doc, ["Línea", "b"])
    rows = spark.range(1).select(F.posexplode(taken).alias("pos", "v")).select(
        "pos", json_type(F.col("v")["Línea"]).alias("line"), json_type(F.col("v")["b"]).alias("b"), text_or_json(F.col("v")["b"]).alias("text"))
    assert [tuple(r) for r in rows.collect()] == [
        (0, "number", "null", None), (1, None, "string", "x"), (2, None, None, None), (3, None, None, None), (4, None, None, None)]
    one = spark.range(1).select(as_members(F.parse_json(F.lit(records[0])), ["c"]).alias("v")).select(json_type(F.col("v")["c"]))
    assert one.first()[0] == "array"


def test_round_money_exact_binary_halves_away_from_zero(spark):
    vals = [1.005, 2.675, 0.125, -0.125, -0.001, 10.126, 99.0, 0.0, 1e15 + 0.5]
    got = _one(spark, [(v,) for v in vals], round_money(F.col("s")), "s double")
    assert got[:8] == [1.0, 2.67, 0.13, -0.13, 0.0, 10.13, 99.0, 0.0]
    assert str(got[4]) == "0.0"


def test_round_money_matches_exact_decimal(spark):
    rng = random.Random(7)
    vals = [round(rng.uniform(-1e6, 1e6), 3) for _ in range(3000)] + [k / 1000 for k in range(-3000, 3000, 5)]
    got = _one(spark, [(v,) for v in vals], round_money(F.col("s")), "s double")
    for v, g in zip(vals, got):
        want = float(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) + 0.0
        assert g == want, (v, g, want)


def test_decimal_3_reads_numbers_and_plain_text(spark):
    docs = ['{"v":1234.5675}', '{"v":" 12.5 "}', '{"v":"12,5"}', '{"v":1e3}', '{"v":-0.0005}', '{"v":true}',
            '{"v":"1.00049"}']
    df = spark.createDataFrame([(d,) for d in docs], "s string").select(
        F.variant_get(F.parse_json("s"), "$.v", "variant").alias("v"))
    got = [r[0] for r in df.select(decimal_3(F.col("v"))).collect()]
    assert [str(g) if g is not None else None for g in got] == [
        "1234.568", "12.500", None, "1000.000", "-0.001", None, "1.000"]
