import json
import re

from pyspark.sql import functions as F

from feedforge.functions.json import canonical_json
from feedforge.plans import jobs, monitoring, reports
from tests.conftest import make_relay_dir


def _week(week, receivable=0, orders=0, total=0):
    return {week: {"accountsReceivable": receivable, "salesOrders": orders, "totalInflow": total}}


def _answer(*periods):
    return json.dumps({"success": True, "count": 7, "data": {"periods": list(periods)}})


def test_wide_matrix_keeps_first_seen_order_for_one_extract_and_sorts_several(spark, tmp_path):
    extracts = [("a", "cash_inflow", "1", 0), ("b", "cash_inflow", None, 0), ("none", "cash_inflow", "3", 0)]
    two_keys = {**_week("2026-01-19", 5, 6, 11), **_week("2026-01-05", 9, 9, 9)}
    pages = [
        ("a", 1, 200, _answer(_week("2026-01-12", 1.005, 2, 3), two_keys, _week("2026-01-12", 4, 2, 6))),
        ("b", 1, 200, _answer(_week("2026-01-05", 7, 0, 7))),
        ("none", 1, 200, _answer()),
    ]
    data = make_relay_dir(spark, tmp_path, extracts, pages)

    one = jobs.cash_inflow_wide(spark, data, "a")
    assert one.columns == ["extract_id", "category_order", "categoriaCuenta", "2026-01-12", "2026-01-19"]
    assert [tuple(r)[3:] for r in one.orderBy("category_order").collect()] == [(4.0, 5.0), (2.0, 6.0), (6.0, 11.0)]

    every = monitoring.weekly_matrix_wide(spark, data)
    assert every.columns[3:] == ["2026-01-05", "2026-01-12", "2026-01-19"]
    got = {r.subsidiary: tuple(r)[3:] for r in every.where("category_order = 1").collect()}
    assert got == {"1": (None, 4.0, 5.0), "2": (7.0, None, None), "3": (None, None, None)}


def test_records_are_counted_by_each_family_s_rule(spark, tmp_path):
    bodies = {
        "cash_inflow": _answer(_week("2026-01-12"), _week("2026-01-12"), _week("2026-01-19")),
        "partners": '{"success":true,"count":"2","data":[{"ID":"1"},{"ID":"2"}]}',
        "sales_regions": '{"count":9,"data":[1,null,3]}',
        "entered_orders": '{"count":1.5,"data":{"x":1}}',
        "sales_orders": '{"success":true}',
        "purchase_orders": '{"data":[1,2,3]}',
        "general_ledger": json.dumps(json.dumps([1, 2])),
    }
    extracts = [(feed, feed, None, 0) for feed in [*bodies, "customers", "sales_opportunities"]]
    pages = [(feed, 1, 200, body) for feed, body in bodies.items()]
    pages += [
        ("customers", 1, 200, '{"count":3,"hasNextChunk":true,"data":[1,2]}'),
        ("customers", 2, 200, '{"count":4,"hasNextChunk":false,"data":{"x":1}}'),
        ("customers", 3, 200, '{"data":[1,2,3,4]}'),
        ("sales_opportunities", 1, 200, "not json"),
    ]
    data = make_relay_dir(spark, tmp_path, extracts, pages)
    got = {r.extract_id: (r.n_records, r.upstream_count) for r in jobs.record_counts(spark, data).collect()}
    assert got == {
        "cash_inflow": (2, 7), "partners": (2, None), "sales_regions": (3, 9), "entered_orders": (1, None),
        "sales_orders": (0, None), "purchase_orders": (1, None), "general_ledger": (2, None), "customers": (3, 3),
    }


def test_equal_json_values_have_equal_texts(spark):
    groups = [
        ['{"a":1000,"b":"1e3"}', '{"b":"1e3","a":1e3}', '{"a":1000.0,"b":"1e3"}', '{"a":10.0E2,"b":"1e3"}'],
        ['{"a":1000,"b":"1000"}'],
        ['["1.0E3\\" 5.0",-0.125]', '["1.0E3\\" 5.0",-1.25e-1]'],
        ["[1e30]", "[1000000000000000000000000000000]"],
        ["[1e-30]"], ["[0]", "[0.0]", "[0e5]"], ["[1e300]"], ["[100]", "[1e2]"], ["[10]"],
    ]
    rows = [(i, text) for i, group in enumerate(groups) for text in group]
    df = spark.createDataFrame(rows, "i int, t string").select("i", canonical_json(F.parse_json("t")).alias("c"))
    assert {(r.i, r.n) for r in df.groupBy("i").agg(F.countDistinct("c").alias("n")).collect()} == {
        (i, 1) for i in range(len(groups))}
    assert df.select("c").distinct().count() == len(groups)


# Made up for the tests: a note longer than Java's stack has calls for, and a number sent in two ways.
LONG_NOTE = r'a note with \"quotes\" and 1.0E3 ' * 3000


def test_customers_with_long_notes_are_compared(spark, tmp_path):
    sent = [f'{{"ID interno": "{i}", "Saldo": {balance}, "Notas": "{LONG_NOTE}"}}' for i, balance in ((1, "1e3"), (1, "1000"), (2, "1e3"), (2, "7"), (3, "1e3"))]
    data = make_relay_dir(spark, tmp_path, [("a", "customers", None, 0)], [("a", 1, 200, f'{{"data": [{",".join(sent)}]}}')])
    found = reports.customer_id_conflicts(spark, data).collect()
    assert {(r.internal_id, r.copies, r.variants) for r in found} == {(1, 2, 1), (2, 2, 2)}


def test_orders_with_long_notes_are_counted_once_if_equal(spark, tmp_path):
    sent = [f'{{"Documento": "SO-1", "Importe": {amount}, "Notas": "{LONG_NOTE}"}}' for amount in ("1e3", "1000", "7")]
    data = make_relay_dir(spark, tmp_path, [("a", "sales_orders", None, 0)], [("a", 1, 200, f'{{"data": [{",".join(sent)}]}}')])
    assert [(r.records, r.distinct_records, r.duplicates) for r in monitoring.duplicate_records_in_extracts(spark, data).collect()] == [(3, 2, 1)]


def test_unwrapped_payloads_are_written_as_text_once(spark, tmp_path):
    data = make_relay_dir(spark, tmp_path, [("a", "customers", None, 0)], [("a", 1, 200, "{}")])
    plan = jobs.envelope_unwrap_modes(spark, data)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"to_json|StructsToJson", plan)) == 2


def test_each_body_is_parsed_once_per_scan(spark, tmp_path):
    data = make_relay_dir(spark, tmp_path, [("a", "customers", None, 0)], [("a", 1, 200, "{}")])
    for query, scans in ((jobs.cash_inflow_matrix, 1), (jobs.page_chain, 1), (jobs.all_feeds_load, 3), (jobs.record_counts, 3)):
        plan = query(spark, data)._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall(r"Relation \[[^\]]*\bbody#", plan)) == scans, query.__name__
        assert len(re.findall(r"concat\(\[, body#", plan)) == scans, query.__name__


def test_latency_reads_no_bodies(spark, data_root):
    plan = monitoring.fetch_latency_percentiles(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "body" not in plan
