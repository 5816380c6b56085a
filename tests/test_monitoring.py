"""Decoding checks, feed results and operational reports against hand-written answers, all made up for the tests."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from feedforge.operators.weekly import CATEGORIES
from feedforge.plans import jobs, monitoring
from tests.conftest import T0, make_relay_dir


def text(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def rows(frame, *columns):
    found = [tuple(r) for r in (frame.select(*columns) if columns else frame).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    page = lambda n, more, data, **others: text({"chunk": n, "count": len(data), "hasNextChunk": more, "data": data, **others})
    keys = [key for _, key, _ in CATEGORIES]
    week = lambda name, *amounts: {name: dict(zip(keys, amounts))}
    extracts = [
        ("c1", "customers", None, 0), ("c2", "customers", None, 1), ("c3", "customers", None, 2), ("rc", "sales_regions_cumulative", None, 0), ("ri", "sales_regions_items_cumulative", None, 0),
        ("w1", "cash_inflow", None, 0), ("w2", "cash_inflow", "2", 5), ("w3", "cash_inflow", "3", 1), ("w4", "cash_inflow", "3", 9),
        ("p1", "partners", None, 0), ("p2", "partners", None, 1), ("p3", "partners", None, 2),
        ("plain", "sales_regions_items", None, 0), ("opp", "sales_opportunities", None, 0), ("ent", "entered_orders", None, 0), ("ord", "sales_orders", None, 0),
        ("pur", "purchase_orders", "", 0), ("led", "general_ledger", None, 0),
    ]
    pages = [
        ("c1", 1, 200, page(1, True, [{"a": 1}, {"a": 1}])), ("c1", 2, 200, page(2, False, [{"a": 2}], totalRecords=3, totalChunks=2)),
        ("c2", 1, 200, page(1, False, [{"a": 1}], totalRecords=9223372036854775807, totalChunks=1)), ("c3", 1, 200, page(1, True, [])),
        ("rc", 1, 200, page(1, False, [1], totalRecords=1, totalChunks=1)), ("ri", 1, 200, page(1, False, [], totalRecords="1")),
        ("w1", 1, 200, text({"periods": [week("2026-01-05", 1, 2, 3)]})),
        ("w2", 1, 200, text({"periods": [week("2026-01-05", 1.5, 2, 3.5), week("2026-01-12", 1, 1, 5)]})),
        ("w3", 1, 200, text({"periods": [week("2026-01-05", 10, 0, 10)]})), ("w4", 1, 500, ""),
        ("p1", 1, 200, text({"data": [{"ID": "1"}, {"ID": "2"}]})), ("p2", 1, 200, text({"data": None})), ("p3", 1, 200, text({"success": False, "error": "no"})),
        ("plain", 1, 200, text({"data": None, "n": 1})), ("opp", 1, 200, text({"data": [{"b": 2}, 7]})), ("ent", 1, 200, text([3, None])), ("ord", 1, 200, text({"n": 1})),
        ("pur", 1, 200, text({"data": [1, 2]})), ("led", 1, 200, text(text({"data": 4}))), ("lost", 1, 200, "{}"), ("ord", 0, 200, "{}"),
    ]
    return make_relay_dir(spark, tmp_path_factory.mktemp("monitoring"), extracts, pages)


def test_records_of_each_feed(spark, data):
    """Each feed's own rule: data or the document, data alone, data as one record, the document decoded twice."""
    assert rows(jobs.sales_regions_items_extract(spark, data)) == {("plain", 0, '{"data":null,"n":1}')}
    assert rows(jobs.sales_opportunities_extract(spark, data)) == {("opp", 0, '{"b":2}'), ("opp", 1, "7")}
    assert rows(jobs.entered_orders_extract(spark, data)) == {("ent", 0, "3"), ("ent", 1, "null")}
    assert rows(jobs.sales_orders_extract(spark, data)) == set()
    assert rows(jobs.purchase_orders_extract(spark, data)) == {("pur", "2", "[1,2]")}
    assert rows(jobs.general_ledger_extract(spark, data)) == {("led", 0, '{"data":4}')}


def test_paged_feeds(spark, data):
    assert rows(jobs.customers_extract(spark, data)) == {("c1", 3, 2, 2), ("c2", 9223372036854775807, 1, 1)}
    assert rows(jobs.sales_regions_cumulative_extract(spark, data)) == {("rc", 1, 1, 1)}
    assert rows(jobs.sales_regions_items_cumulative_extract(spark, data)) == {("ri", None, None, 1)}
    blocks = rows(jobs.paged_blocks(spark, data).where("extract_id like 'c%'"))
    assert blocks == {("c1", 1, 1, 2, '[{"a":1},{"a":1}]', 2), ("c1", 2, 2, 1, '[{"a":2}]', 1), ("c2", 1, 1, 1, '[{"a":1}]', 1)}
    assert rows(monitoring.paged_totals_check(spark, data)) == {
        ("c2", "customers", 9223372036854775807, 1, 1, 1), ("ri", "sales_regions_items_cumulative", None, 0, None, 1)}
    found = rows(monitoring.duplicate_records_in_extracts(spark, data), "extract_id", "records", "duplicates")
    assert ("c1", 3, 1) in found and ("opp", 2, 0) in found


def test_decoding_checks(spark, data):
    assert rows(jobs.landed_pages_quarantine(spark, data), "extract_id", "page", "reason") == {("lost", 1, "unknown_extract"), ("ord", 0, "bad_page")}
    found = {r[0]: r[2:] for r in rows(jobs.body_decode(spark, data))}
    assert found["led"] == ("ok", "string", True) and found["w4"] == ("http", None, False) and found["ent"] == ("ok", "array", False)
    failed = {r[0]: r[2:] for r in rows(jobs.success_check(spark, data))}
    assert failed["p3"] == (True, "no") and failed["p2"] == (False, None) and "w4" not in failed


def test_outcomes_by_day_and_freshness(spark, data):
    day = dt.date(2026, 1, 5)
    daily = rows(monitoring.extract_outcomes_daily(spark, data).where("feed in ('customers', 'partners')"))
    assert daily == {("customers", day, "ok", 2), ("customers", day, "missing_page", 1), ("partners", day, "ok", 2), ("partners", day, "upstream", 1)}
    fresh = rows(monitoring.feed_freshness(spark, data).where("feed in ('cash_inflow', 'partners')"))
    minutes = lambda n: T0 + dt.timedelta(minutes=n)
    assert fresh == {("cash_inflow", "2", 2, 0, minutes(5), "w2"), ("cash_inflow", "3", 1, 1, minutes(1), "w3"), ("partners", None, 2, 1, minutes(1), "p2")}
    assert rows(jobs.partner_counts(spark, data)) == {("p1", 2), ("p2", 0)}


def test_weekly_reports(spark, data):
    """The latest successful extract of each subsidiary counts; a failed later one changes nothing."""
    latest = rows(monitoring.weekly_matrix_all_subsidiaries(spark, data).where("category_order = 3"), "subsidiary", "week", "amount", "extract_id")
    assert latest == {("2", "2026-01-05", 3.5, "w2"), ("2", "2026-01-12", 5.0, "w2"), ("3", "2026-01-05", 10.0, "w3")}
    group = rows(monitoring.consolidated_cash_inflow(spark, data).where("category_order = 3"), "week", "amount", "subsidiaries")
    assert group == {("2026-01-05", D("13.5"), 2), ("2026-01-12", D(5), 1)}
    assert rows(monitoring.cash_inflow_total_check(spark, data)) == {("w2", "2026-01-12", 1.0, 1.0, 5.0, 3.0)}
    change = rows(monitoring.cash_inflow_week_over_week(spark, data).where("extract_id = 'w2' and category_order = 1"), "week", "previous", "change")
    assert change == {("2026-01-05", None, None), ("2026-01-12", 1.5, -0.5)}
    cells = rows(jobs.weekly_cells(spark, data).where("extract_id = 'w1'"), "pos", "week", "category_order", "amount")
    assert cells == {(0, "2026-01-05", c, float(c)) for c in (1, 2, 3)}
