"""Values at the edges of types and settings, with hand-written answers."""

import datetime as dt
from decimal import Decimal

from tests.conftest import make_relay_dir
from pyspark.sql import functions as F

from feedforge.functions.money import round_money
from feedforge.plans import jobs, reports
from feedforge.sources.fetch import fetch
from feedforge.sources.tables import LANDED_PAGES
from feedforge.streaming.incremental import row_key


def test_large_amounts_are_rounded_like_small_ones(spark):
    values = [50000000000000.3046875, -50000000000000.3046875, 2.0**52 - 0.5, 2.0**52, 1e300, 0.125, 1.005, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(round_money(F.col("v"))).collect()
    assert [r[0] for r in rows] == [50000000000000.30, -50000000000000.30, 2.0**52 - 0.5, 2.0**52, 1e300, 0.13, 1.0, None]


def test_rows_microseconds_apart_have_different_keys(spark):
    at = dt.datetime(2026, 1, 5, 12, 0, 0, 100)
    rows = [("e", "customers", None, 1, 200, "{}", None, at + dt.timedelta(microseconds=m)) for m in (0, 300, 300)]
    keys = [r[0] for r in spark.createDataFrame(rows, LANDED_PAGES).select(row_key()).collect()]
    assert keys[0] != keys[1] and keys[1] == keys[2]


def test_requests_of_unlisted_feeds_have_an_outcome(spark, tmp_path):
    extracts = [("a", "brand_new", None, 0), ("b", "brand_new", None, 1), ("c", "customers", None, 2)]
    # Bodies made up for the test.
    pages = [("a", 1, 200, '{"data": [1]}'), ("c", 1, 200, '{"data": [], "hasNextChunk": false}')]
    path = make_relay_dir(spark, tmp_path, extracts, pages)
    found = {r.extract_id: r.status for r in jobs.all_feeds_load(spark, path).collect()}
    assert found == {"a": "ok", "b": "missing_page", "c": "ok"}


def test_weighted_amounts_are_exact(spark, tmp_path):
    record = '{{"Oportunidad": "{}", "Etapa": "{}", "Importe proyectado": {}, "Probabilidad": {}}}'
    records = [("1", "x", "1000000", "33.33335"), ("2", "y", "2000000000000000", "50"), ("3", "z", "-0.001", "0.5"), ("4", "z", "0", "1")]
    records += [("5", "million", "10", "1000000"), ("6", "large", "-3", "123456789012.3333333333")]
    body = '{"data": [' + ", ".join(record.format(*r) for r in records) + "]}"
    path = make_relay_dir(spark, tmp_path, [("a", "sales_opportunities", None, 0)], [("a", 1, 200, body)])
    found = {r.stage: r.weighted for r in reports.opportunities_by_stage(spark, path).collect()}
    assert found == {"x": Decimal("333333.50000"), "y": Decimal("1000000000000000"), "z": Decimal("-0.00001"), "million": Decimal(100000), "large": Decimal("-3703703670.37000")}


def failing_transport(request, page, chunk_size, arg):
    if request["extract_id"] == "bad":
        raise TimeoutError(f"after {request['timeout_ms']} ms")
    return 200, "{}", None


def test_a_failed_call_becomes_a_row(spark):
    rows = [("bad", "general_ledger", None, {}, 30000), ("good", "general_ledger", None, {}, None)]
    asked = spark.createDataFrame(rows, "extract_id string, feed string, subsidiary string, params map<string,string>, timeout_ms int")
    found = {r.extract_id: (r.http_status, r.transport_error) for r in fetch(asked, f"{__name__}:failing_transport").collect()}
    assert found["good"] == (200, None) and found["bad"][0] is None and "30000" in found["bad"][1]
