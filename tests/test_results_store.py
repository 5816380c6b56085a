"""Stored and streamed results of all feeds, on small extracts made up for the tests."""

import pytest
from pyspark.sql import functions as F

from feedforge.functions.json import json_int
from feedforge.plans import jobs
from feedforge.session import scratch_path
from feedforge.sinks import store
from feedforge.sources.tables import read_landed, read_requests
from feedforge.streaming import results
from tests.conftest import make_relay_dir

EXTRACTS = [
    ("plain", "sales_regions", None, 0), ("strict", "sales_orders", None, 1), ("wrap", "purchase_orders", "", 2),
    ("ledger", "general_ledger", None, 3), ("people", "partners", None, 4), ("weeks", "cash_inflow", "1", 5),
    ("paged", "customers", None, 60 * 24 * 3), ("late", "sales_regions", None, 7), ("silent", "sales_regions", None, 8),
]
PAGES = [
    ("plain", 1, 200, '{"data": [{"a": 1}, {"a": 1}, null]}'),
    ("strict", 1, 200, '{"success": true}'),
    ("wrap", 1, 200, '{"data": [1, 2]}'),
    ("ledger", 1, 200, '"{\\"x\\": 5}"'),
    ("people", 1, 200, '{"data": [{"ID": "7"}]}'),
    ("weeks", 1, 200, '{"periods": [{"2026-01-05": {"totalInflow": 2}}]}'),
    ("paged", 1, 200, '{"data": [10, 11], "hasNextChunk": true, "totalRecords": 3}'),
    ("paged", 2, 200, '{"data": 12, "totalRecords": 9223372036854775807}'),
    ("paged", 3, 500, "past the last page"),
    ("late", 1, 500, '{"error": "busy"}'),
    ("stranger", 1, 200, "{}"),
]
RECORDS = {
    ("plain", "sales_regions", 1, 0, '{"a":1}'), ("plain", "sales_regions", 1, 1, '{"a":1}'), ("plain", "sales_regions", 1, 2, "null"),
    ("wrap", "purchase_orders", 1, 0, "[1,2]"), ("ledger", "general_ledger", 1, 0, '{"x":5}'), ("people", "partners", 1, 0, '{"ID":"7"}'),
    ("weeks", "cash_inflow", 1, 0, '{"2026-01-05":{"totalInflow":2}}'),
    ("paged", "customers", 1, 0, "10"), ("paged", "customers", 1, 1, "11"), ("paged", "customers", 2, 0, "12"),
}
MENDED = ("late", "sales_regions", 1, 0, '{"b":2}')


def rows_of(frame):
    return {tuple(r) for r in frame.collect()}


@pytest.fixture
def data(spark, tmp_path):
    return make_relay_dir(spark, tmp_path / "data", EXTRACTS, PAGES)


def test_store_holds_each_extract_once(spark, data, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    counts = rows_of(store.feed_results_store(spark, data, path))
    assert ("responses", "customers", 3, 1) in counts and ("responses", "sales_regions", 2, 2) in counts
    assert {c for c in counts if c[0] == "quarantine"} == {("quarantine", "sales_regions", 1, 1)}
    assert {c for c in counts if c[0] == "errors"} == {("errors", "sales_regions", 2, 2)}
    assert {c[1:] for c in counts if c[0] == "results"} == {
        ("sales_regions", 3, 1), ("purchase_orders", 1, 1), ("general_ledger", 1, 1), ("partners", 1, 1), ("cash_inflow", 3, 1), ("customers", 2, 1),
    }
    orders = store.read_results(spark, path, "purchase_orders").select("extract_id", "subsidiary", "record")
    assert rows_of(orders) == {("wrap", "2", "[1,2]")}

    # A load that stops halfway changes nothing.
    make_relay_dir(spark, data, EXTRACTS, [*PAGES, ("late", 1, 200, '{"data": {"b": 2}}')])
    with monkeypatch.context() as patch:
        patch.setattr(store, "results_by_shape", lambda relay: {"records": None})
        with pytest.raises(AttributeError):
            store.load_feeds(spark, data, path)
    assert rows_of(store.stored_counts(spark, path)) == counts

    # A whole one moves the mended extract from the errors to the results.
    store.load_feeds(spark, data, path)
    assert rows_of(store.read_stored(spark, path, "errors").select("extract_id")) == {("silent",)}
    assert ("late", 0, '{"b":2}') in rows_of(store.read_results(spark, path, "sales_regions").select("extract_id", "pos", "record"))


def test_streamed_records_follow_late_pages(spark, data, tmp_path):
    """Pages arrive in three deliveries, later copies first for one extract; the stream stops in between."""
    landing, work = str(tmp_path / "landing"), scratch_path(spark, "feed-results-test")
    requests, landed = read_requests(spark, data), read_landed(spark, data).cache()
    deliver = lambda rows: rows.coalesce(1).write.mode("append").parquet(landing)

    deliver(landed.where("extract_id <> 'paged' OR page = 2"))
    results.run_results_stream(spark, requests, landing, work)
    assert rows_of(results.current_results(spark, work)) == {r for r in RECORDS if r[0] != "paged"}
    files = {str(p): p.stat().st_mtime_ns for p in (tmp_path / "..").glob("**/results/batch=0/**/*.parquet")}

    deliver(landed.where("extract_id = 'paged'"))
    deliver(landed.where("extract_id = 'late'").withColumn("http_status", F.lit(200)).withColumn("body", F.lit('{"data": {"b": 2}}')).withColumn("fetched_at", F.expr("fetched_at + interval 1 hour")))
    results.run_results_stream(spark, requests, landing, work, files_per_batch=1)
    assert rows_of(results.current_results(spark, work)) == RECORDS | {MENDED}
    assert rows_of(results.current_results(spark, work, "customers")) == {r for r in RECORDS if r[1] == "customers"}

    # A newer failed copy takes the extract's records away; exact repeats change nothing.
    deliver(landed.where("extract_id = 'plain'").withColumn("body", F.lit("<html>")).withColumn("fetched_at", F.expr("fetched_at + interval 1 hour")))
    deliver(landed.where("extract_id = 'wrap'"))
    results.run_results_stream(spark, requests, landing, work)
    assert rows_of(results.current_results(spark, work)) == {r for r in RECORDS if r[0] != "plain"} | {MENDED}
    assert files == {str(p): p.stat().st_mtime_ns for p in (tmp_path / "..").glob("**/results/batch=0/**/*.parquet")}


def test_streamed_records_equal_the_jobs_on_odd_tables(spark, data_root, tmp_path):
    odd = f"{data_root}/odd"
    landing, work = str(tmp_path / "landing"), scratch_path(spark, "feed-results-odd")
    read_landed(spark, odd).repartition(2).write.parquet(landing)
    results.run_results_stream(spark, read_requests(spark, odd), landing, work, files_per_batch=1)
    found = results.current_results(spark, work).cache()
    ledger = found.where("feed = 'general_ledger'").select("extract_id", "pos", "record")
    assert rows_of(ledger) == rows_of(jobs.general_ledger_extract(spark, odd))
    counts = jobs.record_counts(spark, odd).where("feed <> 'cash_inflow' AND n_records > 0").select("extract_id", "n_records")
    assert rows_of(found.where("feed <> 'cash_inflow'").groupBy("extract_id").count()) == rows_of(counts)


def test_integers_are_exact_up_to_the_bigint_limit(spark):
    cases = {
        "9223372036854775807": 2**63 - 1, "-9223372036854775808": -(2**63), "9223372036854775808": None, "12345678901234567.5": None,
        "9007199254740993": 9007199254740993, "1e3": 1000, "5.0": 5, "0.5": None, '"5"': None, "1e300": None, "null": None,
    }
    frame = spark.createDataFrame([(t,) for t in cases], "t string").withColumn("v", F.parse_json("t"))
    assert {r.t: r.n for r in frame.select("t", json_int(F.col("v")).alias("n")).collect()} == cases
