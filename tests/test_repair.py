"""Repair of failed extracts. The report service and its answers are made up for the tests."""

import json
import random

from feedforge.plans import jobs
from feedforge.plans.repair import failed_extract_repair, fetch_missing, missing_pages
from feedforge.sources.tables import read_landed
from tests.conftest import make_relay_dir


def test_missing_pages(spark):
    """Random chains against the rule in plain Python, with a cap of six pages."""
    rng = random.Random(3)
    chains = {f"x{i}": {p: rng.choice(["http", None, None, None, "final"]) for p in range(1, 9) if rng.random() < 0.8} for i in range(150)}
    chains |= {"none": {}, "cap": dict.fromkeys(range(1, 9)), "last": {6: None}}
    expected = set()
    for extract, pages in chains.items():
        good = {p for p, state in pages.items() if state != "http" and p <= 6}
        final = min((p for p in good if pages[p] == "final"), default=None)
        highest = final or max(good, default=0)
        expected |= {(extract, "f", p, False) for p in range(1, highest) if p not in good}
        if final is None and highest < 6:
            expected.add((extract, "f", highest + 1, True))
    extracts = spark.createDataFrame([(e, "f") for e in chains], "extract_id string, feed string")
    rows = [(e, p, "http" if s == "http" else None, s == "final") for e, pages in chains.items() for p, s in pages.items()]
    headers = spark.createDataFrame(rows, "extract_id string, page int, kind string, final boolean")
    found = [tuple(r) for r in missing_pages(extracts, headers, 6).collect()]
    assert len(found) == len(expected) and set(found) == expected


def five_pages(request, page, chunk_size, arg):
    """A made-up service whose paged reports have five pages; "gone" still fails."""
    if request["extract_id"] == "gone":
        return 500, "still down", None
    return 200, json.dumps({"data": [page], "hasNextChunk": request["feed"] == "customers" and page < 5}), None


def test_repaired_extracts_are_complete(spark, tmp_path):
    more, final = '{"data": [0], "hasNextChunk": true}', '{"data": [0]}'
    extracts = [("gap", "customers", None, 0), ("short", "customers", None, 0), ("never", "customers", None, 0), ("fine", "customers", None, 0),
                ("plain", "sales_orders", None, 0), ("gone", "cash_inflow", None, 0), ("ok", "sales_orders", None, 0)]
    pages = [("gap", 1, 200, more), ("gap", 2, 500, ""), ("gap", 4, 200, more), ("gap", 5, 200, final), ("short", 1, 200, more), ("short", 2, 200, "{"),
             ("fine", 1, 200, final), ("plain", 1, None, None), ("gone", 1, 503, ""), ("ok", 1, 200, final)]
    data = make_relay_dir(spark, tmp_path / "data", extracts, pages)
    plan = {tuple(r) for r in failed_extract_repair(spark, data).collect()}
    assert plan == {("gap", "customers", 2, False), ("gap", "customers", 3, False), ("short", "customers", 2, True), ("never", "customers", 1, True),
                    ("plain", "sales_orders", 1, False), ("gone", "cash_inflow", 1, False)}

    fetch_missing(spark, data, f"{__name__}:five_pages", concurrency=2)
    asked = {(r.extract_id, r.page) for r in read_landed(spark, data).where("fetched_at > '2026-01-06'").collect()}
    assert asked == {("gap", 2), ("gap", 3), *(("short", p) for p in range(2, 6)), *(("never", p) for p in range(1, 6)), ("plain", 1), ("gone", 1)}
    assert read_landed(spark, data).count() == len(pages) + len(asked)
    assert {r.extract_id: r.status for r in jobs.all_feeds_load(spark, data).collect()} == {e[0]: "http" if e[0] == "gone" else "ok" for e in extracts}
    assert [tuple(r) for r in failed_extract_repair(spark, data).collect()] == [("gone", "cash_inflow", 1, False)]
