import datetime as dt
import json

import pyarrow.parquet as pq

from feedforge.sources.fetch import bind_settings, fetch, land_responses, read_responses, request_settings
from feedforge.sources.pages import read_paged
from feedforge.sources.tables import EXTRACT_REQUESTS, LANDED_PAGES, REPORT_FEEDS

TRANSPORT = "feedforge.sources.fetch:file_transport"


def test_fetch_follows_chains_and_caps(spark, tmp_path):
    # Saved answers made up for this test: "a" has 3 pages, "b" never stops, "c" is plain.
    def page(n, more):
        return json.dumps({"success": True, "chunk": n, "hasNextChunk": more, "data": [n]})

    rows = [("a", 1, page(1, True)), ("a", 2, page(2, True)), ("a", 3, page(3, False)), ("a", 4, page(4, False))]
    rows += [("b", n, page(n, True)) for n in range(1, 6)]
    rows += [("c", 1, '{"data":[1,2]}\n  ')]
    saved = spark.createDataFrame(rows, "extract_id string, page int, body string")
    root = str(tmp_path / "saved")
    land_responses(saved, root)
    back = {(r.extract_id, r.page): r.body for r in read_responses(spark, root).collect()}
    assert back[("c", 1)] == '{"data":[1,2]}\n  '

    reqs = spark.createDataFrame(
        [("a", "customers", None, {}, 3900), ("b", "customers", None, {}, 3900), ("z", "customers", None, {}, 10)],
        "extract_id string, feed string, subsidiary string, params map<string,string>, chunk_size int",
    )
    got = fetch(reqs, TRANSPORT, root, concurrency=2, paged=True, max_pages=3)
    assert got.schema == LANDED_PAGES
    pages = sorted((r.extract_id, r.page, r.http_status) for r in got.collect())
    assert pages == [("a", 1, 200), ("a", 2, 200), ("a", 3, 200), ("b", 1, 200), ("b", 2, 200), ("b", 3, 200),
                     ("z", 1, 404)]

    plain = spark.createDataFrame([("c", "sales_regions", None, {})],
                                  "extract_id string, feed string, subsidiary string, params map<string,string>")
    one = fetch(plain, TRANSPORT, root).collect()
    assert [(r.page, r.body) for r in one] == [(1, '{"data":[1,2]}\n  ')]


def test_failed_calls_are_replayed_as_they_were(spark, tmp_path):
    # Answers made up for this test.
    rows = [("a", 1, 500, "oops\n", None), ("b", 1, None, None, "socket hang up"), ("c", 1, 200, "", None)]
    saved = spark.createDataFrame(rows, "extract_id string, page int, http_status int, body string, transport_error string")
    root = str(tmp_path / "failures")
    land_responses(saved, root)
    assert sorted(map(tuple, read_responses(spark, root).collect())) == rows
    reqs = saved.selectExpr("extract_id", "'customers' feed", "'2' subsidiary", "map('a', 'b') params")
    got = fetch(reqs, TRANSPORT, root, concurrency=2).collect()
    assert sorted((r.extract_id, r.page, r.http_status, r.body, r.transport_error) for r in got) == rows


def numbered_pages(request, page, chunk_size, arg):
    """A made-up service whose reports have as many pages as their extract is called; some claim other numbers."""
    n, claimed = map(int, request["extract_id"].split("/"))
    if page > n:
        return 500, "beyond the end", None
    body = {"hasNextChunk": page < n, "totalChunks": claimed, "size": chunk_size, "sent": request["params"]}
    return 200, json.dumps(body, sort_keys=True), None


FEEDS = [("customers", "/c", "paged", "script7", "deploy1", True, 3900, 5, None, True, False),
         ("purchase_orders", "/p", "wrap", "script8", "deploy2", False, None, None, 30000, True, True)]
REQUESTS = [("3/3", "customers", "9", {"chunkSize": "25", "script": "old", "lang": "es"}), ("4/2", "customers", None, {"chunkSize": ""}),
            ("2/9", "customers", None, {}), ("9/9", "customers", None, {}), ("1/1", "customers", None, {}),
            ("7/7", "purchase_orders", "", {"chunkSize": "10"}), ("8/8", "unknown", "3", {"a": "b"})]


def asked(spark):
    requests = spark.createDataFrame([(*r, dt.datetime(2026, 1, 5), None) for r in REQUESTS], EXTRACT_REQUESTS)
    return requests, spark.createDataFrame(FEEDS, REPORT_FEEDS)


def test_settings_of_requests(spark):
    found = {r.extract_id: tuple(r)[2:] for r in request_settings(*asked(spark)).collect()}
    assert found["3/3"] == ("script7", "deploy1", None, "25", 5, None, True)
    assert found["4/2"] == found["2/9"] == ("script7", "deploy1", None, "3900", 5, None, True)
    assert found["7/7"] == ("script8", "deploy2", "2", None, None, 30000, True)
    assert found["8/8"] == (None,) * 7
    sent = {r.extract_id: r.params for r in bind_settings(*asked(spark)).collect()}
    assert sent["3/3"] == {"script": "script7", "deploy": "deploy1", "chunkSize": "25", "lang": "es"}
    assert sent["7/7"] == {"script": "script8", "deploy": "deploy2", "subsidiary": "2"} and sent["8/8"] == {"a": "b"}


def test_data_source_reads_the_pages_that_fetch_walks(spark):
    transport = f"{__name__}:numbered_pages"
    requests = bind_settings(*asked(spark)).where("feed = 'customers'").cache()
    page = lambda r: (r.extract_id, r.page, r.http_status, r.body)
    walked = sorted(map(page, fetch(requests, transport, concurrency=2, paged=True).collect()))
    assert [p[:2] for p in walked if p[0] in ("9/9", "4/2")] == [(e, n) for e, last in (("4/2", 4), ("9/9", 5)) for n in range(1, last + 1)]
    assert {json.loads(p[3])["size"] for p in walked if p[0] == "3/3"} == {25}
    read = [page(r) for request in requests.collect() for r in read_paged(spark, request.asDict(), transport).collect()]
    assert sorted(read) == walked


def test_one_look_up_reads_few_saved_answers(spark, tmp_path):
    answers = spark.createDataFrame([("one extract", page, "{}") for page in range(1, 101)], "extract_id string, page int, body string")
    land_responses(answers, str(tmp_path / "saved"))
    (saved,) = (tmp_path / "saved").rglob("*.parquet")
    groups = pq.ParquetFile(saved).metadata
    assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= 8
