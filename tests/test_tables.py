import datetime as dt
import json

from pyspark.sql import functions as F

from feedforge.sinks.tables import merge_latest, read_current, write_by_month
from feedforge.sources.tables import read_landed
from tests.conftest import make_relay_dir

T = dt.datetime(2026, 1, 5)


def test_merge_is_idempotent_and_order_free(spark, tmp_path):
    rows = [("a", 1, T, "e1"), ("a", 2, T + dt.timedelta(days=1), "e2"), ("b", 3, T, "e1"), ("c", 4, T, "e3")]
    df = spark.createDataFrame(rows, "id string, v int, requested_at timestamp, extract_id string")
    order = [F.col("requested_at").desc(), F.col("extract_id").desc()]

    one = str(tmp_path / "one")
    merge_latest(spark, one, df, ["id"], order)
    merge_latest(spark, one, df, ["id"], order)
    two = str(tmp_path / "two")
    merge_latest(spark, two, df.where("extract_id = 'e2'"), ["id"], order)
    merge_latest(spark, two, df.where("extract_id != 'e2'"), ["id"], order)

    def rows_of(p):
        return sorted(tuple(r) for r in read_current(spark, p).select("id", "v").collect())

    assert rows_of(one) == rows_of(two) == [("a", 2), ("b", 3), ("c", 4)]


def test_customer_table_merge_equals_the_query(spark, data_root, tmp_path):
    from feedforge.plans import reports

    data = f"{data_root}/sf0.01"
    path = str(tmp_path / "customers")
    reports.merge_customer_table(spark, data, path)
    reports.merge_customer_table(spark, data, path)
    cols = ["internal_id", "code", "name", "region", "balance", "credit_limit", "created", "extract_id"]
    got = sorted(tuple(r) for r in read_current(spark, path).select(*cols).collect())
    want = sorted(tuple(r) for r in reports.customer_master_merge(spark, data).collect())
    assert got == want and len(got) > 0


def test_sales_lines_written_by_month(spark, data_root, tmp_path):
    from feedforge.plans import reports

    data = f"{data_root}/sf0.01"
    path = str(tmp_path / "sales")
    reports.write_sales_lines(spark, data, path)
    written = read_current(spark, path)
    assert written.count() == reports.sales_lines_typed(spark, data).count()
    assert "month" in written.columns


def test_partner_history_merge_is_idempotent(spark, data_root, tmp_path):
    from feedforge.plans import monitoring

    data = f"{data_root}/sf0.01"
    path = str(tmp_path / "partners")
    first = sorted(tuple(r) for r in monitoring.merge_partner_history(spark, data, path).collect())
    again = sorted(tuple(r) for r in monitoring.merge_partner_history(spark, data, path).collect())
    want = sorted(tuple(r) for r in monitoring.partner_directory_history(spark, data).collect())
    assert first == again == want and len(want) > 0


def test_an_unlisted_version_is_not_current(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([("a", 1)], "id string, v int")
    merge_latest(spark, path, rows, ["id"], [F.col("v").desc()])
    # What a merge leaves when it stops before it lists its version.
    rows.where("false").write.parquet(f"{path}/v=2")
    assert read_current(spark, path).count() == 1
    more = spark.createDataFrame([("b", 2)], "id string, v int")
    merge_latest(spark, path, more, ["id"], [F.col("v").desc()])
    assert sorted(tuple(r) for r in read_current(spark, path).select("id", "v").collect()) == [("a", 1), ("b", 2)]


def test_emptied_months_leave_the_table(spark, tmp_path):
    path = str(tmp_path / "months")
    rows = spark.createDataFrame([(1, dt.date(2026, 1, 5)), (2, dt.date(2026, 2, 5))], "v int, day date")
    write_by_month(spark, rows, path, "day")
    write_by_month(spark, rows.where("v = 2"), path, "day")
    assert [(r.v, r.month) for r in read_current(spark, path).collect()] == [(2, "2026-02")]


def test_backfill_moves_extracts_between_results_and_errors(spark, tmp_path):
    """An extract that failed and then succeeds leaves the errors, and the other way round."""
    from feedforge.plans import monitoring

    # "late" is requested two days after the others.
    extracts = [("a", "sales_regions", None, 0), ("c", "customers", None, 0), ("late", "sales_regions", None, 2880)]
    good = '{"success":true,"data":[{"x":1}]}'
    out = str(tmp_path / "out")

    def run(name, pages, *days):
        data = make_relay_dir(spark, tmp_path / name, extracts, pages)
        monitoring.write_backfill(spark, data, out, *days)
        return [sorted(r.extract_id for r in monitoring.read_backfilled(spark, out, t).collect()) for t in ("results", "errors")]

    page = '{"success":true,"chunk":"1","count":null,"data":[]}'
    assert run("one", [("a", 1, 500, "no"), ("c", 1, 500, "no"), ("late", 1, 200, good)]) == [["late"], ["a", "c"]]
    better = [("a", 1, 200, good), ("c", 1, 200, page), ("late", 1, 500, "no")]
    # The day of "late" is outside the range, so its earlier result stays.
    assert run("two", better, "2026-01-05", "2026-01-06") == [["a", "c", "late"], []]
    assert run("three", better) == [["a", "c"], ["late"]]
    documents = {r.extract_id: r.document for r in monitoring.read_backfilled(spark, out, "results").collect()}
    assert json.loads(documents["a"]) == [{"x": 1}]
    assert json.loads(documents["c"])["files"] == [{"chunk": "1", "count": None, "data": []}]


def test_backfill_replaces_only_its_days(spark, data_root, tmp_path):
    from feedforge.plans import jobs, monitoring

    data = f"{data_root}/sf0.01"
    out = str(tmp_path / "feeds")

    def stored():
        return [sorted(r.extract_id for r in monitoring.read_backfilled(spark, out, t).collect()) for t in ("results", "errors")]

    monitoring.write_backfill(spark, data, out)
    before = stored()
    monitoring.write_backfill(spark, data, out, "2026-03-01", "2026-07-01")
    status = {r.extract_id: r.status for r in jobs.all_feeds_load(spark, data).collect()}
    want = [sorted(e for e, s in status.items() if s == "ok"), sorted(e for e, s in status.items() if s != "ok")]
    assert before == stored() == want


def test_pages_are_read_in_batches_that_fit_into_memory(spark, tmp_path):
    data = make_relay_dir(spark, tmp_path, [("a", "customers", None, 0)], [("a", 1, 200, "{}")])
    session = spark.newSession()
    read_landed(session, data)
    largest_body = 4 << 20
    assert int(session.conf.get("spark.sql.parquet.columnarReaderBatchSize")) * largest_body <= 256 << 20
