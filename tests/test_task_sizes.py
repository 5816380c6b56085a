"""Large bodies are dealt to tasks in small shares, however many there are."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedforge.plans import feeds, monitoring
from feedforge.session import prepare, scratch_path
from feedforge.sources.tables import read_landed, read_requests
from feedforge.streaming import incremental, results
from feedforge.streaming.batches import add_batch
from tests.conftest import make_relay_dir


def test_large_bodies_are_read_and_shuffled_in_small_tasks(spark, tmp_path):
    # 130 made-up bodies of half a MB each, which don't compress.
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(8000)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)), "")
    spark.range(0, 130, 1, 13).select("id", text.alias("body")).write.parquet(str(tmp_path / "bodies"))
    bodies = prepare(spark).read.schema("id long, body string").parquet(str(tmp_path / "bodies"))
    assert bodies.rdd.getNumPartitions() > 3
    assert bodies.repartition("id").rdd.getNumPartitions() > 3


def test_tasks_stay_small_however_few_shuffle_partitions_are_set(spark, tmp_path):
    # 130 made-up bodies of half a MB each, which don't compress: 65 MB, for a session with 4 partitions.
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(8000)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)), "")
    spark.range(0, 130, 1, 13).select("id", text.alias("body")).write.parquet(str(tmp_path / "bodies"))
    bodies = prepare(spark).read.schema("id long, body string").parquet(str(tmp_path / "bodies"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert bodies.repartition("id").rdd.getNumPartitions() > 4


def _arrivals(spark, tmp_path, feed, body):
    """Twelve extracts of one day, whose pages arrive in twelve files."""
    extracts = [(f"e{i}", feed, None, i) for i in range(12)]
    data = make_relay_dir(spark, tmp_path / "data", extracts, [(e[0], 1, 200, body) for e in extracts])
    source = str(tmp_path / "landing")
    read_landed(spark, data).repartition(12).write.option("maxRecordsPerFile", 1).parquet(source)
    return read_requests(spark, data), source


def _files_of_a_day(work):
    return len(glob.glob(f"{work.removeprefix('file://')}/landed/batch=0/request_day=2026-01-05/*.parquet"))


def test_outcomes_stream_keeps_the_pages_of_a_day_together(spark, tmp_path):
    requests, source = _arrivals(spark, tmp_path, "sales_orders", '{"success": true, "data": []}')
    work = scratch_path(spark, "outcomes-files")
    incremental.run_outcomes_stream(spark, requests, source, work)
    assert _files_of_a_day(work) == 1
    assert {r.status for r in incremental.current_outcomes(spark, requests, work).collect()} == {"ok"}


def test_results_stream_keeps_the_pages_of_a_day_together(spark, tmp_path):
    requests, source = _arrivals(spark, tmp_path, "sales_orders", '{"data": [{"a": 1}, {"a": 2}]}')
    work = scratch_path(spark, "results-files")
    results.run_results_stream(spark, requests, source, work)
    assert _files_of_a_day(work) == 1
    assert results.current_results(spark, work).count() == 24


def test_sales_stream_keeps_the_pages_of_a_day_together(spark, tmp_path):
    line = '{"Documento": "D1", "Línea": 1, "Fecha": "2026-01-02", "Región": "norte", "Importe": 5}'
    requests, source = _arrivals(spark, tmp_path, "sales_regions", f'{{"data": [{line}]}}')
    work = scratch_path(spark, "sales-files")
    incremental.run_sales_by_day_stream(spark, requests, source, work)
    assert _files_of_a_day(work) == 1
    assert [(r.region, r.lines, float(r.amount)) for r in incremental.current_sales_by_day(spark, work).collect()] == [("Norte", 1, 5.0)]


def test_duplicates_are_counted_without_grouping_texts(spark, tmp_path):
    long = "x" * 100_000
    body = f'{{"data": [{{"a": "{long}", "b": 1000}}, {{"b": 1e3, "a": "{long}"}}, {{"a": "{long}", "b": 2}}]}}'
    data = make_relay_dir(spark, tmp_path, [("e1", "sales_orders", None, 0)], [("e1", 1, 200, body)])
    found = monitoring.duplicate_records_in_extracts(spark, data)
    assert [tuple(r) for r in found.collect()] == [("e1", "sales_orders", 3, 2, 1)]
    assert "sha2(" in found._jdf.queryExecution().optimizedPlan().toString()


def test_long_bodies_after_short_ones_are_stored_in_small_row_groups(spark, tmp_path):
    # 200 short and 300 long made-up bodies of one day; the long ones hold 150 MB and don't compress.
    extracts = [("e1", "customers", None, 0)]
    data = make_relay_dir(spark, tmp_path, extracts, [("e1", 1, 200, "{}")])
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(8000)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)), "")
    page = read_landed(spark, data).drop("page", "body")
    pages = spark.range(0, 500, 1, 1).crossJoin(F.broadcast(page)).withColumn("page", F.col("id").cast("int"))
    pages = pages.withColumn("body", F.when(F.col("id") < 200, "{}").otherwise(text))
    add_batch(pages.select("page", "body"), str(tmp_path / "stored"), 0)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(str(tmp_path / "stored/batch=0/*.parquet"))]
    assert sum(f.num_rows for f in files) == 500
    assert max(f.row_group(i).total_byte_size for f in files for i in range(f.num_row_groups)) < 50 << 20


def test_bodies_are_sorted_once(spark, tmp_path):
    data = make_relay_dir(spark, tmp_path, [("e1", "sales_orders", None, 0)], [("e1", 1, 200, '{"data": [{"a": 1}]}')])
    answers = feeds.Relay(spark, data).page_one(["sales_orders"])
    assert [r.extract_id for r in answers.collect()] == ["e1"]
    plan = answers._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
