from pyspark.sql import Window
from pyspark.sql import functions as F

from feedforge.plans import jobs
from feedforge.session import scratch_path
from feedforge.sources.tables import read_landed, read_requests
from feedforge.streaming import incremental


def _split_source(spark, data_dir, folder, parts):
    landed = read_landed(spark, data_dir)
    w = Window.orderBy(F.col("fetched_at").desc(), "extract_id", "page")
    numbered = landed.withColumn("_n", F.row_number().over(w) % parts)
    for k in range(parts):
        numbered.where(F.col("_n") == k).drop("_n").write.mode("overwrite").parquet(f"{folder}/part{k}")
    return [f"{folder}/part{k}" for k in range(parts)]


def test_incremental_load_restarts_to_the_batch_answer(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.01"
    src = tmp_path / "landing"
    staged = _split_source(spark, data, str(tmp_path / "staged"), 3)
    work = scratch_path(spark, "incremental-test")
    requests = read_requests(spark, data)
    # Newest rows arrive first, older copies later; the job is stopped between arrivals.
    for k, part in enumerate(staged):
        spark.read.parquet(part).write.mode("append").parquet(str(src))
        incremental.run_outcomes_stream(spark, requests, str(src), work)
    got = sorted(tuple(r) for r in incremental.current_outcomes(spark, requests, work).collect())
    want = sorted(tuple(r) for r in jobs.all_feeds_load(spark, data).collect())
    assert got == want


def test_hourly_error_counts_equal_batch_counts(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    src = tmp_path / "landing"
    staged = _split_source(spark, data, str(tmp_path / "staged"), 2)
    work = scratch_path(spark, "hourly-test")
    for k, part in enumerate(staged):
        spark.read.parquet(part).write.mode("append").parquet(str(src))
        incremental.run_hourly_errors_stream(spark, str(src), work)
        incremental.run_hourly_errors_stream(spark, str(src), work)
    got = {(r.feed, r.fetch_hour): (r.fetches, r.failed)
           for r in incremental.current_hourly_errors(spark, work).collect()}
    rows = read_landed(spark, data).dropDuplicates().collect()
    from collections import Counter

    fetches = Counter((r.feed, r.fetched_at.replace(minute=0, second=0, microsecond=0)) for r in rows)
    assert {k: v[0] for k, v in got.items()} == dict(fetches)
    fails = incremental.failed_fetch(F.col("http_status"), F.col("body"))
    want = read_landed(spark, data).dropDuplicates().where(fails).groupBy("feed", F.date_trunc("hour", "fetched_at").alias("hour")).count()
    assert {k: v[1] for k, v in got.items() if v[1]} == {(r.feed, r.hour): r["count"] for r in want.collect()}


def test_sales_by_day_stream_equals_batch(spark, data_root, tmp_path):
    from feedforge.plans import reports

    data = f"{data_root}/sf0.01"
    src = tmp_path / "landing"
    staged = _split_source(spark, data, str(tmp_path / "staged"), 3)
    work = scratch_path(spark, "sales-day-test")
    requests = read_requests(spark, data)
    for part in staged:
        spark.read.parquet(part).write.mode("append").parquet(str(src))
        incremental.run_sales_by_day_stream(spark, requests, str(src), work)
    def key(t):
        return tuple((x is None, str(x)) for x in t)

    got = sorted((tuple(r) for r in incremental.current_sales_by_day(spark, work).collect()), key=key)
    lines = reports.sales_lines_typed(spark, data)
    want = lines.groupBy("region", "sale_date").agg(
        F.count("*").alias("lines"), F.sum("amount").cast("decimal(22,3)").alias("amount"))
    assert got == sorted((tuple(r) for r in want.collect()), key=key)
