"""Records of every feed kept current while landed pages arrive (see :mod:`feedforge.streaming.batches`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.plans import feeds as fd
from feedforge.session import prepare
from feedforge.sources.tables import read_requests, table_path
from feedforge.streaming.batches import current_rows, load_extracts, run_stream

_RESULTS = "extract_id string, page int, pos int, record string, feed string"


def run_results_stream(spark: SparkSession, requests: DataFrame, source: str, work: str, files_per_batch: int | None = None) -> None:
    """Take in all pages that have landed below ``source`` since the last run, and stop."""
    load = lambda pages, batch_id: load_extracts(spark, requests, work, pages, batch_id, fd.all_records, "results", "feed")
    run_stream(spark, source, work, load, files_per_batch)


def current_results(spark: SparkSession, work: str, feed: str | None = None) -> DataFrame:
    """``extract_id, feed, page, pos, record`` of all feeds, or of one, as of the last finished batch."""
    rows = current_rows(spark, work, "results", _RESULTS)
    if feed is not None:
        rows = rows.where(F.col("feed") == feed)
    return rows.select("extract_id", "feed", "page", "pos", "record")


def streaming_feed_results(spark: SparkSession, data_dir: str, work: str, source: str | None = None) -> DataFrame:
    """Stream landed pages from ``source`` (default: the table in ``data_dir``) into current records."""
    requests = read_requests(prepare(spark), data_dir)
    run_results_stream(spark, requests, source or table_path(data_dir, "landed_pages"), work)
    return current_results(spark, work)
