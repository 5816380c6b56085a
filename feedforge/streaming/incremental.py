"""Outcomes, hourly failures and daily sales kept current while landed pages arrive.

All three only add to their tables (see :mod:`feedforge.streaming.batches`), so a micro-batch
works on what it brings: outcomes are made anew for the extracts it touches, and hourly counts and
daily sales are sums of what each batch changed. Pages may come late, repeatedly or in any order,
and the job may stop and go on at any point: the tables end equal to a batch run over the same
pages. Source folders and work folders are named by the caller; on a cluster, work folders belong
below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.json import strict_json
from feedforge.operators.envelope import success_failed
from feedforge.plans import feeds as fd
from feedforge.plans.reports import SALES_PAGED_FEEDS, SALES_PLAIN_FEEDS, sales_line_candidates
from feedforge.session import prepare
from feedforge.sources.tables import read_requests, table_path
from feedforge.streaming.batches import LANDED_COLUMNS, TOUCHED, add_batch, current_rows, load_extracts, read_batches, run_stream

# -- outcomes --------------------------------------------------------------------------


def run_outcomes_stream(spark: SparkSession, requests: DataFrame, source: str, work: str, files_per_batch: int | None = None) -> None:
    """Process all landed pages available under ``source`` and stop (restartable)."""
    outcomes = lambda relay: fd.outcomes(relay).select("extract_id", "status")
    load = lambda pages, batch_id: load_extracts(spark, requests, work, pages, batch_id, outcomes, "outcomes")
    run_stream(spark, source, work, load, files_per_batch)


def current_outcomes(spark: SparkSession, requests: DataFrame, work: str) -> DataFrame:
    """Outcome of every request; extracts that never landed a page are missing_page."""
    found = current_rows(spark, work, "outcomes", "extract_id string, status string")
    return requests.select("extract_id", "feed").join(found, "extract_id", "left").select(
        "extract_id", "feed", F.coalesce("status", F.lit("missing_page")).alias("status")
    )


def incremental_extract_load(spark: SparkSession, data_dir: str, work: str, source: str | None = None) -> DataFrame:
    """Stream landed pages from the ``source`` folder (default: ``landed_pages`` of
    ``data_dir``) into per-extract outcomes kept in ``work``; requests come from
    ``data_dir``."""
    requests = read_requests(prepare(spark), data_dir)
    run_outcomes_stream(spark, requests, source or table_path(data_dir, "landed_pages"), work)
    return current_outcomes(spark, requests, work)


# -- hourly failures -------------------------------------------------------------------

_FETCHES = "row_key string, feed string, fetch_hour timestamp, failed boolean, fetch_day date"


def row_key() -> Column:
    """A digest of every landed column: equal rows, equal keys.

    JSON shows a timestamp in milliseconds only, so the arrival goes in as microseconds.
    """
    exact = {"fetched_at": F.unix_micros("fetched_at").alias("fetched_at")}
    return F.sha2(F.to_json(F.struct(*[exact.get(c, F.col(c)) for c in LANDED_COLUMNS])), 256)


def failed_fetch(http_status: Column, body: Column) -> Column:
    """A landed fetch failed: no or non-2xx status, a body that is not one strict JSON
    value, or an object whose success is the boolean false."""
    doc = strict_json(body)
    first = F.regexp_extract(body, r"^[ \t\n\r]*(.)", 1)
    return (
        http_status.isNull()
        | ~http_status.between(200, 299)
        | doc.isNull()
        | success_failed(doc, F.when(first == "{", F.lit("object")))
    )


def run_hourly_errors_stream(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> None:
    """Hourly fetch and failure counts per feed, exact under repeats and late rows.

    A fetch is judged once, when it lands. Of each, only a digest is kept, to know copies by.
    """

    def load(pages: DataFrame, batch_id: int) -> None:
        fetches = pages.select(
            row_key().alias("row_key"), "feed", F.date_trunc("hour", "fetched_at").alias("fetch_hour"),
            F.coalesce(failed_fetch(F.col("http_status"), F.col("body")), F.lit(False)).alias("failed"), F.to_date("fetched_at").alias("fetch_day"),
        ).dropDuplicates(["row_key"])
        earlier = read_batches(spark, f"{work}/fetches", _FETCHES).where(F.col("batch") < batch_id).select("fetch_day", "row_key")
        add_batch(fetches.join(earlier, ["fetch_day", "row_key"], "left_anti"), f"{work}/fetches", batch_id, "fetch_day")
        new = read_batches(spark, f"{work}/fetches", _FETCHES).where(F.col("batch") == batch_id)
        counts = new.groupBy("feed", "fetch_hour").agg(F.count("*").alias("fetches"), F.count_if("failed").alias("failed"))
        add_batch(counts, f"{work}/hourly", batch_id)

    run_stream(spark, source, work, load, files_per_batch)


def current_hourly_errors(spark: SparkSession, work: str) -> DataFrame:
    """``feed, fetch_hour, fetches, failed`` of all pages taken in so far."""
    counts = read_batches(spark, f"{work}/hourly", "feed string, fetch_hour timestamp, fetches long, failed long")
    return counts.groupBy("feed", "fetch_hour").agg(F.sum("fetches").alias("fetches"), F.sum("failed").alias("failed"))


def streaming_error_counts_hourly(spark: SparkSession, data_dir: str, work: str,
                                  source: str | None = None) -> DataFrame:
    """Stream landed pages from the ``source`` folder (default: ``landed_pages`` of
    ``data_dir``) into hourly counts kept in ``work``."""
    run_hourly_errors_stream(spark, source or table_path(data_dir, "landed_pages"), work)
    return current_hourly_errors(spark, work)


# -- daily sales -----------------------------------------------------------------------

_LINES = ("document string, line int, region string, sale_date date, amount decimal(20,3), "
          "extract_id string, requested_at timestamp, page int, pos int")
_MOVEMENTS = "region string, sale_date date, lines long, priced long, amount decimal(30,3)"


def _sales_movements(spark: SparkSession, work: str, batch_id: int) -> DataFrame:
    """How a batch changed the daily sales: lines and amounts added to and taken from each day.

    Only lines that a touched extract has, or had before, can change. Each one's winning record
    before and after the batch comes from one aggregation over its records in all extracts.
    """
    touched = read_batches(spark, f"{work}/touched", TOUCHED).where(F.col("batch") <= batch_id)
    before = F.max(F.when(F.col("batch") < batch_id, F.col("batch")))
    valid = touched.groupBy("extract_id").agg(F.max("batch").alias("now"), before.alias("before"))
    rows = read_batches(spark, f"{work}/lines", _LINES).where(F.col("batch") <= batch_id).join(valid, "extract_id")
    rows = rows.withColumn("was", F.col("batch").eqNullSafe(F.col("before"))).withColumn("is", F.col("batch") == F.col("now"))
    changed = rows.where("was <> is").select(F.col("document").alias("d"), F.col("line").alias("l")).distinct()
    rows = rows.join(changed, (F.col("document") == F.col("d")) & F.col("line").eqNullSafe(F.col("l")), "left_semi")
    order, record = F.struct("requested_at", "extract_id", "page", "pos"), F.struct("region", "sale_date", "amount")
    winners = rows.groupBy("document", "line").agg(
        F.max_by(record, F.when(F.col("was"), order)).alias("old"), F.max_by(record, F.when(F.col("is"), order)).alias("new")
    ).where(~F.col("old").eqNullSafe(F.col("new")))
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("r")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("r")))
    moves = winners.select(F.inline(sides)).where(F.col("r").isNotNull()).select("sign", "r.*")
    priced = F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)
    return moves.groupBy("region", "sale_date").agg(
        F.sum("sign").alias("lines"), F.sum(priced).alias("priced"), F.sum(F.col("amount") * F.col("sign")).cast("decimal(30,3)").alias("amount")
    )


def run_sales_by_day_stream(spark: SparkSession, requests: DataFrame, source: str, work: str, files_per_batch: int | None = None) -> None:
    """Daily sales by region, revised as sales pages land or re-land."""
    candidates = lambda relay: sales_line_candidates(relay).select(*[c.split()[0] for c in _LINES.split(", ")])

    def load(pages: DataFrame, batch_id: int) -> None:
        pages = pages.where(F.col("feed").isin(*SALES_PLAIN_FEEDS, *SALES_PAGED_FEEDS))
        load_extracts(spark, requests, work, pages, batch_id, candidates, "lines")
        add_batch(_sales_movements(spark, work, batch_id), f"{work}/movements", batch_id)

    run_stream(spark, source, work, load, files_per_batch)


def current_sales_by_day(spark: SparkSession, work: str) -> DataFrame:
    """``region, sale_date, lines, amount`` as of the last finished batch."""
    days = read_batches(spark, f"{work}/movements", _MOVEMENTS).groupBy("region", "sale_date").agg(
        F.sum("lines").alias("lines"), F.sum("priced").alias("priced"), F.sum("amount").cast("decimal(22,3)").alias("amount")
    )
    return days.where("lines > 0").select("region", "sale_date", "lines", F.when(F.col("priced") > 0, F.col("amount")).alias("amount"))


def streaming_sales_by_region_day(spark: SparkSession, data_dir: str, work: str,
                                  source: str | None = None) -> DataFrame:
    """Stream landed pages from ``source`` into daily sales by region kept in ``work``."""
    requests = read_requests(prepare(spark), data_dir)
    run_sales_by_day_stream(spark, requests, source or table_path(data_dir, "landed_pages"), work)
    return current_sales_by_day(spark, work)
