"""Completing failed extracts: which pages to ask for again, and fetching just those.

Good pages are never fetched twice. Pages fetched again land beside the earlier ones, and as the
latest landing of a page counts, the next load takes them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.operators import paging
from feedforge.plans import feeds as fd
from feedforge.session import stored
from feedforge.sources.fetch import bind_settings, fetch
from feedforge.sources.tables import read_feeds, table_path


def missing_pages(extracts: DataFrame, headers: DataFrame, max_pages: int) -> DataFrame:
    """Pages that paged extracts still need: ``extract_id, feed, page, continues``.

    A chain is known up to its lowest good final page, or else up to its highest good page; behind
    the latter, paging must go on (``continues``). Whole chains and those that reached
    ``max_pages`` need nothing. An extract has at most ``max_pages`` pages, held in one array.
    """
    good = headers.where(F.col("kind").isNull() & F.col("page").between(1, max_pages))
    known = good.groupBy("extract_id").agg(F.collect_set("page").alias("good"), F.min(F.when(F.col("final"), F.col("page"))).alias("final"))
    rows = extracts.select("extract_id", "feed").join(known, "extract_id", "left")
    have = F.coalesce("good", F.array().cast("array<int>"))
    last = F.coalesce("final", F.least(F.coalesce(F.array_max("good"), F.lit(0)) + 1, F.lit(max_pages)))
    wanted = F.array_except(F.sequence(F.lit(1), last), have)
    open_end = F.col("final").isNull() & (F.col("page") == F.col("last"))
    return rows.select("extract_id", "feed", "final", last.alias("last"), F.explode(wanted).alias("page")).select(
        "extract_id", "feed", "page", open_end.alias("continues")
    )


def repair_plan(relay: fd.Relay) -> DataFrame:
    """One row per page to request again, over all feeds: ``extract_id, feed, page, continues``."""
    paged = [f for f, family in relay.families.items() if family == "paged"]
    weekly = [f for f, family in relay.families.items() if family == "weekly"]
    answers = fd.simple_answers(relay, None).select("extract_id", "feed", "status").unionByName(
        fd.weekly_answers(relay, weekly).select("extract_id", "feed", "status")
    )
    single = answers.where("status <> 'ok'").select("extract_id", "feed", F.lit(1).alias("page"), F.lit(False).alias("continues"))
    return single.unionByName(missing_pages(relay.requests_for(paged), paging.page_headers(relay.pages(paged)), relay.max_pages))


def failed_extract_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages that would complete all failed extracts."""
    return repair_plan(fd.Relay(spark, data_dir))


def fetch_missing(spark: SparkSession, data_dir: str, transport: str, transport_arg: str | None = None, concurrency: int = 8) -> None:
    """Fetch the planned pages and land them in the ``landed_pages`` folder of ``data_dir``.

    A run that stops on the way lands nothing; the next one plans the same pages again.
    """
    relay = fd.Relay(spark, data_dir)
    plan = stored(spark, repair_plan(relay), "repair-plan")
    feeds = read_feeds(spark, data_dir)
    requests = bind_settings(relay.requests, feeds).join(plan.select("extract_id", "page", "continues"), "extract_id")
    paged = F.col("feed").isin(*[f for f, family in relay.families.items() if family == "paged"])
    found = fetch(requests.where(~paged), transport, transport_arg, concurrency).unionByName(
        fetch(requests.where(paged), transport, transport_arg, concurrency, paged=True)
    )
    found.write.mode("append").parquet(table_path(data_dir, "landed_pages"))
