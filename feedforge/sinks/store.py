"""Several tables that change together: one commit makes all their new versions current.

A store lives in versions ``<path>/v=<n>/<table>``; ``<path>/_versions`` lists the finished ones.
A load writes all tables of the next version and only then lists it, so readers see either the
whole old load or the whole new one, and a load that stops halfway changes nothing. Old versions
stay until the caller removes them. One load at a time may write to a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.operators.weekly import LABEL_COLUMN
from feedforge.plans import feeds as fd
from feedforge.plans.jobs import partner_rows
from feedforge.session import BODY_FILES, scratch_path
from feedforge.sinks.tables import current_version, list_version
from feedforge.sources import landed
from feedforge.sources.tables import read_landed, read_requests

# Where the results of a feed are, by the shape of its answers.
RESULT_TABLES = {"weekly": "matrices", "directory": "directories", "paged": "blocks"}
RECORDS = "records"


def read_stored(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A table of the store's current version: ``responses``, ``quarantine``, ``errors`` or one of results."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished load below {path}")
    return spark.read.parquet(f"{path}/v={version}/{table}")


def read_results(spark: SparkSession, path: str, feed: str, family: str | None = None) -> DataFrame:
    """A feed's stored results; ``family`` is needed for feeds that are not built in."""
    table = RESULT_TABLES.get(family or fd.FEEDS[feed], RECORDS)
    return read_stored(spark, path, table).where(F.col("feed") == feed)


def results_by_shape(relay: fd.Relay) -> dict[str, DataFrame]:
    """The results of all feeds in four tables, each with ``feed``.

    ``matrices``: category x week cells; ``directories``: mapped people; ``blocks``: the pages of
    paged feeds; ``records``: the records of all others, with the subsidiary they were asked for
    if the feed sends one. Each table takes one pass over its feeds' answers.
    """
    of = lambda family: [f for f, its in relay.families.items() if its == family]
    feeds = relay.requests.select("extract_id", "feed")
    sent = F.when(F.col("feed").isin(*fd.SUBSIDIARY_FEEDS), fd.effective_subsidiary(F.col("subsidiary")))
    records = fd.single_page_records(relay, None).where(~F.col("feed").isin(*of("directory")))
    return {
        "matrices": fd.weekly_matrix(relay, of("weekly")).select("extract_id", "category_order", LABEL_COLUMN, "week", "amount").join(feeds, "extract_id"),
        "directories": partner_rows(relay).drop("requested_at").join(feeds, "extract_id"),
        "blocks": fd.blocks(relay, of("paged")).select("extract_id", "feed", "page", "chunk", "count", "data", "n_elements"),
        RECORDS: records.select("extract_id", "feed", sent.alias("subsidiary"), "pos", F.to_json("value").alias("record")),
    }


def load_feeds(spark: SparkSession, data_dir: str, path: str) -> int:
    """Load everything that landed into the store at ``path``; returns the new version.

    Each extract ends in its feed's results or in ``errors``, never in both, as all tables come
    from the responses stored in the same version. Tables are partitioned by feed, so a feed's
    answers and results are read alone.
    """
    relay = fd.Relay(spark, data_dir)
    pages = read_landed(spark, data_dir)
    version = (current_version(spark, path) or 0) + 1
    new = f"{path}/v={version}"

    def write(rows: DataFrame, table: str) -> None:
        rows.write.options(**BODY_FILES).mode("overwrite").partitionBy("feed").parquet(f"{new}/{table}")

    responses = landed.ingest(read_requests(spark, data_dir), pages)
    write(responses, "responses")
    relay.landed = spark.read.schema(responses.schema).parquet(f"{new}/responses").withColumn("subsidiary", F.lit(None).cast("string"))
    write(fd.errors_of(fd.outcomes(relay)), "errors")
    for table, rows in results_by_shape(relay).items():
        write(rows, table)
    landed.quarantine(relay.requests, pages).distinct().write.mode("overwrite").parquet(f"{new}/quarantine")
    list_version(spark, path, version)
    return version


def stored_counts(spark: SparkSession, path: str) -> DataFrame:
    """``stored, feed, row_count, extracts`` of the current version, for tables and feeds with rows."""
    results = [*RESULT_TABLES.values(), RECORDS]
    tables = [
        read_stored(spark, path, t).select(F.lit("results" if t in results else t).alias("stored"), "feed", "extract_id")
        for t in ("responses", "quarantine", "errors", *results)
    ]
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    return rows.groupBy("stored", "feed").agg(F.count("*").alias("row_count"), F.count_distinct("extract_id").alias("extracts"))


def feed_results_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load all feeds into a store (a new one unless ``path`` is given) and count what it holds."""
    path = path or scratch_path(spark, "feed-store")
    load_feeds(spark, data_dir, path)
    return stored_counts(spark, path)
