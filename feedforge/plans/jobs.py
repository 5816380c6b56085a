"""Feed jobs and decoding checks as queries over a data folder.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds ``report_feeds``,
``extract_requests`` and ``landed_pages`` as parquet, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.json import as_array, json_type, member, text_or_json, truthy
from feedforge.operators import weekly
from feedforge.operators.envelope import success_failed, unwrapped_texts, upstream_message
from feedforge.operators.weekly import LABEL_COLUMN
from feedforge.plans import feeds as fd
from feedforge.session import prepare
from feedforge.sources import landed as landed_src
from feedforge.sources.fetch import request_settings
from feedforge.sources.tables import read_feeds, read_landed, read_requests


# DuckDB SQL of the same answer, used by the tests: one response per known extract page: the latest landing, with distinct landings counted.
LANDED_PAGES_INGEST_SQL = """
WITH j AS (
  SELECT l.* FROM landed_pages l JOIN extract_requests r ON r.extract_id = l.extract_id
  WHERE l.feed = r.feed AND l.page >= 1),
d AS (SELECT DISTINCT * FROM j),
c AS (SELECT extract_id, page, count(*) AS landed_count FROM d GROUP BY extract_id, page),
w AS (SELECT *, row_number() OVER (PARTITION BY extract_id, page
                                   ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn FROM d)
SELECT w.extract_id, w.page, w.feed, w.http_status, w.body, w.transport_error, w.fetched_at, c.landed_count
FROM w JOIN c USING (extract_id, page) WHERE rn = 1
"""

# DuckDB SQL of the same answer, used by the tests: effective subsidiary of requests whose feed sends one upstream.
SUBSIDIARY_PARAM_BINDING_SQL = """
SELECT r.extract_id, r.feed,
       CASE WHEN r.subsidiary IS NULL OR r.subsidiary = '' THEN '2' ELSE r.subsidiary END AS subsidiary
FROM extract_requests r JOIN report_feeds f ON f.feed = r.feed
WHERE f.sends_subsidiary
"""


def _decoded_all(spark: SparkSession, data_dir: str) -> DataFrame:
    from feedforge.operators.envelope import decode

    prepare(spark)
    return decode(landed_src.responses(read_requests(spark, data_dir), read_landed(spark, data_dir)))


# -- ingest and decoding ---------------------------------------------------------------

def landed_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One response per extract page (latest landing wins), with its landing count."""
    prepare(spark)
    return landed_src.ingest(read_requests(spark, data_dir), read_landed(spark, data_dir))


def landed_pages_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that cannot belong to any extract, with the reason."""
    prepare(spark)
    return landed_src.quarantine(read_requests(spark, data_dir), read_landed(spark, data_dir))


def body_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every response: transport, http, invalid_json or ok, with JSON type."""
    d = _decoded_all(spark, data_dir)
    is_string = F.col("doc_type") == "string"
    d = d.withColumn("_inner", F.when(is_string, F.try_variant_get("doc", "$", "string")))
    from feedforge.functions.json import strict_json

    return d.select(
        "extract_id",
        "page",
        "status",
        F.when(F.col("status") == "ok", F.col("doc_type")).alias("json_type"),
        F.coalesce(is_string & strict_json(F.col("_inner")).isNotNull(), F.lit(False)).alias("double_encoded"),
    )


def success_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The envelope success check on every decodable response."""
    d = _decoded_all(spark, data_dir).where(F.col("status") == "ok")
    failed = success_failed(F.col("doc"), F.col("doc_type"))
    return d.select(
        "extract_id",
        "page",
        failed.alias("failed"),
        F.when(failed, upstream_message(F.col("doc"))).alias("message"),
    )


def envelope_unwrap_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six unwrap rules side by side for every decodable response."""
    d = _decoded_all(spark, data_dir).where(F.col("status") == "ok")
    return unwrapped_texts(d, ["extract_id", "page"])


def subsidiary_param_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective subsidiary of requests whose feed sends one upstream (default "2")."""
    prepare(spark)
    sending = read_feeds(spark, data_dir).where(F.col("sends_subsidiary")).select("feed")
    # report_feeds has one row per feed and does not grow, so broadcasting it is safe.
    return (
        read_requests(spark, data_dir)
        .join(F.broadcast(sending), "feed")
        .select("extract_id", "feed", fd.effective_subsidiary(F.col("subsidiary")).alias("subsidiary"))
    )


def report_request_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script, subsidiary, page size, page cap, timeout and signing of every request."""
    return request_settings(read_requests(prepare(spark), data_dir), read_feeds(spark, data_dir))


# -- outcomes --------------------------------------------------------------------------

def all_feeds_load(spark: SparkSession, data_dir: str, feeds: list[str] | None = None) -> DataFrame:
    """Every extract's outcome: ok or its failure kind, for the chosen feeds (all by default)."""
    return fd.outcomes(fd.Relay(spark, data_dir), feeds).select("extract_id", "feed", "status")


def extract_errors(spark: SparkSession, data_dir: str, feeds: list[str] | None = None) -> DataFrame:
    """The errors table: failed extracts with kind, failing page and detail."""
    return fd.errors_of(fd.outcomes(fd.Relay(spark, data_dir), feeds))


def page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each paged extract's chain stops, or why it cannot be assembled."""
    prepare(spark)
    paged = [r.feed for r in read_feeds(spark, data_dir).where(F.col("paged")).select("feed").collect()]
    relay = fd.Relay(spark, data_dir)
    return fd.paged_answers(relay, paged).select("extract_id", "feed", "stop_page", "kind", "ignored_pages")


def paged_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks (chunk, count, data) of every chain page of successful paged extracts."""
    b = fd.blocks(fd.Relay(spark, data_dir), fd.PAGED_FEEDS)
    return b.select("extract_id", "page", "chunk", "count", "data", "n_elements")


def _manifest_of(feed: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        m = fd.manifest(fd.Relay(spark, data_dir), [feed])
        return m.select("extract_id", "totalRecords", "totalChunks", "filesGenerated")

    job.__name__ = f"{feed}_extract"
    job.__doc__ = (
        f"Manifest of every successful {feed} extract: totals from the last chain page, "
        "and the number of chain pages read."
    )
    return job


customers_extract = _manifest_of("customers")
sales_regions_cumulative_extract = _manifest_of("sales_regions_cumulative")
sales_regions_items_cumulative_extract = _manifest_of("sales_regions_items_cumulative")


def _records_of(feed: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fd.relay_records(fd.Relay(spark, data_dir), feed)

    job.__name__ = f"{feed}_extract"
    job.__doc__ = f"Records of every successful {feed} extract: one row per payload element, as JSON text."
    return job


sales_regions_extract = _records_of("sales_regions")
sales_regions_items_extract = _records_of("sales_regions_items")
sales_opportunities_extract = _records_of("sales_opportunities")
entered_orders_extract = _records_of("entered_orders")
sales_orders_extract = _records_of("sales_orders")
general_ledger_extract = _records_of("general_ledger")


def purchase_orders_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per successful purchase_orders extract: its data wrapped whole."""
    v = fd.payload_values(fd.Relay(spark, data_dir), "purchase_orders")
    return v.select(
        "extract_id", fd.effective_subsidiary(F.col("subsidiary")).alias("subsidiary"), F.to_json("value").alias("record")
    )


# -- directory -------------------------------------------------------------------------

def map_partner(v: Column) -> list[Column]:
    """The directory mapping of one record: five typed fields."""
    login = member(v, "Acceso de inicio de sesión")
    dept = member(v, "Departamento")
    dept_t = json_type(dept)
    return [
        text_or_json(member(v, "ID")).alias("id"),
        text_or_json(member(v, "ID interno")).alias("internalId"),
        text_or_json(member(v, "Nombre")).alias("name"),
        F.coalesce(
            (json_type(login) == "string") & (F.try_variant_get(login, "$", "string") == F.lit("true")), F.lit(False)
        ).alias("hasLoginAccess"),
        F.when(truthy(dept, dept_t), text_or_json(dept, dept_t)).otherwise(F.lit("")).alias("departamento"),
    ]


def partner_rows(relay: fd.Relay) -> DataFrame:
    """Mapped directory rows with request context (requested_at)."""
    v = fd.payload_values(relay, "partners")
    return v.select("extract_id", "requested_at", "pos", *map_partner(F.col("value")))


def partner_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory records of every successful partners extract, mapped to five fields."""
    return partner_rows(fd.Relay(spark, data_dir)).select(
        "extract_id", "pos", "id", "internalId", "name", "hasLoginAccess", "departamento"
    )


def partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful partners extract: the recounted number of records (0 when empty)."""
    ok = fd.ok_answers(fd.Relay(spark, data_dir), ["partners"])
    return ok.select("extract_id", F.when(F.col("data_type") == "array", F.size(as_array(F.col("data")))).otherwise(0).cast("bigint").alias("count"))


# -- weekly ----------------------------------------------------------------------------

def cash_inflow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category x week matrix (long form) of every successful cash_inflow extract."""
    m = fd.weekly_matrix(fd.Relay(spark, data_dir), ["cash_inflow"])
    return m.select("extract_id", "category_order", LABEL_COLUMN, "week", "amount")


def weekly_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cell per period and category of successful cash_inflow extracts, repeats kept."""
    relay = fd.Relay(spark, data_dir)
    ok = fd.weekly_answers(relay, ["cash_inflow"]).where(F.col("status") == "ok")
    return weekly.cell_rows(ok).select(
        "extract_id", "pos", "week", "category_order", LABEL_COLUMN, "amount"
    )


def entered_orders_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """entered_orders answers read as weekly series (its upstream shares the cash script).

    Extracts the entered_orders job accepts are reshaped with the cash-inflow rules;
    those that break the weekly shape rules are left out.
    """
    m = fd.weekly_matrix(fd.Relay(spark, data_dir), ["entered_orders"])
    return m.select("extract_id", "category_order", LABEL_COLUMN, "week", "amount")


def cash_inflow_wide(spark: SparkSession, data_dir: str, extract_id: str) -> DataFrame:
    """One extract's matrix as its report shows it: a column per week, in first-seen order."""
    relay = fd.Relay(spark, data_dir)
    relay.requests = relay.requests.where(F.col("extract_id") == extract_id)
    relay.landed = relay.landed.where(F.col("extract_id") == extract_id)
    return weekly.wide_matrix(fd.weekly_matrix(relay, ["cash_inflow"]))


def cash_inflow_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide lines of every successful cash_inflow extract, each with its own weeks."""
    return weekly.wide_lines(fd.weekly_matrix(fd.Relay(spark, data_dir), ["cash_inflow"]))


# -- counts and exports ----------------------------------------------------------------

def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records each successful extract yields, recounted, with upstream's own count."""
    return fd.counted_records(fd.Relay(spark, data_dir))


def chunk_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files a chunked export writes: one per non-empty array block of paged extracts."""
    b = fd.blocks(fd.Relay(spark, data_dir), fd.PAGED_FEEDS)
    return b.where(F.col("n_elements") > 0).select("extract_id", "feed", "page", F.col("n_elements").alias("n_records"))
