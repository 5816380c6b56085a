"""Operational reports over the relay and derived weekly and directory tables.

Upstream reliability (outcomes per day, freshness, retries, latency), schema profiling
of records that upstream never declares, page-total reconciliation, landed-page
compaction, backfills, and the weekly and directory tables derived from feed results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.json import as_array, as_object, canonical_json, json_int, json_type, member, truthy, with_json
from feedforge.functions.money import round_money
from feedforge.operators.envelope import unwrap
from feedforge.operators.weekly import CATEGORIES, LABEL_COLUMN, week_matrix, wide_matrix
from feedforge.plans import feeds as fd
from feedforge.plans.jobs import partner_rows
from feedforge.session import prepare
from feedforge.sources.tables import read_landed, read_requests


# DuckDB SQL of the same answer, used by the tests: pages that landed more than once (distinct rows), with the response row's status.
PAGE_RETRY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM landed_pages),
r AS (
  SELECT *, row_number() OVER (PARTITION BY extract_id, page
                               ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
  FROM d)
SELECT extract_id, page, count(*) AS landed, min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched, count(DISTINCT body) AS bodies,
       max(CASE WHEN rn = 1 THEN http_status END) AS final_status,
       coalesce(bool_or(rn > 1 AND (http_status IS NULL OR http_status NOT BETWEEN 200 AND 299)), false)
         AS earlier_failed
FROM r GROUP BY extract_id, page HAVING count(*) >= 2
"""

# DuckDB SQL of the same answer, used by the tests: landed pages without exact repeats, with their fetch day.
LANDED_PAGES_COMPACTION_SQL = """
SELECT DISTINCT extract_id, feed, subsidiary, page, http_status, body, transport_error, fetched_at,
       CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day
FROM landed_pages
"""


def _outcomes_with_requests(relay: fd.Relay) -> DataFrame:
    out = fd.outcomes(relay).select("extract_id", "status")
    return relay.requests.select("extract_id", "feed", "subsidiary", "requested_at").join(out, "extract_id")


def extract_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts per feed, request day and outcome."""
    o = _outcomes_with_requests(fd.Relay(spark, data_dir))
    return o.groupBy("feed", F.to_date("requested_at").alias("request_day"), "status").agg(
        F.count("*").alias("extracts")
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest successful extract per feed and subsidiary, with success and failure counts."""
    o = _outcomes_with_requests(fd.Relay(spark, data_dir))
    sub = F.when(F.col("feed").isin(*fd.SUBSIDIARY_FEEDS), fd.effective_subsidiary(F.col("subsidiary")))
    ok = F.col("status") == "ok"
    return o.withColumn("subsidiary", sub).groupBy("feed", "subsidiary").agg(
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("ok_extracts"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("bigint").alias("failed_extracts"),
        F.max(F.when(ok, F.col("requested_at"))).alias("last_ok_at"),
        F.max_by("extract_id", F.when(ok, F.struct("requested_at", "extract_id"))).alias("last_ok_extract"),
    )


def _distinct_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_landed(spark, data_dir).dropDuplicates()


def page_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that landed more than once: copies, retries after failures, late backfills."""
    prepare(spark)
    # Dealt out by extract first, so that bodies cross the network once for all steps below.
    rows = read_landed(spark, data_dir).repartition("extract_id").dropDuplicates()
    w = Window.partitionBy("extract_id", "page").orderBy(F.col("fetched_at").desc(), F.col("body").desc_nulls_last())
    failed = F.col("http_status").isNull() | ~F.col("http_status").between(200, 299)
    ranked = rows.withColumn("_rn", F.row_number().over(w))
    agg = ranked.groupBy("extract_id", "page").agg(
        F.count("*").alias("landed"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.countDistinct("body").alias("bodies"),
        F.max(F.when(F.col("_rn") == 1, F.col("http_status"))).alias("final_status"),
        F.max(F.when(F.col("_rn") > 1, failed)).alias("earlier_failed"),
    )
    return agg.where(F.col("landed") >= 2).withColumn(
        "earlier_failed", F.coalesce(F.col("earlier_failed"), F.lit(False))
    )


def landed_pages_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages without exact repeats, with the fetch day used for partitioning."""
    return _distinct_landed(spark, data_dir).withColumn("fetch_day", F.to_date("fetched_at"))


def write_compacted(df: DataFrame, path: str) -> None:
    """Overwrite only the (feed, fetch_day) partitions present in ``df``."""
    (
        df.hint("rebalance", "feed", "fetch_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "fetch_day")
        .parquet(path)
    )


def paged_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful paged extracts whose reported totals disagree with what was assembled."""
    pages = fd.chain_pages(fd.Relay(spark, data_dir), fd.PAGED_FEEDS)
    claimed = lambda name: F.max(F.when((F.col("page") == F.col("stop_page")) & (F.col("doc_type") == "object"), json_int(member(F.col("doc"), name)))).alias(name)
    elements = F.when(F.col("data_type") == "array", F.size(as_array(F.col("data")))).otherwise(0)
    j = pages.groupBy("extract_id", "feed").agg(
        claimed("totalRecords"), claimed("totalChunks"), F.sum(elements).alias("counted"), F.max("stop_page").cast("bigint").alias("filesGenerated")
    )
    bad = (
        F.col("totalRecords").isNull() | (F.col("totalRecords") != F.col("counted"))
        | F.col("totalChunks").isNull() | (F.col("totalChunks") != F.col("filesGenerated"))
    )
    return j.where(bad).select("extract_id", "feed", "totalRecords", "counted", "totalChunks", "filesGenerated")


def fetch_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of seconds from request to page-1 arrival, per feed."""
    prepare(spark)
    req = read_requests(spark, data_dir).select("extract_id", "feed", "requested_at")
    landed = read_landed(spark, data_dir).where(F.col("page") == 1)
    arrived = landed.groupBy("extract_id", F.col("feed").alias("landed_feed")).agg(F.max("fetched_at").alias("fetched_at"))
    p1 = req.join(arrived, "extract_id").where(F.col("feed").eqNullSafe(F.col("landed_feed")))
    lat = (F.unix_micros("fetched_at") - F.unix_micros("requested_at")).cast("double") / F.lit(1e6)
    q = F.percentile_approx(lat, [0.5, 0.9, 0.99], 10000)
    return p1.groupBy("feed").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "feed", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# -- records profiling -----------------------------------------------------------------

def all_records(relay: fd.Relay, feeds: list[str] | None = None) -> DataFrame:
    """Records of successful extracts as ``extract_id, feed, value`` (VARIANT)."""
    feeds = feeds or list(fd.FEEDS)
    family, data = F.col("family"), F.col("data")
    inner = F.when(F.col("doc2_type") == "object", member(F.col("doc2"), "data"))
    payload = (
        F.when(family == "directory", F.when(truthy(data, F.col("data_type")), data))
        .when(family == "strict", data)
        .when(family == "wrap", F.coalesce(data, F.parse_json(F.lit("null"))))
        .when(family == "document", inner)
        .otherwise(unwrap("nullish"))
    )
    single = [f for f in feeds if fd.FEEDS[f] not in ("weekly", "paged")]
    ok = with_json(fd.ok_answers(relay, single), "_r", payload)
    records = F.when(F.col("_r_type") == "array", as_array(F.col("_r"))).when(
        F.col("_r").isNotNull() & (family != "document"), F.array("_r")
    )
    out = ok.select("extract_id", "feed", F.explode(records).alias("value"))
    paged = [f for f in feeds if fd.FEEDS[f] == "paged"]
    if paged:
        out = out.unionByName(fd.paged_values(relay, paged).select("extract_id", "feed", "value"))
    return out


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types found in each feed's object records."""
    relay = fd.Relay(spark, data_dir)
    feeds = [f for f in fd.FEEDS if fd.FEEDS[f] != "weekly"]
    recs = all_records(relay, feeds)
    fields = recs.select("feed", F.explode(as_object(F.col("value"))).alias("field", "v"))
    return fields.groupBy("feed", "field", json_type(F.col("v")).alias("json_type")).agg(
        F.count("*").alias("records")
    )


DUPLICATE_FEEDS = ["customers", "sales_regions_cumulative", "sales_regions_items_cumulative", "sales_regions",
                   "sales_regions_items", "sales_opportunities", "sales_orders", "partners"]


def duplicate_records_in_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated records inside each successful extract (parsed-JSON equality).

    Records are told apart by digests of their texts, so no text is grouped or shuffled.
    """
    recs = all_records(fd.Relay(spark, data_dir), DUPLICATE_FEEDS)
    digest = F.sha2(canonical_json(F.col("value")), 256)
    agg = recs.groupBy("extract_id", "feed").agg(F.count("*").alias("records"), F.countDistinct(digest).alias("distinct_records"))
    return agg.withColumn("duplicates", F.col("records") - F.col("distinct_records"))


# -- weekly reports --------------------------------------------------------------------

def latest_matrix_per_subsidiary(relay: fd.Relay) -> DataFrame:
    """Matrix rows of the latest successful cash_inflow extract of each subsidiary.

    The latest answer is chosen while answers still are single rows, so each is parsed once.
    """
    answers = fd.weekly_answers(relay, ["cash_inflow"]).where(F.col("status") == "ok")
    latest = F.max_by(F.struct("extract_id", "cells"), F.struct("requested_at", "extract_id"))
    chosen = answers.groupBy(fd.effective_subsidiary(F.col("subsidiary")).alias("subsidiary")).agg(latest.alias("latest"))
    return week_matrix(chosen.select("subsidiary", "latest.*"), "subsidiary")


def weekly_matrix_all_subsidiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cash-inflow matrix of each subsidiary, long form sharing week columns."""
    m = latest_matrix_per_subsidiary(fd.Relay(spark, data_dir))
    return m.select("subsidiary", "category_order", LABEL_COLUMN, "week", "amount", "extract_id")


def weekly_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same matrices side by side: a row per subsidiary and category, a column per week."""
    return wide_matrix(weekly_matrix_all_subsidiaries(spark, data_dir), "subsidiary")


def consolidated_cash_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group totals per category and week over the subsidiaries' latest matrices."""
    m = latest_matrix_per_subsidiary(fd.Relay(spark, data_dir)).where(F.col("week").isNotNull())
    return m.groupBy("category_order", "week").agg(
        F.first(LABEL_COLUMN).alias(LABEL_COLUMN),
        F.sum(F.col("amount").cast("decimal(20,2)")).cast("decimal(22,2)").alias("amount"),
        F.countDistinct("subsidiary").alias("subsidiaries"),
    ).select("category_order", "week", LABEL_COLUMN, "amount", "subsidiaries")


def _matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.weekly_matrix(fd.Relay(spark, data_dir), ["cash_inflow"]).where(F.col("week").isNotNull())


def cash_inflow_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks whose reported total differs from receivables plus sales orders."""
    cells = _matrix_cells(spark, data_dir)
    by_week = cells.groupBy("extract_id", "week").agg(
        F.max(F.when(F.col("category_order") == 1, F.col("amount"))).alias("receivable"),
        F.max(F.when(F.col("category_order") == 2, F.col("amount"))).alias("orders"),
        F.max(F.when(F.col("category_order") == 3, F.col("amount"))).alias("total"),
    )
    summed = round_money(F.col("receivable") + F.col("orders"))
    return (
        by_week.withColumn("_sum", summed)
        .where(F.col("total") != F.col("_sum"))
        .select("extract_id", "week", "receivable", "orders", "total",
                round_money(F.col("total") - F.col("_sum")).alias("difference"))
    )


def cash_inflow_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each category from the preceding week within every extract."""
    cells = _matrix_cells(spark, data_dir)
    w = Window.partitionBy("extract_id", "category_order").orderBy("week")
    prev = F.lag("amount").over(w)
    return cells.select("extract_id", "category_order", "week", "amount", prev.alias("previous")).withColumn(
        "change", F.when(F.col("previous").isNotNull(), round_money(F.col("amount") - F.col("previous")))
    )


def money_rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weekly measures with the two-place rule and where naive rounding differs."""
    from feedforge.operators import weekly as wk

    relay = fd.Relay(spark, data_dir)
    parts = []
    for feed in ("cash_inflow", "entered_orders"):
        # An answer that fails as its own feed's has no part in the audit.
        rows = relay.page_one([feed]) if fd.FEEDS[feed] != "weekly" else fd.weekly_answers(relay, [feed]).where(
            F.col("status") == "ok")
        series = wk.with_periods(rows)
        per = series.select(F.explode(F.col("periods")).alias("p"))
        per = with_json(per, "_p", F.col("p"))
        vals = per.select(F.explode(F.when(F.col("_p_type") == "object", F.map_values(as_object(F.col("_p"))))).alias("wv"))
        vals = with_json(vals, "_wv", F.col("wv"))
        measures = vals.select(
            F.explode(
                F.when(F.col("_wv_type") == "object",
                       F.array(*[member(F.col("_wv"), key) for _, key, _ in CATEGORIES]))
            ).alias("m")
        )
        parts.append(measures)
    m = parts[0].unionByName(parts[1])
    m = with_json(m, "_m", F.col("m")).where(F.col("_m_type") == "number")
    m = m.select(F.try_variant_get("_m", "$", "double").alias("value"), F.to_json("_m").alias("text"))
    # Beyond 20 digits before the point a double is a whole number, which nothing rounds.
    naive = F.coalesce(F.round(F.col("text").try_cast("decimal(38,18)"), 2).cast("double"), F.col("value"))
    agg = m.groupBy("value").agg(F.count("*").alias("occurrences"), F.first("text").alias("text"))
    rounded = round_money(F.col("value"))
    return agg.select(
        "value", rounded.alias("rounded"), (rounded != naive).alias("differs"), "occurrences"
    )


# -- directory tables ------------------------------------------------------------------

DIRECTORY_FIELDS = ["internalId", "name", "hasLoginAccess", "departamento"]


def partner_directory_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current directory keyed by partner id: the newest extract's record wins."""
    rows = partner_rows(fd.Relay(spark, data_dir)).where(F.col("id").isNotNull())
    w = Window.partitionBy("id").orderBy(F.col("requested_at").desc(), F.col("extract_id").desc(), F.col("pos").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "id", *DIRECTORY_FIELDS, "extract_id", "requested_at"
    )


def history_from_rows(rows: DataFrame) -> DataFrame:
    """Versions of each partner's fields from mapped directory rows of successful extracts."""
    within = Window.partitionBy("extract_id", "id").orderBy(F.col("pos").desc())
    rows = rows.withColumn("_rn", F.row_number().over(within)).where(F.col("_rn") == 1)
    seq = Window.partitionBy("id").orderBy("requested_at", "extract_id")
    changed = F.lit(False)
    for c in DIRECTORY_FIELDS:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(seq))
    first = F.lag("extract_id").over(seq).isNull()
    starts = rows.withColumn("_start", first | changed).where(F.col("_start"))
    return starts.select(
        "id",
        F.col("requested_at").alias("valid_from"),
        F.lead("requested_at").over(seq).alias("valid_to"),
        *DIRECTORY_FIELDS,
    )


def partner_directory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history of each partner's fields across directory extracts."""
    return history_from_rows(partner_rows(fd.Relay(spark, data_dir)).where(F.col("id").isNotNull()))


def merge_partner_history(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Merge successful partners extracts into ``path/rows`` and rebuild the history.

    Rows are keyed by (extract_id, id, pos), so rerunning adds nothing; the history is
    rebuilt from all merged rows and written as the next version of ``path/history``.
    """
    from feedforge.sinks.tables import merge_latest, read_current, replace_version

    rows = partner_rows(fd.Relay(spark, data_dir)).where(F.col("id").isNotNull())
    merge_latest(spark, f"{path}/rows", rows, ["extract_id", "id", "pos"], [F.col("requested_at").desc()])
    history = history_from_rows(read_current(spark, f"{path}/rows"))
    replace_version(spark, f"{path}/history", history)
    return read_current(spark, f"{path}/history")


def directory_department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and login access per department of the current directory."""
    d = partner_directory_merge(spark, data_dir)
    return d.groupBy("departamento").agg(
        F.count("*").alias("partners"),
        F.sum(F.when(F.col("hasLoginAccess"), 1).otherwise(0)).cast("bigint").alias("with_login"),
    )


# -- backfill and export ---------------------------------------------------------------

def _requested_between(spark: SparkSession, data_dir: str, start: str | None, end: str | None) -> fd.Relay:
    relay = fd.Relay(spark, data_dir)
    day = F.to_date("requested_at")
    if start is not None:
        relay.requests = relay.requests.where(day >= F.lit(start).cast("date"))
    if end is not None:
        relay.requests = relay.requests.where(day < F.lit(end).cast("date"))
    return relay


def extract_backfill(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Outcomes of the extracts requested in ``[start, end)`` (dates), re-run from landed pages."""
    return fd.outcomes(_requested_between(spark, data_dir, start, end)).select("extract_id", "feed", "status")


def write_backfill(spark: SparkSession, data_dir: str, out: str, start: str | None = None,
                   end: str | None = None) -> None:
    """Re-run all feed jobs for extracts requested in ``[start, end)`` and replace their rows.

    Below ``out``, ``results`` has one document per successful extract of any feed and
    ``errors`` one row per failed one; read them with :func:`read_backfilled`. Both are
    partitioned by request day. Spark replaces the partitions that a write has rows for, so
    each write has a row without an extract for every day of the range: a day whose last
    error or result is gone is replaced too, and days outside the range stay untouched.
    """
    from feedforge.sinks.exports import extract_documents

    relay = _requested_between(spark, data_dir, start, end)
    requested = relay.requests.select("extract_id", F.to_date("requested_at").alias("request_day"))
    first = F.lit(start).cast("date") if start is not None else F.min("request_day")
    last = F.date_sub(F.lit(end).cast("date"), 1) if end is not None else F.max("request_day")
    span = requested.agg(first.alias("first"), last.alias("last")).where("first <= last")
    days = span.select(F.explode(F.sequence("first", "last")).alias("request_day"))
    for name, rows in (("results", extract_documents(relay)), ("errors", fd.errors_of(fd.outcomes(relay)))):
        (
            rows.join(requested, "extract_id")
            .unionByName(days, allowMissingColumns=True)
            .hint("rebalance", "request_day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("request_day")
            .parquet(f"{out}/{name}")
        )


def read_backfilled(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The ``results`` or ``errors`` that :func:`write_backfill` keeps below ``out``."""
    return spark.read.parquet(f"{out}/{name}").where(F.col("extract_id").isNotNull())


def extract_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per successful extract, in the shape its route returns."""
    from feedforge.sinks.exports import extract_documents

    return extract_documents(fd.Relay(spark, data_dir))


def merge_partner_table(spark: SparkSession, data_dir: str, path: str) -> int:
    """Merge every successful partners extract into the persistent directory table."""
    from feedforge.sinks.tables import merge_latest

    rows = partner_rows(fd.Relay(spark, data_dir)).where(F.col("id").isNotNull())
    order = [F.col("requested_at").desc(), F.col("extract_id").desc(), F.col("pos").desc()]
    return merge_latest(spark, path, rows, ["id"], order)
