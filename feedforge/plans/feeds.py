"""The twelve feed jobs over landed pages, and their shared outcome and error tables.

Every extract (one ``extract_requests`` row) ends in exactly one of two places: the
result table of its feed, or the errors table with a stable ``kind``, the failing
``page`` and a ``detail``. Feeds differ only in the shape of their answers
(the *family*); each family is one set of column rules:

=========  ==========================================================================
family     rule
=========  ==========================================================================
weekly     payload = data when truthy, else the document; its ``periods`` become a
           category x week matrix (see :mod:`feedforge.operators.weekly`)
directory  ``success: false`` fails; each element of ``data`` maps to five fields
paged      pages chained by ``hasNextChunk``; blocks and a manifest per extract
plain      payload = data, or the document when data is null or missing
strict     payload = the data member, no fallback
wrap       the data member wrapped as one record
document   the whole document; a body that is a JSON string is decoded once more
=========  ==========================================================================

Only the feeds asked for are read: the feed filter reaches the parquet scan, and the
page-1 filter of unpaged feeds too.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.json import as_array, as_members, json_int, member, truthy, with_json
from feedforge.operators import paging, weekly
from feedforge.operators.envelope import decode, success_failed, unwrap, upstream_message, with_second_decode
from feedforge.session import prepare
from feedforge.sources import landed as landed_src
from feedforge.sources.tables import DEFAULT_MAX_PAGES, read_feeds, read_landed, read_requests

# Feed name -> answer family of the known feeds; ``report_feeds`` may add others.
FEEDS = {
    "cash_inflow": "weekly",
    "partners": "directory",
    "customers": "paged",
    "sales_regions_cumulative": "paged",
    "sales_regions_items_cumulative": "paged",
    "sales_regions": "plain",
    "sales_regions_items": "plain",
    "sales_opportunities": "plain",
    "entered_orders": "plain",
    "sales_orders": "strict",
    "purchase_orders": "wrap",
    "general_ledger": "document",
}
PAGED_FEEDS = [f for f, fam in FEEDS.items() if fam == "paged"]
SUBSIDIARY_FEEDS = ("cash_inflow", "purchase_orders")
DEFAULT_SUBSIDIARY = "2"
# The feed whose errors carry a message only, never the upstream body.
MESSAGE_ONLY_FEEDS = ("general_ledger",)

OUTCOME_COLUMNS = ["extract_id", "feed", "status", "page", "kind", "detail"]


def effective_subsidiary(subsidiary: Column) -> Column:
    """The subsidiary sent upstream: the request's, or "2" when NULL or empty."""
    return F.when(subsidiary.isNull() | (subsidiary == ""), F.lit(DEFAULT_SUBSIDIARY)).otherwise(subsidiary)


def _detail(kind: Column, feed: Column, page: Column, http_status: Column, transport_error: Column,
            http_body: Column, upstream_detail: Column) -> Column:
    """Error detail: the upstream body for HTTP failures (message only for the ledger),
    the upstream error text for ``success: false``, otherwise a message."""
    page_txt = F.coalesce(page.cast("string"), F.lit("?"))
    http_msg = F.concat(F.lit("HTTP status "), http_status.cast("string"), F.lit(" on page "), page_txt)
    return (
        F.when(kind == "transport", F.coalesce(transport_error, F.concat(F.lit("no response for page "), page_txt)))
        .when(
            kind == "http",
            F.when(
                ~feed.isin(*MESSAGE_ONLY_FEEDS) & http_body.isNotNull() & (F.length(http_body) > 0), http_body
            ).otherwise(F.coalesce(transport_error, http_msg)),
        )
        .when(kind == "invalid_json", F.concat(F.lit("page "), page_txt, F.lit(" is not one strict JSON value")))
        .when(kind == "upstream", upstream_detail)
        .when(kind == "bad_shape", F.concat(F.lit("unexpected answer shape on page "), page_txt))
        .when(kind == "page_cap", F.concat(F.lit("more than "), page_txt, F.lit(" pages")))
        .when(kind == "missing_page", F.concat(F.lit("page "), page_txt, F.lit(" did not land")))
    )


def _among(feeds: Iterable[str], others: bool) -> Column:
    named = F.col("feed").isin(*list(feeds))
    return F.col("feed").isNull() | ~named if others else named


class Relay:
    """Inputs of one run: requests and landed pages, optionally restricted to feeds.

    ``Relay(spark, data_dir)`` reads the tables below ``data_dir``; ``Relay.from_frames``
    takes DataFrames (used by streaming micro-batches and backfills).
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, *, requests: DataFrame | None = None,
                 landed: DataFrame | None = None, max_pages: int = DEFAULT_MAX_PAGES):
        self.spark = prepare(spark)
        self.requests = requests if requests is not None else read_requests(spark, data_dir)
        self.landed = landed if landed is not None else read_landed(spark, data_dir)
        self.max_pages = max_pages
        self.families = dict(FEEDS)
        if data_dir is not None:  # one row per feed
            self.families |= {r.feed: r.family for r in read_feeds(spark, data_dir).select("feed", "family").collect()}

    @classmethod
    def from_frames(cls, spark: SparkSession, requests: DataFrame, landed: DataFrame) -> Relay:
        return cls(spark, requests=requests, landed=landed)

    # -- inputs -----------------------------------------------------------------------
    def requests_for(self, feeds: Iterable[str], others: bool = False) -> DataFrame:
        """Requests of the given feeds, or with ``others`` of all feeds but these."""
        return self.requests.where(_among(feeds, others))

    def pages(self, feeds: Iterable[str], page_one: bool = False, others: bool = False) -> DataFrame:
        """Decoded responses (one per extract page) of the given feeds, or of all others."""
        feeds = list(feeds)
        landed = self.landed.where(_among(feeds, others))
        if page_one:
            landed = landed.where(F.col("page") == 1)
        return decode(landed_src.responses(self.requests_for(feeds, others), landed))

    def page_one(self, feeds: Iterable[str], others: bool = False) -> DataFrame:
        """Every request of the feeds with its decoded page-1 answer (NULLs when absent)."""
        feeds = list(feeds)
        p = self.pages(feeds, page_one=True, others=others).select(
            "extract_id", "page", "http_status", "body", "transport_error", "fetched_at", "doc", "doc_type", "status",
            "data", "data_type",
        )
        req = self.requests_for(feeds, others).select("extract_id", "feed", "subsidiary", "requested_at")
        # The requests are hashed: a merge would sort the bodies again, and decoded ones beside them.
        return req.hint("shuffle_hash").join(p, "extract_id", "left")


# -- unpaged families ------------------------------------------------------------------

def _simple_kind(family: str) -> Column:
    """Failure kind of a page-1 answer; document answers need ``with_second_decode``."""
    doc, dt = F.col("doc"), F.col("doc_type")
    base = F.when(F.col("page").isNull(), F.lit("missing_page")).when(F.col("status") != "ok", F.col("status"))
    if family == "document":
        return base.when(~F.col("doc2_valid"), F.lit("invalid_json"))
    base = base.when(dt == "null", F.lit("bad_shape"))
    if family == "directory":
        d, ddt = F.col("data"), F.col("data_type")
        null_element = F.exists(as_array(d), lambda x: F.is_variant_null(x))
        return (
            base.when(success_failed(doc, dt), F.lit("upstream"))
            .when(truthy(d, ddt) & (ddt != "array"), F.lit("bad_shape"))
            .when((ddt == "array") & F.coalesce(null_element, F.lit(False)), F.lit("bad_shape"))
        )
    return base


def _with_outcome(rows: DataFrame, kind: Column) -> DataFrame:
    rows = rows.withColumn("kind", kind)
    page = F.coalesce(F.col("page"), F.lit(1))
    upstream = F.when(F.col("kind") == "upstream", upstream_message(F.col("doc")))
    return rows.withColumn(
        "detail",
        _detail(F.col("kind"), F.col("feed"), page, F.col("http_status"), F.col("transport_error"),
                F.when(F.col("kind") == "http", F.col("body")), upstream),
    ).withColumn("status", F.coalesce(F.col("kind"), F.lit("ok"))).withColumn(
        "fail_page", F.when(F.col("kind").isNotNull(), page).cast("int")
    )


def family_of(feed: Column, families: dict[str, str]) -> Column:
    """The answer family of a feed name (NULL for unknown feeds)."""
    pairs = [x for f, fam in families.items() for x in (F.lit(f), F.lit(fam))]
    return F.try_element_at(F.create_map(*pairs), feed)


def simple_answers(relay: Relay, feeds: list[str] | None) -> DataFrame:
    """Page-1 answers of unpaged, non-weekly feeds with ``kind``/``status``/``detail``.

    All these feeds are read, shuffled and decoded in one pass; each row's rules are
    chosen by its feed's family. ``None`` takes every request that is neither weekly nor
    paged; feeds without a configured family follow the plain rule, so none is lost.
    """
    several = ("weekly", "paged")
    if feeds is None:
        page_one = relay.page_one([f for f, family in relay.families.items() if family in several], others=True)
    else:
        page_one = relay.page_one([f for f in feeds if relay.families[f] not in several])
    rows = with_second_decode(page_one).withColumn("family", family_of(F.col("feed"), relay.families))
    fam = F.col("family")
    kind = (
        F.when(fam == "directory", _simple_kind("directory"))
        .when(fam == "document", _simple_kind("document"))
        .otherwise(_simple_kind("plain"))
    )
    return _with_outcome(rows, kind)


def weekly_answers(relay: Relay, feeds: list[str]) -> DataFrame:
    """Weekly answers, one row per request, with outcome and their ``cells`` array."""
    # Answers that did not decode carry a NULL document and so have no periods.
    rows = weekly.with_cells(relay.page_one(feeds))
    kind = (
        F.when(F.col("page").isNull(), F.lit("missing_page"))
        .when(F.col("status") != "ok", F.col("status"))
        .when(F.col("series_bad"), F.lit("bad_shape"))
    )
    return _with_outcome(rows, kind).drop("series_bad")


def paged_answers(relay: Relay, feeds: list[str]) -> DataFrame:
    """Chain resolution per paged extract: one row per request with ``stop_page``, ``kind``,
    ``status``, ``detail`` and ``ignored_pages``."""
    req = relay.requests_for(feeds).select("extract_id", "feed", "subsidiary", "requested_at")
    resolved = paging.chain(req, paging.page_headers(relay.pages(feeds)), relay.max_pages)
    return resolved.withColumn(
        "detail",
        _detail(F.col("kind"), F.col("feed"), F.col("fail_page"), F.col("fail_http_status"),
                F.col("fail_transport_error"), F.col("fail_http_body"), F.col("fail_upstream_detail")),
    ).withColumn("status", F.coalesce(F.col("kind"), F.lit("ok")))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _select_feeds(relay: Relay, feeds: Iterable[str] | None) -> list[str]:
    if feeds is None:
        return list(relay.families)
    feeds = list(feeds)
    unknown = [f for f in feeds if f not in relay.families]
    if unknown:
        raise ValueError(f"unknown feeds: {unknown}")
    return feeds


def outcomes(relay: Relay, feeds: Iterable[str] | None = None) -> DataFrame:
    """One row per request of the chosen feeds: status, failing page, kind, detail."""
    everything = feeds is None
    feeds = _select_feeds(relay, feeds)
    parts = []
    simple = None if everything else [f for f in feeds if relay.families[f] not in ("weekly", "paged")]
    if everything or simple:
        parts.append(simple_answers(relay, simple).select(
            "extract_id", "feed", "status", F.col("fail_page").alias("page"), "kind", "detail"))
    wk = [f for f in feeds if relay.families[f] == "weekly"]
    if wk:
        answers = weekly_answers(relay, wk)
        parts.append(answers.select("extract_id", "feed", "status", F.col("fail_page").alias("page"), "kind", "detail"))
    pg = [f for f in feeds if relay.families[f] == "paged"]
    if pg:
        resolved = paged_answers(relay, pg)
        parts.append(resolved.select("extract_id", "feed", "status", F.col("fail_page").alias("page"), "kind", "detail"))
    return _union(parts)


def errors_of(outcome_rows: DataFrame) -> DataFrame:
    """The errors table: failed extracts with kind, page and detail."""
    return outcome_rows.where(F.col("status") != "ok").select(
        "extract_id", "feed", F.col("page").cast("int").alias("page"), "kind", "detail"
    )


# -- results per family ----------------------------------------------------------------

def _explode_payload(rows: DataFrame, payload: Column, keep: list[str], members: list[str] | None) -> DataFrame:
    """One row per element of an array payload (pos from 0), else one row at pos 0."""
    df = with_json(rows, "_payload", payload)
    whole = F.col("_payload")
    arr = F.when(F.col("_payload_type") == "array", as_array(whole, members)).otherwise(F.array(as_members(whole, members)))
    return df.select(*keep, F.posexplode(arr).alias("pos", "value")).withColumn("pos", F.col("pos").cast("int"))


def ok_answers(relay: Relay, feeds: list[str]) -> DataFrame:
    """Page-1 answers of successful extracts of unpaged, non-weekly feeds."""
    return simple_answers(relay, feeds).where(F.col("status") == "ok")


def payload_values(relay: Relay, feed: str | list[str], members: list[str] | None = None) -> DataFrame:
    """Records of successful unpaged extracts as VARIANT ``value`` with ``pos``.

    ``feed`` is one feed name or a list of feeds of the same family (read in one pass).
    plain: elements of the payload (data, or the document when data is null/missing);
    strict: elements of the data member (no rows without one); wrap: one row holding
    the data member; document: elements of the (re-decoded) document.

    With ``members``, ``value`` is a struct of just these members of each record.
    """
    feeds = [feed] if isinstance(feed, str) else list(feed)
    families = {relay.families[f] for f in feeds}
    if len(families) != 1:
        raise ValueError(f"feeds of one family expected, got {sorted(families)}")
    family = families.pop()
    ok = ok_answers(relay, feeds)
    keep = ["extract_id", "feed", "subsidiary", "requested_at"]
    d, ddt = F.col("data"), F.col("data_type")
    if family == "plain":
        return _explode_payload(ok, unwrap("nullish"), keep, members)
    if family == "strict":
        return _explode_payload(ok.where(d.isNotNull()), d, keep, members)
    if family == "wrap":
        value = F.coalesce(d, F.parse_json(F.lit("null")))
        return ok.select(*keep, F.lit(0).alias("pos"), as_members(value, members).alias("value"))
    if family == "document":
        return _explode_payload(ok, F.col("doc2"), keep, members)
    if family == "directory":
        arr = F.when(truthy(d, ddt), as_array(d, members))
        return ok.select(*keep, F.posexplode(arr).alias("pos", "value")).withColumn("pos", F.col("pos").cast("int"))
    raise ValueError(f"feed {feed} has no single-page payload")


def relay_records(relay: Relay, feed: str) -> DataFrame:
    """``extract_id, pos, record`` (JSON text) of a plain, strict or document feed."""
    return payload_values(relay, feed).select(
        "extract_id", "pos", F.when(F.col("value").isNotNull(), F.to_json("value")).alias("record")
    )


def single_page_records(relay: Relay, feeds: list[str] | None = None) -> DataFrame:
    """``extract_id, feed, subsidiary, page, pos, value`` of successful unpaged, non-weekly extracts.

    Records are what upstream sent: the rows of the plain, strict, wrap and document feeds and
    the unmapped elements of a directory. All families are read in one pass.
    """
    fam, d, ddt = F.col("family"), F.col("data"), F.col("data_type")
    payload = (
        F.when(fam == "directory", F.when(truthy(d, ddt), d))
        .when(fam == "strict", d)
        .when(fam == "document", F.col("doc2"))
        .when(fam == "wrap", F.coalesce(d, F.parse_json(F.lit("null"))))
        .otherwise(unwrap("nullish"))
    )
    found = with_json(simple_answers(relay, feeds).where(F.col("status") == "ok"), "_payload", payload)
    whole, one = F.col("_payload"), F.array("_payload")
    elements = F.when((F.col("_payload_type") == "array") & ~fam.eqNullSafe("wrap"), as_array(whole)).otherwise(F.when(whole.isNotNull(), one))
    return found.select("extract_id", "feed", "subsidiary", F.lit(1).alias("page"), F.posexplode(elements).alias("pos", "value"))


def all_records(relay: Relay) -> DataFrame:
    """``extract_id, feed, page, pos, record``: the records of every successful extract, as JSON text.

    Beside :func:`single_page_records`, these are the elements of every chain page and the
    periods of a weekly series. ``pos`` counts from 0 within the page.
    """
    parts = [single_page_records(relay).drop("subsidiary")]
    named = {family: [f for f, of in relay.families.items() if of == family] for family in ("weekly", "paged")}
    if named["weekly"]:
        periods = weekly.with_periods(weekly_answers(relay, named["weekly"]).where(F.col("status") == "ok"))
        parts.append(periods.select("extract_id", "feed", F.lit(1).alias("page"), F.posexplode("periods").alias("pos", "value")))
    if named["paged"]:
        parts.append(paged_values(relay, named["paged"]).select("extract_id", "feed", "page", "pos", "value"))
    return _union(parts).select("extract_id", "feed", "page", F.col("pos").cast("int").alias("pos"), F.to_json("value").alias("record"))


def counted_records(relay: Relay) -> DataFrame:
    """``extract_id, feed, n_records, upstream_count`` of every successful extract.

    Records are counted as array sizes in the pass that judges the answers; ``upstream_count``
    is what page 1 claims. A weekly series counts its distinct weeks.
    """
    claimed = json_int(F.when(F.col("doc_type") == "object", member(F.col("doc"), "count")))
    fam, d, ddt = F.col("family"), F.col("data"), F.col("data_type")

    def size_of(value: Column, value_type: Column) -> Column:
        return F.when(value.isNull(), 0).when(value_type == "array", F.size(as_array(value))).otherwise(1)

    payload = (
        F.when(fam == "directory", F.when(truthy(d, ddt), d))
        .when(fam == "strict", d)
        .when(fam == "document", F.col("doc2"))
        .otherwise(unwrap("nullish"))
    )
    simple = with_json(simple_answers(relay, None).where(F.col("status") == "ok"), "_payload", payload)
    n = F.when(fam == "wrap", 1).otherwise(size_of(F.col("_payload"), F.col("_payload_type")))
    parts = [simple.select("extract_id", "feed", n.cast("bigint").alias("n_records"), claimed.alias("upstream_count"))]
    named = {family: [f for f, of in relay.families.items() if of == family] for family in ("weekly", "paged")}
    if named["weekly"]:
        weeks = F.size(F.array_distinct(F.transform("cells", lambda c: c["week"])))
        parts.append(weekly_answers(relay, named["weekly"]).where(F.col("status") == "ok").select(
            "extract_id", "feed", F.when(F.col("cells").isNull(), 0).otherwise(weeks).cast("bigint").alias("n_records"),
            claimed.alias("upstream_count")))
    if named["paged"]:
        parts.append(
            chain_pages(relay, named["paged"])
            .select("extract_id", "feed", size_of(d, ddt).alias("n"), F.when(F.col("page") == 1, claimed).alias("claimed"))
            .groupBy("extract_id", "feed")
            .agg(F.sum("n").alias("n_records"), F.max("claimed").alias("upstream_count"))
        )
    return _union(parts)


def chain_pages(relay: Relay, feeds: list[str], members: list[str] | None = None) -> DataFrame:
    """Decoded chain pages (page <= stop_page) of successful paged extracts.

    With ``members``, ``doc`` is a struct of just these members.
    """
    rows = paging.chain_rows(relay.pages(feeds), relay.max_pages, members)
    return rows.drop("request_subsidiary", "subsidiary")


def blocks(relay: Relay, feeds: list[str]) -> DataFrame:
    """One row per chain page of successful paged extracts: chunk, count, data."""
    cp = chain_pages(relay, feeds, ["chunk", "count"])
    return cp.select(
        "extract_id",
        "feed",
        "page",
        json_int(F.col("doc")["chunk"]).alias("chunk"),
        json_int(F.col("doc")["count"]).alias("count"),
        F.when(F.col("data").isNotNull(), F.to_json("data")).alias("data"),
        F.when(F.col("data_type") == "array", F.size(as_array(F.col("data")))).cast("bigint").alias("n_elements"),
        F.col("data").alias("data_value"),
        F.col("data_type").alias("data_value_type"),
        "requested_at",
        "stop_page",
    )


def manifest(relay: Relay, feeds: list[str]) -> DataFrame:
    """Per successful paged extract: totals from the last chain page, pages read."""
    cp = chain_pages(relay, feeds).where(F.col("page") == F.col("stop_page"))
    doc = F.when(F.col("doc_type") == "object", F.col("doc"))
    return cp.select(
        "extract_id",
        "feed",
        json_int(member(doc, "totalRecords")).alias("totalRecords"),
        json_int(member(doc, "totalChunks")).alias("totalChunks"),
        F.col("stop_page").cast("bigint").alias("filesGenerated"),
    )


def paged_values(relay: Relay, feeds: list[str], members: list[str] | None = None) -> DataFrame:
    """Data elements of chain pages: ``extract_id, feed, page, pos, value``.

    Array data gives its elements; other non-missing data is one record at pos 0. With
    ``members``, ``value`` is a struct of just these members of each record.
    """
    b = blocks(relay, feeds).where(F.col("data_value").isNotNull())
    v = F.col("data_value")
    arr = F.when(F.col("data_value_type") == "array", as_array(v, members)).otherwise(F.array(as_members(v, members)))
    return b.select("extract_id", "feed", "requested_at", "page", F.posexplode(arr).alias("pos", "value")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def weekly_matrix(relay: Relay, feeds: list[str]) -> DataFrame:
    """Long category x week matrix of successful weekly extracts (repeats collapsed).

    Columns: ``extract_id, category_order, categoriaCuenta, week, amount, first_pos``;
    an extract without periods gives three rows with NULL week and amount.
    """
    return weekly.week_matrix(weekly_answers(relay, feeds).where(F.col("status") == "ok"))
