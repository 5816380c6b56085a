"""Page chains of paged extracts: where a chain stops, its blocks and its manifest.

Paged answers arrive as pages 1, 2, ... and only page *n* says (``hasNextChunk``)
whether page *n+1* exists. The chain runs from page 1 to the first page whose
``hasNextChunk`` is falsy; later pages are ignored even when bad. The first chain page
that fails decides the extract's failure; an absent chain page is ``missing_page``;
needing a page after ``max_pages`` is ``page_cap`` (reported at ``max_pages``).

Everything is computed per extract from narrow page headers (extract, page, state), so
the bodies are not moved: a window numbers the landed pages of each extract, and one
aggregation finds the first gap and the first stopping page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions.json import as_members, member, truthy, with_json
from feedforge.operators.envelope import success_failed, upstream_message
from feedforge.sources.tables import DEFAULT_MAX_PAGES


def page_kind(status: Column, doc: Column, doc_type: Column) -> Column:
    """Failure kind of one paged answer, NULL when the page is usable."""
    return (
        F.when(status != "ok", status)
        .when(doc_type == "null", F.lit("bad_shape"))
        .when(success_failed(doc, doc_type), F.lit("upstream"))
    )


def page_headers(pages: DataFrame) -> DataFrame:
    """Narrow per-page state: ``kind``, ``final`` and the failure ``detail``.

    ``pages`` are decoded responses (``extract_id``, ``page``, ``status``, ``doc``,
    ``doc_type``, ``body``, ``http_status``, ``transport_error``).
    """
    df = pages.withColumn("kind", page_kind(F.col("status"), F.col("doc"), F.col("doc_type")))
    df = with_json(df, "_next", F.when(F.col("doc_type") == "object", member(F.col("doc"), "hasNextChunk")))
    kind = F.col("kind")
    return df.select(
        "extract_id",
        "page",
        "kind",
        (~truthy(F.col("_next"), F.col("_next_type"))).alias("final"),
        F.when(kind == "upstream", upstream_message(F.col("doc"))).alias("upstream_detail"),
        "http_status",
        "transport_error",
        F.when(kind == "http", F.col("body")).alias("http_body"),
    )


def chain(extracts: DataFrame, headers: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Resolve each extract's chain.

    ``extracts`` has one row per extract (``extract_id`` plus any context columns).
    Output adds: ``stop_page`` (last chain page when whole, else NULL), ``kind`` (NULL
    when whole), ``fail_page`` (page that failed), ``last_read`` (last page the chain
    reads), ``ignored_pages`` (landed pages above it), and the failing page's ``http_status``, ``transport_error``, ``http_body``
    and ``upstream_detail`` for error messages.
    """
    by_page = Window.partitionBy("extract_id").orderBy("page")
    stop = F.struct("page", "kind", "http_status", "transport_error", "http_body", "upstream_detail")
    stops = F.col("kind").isNotNull() | F.col("final")
    pages = (
        headers.where(F.col("page") >= 1)
        .withColumn("rn", F.row_number().over(by_page))
        .groupBy("extract_id")
        .agg(
            F.min(F.when(F.col("page") != F.col("rn"), F.col("rn"))).alias("_gap"),
            F.count("*").alias("_present"),
            F.min_by(stop, F.when(stops, F.col("page"))).alias("s"),
        )
        .withColumn("first_gap", F.coalesce("_gap", F.col("_present") + 1))
    )
    s = F.col("s.page")
    cap = F.lit(max_pages)
    resolved = extracts.join(pages, "extract_id", "left")
    # An extract with no landed page at all misses page 1.
    g = F.coalesce(F.col("first_gap"), F.lit(1))
    missing = (g <= cap) & (s.isNull() | (g < s))
    stopped = ~missing & s.isNotNull() & (s <= cap)
    kind = F.when(missing, F.lit("missing_page")).when(stopped, F.col("s.kind")).otherwise(F.lit("page_cap"))
    fail_page = F.when(missing, g).when(stopped, s).otherwise(cap)
    last_read = F.when(missing, g).when(stopped, s).otherwise(cap)
    ok = stopped & F.col("s.kind").isNull()
    # Of the pages up to last_read, only the one after a gap is absent.
    read = last_read - F.when(missing, F.lit(1)).otherwise(F.lit(0))
    return resolved.select(
        *extracts.columns,
        F.when(ok, s).cast("int").alias("stop_page"),
        F.when(~ok, kind).alias("kind"),
        F.when(~ok, fail_page).cast("int").alias("fail_page"),
        last_read.cast("int").alias("last_read"),
        F.coalesce(F.col("_present") - read, F.lit(0)).cast("bigint").alias("ignored_pages"),
        F.when(stopped & ~ok, F.col("s.http_status")).alias("fail_http_status"),
        F.when(stopped & ~ok, F.col("s.transport_error")).alias("fail_transport_error"),
        F.when(stopped & ~ok, F.col("s.http_body")).alias("fail_http_body"),
        F.when(stopped & ~ok, F.col("s.upstream_detail")).alias("fail_upstream_detail"),
    )


def chain_rows(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES, members: list[str] | None = None) -> DataFrame:
    """Decoded chain pages (page <= stop_page) of extracts whose chain is whole.

    The same rules as :func:`chain`, evaluated with window functions over each
    extract's pages, so the decoded bodies are read once and never joined back. The
    pages are already partitioned by extract, so the windows add no shuffle.

    With ``members``, ``doc`` is a struct of just these members. The windows hold an extract's pages
    all at once, and a whole document would hold its data a second time.
    """
    df = pages.where(F.col("page") >= 1).withColumn(
        "_kind", page_kind(F.col("status"), F.col("doc"), F.col("doc_type"))
    )
    df = with_json(df, "_next", F.when(F.col("doc_type") == "object", member(F.col("doc"), "hasNextChunk")))
    df = df.withColumn("_final", ~truthy(F.col("_next"), F.col("_next_type"))).drop("_next", "_next_type")
    df = df.withColumn("doc", as_members(F.col("doc"), members))
    ordered = Window.partitionBy("extract_id").orderBy("page")
    whole = Window.partitionBy("extract_id")
    candidate = F.col("_kind").isNotNull() | F.col("_final")
    df = (
        df.withColumn("_rn", F.row_number().over(ordered))
        .withColumn("_gap", F.min(F.when(F.col("page") != F.col("_rn"), F.col("_rn"))).over(whole))
        .withColumn("_present", F.count(F.lit(1)).over(whole))
        .withColumn("_stop", F.min(F.when(candidate, F.col("page"))).over(whole))
        .withColumn("_stop_failed", F.max(F.when(candidate & (F.col("page") == F.col("_stop")), F.col("_kind").isNotNull())).over(whole))
    )
    g = F.coalesce(F.col("_gap"), F.col("_present") + 1)
    s = F.col("_stop")
    cap = F.lit(max_pages)
    missing = (g <= cap) & (s.isNull() | (g < s))
    whole_chain = ~missing & s.isNotNull() & (s <= cap) & ~F.coalesce(F.col("_stop_failed"), F.lit(True))
    return (
        df.where(whole_chain & (F.col("page") <= s))
        .withColumn("stop_page", s.cast("int"))
        .drop("_kind", "_final", "_rn", "_gap", "_present", "_stop", "_stop_failed")
    )
