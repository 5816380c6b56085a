"""From landed fetches to one response per extract page.

A page can land more than once (a failed attempt, then a retry; a late re-landed copy;
exact repeats). The response of a page is its landed row with the latest ``fetched_at``;
if rows differ at that instant, the one with the greatest body wins (NULL lowest).

Rows that cannot belong to any extract are quarantined with a reason instead of being
dropped silently: an unknown ``extract_id``, a ``feed`` that differs from the request's,
or a page number below 1.

Scale: landed pages are hash-partitioned once by ``extract_id``. The per-page window and
every later per-extract step (page chains, outcomes, joins to requests) reuse that
partitioning, so the large bodies cross the network once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESPONSE_COLUMNS = [
    "extract_id",
    "page",
    "feed",
    "http_status",
    "body",
    "transport_error",
    "fetched_at",
]


def _with_reason(requests: DataFrame, landed: DataFrame) -> DataFrame:
    req = requests.select(
        F.col("extract_id"),
        F.col("feed").alias("request_feed"),
        F.col("subsidiary").alias("request_subsidiary"),
        F.col("requested_at"),
        F.lit(True).alias("known"),
    )
    joined = landed.join(req, "extract_id", "left")
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown_extract"))
        .when(~F.col("feed").eqNullSafe(F.col("request_feed")), F.lit("feed_mismatch"))
        .when(F.col("page").isNull() | (F.col("page") < 1), F.lit("bad_page"))
    )
    return joined.withColumn("reason", reason)


def quarantine(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed rows that belong to no extract, with the reason."""
    return (
        _with_reason(requests, landed)
        .where(F.col("reason").isNotNull())
        .select(*[c for c in landed.columns], "reason")
    )


def _ranked(accepted: DataFrame) -> DataFrame:
    order = [
        F.col("fetched_at").desc(),
        F.col("body").desc_nulls_last(),
        F.col("http_status").desc_nulls_last(),
        F.col("transport_error").desc_nulls_last(),
        F.col("subsidiary").desc_nulls_last(),
    ]
    w = Window.partitionBy("extract_id", "page").orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_as_previous = F.lit(True)
    for c in ["fetched_at", "body", "http_status", "transport_error", "subsidiary", "feed"]:
        same_as_previous = same_as_previous & F.col(c).eqNullSafe(F.lag(c).over(w))
    distinct_row = F.when(same_as_previous, F.lit(0)).otherwise(F.lit(1))
    return (
        accepted.withColumn("_new", distinct_row)
        .withColumn("landed_count", F.sum("_new").over(whole).cast("bigint"))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank", "_new")
    )


def responses(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """One response per (extract_id, page) of known extracts, with request context.

    Columns: the landed columns, ``landed_count`` (distinct landed rows of the page),
    and the request's ``request_subsidiary`` and ``requested_at``.
    """
    # Requests are hashed, as a merge would sort all bodies only to look their requests up.
    accepted = (
        _with_reason(requests.hint("shuffle_hash"), landed.repartition("extract_id"))
        .where(F.col("reason").isNull())
        .drop("reason", "known", "request_feed")
    )
    return _ranked(accepted)


def ingest(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """The response table: declared columns plus ``landed_count``."""
    return responses(requests, landed).select(*RESPONSE_COLUMNS, "landed_count")
