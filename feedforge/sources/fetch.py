"""Fetching report answers: one call per request, or a page chain per paged request.

The network call is the only Python that runs on executors. Requests are spread over
``concurrency`` partitions; each partition calls the transport for its rows in turn,
so at most ``concurrency`` calls are in flight against the report service. A paged
request is walked page by page in one task (only page *n* says whether page *n+1*
exists), up to ``max_pages``; a chain that would need more pages stops there and the
page-chain job reports it as ``page_cap``.

A *transport* is named by an import path ``"package.module:function"`` so executors can
import it; it is called as ``transport(request, page, chunk_size, arg)`` with the
request as a dict and the caller's ``transport_arg`` string, and returns
``(http_status, body, transport_error)``. Signing belongs inside
the transport (called per attempt), and secrets stay out of columns and options.
The results have the ``landed_pages`` schema; land them before branching, since a live
source is not repeatable.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.sources.tables import DEFAULT_CHUNK_SIZE, DEFAULT_MAX_PAGES, LANDED_PAGES

DEFAULT_SUBSIDIARY = "2"
SAVED_FOLDERS = 256
SAVED_GROUP_BYTES = 4_000_000  # a Parquet row group: what one look-up reads
SAVED_GROUP_ROWS = 8  # its size in bytes is only looked at after 100 rows

Transport = Callable[[dict, int, "int | None", "str | None"], "tuple[int | None, str | None, str | None]"]


def load_transport(path: str) -> Transport:
    """Import ``"module:function"``."""
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def _falsy(v) -> bool:
    """JavaScript falsiness of a decoded JSON value (missing, null, false, 0, "")."""
    if v is None or v is False:
        return True
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return v == 0
    return v == ""


def next_page_follows(status: int | None, body: str | None) -> bool:
    """True when a page answered 2xx with an object whose ``hasNextChunk`` is truthy."""
    if status is None or not 200 <= status <= 299 or body is None:
        return False
    try:
        doc = json.loads(body)
    except ValueError:
        return False
    if not isinstance(doc, dict) or doc.get("success") is False:
        return False
    return not _falsy(doc.get("hasNextChunk"))


def page_size(sent: str | int | None) -> int:
    """A request's page size as a number; the default if it has none or no usable one."""
    text = str(sent)
    return int(text) if text.isascii() and text.isdigit() and int(text) else DEFAULT_CHUNK_SIZE


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def fetch_page(request: dict, transport: str, page: int, chunk_size: int | None, arg: str | None) -> tuple:
    """One call, as a landed row; a call that raises is a row with a transport error."""
    try:
        status, body, error = load_transport(transport)(request, page, chunk_size, arg)
    except Exception as failure:  # one failed call is a row, not the end of the job
        status, body, error = None, None, f"{type(failure).__name__}: {failure}"
    return request["extract_id"], request["feed"], request.get("subsidiary"), page, status, body, error, _now()


def _rows(batches: Iterator[pd.DataFrame], transport: str, arg: str | None, paged: bool, max_pages: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for request in batch.astype(object).where(batch.notna(), None).to_dict("records"):
            size = page_size(request.get("chunk_size")) if paged else None
            first, goes_on = int(request.get("page") or 1), request.get("continues", paged)
            for page in range(first, int(request.get("max_pages") or max_pages) + 1 if goes_on else first + 1):
                row = fetch_page(request, transport, page, size, arg)
                yield pd.DataFrame([row], columns=LANDED_PAGES.names)
                if not goes_on or not next_page_follows(*row[4:6]):
                    break


def fetch(requests: DataFrame, transport: str, transport_arg: str | None = None, concurrency: int = 8,
          paged: bool = False, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Call the report service for every request row; rows come back as landed pages.

    ``requests`` needs ``extract_id``, ``feed``, ``subsidiary`` and ``params``, as
    :func:`bind_settings` gives them. Its ``chunk_size`` and ``max_pages`` hold for paged requests;
    ``timeout_ms`` and ``signed`` are handed to the transport. With ``page`` and ``continues``, a row asks
    for that page, and for those after it only if it continues. An exception in the transport is
    recorded as that page's ``transport_error``.
    """
    from feedforge.session import ship_package

    ship_package(requests.sparkSession)
    cols = ["extract_id", "feed", "subsidiary", "params"]
    reqs = requests.select(*cols, *(c for c in ("chunk_size", "max_pages", "timeout_ms", "signed", "page", "continues") if c in requests.columns))
    return reqs.repartition(concurrency, "extract_id").mapInPandas(
        lambda it: _rows(it, transport, transport_arg, paged, max_pages), LANDED_PAGES
    )


def request_settings(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    """What each request sends and how, settled from the request and its feed's configuration.

    ``extract_id, feed, script, deploy, subsidiary, chunk_size, max_pages, timeout_ms, signed``.
    The request's own subsidiary and page size win over the defaults; feeds that send no
    subsidiary, or have no pages, have none. A request of an unconfigured feed has no settings.
    """
    own = lambda value, default: F.coalesce(F.nullif(value, F.lit("")), default)
    configured = feeds.select("feed", "script_id", "deploy_id", "paged", "chunk_size", "max_pages", "timeout_ms", "signed", "sends_subsidiary")
    # One row per feed, whatever the data's size: a safe broadcast.
    found = requests.select("extract_id", "feed", "subsidiary", "params").join(F.broadcast(configured), "feed", "left")
    return found.select(
        "extract_id",
        "feed",
        F.col("script_id").alias("script"),
        F.col("deploy_id").alias("deploy"),
        F.when(F.col("sends_subsidiary"), own(F.col("subsidiary"), F.lit(DEFAULT_SUBSIDIARY))).alias("subsidiary"),
        F.when(F.col("paged"), own(F.try_element_at("params", F.lit("chunkSize")), F.col("chunk_size").cast("string"))).alias("chunk_size"),
        F.when(F.col("paged"), F.col("max_pages")).alias("max_pages"),
        "timeout_ms",
        "signed",
    )


def bind_settings(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    """Requests ready for :func:`fetch`: their settings, also as the ``params`` that are sent."""
    sent = {"script": "script", "deploy": "deploy", "subsidiary": "subsidiary", "chunkSize": "chunk_size"}
    named = F.map_from_arrays(F.array(*map(F.lit, sent)), F.array(*(F.col(c) for c in sent.values())))
    settings = request_settings(requests, feeds).withColumn("settled", F.map_filter(named, lambda k, v: v.isNotNull()))
    others = requests.select("extract_id", F.map_filter("params", lambda k, v: ~k.isin(*sent)).alias("others"))
    return settings.join(others, "extract_id").withColumn("params", F.map_concat("settled", F.coalesce("others", F.create_map().cast("map<string,string>")))).drop("settled", "others")


def land_responses(responses: DataFrame, root: str) -> None:
    """Save answers as Parquet below ``root``, failed calls as they were.

    Answers lie in ``SAVED_FOLDERS`` folders by a hash of their extract, sorted by extract and page, so
    their number stays bounded and :func:`file_transport` finds one without reading the rest.
    Without a status column, answers count as 200.
    """
    status = F.col("http_status") if "http_status" in responses.columns else F.lit(200)
    error = F.col("transport_error") if "transport_error" in responses.columns else F.lit(None)
    (
        responses.select("extract_id", "page", status.cast("int").alias("http_status"), "body", error.cast("string").alias("transport_error"))
        .withColumn("folder", F.crc32(F.col("extract_id").cast("binary")) % SAVED_FOLDERS)
        .repartition("folder")
        .sortWithinPartitions("folder", "extract_id", "page")
        .write.mode("overwrite")
        .option("parquet.block.size", str(SAVED_GROUP_BYTES))
        .option("parquet.block.row.count.limit", str(SAVED_GROUP_ROWS))
        .partitionBy("folder")
        .parquet(root)
    )


def read_responses(spark, root: str) -> DataFrame:
    """Scan a folder of saved answers back into ``extract_id, page, http_status, body, transport_error``."""
    return spark.read.parquet(root).drop("folder")


def file_transport(request: dict, page: int, chunk_size: int | None, root: str | None):
    """Serve answers saved by :func:`land_responses`, failures too; a missing page is a 404.

    ``root`` is a path or an address of any store that pyarrow opens (``hdfs://``, ``s3://``);
    on a cluster all executors must reach it.
    """
    store, base = fs.FileSystem.from_uri(root)
    folder = f"{base}/folder={zlib.crc32(request['extract_id'].encode()) % SAVED_FOLDERS}"
    if store.get_file_info(folder).type == fs.FileType.NotFound:
        return 404, "", "Request failed with status code 404"
    wanted = (ds.field("extract_id") == request["extract_id"]) & (ds.field("page") == page)
    found = ds.dataset(folder, filesystem=store, format="parquet").to_table(["http_status", "body", "transport_error"], filter=wanted)
    if not len(found):
        return 404, "", "Request failed with status code 404"
    answer = found.slice(0, 1).to_pylist()[0]
    return answer["http_status"], answer["body"], answer["transport_error"]
