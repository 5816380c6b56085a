"""Pages of one paged report as a Spark data source.

Only page *n* says whether page *n + 1* exists, but the first page also claims how many there are.
So the first page is fetched while Spark plans the read, and each further page it promises is a
partition of its own. The promise is not trusted: the last partition goes on as long as pages
follow, up to the cap, and pages beyond the end of the chain are dropped.

``read_paged`` is the way to use it. For many requests at once, use
:func:`feedforge.sources.fetch.fetch`, which walks each chain in one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from feedforge.session import ship_package
from feedforge.sources.fetch import fetch_page, next_page_follows, page_size
from feedforge.sources.tables import DEFAULT_MAX_PAGES, LANDED_PAGES

FORMAT = "report_pages"
_FOLLOWS = "more"  # whether the page says that another follows


@dataclass
class PageRange(InputPartition):
    """Pages ``first`` to ``last``, or to the chain's end; ``answer`` is that of ``first`` if known."""

    first: int
    last: int
    answer: tuple | None = None


class PageReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.request = json.loads(options["request"])
        self.transport, self.arg = options["transport"], options.get("transport_arg")
        self.cap = int(options["max_pages"])

    def _page(self, page: int) -> tuple:
        return fetch_page(self.request, self.transport, page, page_size(self.request.get("chunk_size")), self.arg)

    def partitions(self) -> list[PageRange]:
        first = self._page(1)
        promised = 1
        if next_page_follows(*first[4:6]):
            claimed = json.loads(first[5]).get("totalChunks")
            promised = min(max(claimed, 2), self.cap) if isinstance(claimed, int) else min(2, self.cap)
        ranges = [PageRange(1, 1, first), *(PageRange(n, n) for n in range(2, promised + 1))]
        if promised > 1:
            ranges[-1].last = self.cap
        return ranges

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            row = partition.answer if partition.answer and page == partition.first else self._page(page)
            more = next_page_follows(*row[4:6])
            yield (*row, more)
            if not more:
                break


class ReportPages(DataSource):
    """Options: ``request`` (JSON of a request row), ``transport``, ``transport_arg``, ``max_pages``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDED_PAGES) + f", {_FOLLOWS} boolean"

    def reader(self, schema) -> PageReader:
        return PageReader(self.options)


def read_paged(spark: SparkSession, request: dict, transport: str, transport_arg: str | None = None) -> DataFrame:
    """The pages of one paged report, in the form of landed pages.

    ``request`` is a row of :func:`feedforge.sources.fetch.bind_settings` as a dict; its page size
    and page cap hold. A page that fails is the last one. The source is live: store the rows
    before using them twice.
    """
    ship_package(spark)
    spark.dataSource.register(ReportPages)
    options = {"request": json.dumps(request), "transport": transport, "max_pages": str(request.get("max_pages") or DEFAULT_MAX_PAGES)}
    if transport_arg is not None:
        options["transport_arg"] = transport_arg
    rows = spark.read.format(FORMAT).options(**options).load()
    end = F.min(F.when(~F.col(_FOLLOWS), F.col("page"))).over(Window.partitionBy("extract_id"))
    return rows.withColumn("end", end).where("end IS NULL OR page <= end").select(*LANDED_PAGES.names)
