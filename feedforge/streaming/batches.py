"""Tables that a stream of landed pages keeps current by only ever adding to them.

A micro-batch ``n`` adds folders named ``batch=n``: its pages to ``landed``, by the day their
extract was requested; what is made of the extracts it touched, from all their pages so far, to
the job's own tables; and last those extracts to ``touched``. The current rows of an extract are
those of the last batch that touched it. So a page that comes late, a retry or a corrected copy
replaces its extract's rows, while the files of all other extracts stay as they are. A batch
that Spark repeats after a stop overwrites its own folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from feedforge.plans import feeds as fd
from feedforge.session import BODY_FILES, prepare
from feedforge.sources.tables import LANDED_PAGES

LANDED_COLUMNS = [f.name for f in LANDED_PAGES.fields]
TOUCHED = "extract_id string"


def read_batches(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A table's rows of all batches so far, with ``batch``; none before the first batch."""
    columns = StructType(StructType.fromDDL(schema).fields if isinstance(schema, str) else list(schema.fields)).add("batch", LongType())
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


def add_batch(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    rows.write.options(**BODY_FILES).mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch={batch_id}")


def load_extracts(spark: SparkSession, requests: DataFrame, work: str, pages: DataFrame, batch_id: int,
                  make: Callable[[fd.Relay], DataFrame], table: str, *partition_by: str) -> None:
    """Add to ``table`` what ``make`` gives for the extracts that a batch of pages touches.

    Pages of extracts that ``requests`` doesn't have are passed over.
    """
    requests = requests.withColumn("request_day", F.to_date("requested_at"))
    known = pages.select(*LANDED_COLUMNS).join(requests.select("extract_id", "request_day"), "extract_id")
    # Dealt by day first: else every task would write a small file for every day it has pages of.
    add_batch(known.hint("rebalance", "request_day"), f"{work}/landed", batch_id, "request_day")

    schema = StructType.fromDDL(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in LANDED_PAGES)}, request_day date")
    landed = read_batches(spark, f"{work}/landed", schema).where(F.col("batch") <= batch_id)
    touched = landed.where(F.col("batch") == batch_id).select("extract_id", "request_day").distinct()
    days = [r[0] for r in touched.select("request_day").distinct().collect()]  # one per calendar day at most
    of_days = F.col("request_day").isin(days) | F.col("request_day").isNull()
    ids = touched.select("extract_id")
    relay = fd.Relay(
        spark,
        requests=requests.where(of_days).drop("request_day").join(ids, "extract_id", "left_semi"),
        landed=landed.where(of_days).select(*LANDED_COLUMNS).join(ids, "extract_id", "left_semi"),
    )
    add_batch(make(relay), f"{work}/{table}", batch_id, *partition_by)
    add_batch(ids, f"{work}/touched", batch_id)


def current_rows(spark: SparkSession, work: str, table: str, schema: str) -> DataFrame:
    """The rows of ``table`` that the last batch of each extract made."""
    last = read_batches(spark, f"{work}/touched", TOUCHED).groupBy("extract_id").agg(F.max("batch").alias("batch"))
    return read_batches(spark, f"{work}/{table}", schema).join(last, ["extract_id", "batch"]).drop("batch")


def run_stream(spark: SparkSession, source: str, work: str, load: Callable[[DataFrame, int], None], files_per_batch: int | None = None) -> None:
    """Take in all pages that have landed below ``source`` since the last run, and stop.

    Progress is kept in ``work``, which belongs to this stream.
    """
    prepare(spark)
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": str(files_per_batch)}
    query = (
        spark.readStream.schema(LANDED_PAGES).options(**options).parquet(source)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
