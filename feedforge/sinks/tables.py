"""Persistent tables kept current by idempotent merges.

A table lives in versions ``<path>/v=<n>``; ``<path>/_versions`` lists the finished ones, one
line each, and the highest is current. A merge reads the current version, keeps the latest row
per key over the current rows and the updates (by an explicit order, so the input order never
matters), writes the next version and then lists it. Merging the same updates again, or in
another order, gives the same rows. Nothing that readers use is ever deleted or rewritten, so a
merge that stops at any point leaves the table as it was.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def current_version(spark: SparkSession, path: str) -> int | None:
    try:
        listed = spark.read.text(f"{path}/_versions")
    except AnalysisException:
        return None
    return listed.agg(F.max(F.col("value").cast("int"))).first()[0]


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    v = current_version(spark, path)
    return None if v is None else spark.read.parquet(f"{path}/v={v}")


def list_version(spark: SparkSession, path: str, version: int) -> None:
    """Make a version that is written in full the current one."""
    spark.createDataFrame([(str(version),)], "value string").coalesce(1).write.mode("append").text(f"{path}/_versions")


def merge_latest(spark: SparkSession, path: str, updates: DataFrame, key: list[str], order: list[Column]) -> int:
    """Upsert ``updates`` keeping the greatest ``order`` per ``key``; returns the new version."""
    v = current_version(spark, path)
    current = None if v is None else spark.read.parquet(f"{path}/v={v}")
    rows = updates if current is None else current.unionByName(updates)
    w = Window.partitionBy(*key).orderBy(*order)
    winners = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return replace_version(spark, path, winners)


def replace_version(spark: SparkSession, path: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as the next version of the table and make it current.

    With ``partition_by``, a large partition is written by several tasks.
    """
    new = (current_version(spark, path) or 0) + 1
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/v={new}")
    list_version(spark, path, new)
    return new


def write_by_month(spark: SparkSession, df: DataFrame, path: str, date_col: str) -> int:
    """Write ``df`` as the table's next version, partitioned by the month of ``date_col``
    (``month=yyyy-MM``); months that ``df`` no longer has are gone from it."""
    return replace_version(spark, path, df.withColumn("month", F.date_format(date_col, "yyyy-MM")), ("month",))
