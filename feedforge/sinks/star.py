"""Sales lines as a star schema: one fact table, and dimensions with keys that last.

The tables of a load, ``fact_sales``, ``dim_customer``, ``dim_item``, ``dim_region`` and
``dim_date``, become current together, as in :mod:`feedforge.sinks.store`. Every dimension has a
row for missing values, with key 0. A day's key is its date as a number (20260131). The other
keys are given once and kept in ``keys_*`` tables with all values ever seen, so a value keeps its
key in every later load, even if it was gone in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.plans import feeds as fd
from feedforge.plans.reports import customer_master, sales_lines
from feedforge.session import scratch_path, stored
from feedforge.sinks.store import read_stored
from feedforge.sinks.tables import current_version, list_version

MISSING_KEY = 0
KEY_GROUPS = 4096
# Dimension -> the sales line's column that refers to it.
DIMENSIONS = {"customer": "customer_id", "item": "item", "region": "region", "date": "sale_date"}


def with_new_keys(values: DataFrame, known: DataFrame | None, groups: int = KEY_GROUPS) -> DataFrame:
    """``value, key`` of all ``known`` and new values; known ones keep their keys.

    Values are numbered within ``groups`` hash groups, each going on from its highest number. The
    group is part of the key, so keys are unique without any numbering over all values.
    """
    spark = values.sparkSession
    values = values.where(F.col("value").isNotNull()).distinct()
    if known is None:
        known = spark.createDataFrame([], values.schema).withColumn("key", F.lit(0).cast("bigint"))
    group = F.pmod(F.xxhash64("value"), F.lit(groups))
    highest = known.groupBy((F.col("key") % groups).alias("group")).agg(F.max(F.floor(F.col("key") / groups)).alias("highest"))
    number = F.row_number().over(Window.partitionBy("group").orderBy("value")) + F.coalesce("highest", F.lit(0))
    new = values.join(known, "value", "left_anti").withColumn("group", group).join(highest, "group", "left")
    return known.select("value", "key").unionByName(new.select("value", (number * groups + F.col("group")).cast("bigint").alias("key")))


def day_key(day: Column) -> Column:
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def days_between(lines: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last sale, with its year, quarter, month and weekday."""
    span = lines.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).where(F.col("first").isNotNull())
    days = span.select(F.explode(F.sequence("first", "last")).alias("sale_date"))
    part = lambda f, name: f("sale_date").alias(name)
    return days.select(
        day_key(F.col("sale_date")).alias("date_key"), "sale_date", part(F.year, "year"), part(F.quarter, "quarter"), part(F.month, "month"), part(F.weekday, "weekday")
    )


def load_star(lines: DataFrame, customers: DataFrame, path: str) -> int:
    """Store sales lines and customers as the next version of the star at ``path``; returns it.

    Loading the same rows again gives the same tables. One load at a time may write to a star.
    """
    spark = lines.sparkSession
    lines, customers = stored(spark, lines, "star-lines"), stored(spark, customers, "star-customers")
    before = current_version(spark, path)
    version = (before or 0) + 1
    new = f"{path}/v={version}"

    def write(rows: DataFrame, table: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{new}/{table}")
        return spark.read.schema(rows.schema).parquet(f"{new}/{table}")

    members = {
        "customer": lines.select("customer_id").union(customers.select("internal_id")),
        "item": lines.select("item"),
        "region": lines.select("region").union(customers.select("region")),
    }
    fields = {"customer": customers.withColumnRenamed("internal_id", "customer_id")}
    facts = lines
    for name, values in members.items():
        column = DIMENSIONS[name]
        values = values.toDF("value").distinct()
        known = None if before is None else read_stored(spark, path, f"keys_{name}")
        keys = write(with_new_keys(values, known), f"keys_{name}").select(F.col("value").alias(column), F.col("key").alias(f"{name}_key"))
        rows = keys.join(values.select(F.col("value").alias(column)), column, "left_semi")
        if name in fields:
            rows = rows.join(fields[name], column, "left")
        write(_with_missing(rows, f"{name}_key"), f"dim_{name}")
        # Keys and lines are plain stored tables, so Spark can split this join at a hot value.
        facts = facts.join(keys, column, "left")
    write(_with_missing(days_between(lines), "date_key"), "dim_date")
    key = lambda name: F.coalesce(day_key(F.col("sale_date")) if name == "date" else F.col(f"{name}_key"), F.lit(MISSING_KEY).cast("bigint"))
    write(facts.select("document", "line", "quantity", "amount", *[key(name).alias(f"{name}_key") for name in DIMENSIONS]), "fact_sales")
    list_version(spark, path, version)
    return version


def _with_missing(dimension: DataFrame, key: str) -> DataFrame:
    missing = dimension.sparkSession.createDataFrame([(MISSING_KEY,)], f"{key} long")
    return dimension.unionByName(missing, allowMissingColumns=True)


def star_usage(spark: SparkSession, path: str) -> DataFrame:
    """``stored, row_count, used_rows`` of the current version's tables; facts refer to used rows."""
    facts = read_stored(spark, path, "fact_sales")
    found = facts.agg(F.count("*").alias("row_count"), F.count("*").alias("used_rows")).select(F.lit("fact_sales").alias("stored"), "row_count", "used_rows")
    for name in DIMENSIONS:
        used = facts.groupBy(f"{name}_key").agg(F.lit(1).alias("used"))
        rows = read_stored(spark, path, f"dim_{name}").join(used, f"{name}_key", "left")
        counts = rows.agg(F.count("*").alias("row_count"), F.count("used").alias("used_rows"))
        found = found.unionByName(counts.select(F.lit(f"dim_{name}").alias("stored"), "row_count", "used_rows"))
    return found


def sales_star_schema(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load all sales into a star schema (a new one unless ``path`` is given) and count what it holds."""
    path = path or scratch_path(spark, "sales-star")
    relay = fd.Relay(spark, data_dir)
    load_star(sales_lines(relay), customer_master(relay), path)
    return star_usage(spark, path)
