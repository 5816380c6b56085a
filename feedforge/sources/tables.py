"""Declared schemas of the relay's tables and readers that never infer a schema.

``report_feeds`` configures the twelve feeds. ``extract_requests`` holds one row per
extract (one call of one feed). ``landed_pages`` holds one row per landed fetch of one
page, raw body included; it is the large table and may repeat pages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedforge.session import prepare

REPORT_FEEDS = StructType(
    [
        StructField("feed", StringType(), False),
        StructField("route", StringType(), False),
        StructField("family", StringType(), False),
        StructField("script_id", StringType(), False),
        StructField("deploy_id", StringType(), False),
        StructField("paged", BooleanType(), False),
        StructField("chunk_size", IntegerType(), True),
        StructField("max_pages", IntegerType(), True),
        StructField("timeout_ms", IntegerType(), True),
        StructField("signed", BooleanType(), False),
        StructField("sends_subsidiary", BooleanType(), False),
    ]
)

EXTRACT_REQUESTS = StructType(
    [
        StructField("extract_id", StringType(), False),
        StructField("feed", StringType(), False),
        StructField("subsidiary", StringType(), True),
        StructField("params", MapType(StringType(), StringType()), False),
        StructField("requested_at", TimestampType(), False),
        StructField("timeout_ms", IntegerType(), True),
    ]
)

LANDED_PAGES = StructType(
    [
        StructField("extract_id", StringType(), False),
        StructField("feed", StringType(), False),
        StructField("subsidiary", StringType(), True),
        StructField("page", IntegerType(), False),
        StructField("http_status", IntegerType(), True),
        StructField("body", StringType(), True),
        StructField("transport_error", StringType(), True),
        StructField("fetched_at", TimestampType(), False),
    ]
)

SCHEMAS = {
    "report_feeds": REPORT_FEEDS,
    "extract_requests": EXTRACT_REQUESTS,
    "landed_pages": LANDED_PAGES,
}

# The paged feeds' defaults: rows asked per page and the most pages one extract may use.
DEFAULT_CHUNK_SIZE = 3900
DEFAULT_MAX_PAGES = 200


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir`` (a parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the relay's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_feeds")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_requests")


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "landed_pages")
