"""What the text jobs need from the session before they run Python on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.session import ship_package, stored

BATCH_ROWS = 1000
__all__ = ["documents", "prepare", "stored"]
_ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare(spark: SparkSession) -> None:
    """Ship the package to executors and keep Arrow batches small enough for long texts."""
    ship_package(spark)
    if not 0 < int(spark.conf.get(_ARROW_ROWS, "10000")) <= BATCH_ROWS:
        spark.conf.set(_ARROW_ROWS, str(BATCH_ROWS))


def documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id long, text string``, whatever else the table has."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
