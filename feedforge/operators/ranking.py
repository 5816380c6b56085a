"""Global ranks of a column's values without a window over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 200


def with_lower_count(rows: DataFrame, column: str, name: str, ranges: int = RANGES) -> DataFrame:
    """Add ``name``: how many rows have a strictly lower value in ``column``.

    Rows are counted per value, so equal ones cost nothing however many there are. The values
    are dealt to about ``ranges`` ranges of equal weight; running sums within the ranges and over
    the ranges' totals then give exact counts. ``rows`` is read three times, so it should be a
    stored table. Rows without a value get NULL and count for none.
    """
    values = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = rows.agg(F.array_distinct(F.percentile_approx(column, shares, 10 * ranges)).alias("bounds")).first()["bounds"]
    below = [(F.lit(b) < F.col("value")).cast("int") for b in bounds or []]
    values = values.withColumn("range", F.aggregate(F.array(F.lit(0), *below), F.lit(0), lambda total, x: total + x))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("bigint")
    totals = values.groupBy("range").agg(F.sum("n").alias("total"))
    totals = totals.select("range", F.coalesce(F.sum("total").over(earlier(Window.orderBy("range"))), none).alias("before"))
    inside = F.coalesce(F.sum("n").over(earlier(Window.partitionBy("range").orderBy("value"))), none)
    lower = values.withColumn("inside", inside).join(totals, "range").select("value", (F.col("inside") + F.col("before")).alias(name))
    return rows.join(lower, F.col(column) == F.col("value"), "left").drop("value")
