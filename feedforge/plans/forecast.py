"""Forecast of weekly cash inflow per subsidiary and category, and a test of its accuracy.

History: the cells of every successful cash_inflow extract, one amount per
(subsidiary, category, week) taken from the newest extract that reports that week.
Week keys that are not ISO dates are left out.

Model: cash grows in proportion, peaks in certain months and in certain weeks of a month.
Each series gets a regression of its logarithm on time, two yearly waves and the place of the
week in its month, with weak priors against growth and season, so that a short history
doesn't invent them. Weeks far off the fit count less. Near zero the logarithm passes into
a straight line, so empty and negative weeks need no rule of their own. Series of less than
``SHORT`` weeks follow a straight line through their amounts, a single week stays flat.

A series is as long as its weeks, so each fits into one row; rows are fitted where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.money import round_money
from feedforge.operators.weekly import LABEL_COLUMN
from feedforge.plans import feeds as fd
from feedforge.session import ship_package

SHORT = 12
WITHHELD_WEEKS = 8
YEAR = 365.25
# How strongly growth, season and the time of the month are held to zero, in weeks of evidence.
PRIOR_GROWTH, PRIOR_SEASON, PRIOR_MONTH = 1.0, 1.0, 0.1
REFITS = 4


def _features(days: np.ndarray, last: int) -> np.ndarray:
    """Level, growth, two yearly waves and four places in the month of weeks that start on ``days``."""
    date = days.astype("datetime64[D]")
    place = (date - date.astype("datetime64[M]")).astype(np.int64) // 7
    angle = 2 * np.pi * days / YEAR
    waves = [f(k * angle) for k in (1, 2) for f in (np.sin, np.cos)]
    return np.stack([np.ones(len(days)), (days - last) / YEAR, *waves, *(place == k for k in range(4))], axis=1)


def predict_series(days: np.ndarray, amounts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Amounts expected in the weeks that start on ``targets``; all weeks are days since 1970.

    The history is not empty and finite, and so is the result.
    """
    last, size = int(days.max()), float(np.abs(amounts).max())
    if size == 0:
        return np.zeros(len(targets))
    amounts = amounts / size  # so that sums and squares of any amounts stay finite
    if len(days) < SHORT:
        x = (days - last) / 7.0
        slope = np.cov(x, amounts, bias=True)[0, 1] / x.var() if len(np.unique(days)) > 1 else 0.0
        found = amounts.mean() + slope * ((targets - last) / 7.0 - x.mean())
        return np.clip(found, -1e3, 1e3) * min(size, 1e300)
    unit = 0.1 * float(np.median(np.abs(amounts))) or 0.1
    logs = np.arcsinh(amounts / unit)
    level = np.median(logs)
    x = _features(days, last)
    prior = np.diag([1e-6, PRIOR_GROWTH, *[PRIOR_SEASON] * 4, *[PRIOR_MONTH] * 4])
    weight = np.ones(len(days))
    for _ in range(REFITS):
        weighted = x.T * weight
        fit = np.linalg.solve(weighted @ x + prior, weighted @ (logs - level))
        off = np.abs(logs - level - x @ fit)
        weight = 1 / np.maximum(1, off / (2 * np.median(off) + 1e-9))
    found = np.clip(level + _features(targets, last) @ fit, logs.min() - 1, logs.max() + 1)
    return unit * np.sinh(found) * min(size, 1e300)


def _weeks(series: Column, field: str) -> Column:
    return F.transform(series, lambda x: x[field])


def predict(series: DataFrame) -> DataFrame:
    """Adds ``forecasts array<double>``, one per week in ``targets``, to a table of series.

    ``history array<struct<week date, amount double>>`` holds a series' past, in order of weeks
    and without nulls; ``targets`` is ``array<date>``. Both are dropped.
    """
    ship_package(series.sparkSession)
    days = lambda weeks: F.transform(weeks, F.unix_date)
    series = series.withColumns({
        "_days": days(_weeks(F.col("history"), "week")),
        "_amounts": _weeks(F.col("history"), "amount"),
        "_targets": days(F.col("targets")),
    }).drop("history", "targets")
    kept = [c for c in series.columns if not c.startswith("_")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                predict_series(*(x.values.to_numpy(zero_copy_only=False) for x in one)).tolist()
                for one in zip(batch["_days"], batch["_amounts"], batch["_targets"], strict=True)
            ]
            columns = [*(batch[c] for c in kept), pa.array(found, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "forecasts"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in series.schema if f.name in kept)
    return series.mapInArrow(run, f"{schema}, forecasts array<double>")


def weekly_history(relay: fd.Relay) -> DataFrame:
    """Latest reported amount per subsidiary, category and week."""
    cells = fd.weekly_matrix(relay, ["cash_inflow"]).where(F.col("week").isNotNull())
    req = relay.requests_for(["cash_inflow"]).select(
        "extract_id", "requested_at", fd.effective_subsidiary(F.col("subsidiary")).alias("subsidiary")
    )
    j = cells.join(req, "extract_id").withColumn(
        "week_date", F.when(F.col("week").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("week", "yyyy-MM-dd"))
    ).where(F.col("week_date").isNotNull())
    w = Window.partitionBy("subsidiary", "category_order", "week_date").orderBy(
        F.col("requested_at").desc(), F.col("extract_id").desc()
    )
    return j.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "subsidiary", "category_order", LABEL_COLUMN, "week_date", "amount"
    )


def forecast(history: DataFrame, horizon: int = 4, window_weeks: int | None = None) -> DataFrame:
    """Forecast of each series ``horizon`` weeks ahead, from all its weeks or the last ``window_weeks``."""
    key = ["subsidiary", "category_order", LABEL_COLUMN]
    series = history.where("amount IS NOT NULL").groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("week_date").alias("week"), "amount"))).alias("history")
    )
    series = series.withColumn("last_week", F.element_at("history", -1)["week"])
    if window_weeks is not None:
        first = F.date_sub("last_week", 7 * window_weeks)
        series = series.withColumn("history", F.filter("history", lambda x: x["week"] > first))
    steps = F.sequence(F.lit(1), F.lit(horizon))
    series = series.withColumn("weeks_used", F.size("history").cast("bigint")).withColumn(
        "targets", F.transform(steps, lambda k: F.date_add("last_week", k * 7))
    )
    found = predict(series).select("*", F.posexplode("forecasts").alias("step", "amount"))
    ahead = F.col("step") + 1
    return found.select(
        *key,
        F.date_format(F.date_add("last_week", ahead * 7), "yyyy-MM-dd").alias("week"),
        ahead.cast("int").alias("weeks_ahead"),
        round_money(F.col("amount")).alias("forecast"),
        "weeks_used",
    )


def withheld_forecasts(receipts: DataFrame, weeks: int = WITHHELD_WEEKS) -> DataFrame:
    """Forecasts of the last ``weeks`` weeks of each series from the weeks before them.

    ``receipts`` has ``subsidiary, category, week, amount``; copies of a week count once and
    weeks without a finite amount not at all. ``baseline`` is the mean of the history. Series
    with no week before the withheld ones give no rows.
    """
    key = ["subsidiary", "category"]
    finite = F.col("amount").isNotNull() & (F.abs("amount") < float("inf"))  # NaN is above infinity
    series = (
        receipts.where(finite & F.col("week").isNotNull())
        .groupBy(*key, "week").agg(F.max("amount").alias("amount"))
        .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("week", "amount"))).alias("all_weeks"))
        .where(F.size("all_weeks") > weeks)
    )
    history = F.slice("all_weeks", F.lit(1), F.size("all_weeks") - weeks)
    series = series.select(*key, history.alias("history"), F.slice("all_weeks", -weeks, weeks).alias("withheld"))
    n = F.size("history")
    mean = F.aggregate("history", F.lit(0.0), lambda total, x: total + x["amount"] / n)
    found = predict(series.withColumn("baseline", mean).withColumn("targets", _weeks(F.col("withheld"), "week")))
    rows = found.select(*key, "baseline", F.inline(F.arrays_zip("withheld", "forecasts")))
    return rows.select(*key, "withheld.week", F.col("withheld.amount").alias("actual"), "baseline", F.col("forecasts").alias("forecast"))


def forecast_errors(rows: DataFrame) -> DataFrame:
    """Per category, the median error of the forecast and of the mean, and their ratio."""
    error = lambda c: F.median(F.abs(F.col(c) - F.col("actual")))
    found = rows.groupBy("category").agg(F.count("*").alias("weeks"), error("forecast").alias("forecast_error"), error("baseline").alias("baseline_error"))
    return found.withColumn("ratio", F.try_divide("forecast_error", "baseline_error"))


def weekly_inflow_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast tested on the last weeks of ``weekly_receipts``."""
    return withheld_forecasts(spark.read.parquet(f"{data_dir}/weekly_receipts.parquet"))


def weekly_inflow_forecast(spark: SparkSession, data_dir: str, horizon: int = 4, window_weeks: int | None = None) -> DataFrame:
    """Next ``horizon`` weeks of cash inflow per subsidiary and category."""
    return forecast(weekly_history(fd.Relay(spark, data_dir)), horizon, window_weeks)
