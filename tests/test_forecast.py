import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from feedforge.plans.forecast import forecast, forecast_errors, weekly_inflow_forecast_accuracy, withheld_forecasts


def test_forecast_extends_a_linear_series_exactly(spark):
    start = dt.date(2026, 1, 5)
    rows = [("1", 1, "Cuentas por Cobrar", start + dt.timedelta(weeks=k), 100.0 + 10.0 * k) for k in range(6)]
    rows += [("2", 3, "Total", start, 42.0)]
    hist = spark.createDataFrame(rows, "subsidiary string, category_order int, categoriaCuenta string, "
                                       "week_date date, amount double")
    got = {(r.subsidiary, r.week): r.forecast for r in forecast(hist, horizon=2, window_weeks=12).collect()}
    assert got[("1", "2026-02-16")] == 160.0
    assert got[("1", "2026-02-23")] == 170.0
    assert got[("2", "2026-01-12")] == 42.0
    assert len(got) == 4


def made_up_receipts(weeks=156):
    """Three years of invented weeks with growth, a season and a peak in each month's first week."""
    rows = []
    for k in range(weeks):
        week = dt.date(2024, 1, 1) + dt.timedelta(weeks=k)
        amount = 5000 * 1.1 ** (k / 52) * (1 + 0.3 * math.sin(2 * math.pi * k / 52)) * (2 if week.day <= 7 else 1)
        rows.append(("A", "salesOrders", week, amount))
    return rows


SCHEMA = "subsidiary string, category string, week date, amount double"


def test_season_growth_and_month_are_forecast(spark):
    rows = withheld_forecasts(spark.createDataFrame(made_up_receipts(), SCHEMA)).collect()
    assert len(rows) == 8
    for r in rows:
        assert abs(r.forecast / r.actual - 1) < 0.1


def test_withheld_amounts_change_no_forecast(spark):
    rows = made_up_receipts(60)
    other = [(*r[:3], r[3] if i < 52 else -1.0) for i, r in enumerate(rows)]
    found = [
        {r.week: r.forecast for r in withheld_forecasts(spark.createDataFrame(x, SCHEMA)).collect()} for x in (rows, other[::-1])
    ]
    assert found[0] == found[1] and len(found[0]) == 8


def test_odd_series(spark):
    """Copies, nulls, non-finite and huge amounts, series too short to withhold from."""
    week = lambda k: dt.date(2026, 1, 5) + dt.timedelta(weeks=k)
    rows = [("copies", "c", week(k // 2), float(k // 2)) for k in range(18)]
    rows += [("nine", "c", week(k), None if k == 3 else float("nan") if k == 4 else float("inf") if k == 5 else 7.0) for k in range(12)]
    rows += [("eight", "c", week(k), 1.0) for k in range(8)]
    rows += [("huge", "c", week(k), 1.7e308 * (-1) ** k) for k in range(30)]
    rows += [("zero", None, week(k), 0.0) for k in range(30)]
    found = withheld_forecasts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.subsidiary, r.category) for r in found} == {("copies", "c"), ("nine", "c"), ("huge", "c"), ("zero", None)}
    assert len(found) == 32 and all(math.isfinite(r.forecast) for r in found)
    assert {r.forecast for r in found if r.subsidiary == "nine"} == {7.0}
    assert {(r.baseline, r.forecast) for r in found if r.subsidiary == "zero"} == {(0.0, 0.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_median_error_is_half_that_of_the_mean(spark, data_root, scale):
    rows = weekly_inflow_forecast_accuracy(spark, f"{data_root}/{scale}").cache()
    error = lambda c: F.median(F.abs(F.col(c) - F.col("actual")))
    forecast_error, baseline_error = rows.agg(error("forecast"), error("baseline")).first()
    assert forecast_error <= baseline_error / 2
    assert all(r.ratio <= 0.5 for r in forecast_errors(rows).collect())
