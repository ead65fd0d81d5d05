"""Forecasts and segments checked on made-up data whose answer is known."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthcast.operators.forecast import seasonal_forecast

SEASON = [5, 3, 4, 8, 12, 20, 25, 22, 14, 9, 6, 10]


def monthly_sales(spark, product, start_year, years, slope):
    """Made-up sales: one row per month, units = seasonal level + linear trend."""
    rows = []
    for i in range(years * 12):
        year, month = start_year + i // 12, i % 12 + 1
        rows.append((product, dt.date(year, month, 15), "S1", int(SEASON[month - 1] + slope * i)))
    return rows


def test_seasonal_forecast_recovers_trend_and_season(spark):
    rows = monthly_sales(spark, "A", 2013, 4, 2) + monthly_sales(spark, "B", 2014, 3, 0)
    history = spark.createDataFrame(rows, "productCode string, date date, sellerID string, quantity bigint")
    run = dt.date(2016, 12, 31)
    got = {(r["id"], r["horizon"]): r["forecast"] for r in seasonal_forecast(history, run).collect()}
    for h in range(1, 13):
        month = h  # the first forecast month is January 2017
        assert got[("A", h)] == pytest.approx(SEASON[month - 1] + 2 * (48 + h - 1), abs=1e-6)
        assert got[("B", h)] == pytest.approx(SEASON[month - 1], abs=1e-6)


def test_seasonal_forecast_beats_flat_mean_on_held_out_year(spark):
    rows = monthly_sales(spark, "A", 2013, 5, 1)
    noisy = [(p, d, s, q + (3 if d.month % 2 else -3)) for p, d, s, q in rows]
    history = spark.createDataFrame(noisy, "productCode string, date date, sellerID string, quantity bigint")
    train = history.where(F.col("date") <= F.lit(dt.date(2016, 12, 31)))
    actual = {r["date"].month: r["quantity"] for r in history.where(F.year("date") == 2017).collect()}
    forecast = {r["monthNum"]: r["forecast"] for r in seasonal_forecast(train, dt.date(2016, 12, 31)).collect()}
    flat = sum(r["quantity"] for r in train.collect()) / train.count()
    model_error = sum(abs(forecast[m] - actual[m]) for m in range(1, 13))
    flat_error = sum(abs(flat - actual[m]) for m in range(1, 13))
    assert model_error < 0.5 * flat_error


def test_short_flat_history_forecasts_flat_and_unsold_products_zero(spark):
    rows = [("A", dt.date(2016, month, 1), "S1", 100) for month in (10, 11, 12)]
    history = spark.createDataFrame(rows, "productCode string, date date, sellerID string, quantity bigint")
    products = spark.createDataFrame([("A",), ("B",)], "id string")
    found = seasonal_forecast(history, dt.date(2016, 12, 31), 12, products)
    values = {(r["id"], r["horizon"]): r["forecast"] for r in found.collect()}
    assert values == {(p, h): v for p, v in (("A", 100.0), ("B", 0.0)) for h in range(1, 13)}
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
