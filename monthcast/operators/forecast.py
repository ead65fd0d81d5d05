"""Demand forecasts from a product's calendar-month history.

``trend_forecast`` fits a straight line by ordinary least squares in closed
form. Only months with sales contribute to the sums of y and t*y, so the
zero-filled history never has to be materialised: with t = 0..T and
n = T + 1, the sums of t and t^2 are known in closed form.

``seasonal_forecast`` adds month-of-year effects, also in closed form: sums per
product and month of the year are all it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.calendar import month_index


def monthly_history(selected_sales: DataFrame) -> DataFrame:
    """Net units per product and calendar month (months with sales only)."""
    return selected_sales.groupBy(F.col("productCode").alias("id"), month_index("date").alias("m")).agg(
        F.sum("quantity").alias("y")
    )


def trend_forecast(selected_sales: DataFrame, run_date: dt.date) -> DataFrame:
    """Straight-line trend per product and its value for the month after the run date."""
    end = run_date.year * 12 + run_date.month - 1
    return _fitted_line(monthly_history(selected_sales).groupBy("id").agg(*_line_sums()), F.lit(end))


def _line_sums(used: Column | None = None) -> list[Column]:
    """What a line fit needs of a product's monthly units, of the months ``used``."""
    m, y = (F.col(c) if used is None else F.when(used, F.col(c)) for c in ("m", "y"))
    return [
        F.min(m).alias("first"),
        F.sum(y.cast("double")).alias("sy"),
        F.sum(m.cast("double") * y.cast("double")).alias("smy"),
    ]


def _fitted_line(per: DataFrame, end: Column, *carried: str) -> DataFrame:
    """The line of each row of sums whose history ends with month ``end``, and its next value."""
    t_last = (end - F.col("first")).cast("double")
    n = t_last + 1
    st = t_last * (t_last + 1) / 2
    stt = t_last * (t_last + 1) * (2 * t_last + 1) / 6
    sty = F.col("smy") - F.col("first").cast("double") * F.col("sy")
    denom = n * stt - st * st
    slope = F.when(denom > 0, (n * sty - st * F.col("sy")) / denom).otherwise(F.lit(0.0))
    shaped = per.select("id", *carried, n.cast("int").alias("monthsUsed"), slope.alias("slope"), "sy", st.alias("st"), n.alias("n"), t_last.alias("T"))
    intercept = (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    return shaped.select(
        "id", *carried, "monthsUsed", intercept.alias("intercept"), "slope",
        (intercept + F.col("slope") * (F.col("T") + 1)).alias("forecast"),
    )


def trend_backtest(selected_sales: DataFrame, run_date: dt.date, origins: int) -> DataFrame:
    """Errors of the trend forecast at the last ``origins`` month ends whose next month is over.

    Each origin uses only sales up to its month end. All origins come from one
    monthly history: a month's units count at every origin that knows them, and
    as the actual value at the origin just before. ``naiveError`` is the error of
    repeating the origin's own month.
    """
    if origins < 1:
        raise ValueError("origins must be at least 1")
    next_day = run_date + dt.timedelta(days=1)
    last = next_day.year * 12 + next_day.month - 3
    m, origin = F.col("m"), F.col("origin")
    at_origins = monthly_history(selected_sales).where(m <= last + 1).withColumn(
        "origin", F.explode(F.sequence(F.greatest(F.lit(last - origins + 1), m - 1), F.lit(last)))
    )
    units_in = lambda month: F.coalesce(F.sum(F.when(m == month, F.col("y"))), F.lit(0)).cast("double")
    sums = at_origins.groupBy("id", "origin").agg(
        *_line_sums(m <= origin), units_in(origin + 1).alias("actual"), units_in(origin).alias("latest")
    )
    forecasts = _fitted_line(sums.where(F.col("first").isNotNull()), origin, "actual", "latest")
    error = F.col("forecast") - F.col("actual")
    return forecasts.groupBy("id").agg(
        F.count(F.lit(1)).alias("origins"),
        F.avg(F.abs(error)).alias("meanAbsoluteError"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("latest") - F.col("actual"))).alias("naiveError"),
    )


def seasonal_forecast(
    selected_sales: DataFrame, run_date: dt.date, horizon: int = 12, products: DataFrame | None = None
) -> DataFrame:
    """Trend plus month-of-year effects, fitted per product, for the next ``horizon`` months.

    The model is y_t = b * t + s_(month of t), fitted by least squares over the
    zero-filled history from the product's first sale month to the run month. Its
    solution is closed: the slope comes from how months of the same name differ
    between years, so a history without a second year has none. A month of the
    year that the history lacks gets the mean of all others. ``products``, if
    given, adds those that never sold, with forecasts of zero.
    """
    end = run_date.year * 12 + run_date.month - 1
    sold = monthly_history(selected_sales).where(F.col("m") <= F.lit(end))
    months = sold.groupBy("id").agg(F.min("m").alias("first")).withColumn(
        "m", F.explode(F.sequence("first", F.lit(end).cast("int")))
    )
    t, y = (F.col("m") - F.col("first")).cast("double"), F.coalesce(F.col("y"), F.lit(0)).cast("double")
    by_name = months.join(sold, ["id", "m"], "left").groupBy("id", (F.col("m") % 12).alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(t).alias("t"), F.sum(y).alias("y"), F.sum(t * t).alias("tt"),
        F.sum(t * y).alias("ty"), F.min("first").alias("first"),
    )
    spread = F.sum(F.col("tt") - F.col("t") * F.col("t") / F.col("n"))
    slope = F.sum(F.col("ty") - F.col("t") * F.col("y") / F.col("n")) / spread
    means = F.map_from_entries(F.collect_list(F.struct("name", F.struct((F.col("y") / F.col("n")).alias("y"), (F.col("t") / F.col("n")).alias("t")))))
    fitted = by_name.groupBy("id").agg(
        F.when(spread > 0, slope).otherwise(0.0).alias("slope"),
        means.alias("means"),
        F.struct((F.sum("y") / F.sum("n")).alias("y"), (F.sum("t") / F.sum("n")).alias("t")).alias("mean"),
        F.sum("n").cast("int").alias("fittedMonths"),
        F.min("first").alias("first"),
    )
    if products is not None:
        fitted = products.select("id").join(fitted, "id", "left")
    ahead = fitted.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("m", F.lit(end) + F.col("horizon"))
    level = F.coalesce(F.try_element_at("means", (F.col("m") % 12).cast("int")), "mean")
    value = level["y"] + F.col("slope") * (F.col("m") - F.col("first") - level["t"])
    return ahead.select(
        "id",
        "horizon",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("monthNum"),
        F.coalesce(value, F.lit(0.0)).alias("forecast"),
        F.coalesce("fittedMonths", F.lit(0)).alias("fittedMonths"),
    )
