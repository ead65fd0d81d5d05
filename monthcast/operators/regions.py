"""Region forecasts that add up to their country's.

Every region code counts for all its prefixes, from the country (two characters)
to the finest region (five). Each prefix first gets a forecast of its own. These
don't add up, so they are changed as little as possible until they do: the sum of
squared changes, each divided by the region's units of the last year, is lowest.

That sum has one lowest point, found in one walk up the tree of regions and one
down. On the way up, what a region and all regions below it would cost is a
parabola of the region's forecast: ``best`` is its lowest point and ``give`` says
how flat it is. On the way down, a region's forecast is shared out: what it differs
from its parts' best sum goes to the parts in proportion to their ``give``.

Sales are summed by region before anything else, so a row never holds more than
the regions of one country.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.calendar import month_index
from monthcast.operators.measures import wide_sum

COUNTRY, FINEST = 2, 5


def _own_forecast() -> Column:
    """The last year's units, times the share that the coming month has in the last three years."""
    year, same_month, three_years = (F.col(c).cast("double") for c in ("year", "sameMonth", "threeYears"))
    return F.when(three_years > 0, year * same_month / three_years).otherwise(0.0)


def _shared_out(region: Column, forecast: Column, level: int) -> Column:
    """Array of (regionPrefix, level, baseForecast, forecast) of a region and all below it."""
    own = F.array(F.struct(
        region["region"].alias("regionPrefix"), F.lit(level).alias("level"),
        region["base"].alias("baseForecast"), forecast.alias("forecast"),
    ))
    if level == FINEST:
        return own
    missing = (forecast - region["partsBest"]) / region["partsGive"]
    below = F.transform(region["parts"], lambda part: _shared_out(part, part["best"] + part["give"] * missing, level + 1))
    return F.concat(own, F.flatten(below))


def regional_forecast(selected_sales: DataFrame, run_date: dt.date) -> DataFrame:
    """Units of the month after the last full month, for each region prefix with sales."""
    next_day = run_date + dt.timedelta(days=1)
    coming = next_day.year * 12 + next_day.month - 1
    code = F.upper(F.regexp_replace("nutsCode", r"\s+$", ""))
    m, q = F.col("m"), F.col("quantity")
    units = lambda months: F.coalesce(wide_sum(F.when(months, q)), F.lit(0))
    sums = (
        selected_sales.select(code.alias("code"), month_index("date").alias("m"), "quantity")
        .where((m < coming) & (F.length("code") >= COUNTRY))
        .groupBy(F.rpad("code", FINEST, "Z").alias("region"))
        .agg(
            units(m >= coming - 12).alias("year"),
            units(m.isin(coming - 12, coming - 24, coming - 36)).alias("sameMonth"),
            units(m >= coming - 36).alias("threeYears"),
        )
    )
    size = F.greatest(F.col("year").cast("double"), F.lit(1.0))
    regions = sums.withColumn("base", _own_forecast()).withColumn("best", F.col("base")).withColumn("give", size)
    for level in range(FINEST - 1, COUNTRY - 1, -1):
        parts = F.struct(*(c for c in regions.columns if c not in ("year", "sameMonth", "threeYears")))
        above = regions.groupBy(F.substring("region", 1, level).alias("region")).agg(
            *(F.sum(c).alias(c) for c in ("year", "sameMonth", "threeYears")),
            F.sum("best").alias("partsBest"), F.sum("give").alias("partsGive"), F.collect_list(parts).alias("parts"),
        )
        give = 1 / (1 / F.col("partsGive") + 1 / size)
        best = (F.col("partsBest") / F.col("partsGive") + F.col("base") / size) * F.col("give")
        regions = above.withColumn("base", _own_forecast()).withColumn("give", give).withColumn("best", best)
    country = F.struct(*regions.columns)
    return regions.select(country.alias("country")).select(
        F.inline(_shared_out(F.col("country"), F.col("country")["best"], COUNTRY))
    )
