"""What recent sale months will reach once their late deliveries are in.

Older months show how sales grow with age, in months since the sale: from all months
that were seen at both ages, the later total over the earlier one. A recent month is
then multiplied by the growth of all ages it has yet to reach.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.calendar import month_index, utc_day
from monthcast.operators.measures import as_long, wide_sum


def expected_units(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Units per sale month, delivered so far and expected in the end.

    ``sales`` holds what was delivered before ``cutoff``, the first of a month. Sales
    are summed by month and age first, so all further work grows with the calendar.
    """
    if cutoff.day != 1:
        raise ValueError("the cutoff must be the first of a month")
    newest = cutoff.year * 12 + cutoff.month - 2
    m = month_index("date")
    age = F.greatest(month_index(utc_day("loadedAt")) - m, F.lit(0))
    arrived = sales.where(F.col("date") < F.lit(cutoff)).groupBy(m.alias("m"), age.alias("age")).agg(wide_sum(F.col("quantity")).alias("units"))
    ages = arrived.select("m").distinct().withColumn("age", F.explode(F.sequence(F.lit(0), newest - F.col("m"))))
    so_far = Window.partitionBy("m").orderBy("age")
    totals = (
        ages.join(arrived, ["m", "age"], "left")
        .select("m", "age", F.coalesce(F.sum("units").over(so_far), F.lit(0)).alias("total"))
        .withColumn("later", F.lead("total").over(so_far))
    )
    seen_later = totals.where(F.col("later").isNotNull()).groupBy("age").agg(F.sum("total").alias("total"), F.sum("later").alias("later"))
    growth = F.when((F.col("total") > 0) & (F.col("later") > 0), F.col("later").cast("double") / F.col("total").cast("double")).otherwise(1.0)
    to_come = seen_later.select("age", F.product(growth).over(Window.orderBy(F.desc("age"))).alias("growth"))
    now = totals.where(F.col("age") == newest - F.col("m")).join(to_come, "age", "left")
    return now.select(
        F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("monthNum"),
        as_long(F.col("total")).alias("deliveredUnits"), (F.col("total").cast("double") * F.coalesce("growth", F.lit(1.0))).alias("expectedUnits"),
    )
