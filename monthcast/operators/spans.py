"""How long products sell: unbroken runs of months, and whole lifetimes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.calendar import month_index
from monthcast.operators.measures import as_long, wide_sum


def selling_streaks(sales: DataFrame) -> DataFrame:
    """Per product, its runs of calendar months with a sale above zero, and the pause before each.

    Sales are summed by month before anything is ordered. Within a product, a month's
    number less its place among the selling months is the same for a whole run.
    """
    months = (
        sales.where(F.col("productCode").isNotNull())
        .groupBy("productCode", month_index("date").alias("m"))
        .agg(as_long(wide_sum(F.col("quantity"))).alias("units"), F.max("quantity").alias("largest"))
        .where("largest > 0")
    )
    by_month = Window.partitionBy("productCode").orderBy("m")
    runs = months.withColumn("run", F.col("m") - F.row_number().over(by_month)).groupBy("productCode", "run").agg(
        F.min("m").alias("first"), F.max("m").alias("last"), as_long(wide_sum(F.col("units"))).alias("units")
    )
    day = lambda m: F.make_date(F.floor(m / 12).cast("int"), (m % 12 + 1).cast("int"), F.lit(1))
    before = F.lag("last").over(Window.partitionBy("productCode").orderBy("first"))
    return runs.select(
        "productCode", day(F.col("first")).alias("firstMonth"), day(F.col("last")).alias("lastMonth"),
        (F.col("last") - F.col("first") + 1).cast("int").alias("months"), "units", (F.col("first") - before - 1).cast("int").alias("gapBefore"),
    )


def product_lifetimes(sales: DataFrame, brand_products: DataFrame, run_date: dt.date, silence: int) -> DataFrame:
    """Per brand and lifetime in months: products at risk, those that ended, and the share that lives longer.

    Products that sold in the last ``silence`` months may go on selling, so they count
    as at risk up to their present age and never as ended. A product's dates don't
    depend on the brand, so they are found once and then shared by all its brands.
    """
    end = run_date.year * 12 + run_date.month - 1
    m = month_index("date")
    lives = sales.where(F.col("quantity") > 0).groupBy(F.col("productCode").alias("id")).agg(F.min(m).alias("first"), F.max(m).alias("last"))
    aged = lives.select("id", (F.col("last") - F.col("first") + 1).cast("int").alias("months"), (end - F.col("last") > silence).alias("over"))
    counts = brand_products.select("brand", "id").join(aged, "id").groupBy("brand", "months").agg(
        F.count(F.lit(1)).alias("products"), F.count_if("over").alias("ended")
    )
    longer = Window.partitionBy("brand").orderBy(F.desc("months"))
    at_risk = counts.withColumn("atRisk", F.sum("products").over(longer))
    survival = F.product(1 - F.col("ended") / F.col("atRisk")).over(Window.partitionBy("brand").orderBy("months"))
    return at_risk.select("brand", "months", "atRisk", "ended", survival.alias("survival"))
