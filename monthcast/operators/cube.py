"""Sales broken down by country, vehicle brand and month of the year, with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.operators.measures import as_long, wide_sum

OUTPUT = ["country", "brand", "monthNum", "allCountries", "allBrands", "allMonths", "totalSales", "transactionsCount", "productsSold"]


def sales_cube(sales: DataFrame, brand_products: DataFrame) -> DataFrame:
    """One row for each combination and subtotal; flags tell a subtotal from a NULL country or brand.

    The feed is summed by country, product and month first, so what the grouping sets
    multiply is small. A product of several brands counts under each; where brands are not
    broken down it counts once, so those subtotals come from the sums before brands join.
    """
    country = F.when(F.length("nutsCode") >= 2, F.upper(F.substring("nutsCode", 1, 2)))
    summed = sales.groupBy(country.alias("country"), "productCode", F.month("date").alias("monthNum")).agg(
        wide_sum(F.col("quantity")).alias("units"), F.count(F.lit(1)).alias("n")
    )
    measured = (
        as_long(F.sum("units")).alias("totalSales"), F.sum("n").alias("transactionsCount"), F.count_distinct("productCode").alias("productsSold"),
    )
    whole = lambda column: (F.grouping(column) == 1)
    flags = whole("country").alias("allCountries"), whole("monthNum").alias("allMonths")
    no_brand: Column = F.lit(None).cast("string")
    every = summed.cube("country", "monthNum").agg(*flags, *measured).withColumns({"brand": no_brand, "allBrands": F.lit(True)})
    branded = summed.join(brand_products.select("brand", F.col("id").alias("productCode")), "productCode", "left")
    sets = [["country", "brand", "monthNum"], ["country", "brand"], ["brand", "monthNum"], ["brand"]]
    split = branded.groupingSets([[F.col(c) for c in s] for s in sets], "country", "brand", "monthNum").agg(*flags, *measured)
    return every.select(*OUTPUT).unionByName(split.withColumn("allBrands", F.lit(False)).select(*OUTPUT))
