"""Sales of a busy product must not all end in one task."""

import datetime as dt
import re

from pyspark.sql import functions as F

from monthcast.operators import reports
from monthcast.operators.selection import sales_of_interest


def _setting(spark, key, value):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    return lambda: spark.conf.set(key, before)


def test_sales_of_one_product_are_grouped_by_several_tasks(spark):
    undo = [_setting(spark, k, v) for k, v in
            (("spark.sql.autoBroadcastJoinThreshold", "-1"), ("spark.sql.adaptive.enabled", "false"))]
    try:
        sales = spark.range(200).select(
            F.lit("P1").alias("productCode"), F.col("id").cast("string").alias("sellerID"), F.lit("IT1").alias("nutsCode"),
            F.lit(dt.date(2017, 1, 5)).alias("date"),
        )
        products = spark.range(1).select(F.lit("P1").alias("id"), F.lit("a").alias("name"))
        chosen = sales_of_interest(sales, products, "it", dt.date(2017, 6, 30))
        groups = chosen.groupBy("productCode", "sellerID").count().withColumn("task", F.spark_partition_id())
        assert chosen.columns == sales.columns
        assert groups.count() == 200
        assert groups.select("task").distinct().count() > 1
    finally:
        for restore in undo:
            restore()


def test_tasks_that_count_product_pairs_follow_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(reports, "PAIRS_OF_TASK", 10)
    days = [dt.date(2017, 1, d) for d in (1, 2, 3)]
    rows = [("S", day, f"P{n:02d}", 1) for day in days[:2] for n in range(20)] + [("T", days[2], "P00", 1), ("T", days[2], "P01", 1)]
    found = reports.products_sold_together(spark.createDataFrame(rows, "sellerID string, date date, productCode string, quantity bigint"), 2)
    shared = {(r["productA"], r["productB"]): r["sharedBaskets"] for r in found.collect()}
    assert shared == {(f"P{a:02d}", f"P{b:02d}"): 3 if (a, b) == (0, 1) else 2 for a in range(20) for b in range(a + 1, 20)}
    # 190 pairs on each of two days and one more on the third.
    assert re.search(r"RepartitionByExpression \[productA#\d+, _share#\d+\], 39", found._jdf.queryExecution().optimizedPlan().toString())
