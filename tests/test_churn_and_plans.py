"""Seller churn by hand, distinct sellers in large groups, and joins that come after aggregation."""

import datetime as dt
import re
from monthcast.operators.reports import seller_churn
from monthcast.plans import runs


def test_seller_churn(spark):
    rows = [
        ("gone", dt.date(2014, 3, 1), 5), ("gone", dt.date(2015, 3, 9), -2), ("gone", dt.date(2015, 8, 1), 1),
        ("moved", dt.date(2015, 3, 1), 4), ("moved", dt.date(2017, 4, 1), 4),
        ("stays", dt.date(2015, 3, 1), 1), ("stays", dt.date(2017, 3, 31), 0),
        ("late", dt.date(2015, 6, 1), 1), ("late", dt.date(2017, 6, 10), 1),
        ("new", dt.date(2017, 5, 1), 9), (None, dt.date(2014, 3, 1), 5),
    ]
    sales = spark.createDataFrame(rows, "sellerID string, date date, quantity bigint")
    # The run date leaves June unfinished: the latest year is June 2016 to May 2017.
    found = {tuple(r) for r in seller_churn(sales, dt.date(2017, 6, 15)).collect()}
    assert found == {
        ("gone", 3, 2, 2015, 3, True), ("gone", 8, 1, 2015, 1, True), ("moved", 3, 1, 2015, 4, False),
        ("late", 6, 1, 2015, 1, True),
    }


def test_sales_are_aggregated_before_they_meet_the_catalogue(spark, sf0001):
    for job in (runs.top_products_per_month, runs.market_series_all_products, runs.orphan_sales, runs.brand_market_share, runs.all_brands_series):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().split("\n")
        plan = [line for line in plan if re.match(r"[ :+-]*[A-Z]\w+ ", line)]
        scan = next(i for i, line in enumerate(plan) if "pricePerUnit" in line and line.lstrip(" :+-").startswith("Relation"))
        depth = lambda line: len(line) - len(line.lstrip(" :+-"))
        above, level = [], depth(plan[scan])
        for line in reversed(plan[:scan]):
            if depth(line) < level:
                level = depth(line)
                above.append(line.lstrip(" :+-"))
        first = next(line for line in above if line.startswith(("Join", "Aggregate")))
        assert first.startswith("Aggregate"), (job.__name__, first)
