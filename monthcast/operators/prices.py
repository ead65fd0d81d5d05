"""Price histories: each sale beside its seller's last price, and a market's price index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.calendar import month_index
from monthcast.operators.measures import wide_sum


def price_changes(sales: DataFrame) -> DataFrame:
    """Parsed sales with the seller's last price for the product on an earlier day.

    Of several prices on that day the last delivered counts, then the lowest. One
    window over (seller, product) finds it: the maximum of (day, delivery, price
    turned round) over all days before the row's own. So the feed is shuffled once
    and never joined with itself, and same-day sales don't see each other.
    """
    price = F.col("pricePerUnit")
    finite = ~F.isnan(price) & (F.abs(price) != float("inf"))
    known = sales.where((F.col("quantity") > 0) & finite & F.col("productCode").isNotNull() & F.col("sellerID").isNotNull())
    earlier = Window.partitionBy("sellerID", "productCode").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.struct("date", "loadedAt", (-price).alias("price"))).over(earlier)
    found = known.select("productCode", "sellerID", "date", "pricePerUnit", last.alias("last")).select(
        "productCode", "sellerID", "date", "pricePerUnit", F.col("last.date").alias("previousDate"), (-F.col("last.price")).alias("previousPrice")
    )
    change = (price - F.col("previousPrice")) / F.when(F.col("previousPrice") != 0, F.col("previousPrice"))
    return found.withColumn("change", change)


def price_index(sales: DataFrame) -> DataFrame:
    """How prices move from month to month, each product compared only with itself; 100 in the first month.

    A month's step from the last one is the geometric mean of two price ratios: that
    of the earlier month's basket and that of its own. Sales are summed by product and
    month first; what is put in one order over all products is one row per month.
    """
    price, q = F.col("pricePerUnit"), F.col("quantity")
    known = sales.where((q > 0) & (price > 0) & (price < float("inf")) & F.col("productCode").isNotNull())
    monthly = known.groupBy("productCode", month_index("date").alias("m")).agg(
        wide_sum(q).cast("double").alias("q"), F.sum(q * price).alias("paid")
    )
    in_order = Window.orderBy("m")
    months = monthly.select("m").distinct().withColumn("lastMonth", F.lag("m").over(in_order))
    before = Window.partitionBy("productCode").orderBy("m")
    priced = monthly.withColumn("p", F.col("paid") / F.col("q")).withColumn("old", F.lag(F.struct("m", "q", "p")).over(before))
    both = priced.join(months, "m").withColumn("old", F.when(F.col("old.m") == F.col("lastMonth"), F.col("old")))
    basket = lambda units: F.sum(F.col("p") * F.col(units)) / F.sum(F.col("old.p") * F.col(units))
    matched = F.col("old").isNotNull()
    steps = both.select("m", F.when(matched, F.col("p")).alias("p"), "q", "old").groupBy("m").agg(
        F.count("old").alias("matchedProducts"),
        F.when(F.count("old") > 0, F.sqrt(basket("old.q") * basket("q"))).otherwise(1.0).alias("step"),
    )
    return steps.select(
        F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("monthNum"),
        "matchedProducts", (100 * F.product("step").over(in_order)).alias("priceIndex"),
    )
