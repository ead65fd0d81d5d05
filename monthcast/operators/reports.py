"""Analytical reports around the profiles: rankings, shares, returns, growth, lateness.

Each report aggregates before it joins or ranks, so the fact table is reduced
by a partial (map-side) aggregate before any shuffle, and rankings either use
a per-group ``row_number`` with a rank filter -- which Spark turns into a
``WindowGroupLimit`` before the exchange -- or a global ``orderBy().limit()``
that keeps only the top rows of each partition.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.calendar import month_index
from monthcast.functions.calendar import utc_day
from monthcast.functions.ranking import rank_desc, with_running_totals
from monthcast.operators.measures import as_long, wide_sum
from monthcast.operators.selection import dedup_by_key


def _ones(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _dense_months(grouped: DataFrame, entity_keys: list[str], entities: DataFrame, defaults: dict) -> DataFrame:
    spine = entities.select(*entity_keys).withColumn("monthNum", F.explode(F.sequence(F.lit(1), F.lit(12))))
    joined = spine.join(grouped, on=[*entity_keys, "monthNum"], how="left")
    return joined.select(
        *entity_keys, "monthNum", *[F.coalesce(F.col(c), v).alias(c) for c, v in defaults.items()]
    )


def seller_leaderboard(selected_sales: DataFrame, k: int) -> DataFrame:
    """Top ``k`` sellers by net units; ties by seller id, NULL last; ranks 1..k."""
    per_seller = selected_sales.groupBy("sellerID").agg(
        F.sum("quantity").alias("netUnits"),
        F.count(F.lit(1)).alias("transactionsCount"),
        F.count_distinct("productCode").alias("productsSold"),
    )
    order = [F.col("netUnits").desc(), F.col("sellerID").asc_nulls_last()]
    top = per_seller.orderBy(*order).limit(max(int(k), 0))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "sellerID", "netUnits", "transactionsCount", "productsSold",
    )


def top_products_per_month(scoped_sales: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Per month of the year, the ``k`` catalogue products with the most net units.

    Sales are added up per product before they meet the catalogue.
    """
    catalogue = products.select(F.col("id").alias("productCode")).distinct()
    per_product = scoped_sales.groupBy(F.month("date").alias("monthNum"), "productCode").agg(
        F.sum("quantity").alias("netUnits")
    )
    # An inner join: Spark would move a semi join below the aggregation.
    known = per_product.join(catalogue, "productCode")
    ranked = known.withColumn("rank", rank_desc(["monthNum"], "netUnits", "productCode")).where(
        F.col("rank") <= F.lit(int(k))
    )
    names = dedup_by_key(products).withColumnRenamed("id", "productCode")
    return ranked.join(names, on="productCode", how="left").select(
        "monthNum", "rank", "productCode", "name", "netUnits"
    )


def brand_catalogue(parsed_homologations_known: DataFrame) -> DataFrame:
    """Distinct vehicles (brand lower-cased) with approvals, known products, unknown codes.

    Input: parsed approvals with a boolean ``_known`` (code is a catalogue id).
    """
    v = F.col("vehicle")
    return parsed_homologations_known.groupBy(
        F.lower(v["brand"]).alias("brand"), v["group"].alias("group"), v["model"].alias("model"),
        v["modelCode"].alias("modelCode"),
    ).agg(
        F.count(F.lit(1)).alias("approvals"),
        F.count_distinct(F.when(F.col("_known"), F.col("productCode"))).alias("products"),
        F.count_distinct(F.when(~F.col("_known"), F.col("productCode"))).alias("unknownCodes"),
    )


def brand_overlap(product_brands: DataFrame) -> DataFrame:
    """Products shared by each pair of brands (brandA < brandB), plus each brand alone.

    ``product_brands`` holds distinct (productCode, brand) pairs. Products are
    first grouped by their whole brand set, so pairs are expanded once per
    distinct set (weighted by its product count), not once per product.
    """
    sets = product_brands.groupBy("productCode").agg(F.array_sort(F.collect_set("brand")).alias("brands"))
    weighted = sets.groupBy("brands").agg(F.count(F.lit(1)).alias("_products"))
    pairs = weighted.select(
        "_products",
        F.explode(
            F.flatten(
                F.transform(
                    "brands",
                    lambda a: F.transform(
                        F.filter("brands", lambda b: b >= a), lambda b: F.struct(a.alias("brandA"), b.alias("brandB"))
                    ),
                )
            )
        ).alias("_p"),
    )
    return pairs.groupBy(F.col("_p.brandA").alias("brandA"), F.col("_p.brandB").alias("brandB")).agg(
        F.sum("_products").cast("bigint").alias("sharedProducts")
    )


def monthly_returns(scoped_sales: DataFrame) -> DataFrame:
    """Per product and month of the year: rows, returns, returned units, zeros, return share."""
    q = F.col("quantity")
    grouped = scoped_sales.where(F.col("productCode").isNotNull()).groupBy(
        "productCode", F.month("date").alias("monthNum")
    ).agg(
        F.count(F.lit(1)).alias("transactionsCount"),
        _ones(q < 0).alias("returnCount"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0).cast("bigint")).alias("returnedUnits"),
        _ones(q == 0).alias("zeroCount"),
    )
    return grouped.withColumn("returnShare", F.col("returnCount") / F.col("transactionsCount"))


def seller_share(selected_sales: DataFrame) -> DataFrame:
    """Each seller's share of a product's monthly net units (NULL when the total is 0)."""
    facts = selected_sales.withColumn("monthNum", F.month("date"))
    per_seller = facts.groupBy("productCode", "monthNum", "sellerID").agg(F.sum("quantity").alias("sellerTotal"))
    per_product = per_seller.groupBy("productCode", "monthNum").agg(F.sum("sellerTotal").alias("productTotal"))
    joined = per_seller.join(per_product, on=["productCode", "monthNum"])
    return joined.select(
        "productCode", "monthNum", "sellerID", "sellerTotal", "productTotal",
        F.when(F.col("productTotal") != 0, F.col("sellerTotal") / F.col("productTotal")).alias("share"),
    )


def year_over_year(selected_sales: DataFrame) -> DataFrame:
    """Net units per product and calendar month next to the same month a year earlier."""
    monthly = selected_sales.groupBy(
        "productCode", F.year("date").alias("year"), F.month("date").alias("monthNum")
    ).agg(F.sum("quantity").alias("totalSales"))
    earlier = monthly.select(
        "productCode", (F.col("year") + 1).alias("year"), "monthNum", F.col("totalSales").alias("previousTotal")
    )
    joined = monthly.join(earlier, on=["productCode", "year", "monthNum"], how="left")
    prev = F.coalesce(F.col("previousTotal"), F.lit(0).cast("bigint"))
    return joined.select(
        "productCode", "year", "monthNum", "totalSales", prev.alias("previousTotal"),
        F.when(prev != 0, (F.col("totalSales") - prev) / prev).alias("growth"),
    )


def late_sales(parsed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per calendar month of sale: rows, rows delivered more than N days late, their units."""
    delay = F.datediff(utc_day("loadedAt"), F.col("date"))
    late = delay > F.lit(int(late_after_days))
    grouped = parsed.groupBy(F.year("date").alias("year"), F.month("date").alias("monthNum")).agg(
        F.count(F.lit(1)).alias("rowsTotal"),
        _ones(late).alias("lateRows"),
        F.coalesce(F.sum(F.when(late, F.col("quantity"))), F.lit(0).cast("bigint")).alias("lateUnits"),
        F.max(delay).alias("maxDelayDays"),
    )
    return grouped.withColumn("lateShare", F.col("lateRows") / F.col("rowsTotal"))


def quantity_outliers(facts: DataFrame, mad_factor: float = 10.0, flat_tolerance: float = 50.0) -> DataFrame:
    """Sale rows far from their product's median quantity (robust z-score on the MAD).

    Medians are exact. They come from each product's quantity histogram
    (distinct quantity -> row count), which a partial aggregation builds
    map-side and which is small however many rows a product has; the median
    and the median absolute deviation are weighted percentiles over it. Whether a
    row is an outlier follows from its product and quantity, so the histogram
    decides, and sales only meet the few quantities that are outliers.
    """
    hist = facts.groupBy("productCode", "quantity").agg(F.count(F.lit(1)).alias("_rows"))
    med = hist.groupBy("productCode").agg(F.percentile("quantity", 0.5, F.col("_rows")).alias("median"))
    dev = hist.join(med, "productCode").select(
        "productCode", F.abs(F.col("quantity") - F.col("median")).alias("_dev"), "_rows", "median"
    )
    mad = dev.groupBy("productCode", "median").agg(F.percentile("_dev", 0.5, F.col("_rows")).alias("mad"))
    scored = hist.join(mad, "productCode")
    distance = F.abs(F.col("quantity") - F.col("median"))
    outlier = ((F.col("mad") > 0) & (distance > F.lit(mad_factor) * F.col("mad"))) | (
        (F.col("mad") == 0) & (distance > F.lit(flat_tolerance))
    )
    unusual = scored.where(outlier).select("productCode", "quantity", "median", "mad")
    return facts.join(unusual, ["productCode", "quantity"]).select(
        "productCode", "date", "sellerID", "nutsCode", "quantity", "median", "mad"
    )


def seasonality(series: DataFrame) -> DataFrame:
    """Each month's share of the product's twelve-month net units."""
    year_total = F.sum("totalSales").over(Window.partitionBy("id"))
    shaped = series.select("id", "monthNum", "totalSales", year_total.alias("yearTotal"))
    return shaped.withColumn(
        "share", F.when(F.col("yearTotal") != 0, F.col("totalSales") / F.col("yearTotal"))
    )


def region_rollup(selected_sales: DataFrame, min_level: int = 2, max_level: int = 5) -> DataFrame:
    """Totals per product, month and every region-code prefix of length 2..5.

    Sales are aggregated to (product, month, region code) first; only those
    rows are expanded into their prefixes and aggregated again.
    """
    code = F.regexp_replace(F.upper("nutsCode"), r"[ \t\r\n\f\x0B]+\z", "")
    by_code = selected_sales.groupBy(
        F.col("productCode").alias("id"), F.month("date").alias("monthNum"), code.alias("_code")
    ).agg(F.sum("quantity").alias("totalSales"), F.count(F.lit(1)).alias("transactionsCount"))
    length = F.length("_code")
    levels = F.when(
        length >= min_level, F.sequence(F.lit(min_level), F.least(F.lit(max_level), length))
    ).otherwise(F.array().cast("array<int>"))
    expanded = by_code.select("*", F.explode(levels).alias("level")).withColumn(
        "regionPrefix", F.col("_code").substr(F.lit(1), F.col("level"))
    )
    return expanded.groupBy("id", "monthNum", "level", "regionPrefix").agg(
        F.sum("totalSales").alias("totalSales"), F.sum("transactionsCount").alias("transactionsCount")
    )


def brand_monthly_summary(selected_sales: DataFrame) -> DataFrame:
    """Twelve rows: the brand's net units, rows, products sold and sellers per month."""
    grouped = selected_sales.groupBy(F.month("date").alias("monthNum")).agg(
        F.sum("quantity").alias("totalSales"),
        F.count(F.lit(1)).alias("transactionsCount"),
        F.count_distinct("productCode").alias("productsSold"),
        F.count_distinct("sellerID").alias("sellers"),
    )
    months = selected_sales.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("monthNum"))
    zero = F.lit(0).cast("bigint")
    return months.join(grouped, on="monthNum", how="left").select(
        "monthNum",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("totalSales", "transactionsCount", "productsSold", "sellers")],
    )


def model_series(model_products: DataFrame, selected_sales: DataFrame) -> DataFrame:
    """Dense monthly totals per vehicle model through its approved products.

    ``model_products`` holds distinct (model, productCode) pairs. Sales are
    reduced to (product, month) totals before they meet the models.
    """
    per_product = selected_sales.groupBy("productCode", F.month("date").alias("monthNum")).agg(
        F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_rows")
    )
    attributed = model_products.join(per_product, on="productCode")
    grouped = attributed.groupBy("model", "monthNum").agg(
        F.sum("_units").alias("totalSales"),
        F.sum("_rows").alias("transactionsCount"),
        F.count_distinct("productCode").alias("productsSold"),
    )
    zero = F.lit(0).cast("bigint")
    return _dense_months(
        grouped, ["model"], model_products.select("model").distinct(),
        {"totalSales": zero, "transactionsCount": zero, "productsSold": zero},
    )



def price_profile(facts: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Unit prices per product and month of the year, from rows with a finite price.

    The profile job never uses price; this report shows what units sold for:
    smallest, largest and mean unit price over priced rows, an approximate
    median (a price of the group whose rank is within n / ``accuracy`` of the
    middle; exact below ``accuracy`` rows), and the unit-weighted price over
    rows with a positive quantity (NULL when there are none). The median
    sketch keeps O(accuracy) values per group however many distinct prices a
    hot product has.
    """
    price = F.col("pricePerUnit")
    finite = ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    priced = facts.where(finite)
    q = F.col("quantity")
    positive = q > 0
    return priced.groupBy("productCode", "monthNum").agg(
        F.count(F.lit(1)).alias("pricedRows"),
        F.min(price).alias("minPrice"),
        F.max(price).alias("maxPrice"),
        F.avg(price).alias("meanPrice"),
        F.percentile_approx(price, 0.5, accuracy).alias("approxMedianPrice"),
        (F.sum(F.when(positive, price * q.cast("double"))) / F.sum(F.when(positive, q.cast("double")))).alias(
            "unitWeightedPrice"
        ),
    )


def brand_market_share(sales: DataFrame, products: DataFrame, brand_products: DataFrame) -> DataFrame:
    """A brand's share of catalogue net units per country market and month of the year.

    ``products`` is the catalogue, ``brand_products`` the brand's selected
    products. Parsed sales are added up per product, country and month; only
    these sums are joined, and marked as the brand's or not.
    """
    keys = [F.upper(F.substring("nutsCode", 1, 2)).alias("country"), F.month("date").alias("monthNum")]
    per_product = sales.where(F.length("nutsCode") >= 2).groupBy("productCode", *keys).agg(F.sum("quantity").alias("_units"))
    marked = per_product.join(products.select(F.col("id").alias("productCode")).distinct(), "productCode").join(
        brand_products.select(F.col("id").alias("productCode"), F.lit(True).alias("_brand")), "productCode", "left"
    )
    q = F.col("_units")
    grouped = marked.groupBy("country", "monthNum").agg(
        F.coalesce(F.sum(F.when(F.col("_brand"), q)), F.lit(0).cast("bigint")).alias("brandUnits"),
        F.sum(q).alias("allUnits"),
    )
    return grouped.withColumn(
        "share", F.when(F.col("allUnits") != 0, F.col("brandUnits") / F.col("allUnits"))
    )


def seller_churn(scoped_sales: DataFrame, run_date: dt.date) -> DataFrame:
    """Sellers active in a month of the year before, but not in the latest year.

    The latest year is the twelve whole calendar months up to the run date, so
    an unfinished month never counts as a stop. Sales are added up per seller
    and month first; whether a seller stopped entirely shows in its own twelve
    rows.
    """
    next_day = run_date + dt.timedelta(days=1)
    end = next_day.year * 12 + next_day.month - 2
    m, earlier = F.col("m"), F.col("m") <= end - 12
    monthly = scoped_sales.where(F.col("sellerID").isNotNull()).groupBy("sellerID", month_index("date").alias("m")).agg(
        F.sum("quantity").alias("units")
    )
    named = monthly.where(m <= end).groupBy("sellerID", (m % 12 + 1).cast("int").alias("monthNum")).agg(
        F.count(F.when(earlier, 1)).alias("activeYears"),
        F.max(F.when(earlier, F.floor(m / 12))).cast("int").alias("lastYear"),
        F.sum(F.when(earlier, F.col("units"))).alias("earlierUnits"),
        F.max(~earlier).alias("_latest"),
    )
    stopped = named.withColumn("stoppedEntirely", ~F.max("_latest").over(Window.partitionBy("sellerID")))
    return stopped.where(~F.col("_latest")).drop("_latest")


def product_abc_classes(products: DataFrame, selected_sales: DataFrame) -> DataFrame:
    """Products by rank of net units, in classes A, B and C by the share sold before them.

    A product is A while those ranked above it hold less than 80% of all units
    sold, then B up to 95%, else C; without net units it is always C. Products
    that never sold are ranked too, ties by id.
    """
    sold = selected_sales.groupBy(F.col("productCode").alias("id")).agg(as_long(wide_sum(F.col("quantity"))).alias("netUnits"))
    units = products.join(sold, "id", "left").select("id", "name", F.coalesce("netUnits", F.lit(0)).alias("netUnits"))
    net = F.greatest("netUnits", F.lit(0)).cast("decimal(28,0)")
    ranked = with_running_totals(
        units.withColumn("_net", net), [F.col("netUnits").desc(), F.col("id").asc()], "_net"
    )
    before = F.col("_before")
    less_than = lambda percent: before * 100 < F.col("_total") * percent
    positive = F.col("netUnits") > 0
    return ranked.select(
        "id", "name", "netUnits", F.col("_rank").cast("int").alias("rank"),
        F.when(positive, (before + F.col("_net")).cast("double") / F.col("_total").cast("double")).alias("cumulativeShare"),
        F.when(positive & less_than(80), "A").when(positive & less_than(95), "B").otherwise("C").alias("abcClass"),
    )


#: Pairs of products that one task counts, about.
PAIRS_OF_TASK = 2_000_000
#: A product's pairs are counted in this many shares, so that a common product doesn't leave them all to one task.
PAIR_SHARES = 16


def products_sold_together(scoped_sales: DataFrame, min_baskets: int) -> DataFrame:
    """Pairs of products found in at least ``min_baskets`` baskets, with confidence and lift.

    A basket is what one seller sold on one day, returns aside. Only products in
    enough baskets can form such a pair, so the others go before the baskets
    meet themselves. Pairs grow with the square of a basket, so the number of tasks
    that count them follows the pairs, not the sales.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    basket = ["sellerID", "date"]
    items = (
        scoped_sales.where((F.col("quantity") > 0) & F.col("sellerID").isNotNull() & F.col("productCode").isNotNull())
        .select(*basket, "productCode").distinct().checkpoint()
    )
    baskets = items.select(*basket).distinct().agg(F.count(F.lit(1)).alias("_all"))
    frequent = items.groupBy("productCode").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_baskets)
    usable = items.join(frequent.select("productCode"), "productCode", "left_semi")
    size = F.col("_size").cast("double")
    expected = usable.groupBy(*basket).agg(F.count(F.lit(1)).alias("_size")).agg(F.sum(size * (size - 1) / 2)).first()[0] or 0.0
    tasks = max(items.sparkSession.sparkContext.defaultParallelism, math.ceil(expected / PAIRS_OF_TASK))
    share = F.pmod(F.hash("productCode"), F.lit(PAIR_SHARES)).alias("_share")
    others = usable.groupBy(*basket, share).agg(F.collect_list("productCode").alias("_others"))
    pairs = (
        usable.withColumnRenamed("productCode", "productA").join(others, basket)
        .select("productA", "_share", F.filter("_others", lambda code: code > F.col("productA")).alias("_others"))
        .where(F.size("_others") > 0)
        .repartition(tasks, "productA", "_share")
        .select("productA", "_share", F.explode("_others").alias("productB"))
        .groupBy("productA", "_share", "productB").agg(F.count(F.lit(1)).alias("sharedBaskets"))
        .where(F.col("sharedBaskets") >= min_baskets)
    )
    in_a = frequent.select(F.col("productCode").alias("productA"), F.col("_n").alias("_a"))
    in_b = frequent.select(F.col("productCode").alias("productB"), F.col("_n").alias("_b"))
    shared, a, b = (F.col(c).cast("double") for c in ("sharedBaskets", "_a", "_b"))
    return pairs.join(in_a, "productA").join(in_b, "productB").select(
        "productA", "productB", "sharedBaskets",
        (shared / a).alias("confidenceAB"),
        (shared / b).alias("confidenceBA"),
        (shared * baskets.scalar().cast("double") / (a * b)).alias("lift"),
    )
