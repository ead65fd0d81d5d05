"""Variants of the profile job: other scopes, all brands, per country, calendar months, run diffs.

None of them loops over brands, countries or dates on the driver. Each is
one plan in which the varying parameter becomes a grouping key: the
statistics are computed once per (key, product, month) and the dense spine is
built per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.calendar import month_end, month_index, month_name
from monthcast.operators.ingest import load_products, parsed_homologations, parsed_sales
from monthcast.operators.measures import (
    merge_partials,
    monthly_facts,
    monthly_stats,
    seller_partials,
    stats_from_partials,
    with_month,
)
from monthcast.operators.selection import dedup_by_key, filter_as_of, filter_market
from monthcast.operators.series import SERIES_COLUMNS, month_spine, zero_fill
from monthcast.plans.profile_job import (
    ProfileInputs,
    raw_cutoff_prefilter,
    selected_products,
    selected_sales,
)

# Length of the country part of a region code.
COUNTRY_PREFIX_LENGTH = 2


def market_series_all_products(inputs: ProfileInputs, market: str, run_date: dt.date, top_n: int) -> DataFrame:
    """Dense profiles of every catalogue product in a market, no brand filter."""
    catalogue = dedup_by_key(load_products(inputs.products))
    scoped = filter_as_of(filter_market(parsed_sales(raw_cutoff_prefilter(inputs.sales, run_date)), market), run_date)
    # Codes outside the catalogue drop out when the statistics meet the spine.
    stats = monthly_stats(monthly_facts(scoped), top_n)
    return zero_fill(month_spine(catalogue), stats).select(*SERIES_COLUMNS)


def brand_products(inputs: ProfileInputs) -> DataFrame:
    """Distinct (lower-cased brand, catalogue product id) of the parsed approvals."""
    approved = parsed_homologations(inputs.homologations).select(
        F.lower(F.col("vehicle.brand")).alias("brand"), F.col("productCode").alias("id")
    )
    return approved.distinct().join(load_products(inputs.products).select("id"), "id", "left_semi")


def all_brands_series(inputs: ProfileInputs, market: str, run_date: dt.date, top_n: int) -> DataFrame:
    """Profiles for every brand among the approvals, prefixed with the lower-cased brand.

    A product's statistics do not depend on the brand, so they are computed
    once per product and shared by all of its brands; only then do they meet the
    approvals.
    """
    catalogue = dedup_by_key(load_products(inputs.products))
    brand_products = (
        parsed_homologations(inputs.homologations)
        .select(F.lower(F.col("vehicle.brand")).alias("brand"), F.col("productCode").alias("id"))
        .distinct()
        .join(catalogue, on="id")
    )
    scoped = filter_as_of(filter_market(parsed_sales(raw_cutoff_prefilter(inputs.sales, run_date)), market), run_date)
    stats = monthly_stats(monthly_facts(scoped), top_n)
    spine = month_spine(brand_products.select("brand", "id", "name"))
    return zero_fill(spine, stats).select("brand", *SERIES_COLUMNS)


def brand_series_by_country(inputs: ProfileInputs, brand: str, run_date: dt.date, top_n: int) -> DataFrame:
    """A brand's profiles per country market (first two characters of the region code)."""
    products = selected_products(inputs, brand)
    country = F.upper(F.substring("nutsCode", 1, COUNTRY_PREFIX_LENGTH))
    long_enough = F.length("nutsCode") >= COUNTRY_PREFIX_LENGTH
    countries = (
        parsed_sales(inputs.sales).where(long_enough).select(country.alias("country")).distinct()
    )
    facts = with_month(
        selected_sales(inputs, products, "", run_date).where(long_enough).withColumn("country", country)
    )
    stats = monthly_stats(facts, top_n, keys=["country", "productCode", "monthNum"])
    # The country set is tiny and bounded (two-character codes); a scalar
    # subquery hands it to every row as one array value.
    country_list = countries.agg(F.array_sort(F.collect_set("country"))).scalar()
    return zero_fill(month_spine(products), stats, every=("country", country_list)).select("country", *SERIES_COLUMNS)


def year_month_series(
    inputs: ProfileInputs, brand: str, market: str, start: dt.date, run_date: dt.date, top_n: int
) -> DataFrame:
    """Dense profiles by calendar month from ``start``'s month through ``run_date``'s month."""
    if start > run_date:
        raise ValueError("start must be on or before the run date")
    products = selected_products(inputs, brand)
    first_day = start.replace(day=1)
    sales = selected_sales(inputs, products, market, run_date).where(F.col("date") >= F.lit(first_day))
    facts = sales.withColumn("year", F.year("date")).withColumn("monthNum", F.month("date"))
    stats = monthly_stats(facts, top_n, keys=["productCode", "year", "monthNum"])
    lo = start.year * 12 + start.month - 1
    hi = run_date.year * 12 + run_date.month - 1
    spine = (
        products.withColumn("_m", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
        .withColumn("year", F.floor(F.col("_m") / 12).cast("int"))
        .withColumn("monthNum", (F.col("_m") % 12 + 1).cast("int"))
        .withColumn("month", month_name("monthNum"))
        .drop("_m")
    )
    return zero_fill(
        spine, stats, keys=("id", "year", "monthNum"), stat_keys=("productCode", "year", "monthNum")
    ).select("id", "name", "year", "monthNum", *SERIES_COLUMNS[3:])


def series_run_diff(
    inputs: ProfileInputs, brand: str, market: str, top_n: int, before: dt.date, after: dt.date
) -> DataFrame:
    """Product-months whose profile changed between two run dates.

    One scan serves both cutoffs: sales are reduced to per-seller partials
    split by whether they fall on or before the earlier date; early partials
    count in both runs, late ones only in the second, so only the partials --
    never raw sales -- are duplicated.
    """
    if before >= after:
        raise ValueError("the first run date must be before the second")
    products = selected_products(inputs, brand)
    sales = selected_sales(inputs, products, market, after)
    facts = with_month(sales.withColumn("_early", F.col("date") <= F.lit(before)))
    partials = seller_partials(facts, ["productCode", "monthNum", "_early"])
    runs = F.when(F.col("_early"), F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(2)))
    per_run = merge_partials(partials.withColumn("run", F.explode(runs)), ["run", "productCode", "monthNum"])
    stats = stats_from_partials(per_run, top_n, keys=["run", "productCode", "monthNum"])
    spine = month_spine(products).withColumn("run", F.explode(F.array(F.lit(1), F.lit(2))))
    dense = zero_fill(spine, stats, keys=("run", "id", "monthNum"), stat_keys=("run", "productCode", "monthNum"))
    cols = ["transactionsCount", "totalSales", "minSale", "maxSale", "topSellers"]
    pivot = dense.groupBy("id", "monthNum").agg(
        *[F.max(F.when(F.col("run") == 1, F.col(c))).alias(f"{c}_1") for c in cols if c != "topSellers"],
        *[F.max(F.when(F.col("run") == 2, F.col(c))).alias(f"{c}_2") for c in cols if c != "topSellers"],
        F.first(F.when(F.col("run") == 1, F.col("topSellers")), ignorenulls=True).alias("topSellers_1"),
        F.first(F.when(F.col("run") == 2, F.col("topSellers")), ignorenulls=True).alias("topSellers_2"),
    )
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(f"{c}_1").eqNullSafe(F.col(f"{c}_2"))
    return pivot.where(changed).select(
        "id", "monthNum",
        F.col("transactionsCount_1").alias("countBefore"), F.col("transactionsCount_2").alias("countAfter"),
        F.col("totalSales_1").alias("totalBefore"), F.col("totalSales_2").alias("totalAfter"),
        (~F.col("topSellers_1").eqNullSafe(F.col("topSellers_2"))).alias("sellersChanged"),
    )


def _changes_from(bucket: Column, first: int, last: int) -> Column:
    """Month ends from ``bucket`` to ``last`` at which a profile row of ``monthNum`` can change.

    These are the first run date and the ends of later months of that name.
    """
    named = F.lit(first + 1) + F.pmod(F.col("monthNum") - 1 - F.lit(first + 1), F.lit(12))
    later = F.when(named <= last, F.sequence(named, F.lit(last), F.lit(12))).otherwise(F.array().cast("array<int>"))
    return F.filter(F.concat(F.array(F.lit(first)), later), lambda run: run >= bucket)


def series_history(
    inputs: ProfileInputs, brand: str, market: str, top_n: int, start: dt.date, end: dt.date
) -> DataFrame:
    """A brand's profiles at every month end from ``start``'s month to ``end``'s, as versions.

    A version is a row of the dense profiles with the first and last run date at
    which it held. A month of the year changes only when a month of that name
    ends, so each per-seller partial counts at one run date a year, and no
    profile is computed for every run date.
    """
    first, last = (d.year * 12 + d.month - 1 for d in (start, end))
    if first > last:
        raise ValueError("the first month must not be after the last")
    products = selected_products(inputs, brand)
    last_day = dt.date((last + 1) // 12, (last + 1) % 12 + 1, 1) - dt.timedelta(days=1)
    facts = with_month(selected_sales(inputs, products, market, last_day)).withColumn(
        "_from", F.greatest(month_index("date"), F.lit(first))
    )
    keys = ["productCode", "_run", "monthNum"]
    partials = seller_partials(facts, ["productCode", "_from", "monthNum"])
    per_run = merge_partials(partials.withColumn("_run", F.explode(_changes_from(F.col("_from"), first, last))), keys)
    spine = month_spine(products).withColumn("_run", F.explode(_changes_from(F.lit(first), first, last)))
    dense = zero_fill(spine, stats_from_partials(per_run, top_n, keys), keys=("id", "_run", "monthNum"), stat_keys=keys)
    by_run = Window.partitionBy("id", "monthNum").orderBy("_run")
    count = F.col("transactionsCount")
    versions = dense.withColumn("_before", F.lag(count).over(by_run)).where(F.col("_before").isNull() | (F.col("_before") != count))
    until = F.coalesce(F.lead("_run").over(by_run) - 1, F.lit(last))
    return versions.select(
        *SERIES_COLUMNS[:3], month_end(F.col("_run")).alias("validFrom"), month_end(until).alias("validTo"), *SERIES_COLUMNS[3:]
    )
