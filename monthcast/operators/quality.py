"""Data-quality reports on the raw inputs: parse failures, repeats and orphans.

Counts come from single conditional aggregations per table; membership in the
catalogue is a join against the distinct catalogue ids (a broadcast when
Spark's runtime statistics say it is small, a shuffled join otherwise).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.parsing import split_vehicle
from monthcast.operators.ingest import (
    homologation_parse_errors,
    load_homologations,
    load_sales,
    parsed_homologations,
    sales_with_reason,
)
from monthcast.operators.measures import as_long, wide_sum
from monthcast.operators.selection import dedup_by_key, market_predicate
from monthcast.sources.tables import RAW_SALES_COLUMNS


def mark_known(df: DataFrame, products: DataFrame, code: str = "productCode", flag: str = "_known") -> DataFrame:
    """Add boolean ``flag``: the row's code equals some catalogue id exactly."""
    ids = products.select(F.col("id").alias("_id")).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(ids, df[code] == F.col("_id"), "left")
    return joined.withColumn(flag, F.col("_hit").isNotNull()).drop("_id", "_hit")


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _unpivot(counts: DataFrame, table: str, issues: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(i).alias("issue"), F.col(i).cast("bigint").alias("rowCount")) for i in issues]
    return counts.select(F.lit(table).alias("tableName"), F.explode(F.array(*entries)).alias("_x")).select(
        "tableName", "_x.issue", "_x.rowCount"
    )


def _with_possible_repeats(sales: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that may equal another one in ``columns``: all that do, and hardly any other.

    Rows are counted by a hash first, so that those without a copy are never
    grouped by all of their texts.
    """
    hashed = F.xxhash64(*columns)
    several = sales.groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    return sales.join(several.select("_hash"), hashed == F.col("_hash"), "left_semi")


def input_quality_report(products: DataFrame, homologations: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per (tableName, issue) with its row count; zero counts are listed."""
    per_id = products.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"), _count(F.col("name").isNull()).alias("_nulls")
    )
    prod = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).alias("null_name"),
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(0)), F.lit(0)).alias(
            "id_with_several_rows"
        ),
    )

    homs = mark_known(
        homologations.select("productCode", "vehicle", split_vehicle("vehicle").isNull().alias("_bad")), products
    )
    hom = homs.agg(
        F.count(F.lit(1)).alias("rows"),
        _count(F.col("_bad") & F.col("vehicle").isNotNull()).alias("too_few_fields"),
        _count(F.col("vehicle").isNull()).alias("missing_vehicle"),
        _count(F.col("productCode").isNull()).alias("null_product_code"),
        _count(F.col("productCode").isNotNull() & ~F.col("_known")).alias("unknown_product"),
    )

    checked = sales_with_reason(sales)
    reason = F.col("reason")
    sal = checked.agg(
        F.count(F.lit(1)).alias("rows"),
        _count(reason == "bad_date").alias("bad_date"),
        _count(reason == "bad_quantity").alias("bad_quantity"),
        _count(reason == "bad_price").alias("bad_price"),
        _count(reason == "missing_region").alias("missing_region"),
        _count(
            F.col("_date").isNotNull() & (F.dayofmonth("_date") != F.substring("date", 7, 2).try_cast("int"))
        ).alias("clamped_date"),
        _count(F.col("productCode").isNull()).alias("null_product_code"),
        _count(F.col("sellerID").isNull()).alias("null_seller"),
    )
    # Sales are counted per code before they meet the catalogue.
    per_code = sales.where(F.col("productCode").isNotNull()).groupBy("productCode").agg(F.count(F.lit(1)).alias("_rows"))
    unknown = mark_known(per_code, products).agg(
        F.coalesce(F.sum(F.when(~F.col("_known"), F.col("_rows"))), F.lit(0)).alias("unknown_product")
    )
    repeats = (
        _with_possible_repeats(sales, RAW_SALES_COLUMNS).groupBy(*RAW_SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_row"))
    )

    return (
        _unpivot(prod, "products", ["rows", "null_name", "id_with_several_rows"])
        .unionByName(_unpivot(hom, "homologations",
                              ["rows", "too_few_fields", "missing_vehicle", "null_product_code", "unknown_product"]))
        .unionByName(_unpivot(sal, "cross_sales",
                              ["rows", "bad_date", "bad_quantity", "bad_price", "missing_region", "clamped_date",
                               "null_product_code", "null_seller"]))
        .unionByName(_unpivot(unknown, "cross_sales", ["unknown_product"]))
        .unionByName(_unpivot(repeats, "cross_sales", ["repeated_row"]))
    )


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    """Catalogue ids with more than one row: rows, distinct names, any NULL name."""
    return (
        products.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rowCount"),
            F.count_distinct("name").alias("nameCount"),
            F.max(F.col("name").isNull()).alias("hasNullName"),
        )
        .where(F.col("rowCount") > 1)
    )


def duplicate_sale_rows(sales: DataFrame) -> DataFrame:
    """Groups of sale rows equal in all raw columns but ``loadedAt`` (NULL equals NULL)."""
    keys = [c for c in RAW_SALES_COLUMNS if c != "loadedAt"]
    return (
        _with_possible_repeats(sales, keys).groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("loadedAt").alias("deliveries"),
            F.min("loadedAt").alias("firstLoadedAt"),
            F.max("loadedAt").alias("lastLoadedAt"),
        )
        .where(F.col("copies") > 1)
    )


def orphan_homologations(products: DataFrame, homologations: DataFrame) -> DataFrame:
    """Approval codes missing from the catalogue, with their rows and parsed brands."""
    loaded = load_homologations(homologations.where(F.col("productCode").isNotNull()))
    orphans = mark_known(loaded, products).where(~F.col("_known"))
    return orphans.groupBy("productCode").agg(
        F.count(F.lit(1)).alias("approvals"),
        F.count_distinct(F.when(~F.col("parseError"), F.lower(F.col("vehicle.brand")))).alias("brands"),
    )


def unhomologated_products(products: DataFrame, homologations: DataFrame) -> DataFrame:
    """Catalogue products without any parseable approval, with their broken approvals."""
    usable = parsed_homologations(homologations).select(F.col("productCode").alias("id"))
    broken = (
        homologation_parse_errors(homologations)
        .groupBy(F.col("productCode").alias("id"))
        .agg(F.count(F.lit(1)).alias("brokenApprovals"))
    )
    lonely = dedup_by_key(products).join(usable, on="id", how="left_anti")
    return lonely.join(broken, on="id", how="left").select(
        "id", "name", F.coalesce("brokenApprovals", F.lit(0).cast("bigint")).alias("brokenApprovals")
    )


def orphan_sales(products: DataFrame, parsed: DataFrame) -> DataFrame:
    """Parsed sales whose code is NULL or unknown to the catalogue, per code."""
    per_code = parsed.groupBy("productCode").agg(
        F.count(F.lit(1)).alias("transactionsCount"),
        F.sum("quantity").alias("totalSales"),
        F.min("date").alias("firstDate"),
        F.max("date").alias("lastDate"),
    )
    # Marked rather than anti-joined: Spark would move an anti join below the aggregation.
    return mark_known(per_code, products).where(~F.col("_known")).drop("_known")


def unsold_products(selected: DataFrame, selected_sales: DataFrame) -> DataFrame:
    """Selected products without any selected sale."""
    sold = selected_sales.select(F.col("productCode").alias("id"))
    return selected.join(sold, on="id", how="left_anti")


#: What can become of a sale row in a profile run; the first that applies counts.
SALE_OUTCOMES = ("parse_error", "other_market", "after_run_date", "unknown_product", "not_approved", "counted")


def run_sales_audit(
    products: DataFrame, brand_products: DataFrame, sales: DataFrame, market: str, run_date: dt.date
) -> DataFrame:
    """Rows and units of the raw sale feed by what becomes of them in one profile run.

    Returns one row per outcome, also where no sale has it. Sales are added up per
    product before they meet the catalogue and the brand's products. The units of
    rows that fail to parse are NULL.
    """
    early = (
        F.when(F.col("parseError"), "parse_error")
        .when(~market_predicate(market), "other_market")
        .when(F.col("date") > F.lit(run_date), "after_run_date")
    )
    loaded = load_sales(sales).select(early.alias("_early"), "productCode", "quantity")
    per_code = loaded.groupBy("_early", F.when(F.col("_early").isNull(), F.col("productCode")).alias("productCode")).agg(
        F.count(F.lit(1)).alias("_rows"), wide_sum(F.col("quantity")).alias("_units")
    )
    marked = mark_known(mark_known(per_code, products), brand_products, flag="_approved")
    outcome = F.coalesce(
        "_early",
        F.when(~F.col("_known"), "unknown_product").when(~F.col("_approved"), "not_approved").otherwise("counted"),
    )
    found = marked.groupBy(outcome.alias("outcome")).agg(F.sum("_rows").alias("_rows"), F.sum("_units").alias("_units"))
    listed = sales.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, SALE_OUTCOMES))).alias("outcome"))
    return listed.join(found, "outcome", "left").select(
        "outcome",
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rowCount"),
        F.when(F.col("outcome") != "parse_error", F.coalesce(as_long(F.col("_units")), F.lit(0))).alias("units"),
    )
