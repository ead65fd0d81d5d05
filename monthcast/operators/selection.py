"""Row selection: brand, market, cutoff and month filters and the two semi joins.

The job selects products approved for a brand, then the sales of those
products in a market up to a run date. Both joins are ``left_semi`` joins:
they never multiply a row however many approvals or catalogue rows match, and
Spark plans them as broadcast or shuffled hash joins as their sizes allow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, key: str = "id", value: str = "name") -> DataFrame:
    """One row per ``key``; the smallest ``value`` wins, NULL smallest.

    ``min`` over a struct compares field by field in binary order and puts a
    NULL field first, so the choice does not depend on row order or on the
    partitioning -- unlike ``dropDuplicates``.
    """
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(F.col(value).isNotNull().alias("_has"), F.col(value).alias("_v"))).alias("_m"))
        .select(key, F.col("_m._v").alias(value))
    )


def filter_brand(homologations: DataFrame, brand: str) -> DataFrame:
    """Parsed approvals whose vehicle brand equals ``brand``, ignoring case only."""
    return homologations.where(F.lower(F.col("vehicle.brand")) == F.lower(F.lit(brand)))


def market_predicate(market: str | Column, nuts: Column | str = "nutsCode") -> Column:
    """``nutsCode`` starts with ``market``, ignoring case; ``''`` matches all.

    ``startswith`` compares literally, so ``%`` and ``_`` in the market are
    plain characters.
    """
    m = F.lit(market) if isinstance(market, str) else market
    n = F.col(nuts) if isinstance(nuts, str) else nuts
    return F.lower(n).startswith(F.lower(m))


def filter_market(sales: DataFrame, market: str) -> DataFrame:
    """Parsed sales in a market, given as a prefix of the region code."""
    return sales.where(market_predicate(market))


def filter_as_of(sales: DataFrame, run_date: dt.date) -> DataFrame:
    """Parsed sales dated on or before ``run_date`` (inclusive, no lower bound)."""
    return sales.where(F.col("date") <= F.lit(run_date))


def filter_month(sales: DataFrame, month: int) -> DataFrame:
    """Parsed sales in month ``month`` of any year."""
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month must be 1..12, got {month!r}")
    return sales.where(F.month("date") == F.lit(int(month)))


def products_of_interest(products: DataFrame, approvals_for_brand: DataFrame) -> DataFrame:
    """Catalogue products (deduplicated) with at least one approval of the brand.

    ``approvals_for_brand`` is the output of ``filter_brand``. Codes compare
    exactly; NULL codes match nothing.
    """
    catalogue = dedup_by_key(products)
    return catalogue.join(
        approvals_for_brand.select(F.col("productCode").alias("id")), on="id", how="left_semi"
    )


def of_products(sales: DataFrame, codes: DataFrame, code: str = "productCode") -> DataFrame:
    """The sales whose product code is in column ``code`` of ``codes``.

    The codes' hashes are compared too. They change no row, but Spark then doesn't
    take the join's partitioning by product for a later grouping by product, month
    and seller, which would leave all sales of a busy product to one task.
    """
    chosen = codes.select(F.col(code).alias("_code"))
    same = (F.col("productCode") == F.col("_code")) & (F.xxhash64("productCode") == F.xxhash64("_code"))
    return sales.join(chosen, same, "left_semi")


def sales_of_interest(
    sales: DataFrame,
    selected_products: DataFrame,
    market: str,
    run_date: dt.date,
) -> DataFrame:
    """Parsed sales in ``market`` up to ``run_date`` of the selected products."""
    scoped = filter_as_of(filter_market(sales, market), run_date)
    return of_products(scoped, selected_products, "id")
