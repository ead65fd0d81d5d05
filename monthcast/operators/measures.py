"""Month-of-year sales statistics per product.

All measures are computed in one pass over the facts:

1. aggregate by (keys, seller): rows, quantity sum, sum of squares, smallest
   positive and largest quantity -- a partial-then-final hash aggregate, so a
   hot product is spread over its sellers before anything meets in one task;
2. rank sellers inside (keys) with ``row_number``;
3. aggregate the seller rows by (keys), merging the partial measures and
   keeping only sellers ranked within N, so the per-group state is O(N).

Step 3 reuses the hash partitioning of step 2's window, so the fact table is
scanned once and shuffled once after its map-side combine.

The sample standard deviation comes from exact integer moments,
``sqrt((n*S2 - S1^2) / (n*(n-1)))`` with the numerator in ``decimal(38,0)``,
which neither cancels nor depends on how rows were partitioned. Where huge
quantities go beyond 38 digits, the same formula in doubles takes over.

Quantities are summed in two halves of 32 bits, so no partial sum overflows. A
total beyond 64 bits is an error, in ANSI mode and out of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.calendar import month_name
from monthcast.functions.ranking import ordered_ids, rank_desc

PRODUCT_MONTH = ["productCode", "monthNum"]

STATS_COLUMNS = [
    "month", "totalSales", "transactionsCount", "averageSales", "std",
    "minSale", "maxSale", "topSellers",
]

_WIDE = "decimal(38,0)"


def wide_sum(q: Column) -> Column:
    """The exact sum of 64-bit values as a decimal."""
    high, low = F.sum(F.shiftright(q, 32)), F.sum(q.bitwiseAND(F.lit(0xFFFFFFFF)))
    return (high.cast("decimal(19,0)") * F.lit(Decimal(2**32)) + low.cast("decimal(19,0)")).cast(_WIDE)


def as_long(total: Column) -> Column:
    """A decimal total as a 64-bit integer; beyond that range the job fails."""
    fits = total.between(F.lit(Decimal(-(2**63))), F.lit(Decimal(2**63 - 1)))
    too_large = F.raise_error(F.lit("overflow: a quantity total is beyond 64 bits")).cast("bigint")
    return F.when(total.isNull(), F.lit(None).cast("bigint")).when(fits, total.cast("bigint")).otherwise(too_large)


def _square_sum(squares: Column) -> Column:
    """The exact sum of squares, or null once it is beyond 38 digits or a part was."""
    return F.when(F.count(squares) == F.count(F.lit(1)), F.try_sum(squares))


def with_month(facts: DataFrame) -> DataFrame:
    """Add ``monthNum`` (1..12, all years pooled) from the parsed ``date``."""
    return facts.withColumn("monthNum", F.month("date"))


def monthly_facts(sales: DataFrame) -> DataFrame:
    """Parsed sales with a product code, keyed by product and month of year."""
    return with_month(sales.where(F.col("productCode").isNotNull()))


def monthly_total(facts: DataFrame, keys: Sequence[str] = PRODUCT_MONTH) -> DataFrame:
    return facts.groupBy(*keys).agg(as_long(wide_sum(F.col("quantity"))).alias("totalSales"))


def monthly_count(facts: DataFrame, keys: Sequence[str] = PRODUCT_MONTH) -> DataFrame:
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("transactionsCount"))


def monthly_avg(facts: DataFrame, keys: Sequence[str] = PRODUCT_MONTH) -> DataFrame:
    return facts.groupBy(*keys).agg(
        (wide_sum(F.col("quantity")).cast("double") / F.count(F.lit(1)).cast("double")).alias("averageSales")
    )


def sample_std(n: Column, s1: Column, s2: Column, rough_s2: Column) -> Column:
    """Sample standard deviation from the moments, exact where they fit; 0.0 for a single row."""
    exact = F.try_subtract(F.try_multiply(n.cast(_WIDE), s2), F.try_multiply(s1.cast(_WIDE), s1.cast(_WIDE)))
    count, total = n.cast("double"), s1.cast("double")
    rough = F.greatest(F.lit(0.0), count * rough_s2 - total * total)
    numerator = F.coalesce(exact.cast("double"), rough)
    return F.when(n > 1, F.sqrt(numerator / (count * (count - 1)))).otherwise(F.lit(0.0))


def monthly_std(facts: DataFrame, keys: Sequence[str] = PRODUCT_MONTH) -> DataFrame:
    q = F.col("quantity")
    return facts.groupBy(*keys).agg(
        sample_std(
            F.count(F.lit(1)), wide_sum(q), _square_sum(q.cast(_WIDE) * q.cast(_WIDE)), F.sum(q.cast("double") * q)
        ).alias("std")
    )


def monthly_min_positive(facts: DataFrame, keys: Sequence[str] = PRODUCT_MONTH) -> DataFrame:
    q = F.col("quantity")
    return facts.groupBy(*keys).agg(
        F.coalesce(F.min(F.when(q > 0, q)), F.lit(0).cast("bigint")).alias("minSale")
    )


def monthly_max(facts: DataFrame, keys: Sequence[str] = PRODUCT_MONTH) -> DataFrame:
    return facts.groupBy(*keys).agg(F.max("quantity").alias("maxSale"))


def seller_totals(facts: DataFrame, keys: Sequence[str] = PRODUCT_MONTH) -> DataFrame:
    """Net units and rows per seller inside each group; NULL is one seller."""
    return facts.groupBy(*keys, "sellerID").agg(
        as_long(wide_sum(F.col("quantity"))).alias("sellerTotal"),
        F.count(F.lit(1)).alias("transactionsCount"),
    )


def _top_n_condition(rank: Column, top_n: int | Column) -> Column:
    limit = F.lit(int(top_n)) if isinstance(top_n, int) else top_n
    return rank <= limit


def top_sellers(facts: DataFrame, top_n: int | Column, keys: Sequence[str] = PRODUCT_MONTH) -> DataFrame:
    """Sellers with the highest net units per group, best first, cut to N."""
    totals = seller_totals(facts, keys).withColumn("_rank", rank_desc(list(keys), "sellerTotal", "sellerID"))
    keep = _top_n_condition(F.col("_rank"), top_n)
    return totals.groupBy(*keys).agg(
        ordered_ids(F.collect_list(F.when(keep, F.struct("_rank", "sellerID"))), "sellerID").alias("topSellers")
    )


def seller_partials(facts: DataFrame, keys: Sequence[str] = PRODUCT_MONTH, carry: Sequence[str] = ()) -> DataFrame:
    """Mergeable per-seller moments inside each group.

    ``_n`` rows, ``_s1`` quantity sum, ``_s2`` sum of squares (exact decimals;
    null when too large), ``_s2_rough`` the same as a double,
    ``_minpos`` smallest positive quantity and ``_max`` largest quantity. Two
    partials of the same key merge by adding the sums and taking min / max,
    which is what lets streaming and incremental jobs update profiles without
    rereading history.
    """
    q = F.col("quantity")
    return facts.groupBy(*keys, "sellerID", *carry).agg(
        F.count(F.lit(1)).alias("_n"),
        wide_sum(q).alias("_s1"),
        _square_sum(q.cast(_WIDE) * q.cast(_WIDE)).alias("_s2"),
        F.sum(q.cast("double") * q).alias("_s2_rough"),
        F.min(F.when(q > 0, q)).alias("_minpos"),
        F.max(q).alias("_max"),
    )


def merge_partials(partials: DataFrame, keys: Sequence[str] = PRODUCT_MONTH, carry: Sequence[str] = ()) -> DataFrame:
    """Combine several partial rows of the same (keys, seller) into one."""
    return partials.groupBy(*keys, "sellerID", *carry).agg(
        F.sum("_n").alias("_n"),
        F.sum("_s1").cast(_WIDE).alias("_s1"),
        _square_sum(F.col("_s2")).alias("_s2"),
        F.sum("_s2_rough").alias("_s2_rough"),
        F.min("_minpos").alias("_minpos"),
        F.max("_max").alias("_max"),
    )


def stats_from_partials(
    partials: DataFrame,
    top_n: int | Column,
    keys: Sequence[str] = PRODUCT_MONTH,
    top_n_column: str | None = None,
) -> DataFrame:
    """The statistics record per group from per-seller partials (one row per seller)."""
    keys = list(keys)
    ranked = partials.withColumn("_rank", rank_desc(keys, "_s1", "sellerID"))
    limit = F.col(top_n_column) if top_n_column else top_n
    keep = _top_n_condition(F.col("_rank"), limit)
    merged = ranked.groupBy(*keys).agg(
        F.sum("_n").alias("transactionsCount"),
        F.sum("_s1").alias("_total"),
        _square_sum(F.col("_s2")).alias("_s2"),
        F.sum("_s2_rough").alias("_s2_rough"),
        F.min("_minpos").alias("_minpos"),
        F.max("_max").alias("maxSale"),
        F.collect_list(F.when(keep, F.struct("_rank", "sellerID"))).alias("_top"),
    )
    n = F.col("transactionsCount")
    return merged.select(
        *keys,
        month_name("monthNum").alias("month"),
        as_long(F.col("_total")).alias("totalSales"),
        "transactionsCount",
        (F.col("_total").cast("double") / n.cast("double")).alias("averageSales"),
        sample_std(n, F.col("_total"), F.col("_s2"), F.col("_s2_rough")).alias("std"),
        F.coalesce(F.col("_minpos"), F.lit(0).cast("bigint")).alias("minSale"),
        "maxSale",
        ordered_ids(F.col("_top"), "sellerID").alias("topSellers"),
    )


def monthly_stats(
    facts: DataFrame,
    top_n: int | Column,
    keys: Sequence[str] = PRODUCT_MONTH,
    top_n_column: str | None = None,
) -> DataFrame:
    """The full statistics record per group with at least one fact row.

    ``facts`` needs ``quantity``, ``sellerID`` and the ``keys`` columns; the
    last key must be ``monthNum``. ``top_n`` is an int, or -- for batches of
    requests with their own N -- pass ``top_n_column`` naming a column that is
    constant within each group.
    """
    carry = [top_n_column] if top_n_column else []
    return stats_from_partials(seller_partials(facts, keys, carry), top_n, keys, top_n_column)
