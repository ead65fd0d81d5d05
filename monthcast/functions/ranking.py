"""Ranking helpers: deterministic orderings for top-N lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(partition_by: list[str], value: str, tie: str) -> Column:
    """``row_number`` by ``value`` descending, ties by ``tie`` ascending, NULL last.

    Strings compare in binary order, which is code-point order.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc(), F.col(tie).asc_nulls_last())
    return F.row_number().over(w)


def ordered_ids(ranked: Column, id_field: str) -> Column:
    """Turn a collected ``array<struct<rank, id>>`` into ids in rank order."""
    return F.transform(F.array_sort(ranked), lambda x: x[id_field])


def with_running_totals(df: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Add ``_rank`` (1, 2, 3...), ``_before`` (sum of ``value`` ranked above) and ``_total`` over all rows.

    Rows are sorted into ranges. Each range is ranked by itself and starts where the
    ranges before it end, so no task holds more than one of them. ``order`` must leave no ties.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    above = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: their number is that of the shuffle's partitions.
    offsets = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum")).select(
        "_range",
        F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_rows_above"),
        F.coalesce(F.sum("_sum").over(above), F.lit(0)).alias("_sum_above"),
        F.sum("_sum").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_range").orderBy(*order)
    own = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col(value)
    return (
        ranges.withColumn("_row", F.row_number().over(inside)).withColumn("_own", own)
        .join(F.broadcast(offsets), "_range")
        .withColumn("_rank", F.col("_rows_above") + F.col("_row"))
        .withColumn("_before", F.col("_sum_above") + F.col("_own"))
        .drop("_range", "_row", "_own", "_rows_above", "_sum_above")
    )
