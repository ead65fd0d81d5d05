"""Daily units per country from the live feed, each day closed a week after it.

A row is too late when it is delivered more than ``lateness_days`` after
00:00 UTC of its sale day; such rows are dropped by an explicit filter, so
the result does not depend on how the feed was cut into micro-batches.

Closing is Spark's event-time watermark with append output: a country's day is
written once, when the watermark has passed it. A sale dated in the future must
not push the watermark past days that are still open, and must wait for its day.
So the delivery times run along as a clock: a second watermark in the same
query, which adds no rows. Spark follows the lower of the two; with the feed
read in delivery order no row that passes the lateness filter is behind it.

Days still open when the feed pauses live in the streaming state;
``read_daily_totals`` adds them (read with Spark's state data source) to the
closed days, so a reader sees every day with its current totals.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthcast.operators.ingest import parsed_sales
from monthcast.streaming.sources import sales_stream, state_partitions

_DAY_SECONDS = 86_400


def _utc_midnight(day: F.Column) -> F.Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * _DAY_SECONDS)


def _utc_date(midnight: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(midnight) / _DAY_SECONDS).cast("int"))


def start_daily_totals(spark: SparkSession, landing_dir: str, sink_path: str, checkpoint_dir: str,
                       lateness_days: int = 7, max_files_per_trigger: int | None = 1,
                       partitions: int | None = None) -> StreamingQuery:
    """Start (or resume) the daily totals; ``partitions`` sets the state partitions on first start."""
    sales = parsed_sales(sales_stream(spark, landing_dir, max_files_per_trigger)).where(F.length("nutsCode") >= 2)
    sale_start = _utc_midnight(F.col("date"))
    on_time = F.col("loadedAt") <= sale_start + F.make_dt_interval(F.lit(int(lateness_days)))
    # A sale delivered exactly at the limit still counts, so a day closes a second later.
    delay = f"{int(lateness_days)} days 1 second"
    kept = sales.where(on_time).select(
        F.upper(F.substring("nutsCode", 1, 2)).alias("country"), sale_start.alias("saleDay"), "quantity", F.lit(True).alias("_sale")
    ).withWatermark("saleDay", delay)
    clock = sales_stream(spark, landing_dir, max_files_per_trigger).select(
        F.lit(None).cast("string").alias("country"), F.col("loadedAt").alias("saleDay"),
        F.lit(None).cast("bigint").alias("quantity"), F.lit(False).alias("_sale"),
    ).withWatermark("saleDay", delay)
    daily = (
        # The test of saleDay keeps this filter above the watermarks, which must see the clock's rows.
        kept.unionByName(clock).where(F.col("_sale") | F.col("saleDay").isNull())
        .groupBy("country", "saleDay")
        .agg(F.sum("quantity").alias("totalSales"), F.count(F.lit(1)).alias("transactionsCount"))
        .select("country", _utc_date("saleDay").alias("saleDate"), "totalSales", "transactionsCount")
    )
    with state_partitions(spark, partitions):
        return (
            daily.writeStream.outputMode("append").format("parquet")
            .option("path", sink_path)
            .option("checkpointLocation", os.path.join(checkpoint_dir, "daily-totals"))
            .trigger(availableNow=True)
            .start()
        )


def open_days(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Groups still held in state (not yet closed), read with the state data source."""
    state = spark.read.format("statestore").load(os.path.join(checkpoint_dir, "daily-totals"))
    values = state.select("key.*", "value.*")
    names = values.columns
    return values.select(
        F.col(names[0]).alias("country"), _utc_date(names[1]).alias("saleDate"),
        F.col(names[2]).cast("bigint").alias("totalSales"), F.col(names[3]).cast("bigint").alias("transactionsCount"),
    )


def read_daily_totals(spark: SparkSession, sink_path: str, checkpoint_dir: str) -> DataFrame:
    """Closed days from the sink plus the still-open days, one row per (country, saleDate)."""
    closed = spark.read.parquet(sink_path).select("country", "saleDate", "totalSales", "transactionsCount")
    return closed.unionByName(open_days(spark, checkpoint_dir))
