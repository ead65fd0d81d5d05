"""A brand's twelve-month profiles kept current while sales stream in.

Static inputs (catalogue and approvals) select the products once. The stream
is parsed, filtered to the market and the cutoff, semi-joined to the selected
products and aggregated into per-seller partial moments held in streaming
state. Every micro-batch then

1. logs the seller partials it changed, and
2. recomputes the statistics of exactly the product-months it touched from
   the logged partials and logs those as the new stored profiles.

The stored profiles are the newest logged statistics per product-month,
zero-filled over the twelve-month spine of the selected products.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthcast.operators.ingest import parsed_sales
from monthcast.operators.measures import PRODUCT_MONTH, seller_partials, stats_from_partials, with_month
from monthcast.operators.selection import filter_as_of, filter_market
from monthcast.operators.series import SERIES_COLUMNS, month_spine, zero_fill
from monthcast.plans.profile_job import ProfileInputs, selected_products
from monthcast.streaming import changelog
from monthcast.streaming.sources import sales_stream, state_on_disk, state_partitions

PARTIAL_KEYS = [*PRODUCT_MONTH, "sellerID"]

STATS_SCHEMA = (
    "productCode string, monthNum int, month string, totalSales bigint, transactionsCount bigint, "
    "averageSales double, std double, minSale bigint, maxSale bigint, topSellers array<string>"
)


def _paths(store_dir: str) -> tuple[str, str]:
    return os.path.join(store_dir, "seller_partials"), os.path.join(store_dir, "profiles")


def start_profile_stream(
    spark: SparkSession,
    landing_dir: str,
    static_inputs: ProfileInputs,
    brand: str,
    market: str,
    run_date: dt.date,
    top_n: int,
    store_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
    compact_every: int = 20,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start (or resume) the profile upkeep over everything that has landed.

    Every ``compact_every`` micro-batches both logs are folded into snapshots,
    which keeps each batch's reads bounded. ``partitions`` sets the query's
    state partitions when it first starts.
    """
    products = selected_products(static_inputs, brand).select(F.col("id").alias("productCode"))
    sales = filter_as_of(filter_market(parsed_sales(sales_stream(spark, landing_dir, max_files_per_trigger)), market),
                         run_date)
    chosen = sales.join(products, on="productCode", how="left_semi")
    partials = seller_partials(with_month(chosen))
    partials_path, profiles_path = _paths(store_dir)

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        changed = changed.persist()
        changelog.append_changes(changed, partials_path, batch_id)
        touched = changed.select(*PRODUCT_MONTH).distinct()
        latest = changelog.current(session, partials_path, PARTIAL_KEYS).join(touched, PRODUCT_MONTH, "left_semi")
        changelog.append_changes(stats_from_partials(latest, top_n), profiles_path, batch_id)
        changed.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            changelog.compact(session, partials_path, PARTIAL_KEYS, batch_id)
            changelog.compact(session, profiles_path, PRODUCT_MONTH, batch_id)

    with state_partitions(spark, partitions), state_on_disk(spark):
        return (
            partials.writeStream.outputMode("update")
            .option("checkpointLocation", os.path.join(checkpoint_dir, "profiles"))
            .foreachBatch(on_batch)
            .trigger(availableNow=True)
            .start()
        )


def read_profiles(spark: SparkSession, static_inputs: ProfileInputs, brand: str, store_dir: str) -> DataFrame:
    """The stored profiles: newest statistics per product-month over the dense spine."""
    _, profiles_path = _paths(store_dir)
    spine = month_spine(selected_products(static_inputs, brand))
    if changelog.exists(spark, profiles_path):
        stats = changelog.current(spark, profiles_path, PRODUCT_MONTH)
    else:
        stats = spark.createDataFrame([], STATS_SCHEMA)
    return zero_fill(spine, stats).select(*SERIES_COLUMNS)
