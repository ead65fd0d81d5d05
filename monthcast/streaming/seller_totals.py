"""Running net units per seller, product and month of the year, kept in streaming state."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthcast.operators.ingest import parsed_sales
from monthcast.streaming import changelog
from monthcast.streaming.sources import sales_stream, state_on_disk, state_partitions

KEYS = ["productCode", "monthNum", "sellerID"]


def start_seller_totals(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = 1, compact_every: int = 20,
                        partitions: int | None = None) -> StreamingQuery:
    """Aggregate the stream in state; each micro-batch logs the totals it changed.

    Every ``compact_every`` micro-batches the log is folded into a snapshot;
    ``partitions`` sets the query's state partitions when it first starts.
    """
    raw = sales_stream(spark, landing_dir, max_files_per_trigger)
    facts = parsed_sales(raw).where(F.col("productCode").isNotNull())
    totals = facts.groupBy("productCode", F.month("date").alias("monthNum"), "sellerID").agg(
        F.sum("quantity").alias("sellerTotal"), F.count(F.lit(1)).alias("transactionsCount")
    )

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        changelog.append_changes(changed, table_path, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            changelog.compact(changed.sparkSession, table_path, KEYS, batch_id)

    with state_partitions(spark, partitions), state_on_disk(spark):
        return (
            totals.writeStream.outputMode("update")
            .option("checkpointLocation", os.path.join(checkpoint_dir, "seller-totals"))
            .foreachBatch(on_batch)
            .trigger(availableNow=True)
            .start()
        )


def read_seller_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return changelog.current(spark, table_path, KEYS)
