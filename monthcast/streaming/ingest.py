"""Continuous ingest: typed rows to one table, rejected rows with a reason to a quarantine.

Two queries share the landing folder, each with its own checkpoint and
Spark's file sink. The file sink records every committed micro-batch in its
``_spark_metadata`` log and readers only see committed files, so a query
stopped mid-batch and restarted from its checkpoint rewrites that batch
exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from monthcast.operators.ingest import parsed_sales, sales_parse_errors
from monthcast.streaming.sources import run_to_end, sales_stream


def start_sales_ingest(
    spark: SparkSession,
    landing_dir: str,
    typed_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = 1,
) -> list[StreamingQuery]:
    """Start (or resume) the ingest; returns the typed and the quarantine query."""
    raw = sales_stream(spark, landing_dir, max_files_per_trigger)
    typed = parsed_sales(raw)
    rejected = sales_parse_errors(raw)

    def start(df, path, name):
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", os.path.join(checkpoint_dir, name))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    return [start(typed, typed_path, "typed"), start(rejected, quarantine_path, "quarantine")]


def run_sales_ingest(spark: SparkSession, landing_dir: str, typed_path: str, quarantine_path: str,
                     checkpoint_dir: str, max_files_per_trigger: int | None = 1) -> None:
    """Ingest everything that has landed so far, resuming from the checkpoint."""
    run_to_end(start_sales_ingest(spark, landing_dir, typed_path, quarantine_path, checkpoint_dir,
                                  True, max_files_per_trigger))
