"""Streaming reader of the sale feed's landing folder and query helpers."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from monthcast.sources.tables import SALES_SCHEMA


def sales_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The raw sale feed as a stream: files are taken oldest first, a few per micro-batch."""
    reader = spark.readStream.schema(SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def run_to_end(queries) -> None:
    """Wait for queries started with an available-now trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting at ``value`` for a while."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextlib.contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start streaming queries with ``partitions`` shuffle (and state) partitions.

    A stateful query fixes its partition count in its checkpoint when it first
    starts; the session setting is restored as soon as the query has started.
    ``None`` keeps the session's own setting.
    """
    if partitions is None:
        yield
        return
    with setting(spark, "spark.sql.shuffle.partitions", str(int(partitions))):
        yield


@contextlib.contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Start streaming queries whose state has too many keys for the executors' memory.

    Spark then keeps it in RocksDB and saves only what a micro-batch changed. A query
    that already has a checkpoint goes on with the kind of store it began with.
    """
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    with (
        setting(spark, "spark.sql.streaming.stateStore.providerClass", provider),
        setting(spark, "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"),
    ):
        yield
