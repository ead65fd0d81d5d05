"""Keyed change logs for streaming and incremental upserts without a table format.

Each micro-batch appends the new values of the keys it changed into its own
``_batch=<id>`` partition of ``<path>/log``. The current table is the newest
row of every key. A micro-batch that is replayed after a failure appends the
same values under the same batch id again, which changes nothing in the
current view.

``compact`` folds the log into a snapshot (a committed attempt under
``<path>/snapshots`` whose token records the last batch it covers). Readers
take the newest snapshot plus only the log partitions after it, so the cost
of a read stays bounded by the key count plus recent changes, however long
the stream has run. Nothing is deleted; superseded files are simply not read.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.sources import outputs

_TOKEN = re.compile(r"^upto(\d+)-")


def _log(path: str) -> str:
    return os.path.join(path, "log")


def _snapshots(path: str) -> str:
    return os.path.join(path, "snapshots")


def append_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch's changed rows to the log at ``path``."""
    (
        changes.withColumn("_batch", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("append")
        .partitionBy("_batch")
        .parquet(_log(path))
    )


def _readable(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything has been logged at ``path``."""
    return _readable(spark, _log(path))


def _snapshot(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    token = outputs.latest_commit(spark, _snapshots(path))
    if token is None:
        return None, -1
    covered = int(_TOKEN.match(token).group(1))
    return outputs.read_committed(spark, _snapshots(path)), covered


def current(spark: SparkSession, path: str, keys: Sequence[str], upto_batch: int | None = None) -> DataFrame:
    """The newest row of every key (rows of one batch for one key are identical).

    ``upto_batch`` reads the table as it was after that batch, ignoring later
    (possibly half-written) ones.
    """
    snapshot, covered = _snapshot(spark, path)
    if upto_batch is not None and snapshot is not None and covered > upto_batch:
        raise ValueError(f"batch {upto_batch} is already folded into a snapshot")
    recent = spark.read.parquet(_log(path)).where(F.col("_batch") > F.lit(covered))
    if upto_batch is not None:
        recent = recent.where(F.col("_batch") <= F.lit(int(upto_batch)))
    rows = recent if snapshot is None else snapshot.unionByName(recent)
    values = [c for c in rows.columns if c not in (*keys, "_batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str], upto_batch: int) -> None:
    """Fold everything logged up to ``upto_batch`` into a new snapshot."""
    snapshot, covered = _snapshot(spark, path)
    if upto_batch <= covered:
        return
    log = spark.read.parquet(_log(path)).where(
        (F.col("_batch") > F.lit(covered)) & (F.col("_batch") <= F.lit(int(upto_batch)))
    )
    rows = log if snapshot is None else snapshot.unionByName(log)
    values = [c for c in rows.columns if c not in (*keys, "_batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, "_batch"), F.col("_batch")).alias("_v"))
    folded = newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [*values, "_batch"]])
    outputs.write_committed(folded, _snapshots(path), token=f"upto{int(upto_batch):012d}-{uuid.uuid4().hex[:8]}")
