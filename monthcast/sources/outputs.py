"""Output folders: new-folder writes, committed reruns and quarantine tables.

A plain result goes to a folder that must not exist yet (``errorifexists``).
Spark's file commit protocol stages task output under ``_temporary`` and only
moves it into place at job commit; readers skip ``_``-prefixed paths.

Jobs that must survive a stop and a rerun write each attempt into its own
``attempts/<token>`` folder and then append the token to a small ``commits``
table. Readers only read the folder of the newest committed token, so an
attempt that stopped part-way is never read and never mixes with a later one.
Nothing is deleted: the stopped attempt's files simply stay unreferenced.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_new_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet into a folder that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)


def write_committed(df: DataFrame, output_path: str, token: str | None = None) -> str:
    """Write one attempt of a restartable job and commit it; returns its token."""
    token = token or f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(os.path.join(output_path, "attempts", token))
    spark = df.sparkSession
    commit = spark.createDataFrame(
        [(token, dt.datetime.now(dt.timezone.utc))], "token string, committedAt timestamp"
    )
    commit.coalesce(1).write.mode("append").parquet(os.path.join(output_path, "commits"))
    return token


def latest_commit(spark: SparkSession, output_path: str) -> str | None:
    """Token of the newest committed attempt, or None if nothing was committed."""
    commits_path = os.path.join(output_path, "commits")
    try:
        commits = spark.read.schema("token string, committedAt timestamp").parquet(commits_path)
        row = commits.orderBy(F.col("committedAt").desc(), F.col("token").desc()).select("token").first()
    except Exception as exc:  # a folder without any commit yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row["token"] if row else None


def read_committed(spark: SparkSession, output_path: str) -> DataFrame:
    """The result of the newest committed attempt under ``output_path``."""
    token = latest_commit(spark, output_path)
    if token is None:
        raise FileNotFoundError(f"no committed result under {output_path}")
    return spark.read.parquet(os.path.join(output_path, "attempts", token))


def scratch_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder: the session's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared scratch root."""
    stamp = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}"
    return os.path.join(scratch_root(spark), "monthcast", f"{label}-{stamp}-{uuid.uuid4().hex[:10]}")
