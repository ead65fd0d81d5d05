"""The typed sale feed as a Parquet store split by calendar month.

Each merge writes the sales of one delivery window under
``sales/merge=<token>/year=<y>/monthNum=<m>`` and then records the window with
its token. Readers see recorded merges only, and reach just the folders of the
months they ask for. Months without new sales are not written again. A merge
starts where the last recorded one ended, so a repeated merge adds nothing, and
what a stopped merge left behind is never read.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators.ingest import TYPED_SALES_COLUMNS, parsed_sales
from monthcast.streaming.deliveries import delivered, next_window

_MERGES = "merge string, deliveredBefore timestamp"
_STORED = (
    "date date, productCode string, sellerName string, sellerTown string, sellerID string, country string, "
    "nutsCode string, quantity bigint, pricePerUnit double, loadedAt timestamp, merge string, year int, monthNum int"
)


def create_store(spark: SparkSession, store_dir: str) -> None:
    """An empty store in a folder that must not exist yet."""
    spark.createDataFrame([], _MERGES).write.mode("errorifexists").parquet(os.path.join(store_dir, "merges"))


def merge_deliveries(sales: DataFrame, store_dir: str, delivered_before: dt.datetime | None = None) -> bool:
    """Add the raw sales delivered since the last merge; False if there are none."""
    spark = sales.sparkSession
    merges = os.path.join(store_dir, "merges")
    window = next_window(sales, spark.read.schema(_MERGES).parquet(merges), delivered_before)
    if window is None:
        return False
    token = f"m-{uuid.uuid4().hex}"
    new = parsed_sales(delivered(sales, *window)).select(
        *TYPED_SALES_COLUMNS, F.year("date").alias("year"), F.month("date").alias("monthNum")
    )
    # A month gets one file, or several where it is large.
    new.hint("rebalance", "year", "monthNum").write.mode("errorifexists").partitionBy("year", "monthNum").parquet(
        os.path.join(store_dir, "sales", f"merge={token}")
    )
    spark.createDataFrame([(token, window[1])], _MERGES).coalesce(1).write.mode("append").parquet(merges)
    return True


def read_months(spark: SparkSession, store_dir: str) -> DataFrame:
    """All stored sales with ``year`` and ``monthNum``; filters on these skip other months' files."""
    merges = [r["merge"] for r in spark.read.schema(_MERGES).parquet(os.path.join(store_dir, "merges")).collect()]
    if not merges:
        return spark.createDataFrame([], _STORED).drop("merge")
    stored = spark.read.schema(_STORED).parquet(os.path.join(store_dir, "sales"))
    return stored.where(F.col("merge").isin(merges)).drop("merge")
