"""Refresh stored profiles with newly delivered sales instead of rebuilding them.

The store keeps two tables by key:

* ``seller_partials``: per (product, month, seller) mergeable moments, and
* ``profiles``: the dense twelve-month profiles per (product, month),

plus a ``merges`` table of the delivery windows already applied. A merge
aggregates only the new deliveries, merges their partials into the stored
partials of the product-months they touch and recomputes just those; every
other row stays as stored. Each merge starts where the last recorded one ended,
so merging twice without new deliveries does nothing.

Every attempt at a merge writes into folders of its own and records their name
last. Readers only see recorded ones, so what a stopped merge left behind never
mixes with its repetition, whatever was delivered in between. Every few merges
the new folders hold the whole table, and older ones are no longer read.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.operators.measures import (
    PRODUCT_MONTH,
    merge_partials,
    seller_partials,
    stats_from_partials,
    with_month,
)
from monthcast.operators.series import SERIES_COLUMNS, month_spine, zero_fill
from monthcast.plans.profile_job import ProfileInputs, selected_products, selected_sales
from monthcast.streaming.deliveries import delivered, next_window

PARTIAL_KEYS = [*PRODUCT_MONTH, "sellerID"]
PROFILE_KEYS = ["id", "monthNum"]

_MERGES_SCHEMA = (
    "deliveredFrom timestamp, deliveredBefore timestamp, batch bigint, attempt string, whole boolean, mergedAt timestamp"
)
#: Every so many merges write the whole tables.
WHOLE_EVERY = 8


def _folder(store_dir: str, table: str, attempt: str) -> str:
    return os.path.join(store_dir, table, f"attempt={attempt}")


def _deliveries(inputs: ProfileInputs, start: dt.datetime | None, end: dt.datetime | None) -> ProfileInputs:
    return ProfileInputs(inputs.products, inputs.homologations, delivered(inputs.sales, start, end))


def merged_windows(inputs: ProfileInputs, store_dir: str) -> DataFrame:
    """The delivery windows applied so far, with the attempt that wrote each one."""
    return inputs.sales.sparkSession.read.schema(_MERGES_SCHEMA).parquet(os.path.join(store_dir, "merges"))


def _record(inputs: ProfileInputs, store_dir: str, start, end, batch: int, attempt: str, whole: bool) -> None:
    row = inputs.sales.sparkSession.createDataFrame(
        [(start, end, batch, attempt, whole, dt.datetime.now(dt.timezone.utc))], _MERGES_SCHEMA
    )
    row.coalesce(1).write.mode("append").parquet(os.path.join(store_dir, "merges"))


def _current(inputs: ProfileInputs, store_dir: str, table: str, keys: list[str]) -> DataFrame:
    """The newest recorded row of every key."""
    windows = merged_windows(inputs, store_dir)
    since = windows.where("whole").agg(F.max("batch")).first()[0]
    # Fewer than WHOLE_EVERY folders, however long the store has existed.
    recorded = windows.where(F.col("batch") >= since).orderBy("batch").select("attempt").collect()
    spark, rows = inputs.sales.sparkSession, None
    for place, row in enumerate(recorded):
        part = spark.read.parquet(_folder(store_dir, table, row["attempt"])).withColumn("_place", F.lit(place))
        rows = part if rows is None else rows.unionByName(part)
    values = [c for c in rows.columns if c not in (*keys, "_place")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_place").alias("_newest"))
    return newest.select(*keys, *(F.col(f"_newest.{c}").alias(c) for c in values))


def _written(rows: DataFrame, store_dir: str, table: str, attempt: str) -> DataFrame:
    path = _folder(store_dir, table, attempt)
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def build_store(inputs: ProfileInputs, brand: str, market: str, run_date: dt.date, top_n: int,
                store_dir: str, delivered_before: dt.datetime) -> None:
    """Build the stored tables from deliveries before ``delivered_before``."""
    attempt = uuid.uuid4().hex
    early = _deliveries(inputs, None, delivered_before)
    products = selected_products(inputs, brand)
    partials = seller_partials(with_month(selected_sales(early, products, market, run_date)))
    stored = _written(partials, store_dir, "seller_partials", attempt)
    profiles = zero_fill(month_spine(products), stats_from_partials(stored, top_n)).select(*SERIES_COLUMNS)
    _written(profiles, store_dir, "profiles", attempt)
    _record(inputs, store_dir, None, delivered_before, 0, attempt, True)


def merge_deliveries(inputs: ProfileInputs, brand: str, market: str, run_date: dt.date, top_n: int,
                     store_dir: str, delivered_before: dt.datetime | None = None) -> bool:
    """Upsert the product-months touched by deliveries since the last merge; False if there are none.

    A merge starts where the last one ended and ends at ``delivered_before``, or
    just after the newest delivery present. That end is fixed and recorded, so
    no delivery is left out or counted twice, whatever is merged next.
    """
    windows = merged_windows(inputs, store_dir)
    window = next_window(inputs.sales, windows, delivered_before)
    if window is None:
        return False
    batch, attempt = windows.agg(F.max("batch")).first()[0] + 1, uuid.uuid4().hex
    whole = batch % WHOLE_EVERY == 0

    products = selected_products(inputs, brand)
    delta = seller_partials(with_month(selected_sales(_deliveries(inputs, *window), products, market, run_date)))
    touched = delta.select(*PRODUCT_MONTH).distinct()
    before = _current(inputs, store_dir, "seller_partials", PARTIAL_KEYS)
    merged = merge_partials(before.join(touched, PRODUCT_MONTH, "left_semi").unionByName(delta))
    if whole:
        merged = merged.unionByName(before.join(touched, PRODUCT_MONTH, "left_anti"))
    stored = _written(merged, store_dir, "seller_partials", attempt)

    fresh = stats_from_partials(stored.join(touched, PRODUCT_MONTH, "left_semi"), top_n)
    keys = touched.select(F.col("productCode").alias("id"), "monthNum")
    profiles = zero_fill(month_spine(products).join(keys, PROFILE_KEYS, "left_semi"), fresh).select(*SERIES_COLUMNS)
    if whole:
        profiles = profiles.unionByName(read_store(inputs, store_dir).join(keys, PROFILE_KEYS, "left_anti"))
    _written(profiles, store_dir, "profiles", attempt)
    _record(inputs, store_dir, *window, batch, attempt, whole)
    return True


def read_store(inputs: ProfileInputs, store_dir: str) -> DataFrame:
    """The stored dense profiles: the newest row of every (id, monthNum)."""
    return _current(inputs, store_dir, "profiles", PROFILE_KEYS).select(*SERIES_COLUMNS)
