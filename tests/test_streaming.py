"""Streaming jobs over a small landing folder equal their batch counterparts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from monthcast.operators import ingest, measures
from monthcast.plans.profile_job import ProfileInputs, brand_market_series
from monthcast.sources.tables import SALES_SCHEMA
from monthcast.streaming import daily_totals, profiles, seller_totals
from monthcast.streaming import ingest as stream_ingest
from monthcast.streaming.sources import run_to_end
from tests.compare import spark_rows
from tests.fixtures import LOADED, SALES, golden_inputs, sale_row


@pytest.fixture
def landing(spark, scratch):
    """Three files landing one after another; made-up rows, two of them malformed."""
    rows = [sale_row(*r, loaded=LOADED + dt.timedelta(days=i)) for i, r in enumerate(SALES)]
    rows += [sale_row("2017-01-05", "P1", "S1", "ITC11", "1"), sale_row("20170105", "P1", "S1", None, "1")]
    # A late delivery: sold in January, delivered in July.
    rows += [sale_row("20170110", "P1", "S2", "ITC11", "3", loaded=dt.datetime(2017, 7, 20))]
    path = os.path.join(scratch, "landing")
    for part in (rows[:6], rows[6:12], rows[12:]):
        spark.createDataFrame(part, SALES_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return path


def test_ingest_splits_typed_and_quarantine(spark, scratch, landing):
    typed, quarantine, ck = (os.path.join(scratch, n) for n in ("typed", "quarantine", "ck"))
    stream_ingest.run_sales_ingest(spark, landing, typed, quarantine, ck)
    raw = spark.read.parquet(landing)
    assert spark_rows(spark.read.parquet(typed)) == spark_rows(ingest.parsed_sales(raw))
    assert spark_rows(spark.read.parquet(quarantine)) == spark_rows(ingest.sales_parse_errors(raw))
    # Running again from the checkpoint with nothing new adds nothing.
    stream_ingest.run_sales_ingest(spark, landing, typed, quarantine, ck)
    assert spark.read.parquet(typed).count() == ingest.parsed_sales(raw).count()


def test_seller_totals_stream(spark, scratch, landing):
    table, ck = os.path.join(scratch, "totals"), os.path.join(scratch, "ck")
    run_to_end([seller_totals.start_seller_totals(spark, landing, table, ck, compact_every=2)])
    raw = spark.read.parquet(landing)
    want = measures.seller_totals(measures.monthly_facts(ingest.parsed_sales(raw)))
    assert spark_rows(seller_totals.read_seller_totals(spark, table)) == spark_rows(want)


def test_profile_stream_equals_batch_job(spark, scratch, landing):
    base = golden_inputs(spark)
    store, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")
    run = dt.date(2017, 6, 30)
    q = profiles.start_profile_stream(spark, landing, base, "acme", "it", run, 2, store, ck, compact_every=2)
    run_to_end([q])
    got = profiles.read_profiles(spark, base, "acme", store)
    inputs = ProfileInputs(base.products, base.homologations, spark.read.parquet(landing))
    want = brand_market_series(inputs, "acme", "it", run, 2, strict=False)
    assert spark_rows(got) == spark_rows(want)


def test_daily_totals_drop_only_too_late_rows(spark, scratch, landing):
    sink, ck = os.path.join(scratch, "daily"), os.path.join(scratch, "ck")
    run_to_end([daily_totals.start_daily_totals(spark, landing, sink, ck)])
    got = daily_totals.read_daily_totals(spark, sink, ck)
    parsed = ingest.parsed_sales(spark.read.parquet(landing)).where(F.length("nutsCode") >= 2)
    on_time = parsed.where(
        F.col("loadedAt") <= F.timestamp_seconds(F.unix_date("date").cast("bigint") * 86400) + F.expr("INTERVAL 7 DAYS")
    )
    want = on_time.groupBy(F.upper(F.substring("nutsCode", 1, 2)).alias("country"), F.col("date").alias("saleDate")).agg(
        F.sum("quantity").alias("totalSales"), F.count(F.lit(1)).alias("transactionsCount")
    )
    assert spark_rows(got) == spark_rows(want)
    assert on_time.count() < parsed.count()


def test_a_day_is_emitted_once_after_it_closes(spark, scratch):
    """Made-up feed: a sale dated ahead of its delivery joins the others of its day."""
    deliveries = [
        ("20170120", dt.datetime(2017, 1, 2), "5"), ("20170102", dt.datetime(2017, 1, 2, 9), "1"),
        ("20170102", dt.datetime(2017, 1, 9), "2"), ("20170120", dt.datetime(2017, 1, 20, 8), "3"),
        ("20170125", dt.datetime(2017, 1, 28), "1"), ("20190101", dt.datetime(2017, 1, 29), "7"),
    ]
    landing, sink, ck = (os.path.join(scratch, n) for n in ("feed", "daily", "ck"))
    for day, loaded, quantity in deliveries:
        row = sale_row(day, "P1", "S1", "ITC11", quantity, loaded=loaded)
        spark.createDataFrame([row], SALES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run_to_end([daily_totals.start_daily_totals(spark, landing, sink, ck, partitions=2)])
    closed = {(r["country"], r["saleDate"].isoformat(), r["totalSales"]) for r in spark.read.parquet(sink).collect()}
    assert closed == {("IT", "2017-01-02", 3), ("IT", "2017-01-20", 8)}
    still_open = {(r["saleDate"].isoformat(), r["totalSales"]) for r in daily_totals.open_days(spark, ck).collect()}
    assert still_open == {("2017-01-25", 1), ("2019-01-01", 7)}
    assert daily_totals.read_daily_totals(spark, sink, ck).count() == 4
