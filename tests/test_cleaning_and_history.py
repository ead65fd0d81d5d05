"""Cleaned inputs, the sale store by month, profile versions, and reports by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from monthcast.functions.ranking import with_running_totals
from monthcast.operators import reports
from monthcast.plans import runs, variants
from monthcast.plans.cleaning import cleaned
from monthcast.plans.profile_job import ProfileInputs, brand_market_series, check_parse_errors
from monthcast.sources.tables import HOMOLOGATIONS_SCHEMA, PRODUCTS_SCHEMA
from monthcast.streaming import month_store
from tests.compare import spark_rows
from tests.fixtures import LOADED, SALES, golden_inputs, sale_row, sales_frame


def test_cleaned_inputs_suit_a_strict_run(spark):
    # Made-up rows: blanks at the ends are saved, wrong forms are not.
    inputs = ProfileInputs(
        spark.createDataFrame([(" P1\t", None), ("P1", " A  b ")], PRODUCTS_SCHEMA),
        spark.createDataFrame([(" P1", "G:Acme:X"), ("P1", "\x01G:Acme"), (None, None)], HOMOLOGATIONS_SCHEMA),
        sales_frame(spark, [
            sale_row(" 20170105", "P1 ", "S1", " ITC11", "\x00+5"), sale_row("2017-01-05", "P1", "S1", "ITC11", "5"),
            sale_row("20170230", "P1", None, "ITC11", "1"), sale_row("20170230", "P1", None, "ITC11", "1"),
        ]),
    )
    kept, left_out = cleaned(inputs)
    check_parse_errors(kept)
    assert [r["id"] for r in kept.products.collect()] == ["P1", "P1"]
    assert sorted(tuple(r)[:2] + (r["quantity"],) for r in kept.sales.collect()) == [
        ("20170105", "P1", "+5"), ("20170230", "P1", "1"), ("20170230", "P1", "1"),
    ]
    assert sorted((r["tableName"], r["reason"]) for r in left_out.collect()) == [
        ("cross_sales", "bad_date"), ("homologations", "missing_vehicle"), ("homologations", "too_few_fields"),
    ]
    assert '"vehicle":"\\u0001G:Acme"' in "".join(r["rawRow"] for r in left_out.collect())
    again, nothing = cleaned(kept)
    assert nothing.isEmpty() and spark_rows(again.sales) == spark_rows(kept.sales)


def test_cleaned_tables_feed_the_strict_job(spark, sf0001, scratch):
    out = os.path.join(scratch, "clean")
    runs.clean_inputs(spark, sf0001, out)
    strict = runs.brand_market_series(spark, out, os.path.join(scratch, "profiles"))
    assert strict.count() > 0 and strict.count() % 12 == 0
    raw = sum(spark.read.parquet(f"{sf0001}/{t}.parquet").count() for t in ("homologations", "cross_sales"))
    parts = ("homologations.parquet", "cross_sales.parquet", "quarantine")
    assert raw == sum(spark.read.parquet(os.path.join(out, t)).count() for t in parts)


def test_month_store_takes_each_delivery_once(spark, scratch):
    store = os.path.join(scratch, "months")
    rows = [sale_row(*r, loaded=LOADED + dt.timedelta(days=i)) for i, r in enumerate(SALES)]
    rows += [rows[0], sale_row("bad", "P1", "S1", "ITC11", "1")]
    sales = sales_frame(spark, rows)
    month_store.create_store(spark, store)
    assert month_store.read_months(spark, store).isEmpty()
    assert month_store.merge_deliveries(sales, store, LOADED)  # nothing is that early
    assert month_store.merge_deliveries(sales, store, LOADED + dt.timedelta(days=5))
    # What a stopped merge left behind does not count.
    stale = month_store.read_months(spark, store).limit(1).withColumn("quantity", F.lit(10**6).cast("bigint"))
    stale.write.partitionBy("year", "monthNum").parquet(os.path.join(store, "sales", "merge=stopped"))
    assert month_store.merge_deliveries(sales, store)
    assert not month_store.merge_deliveries(sales, store)
    stored = month_store.read_months(spark, store)
    assert stored.count() == len(rows) - 1 and stored.agg(F.max("quantity")).first()[0] == 99
    one = stored.where("year = 2017 and monthNum = 2")
    assert [(r["date"], r["quantity"]) for r in one.collect()] == [(dt.date(2017, 2, 28), 7)]
    filters = one._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "year" in filters and "monthNum" in filters


@pytest.mark.parametrize("start, end", [(dt.date(2016, 1, 1), dt.date(2017, 6, 30)), (dt.date(2017, 2, 1), dt.date(2017, 2, 1))])
def test_versions_give_back_every_run(spark, start, end):
    inputs = golden_inputs(spark)
    versions = variants.series_history(inputs, "acme", "it", 2, start, end).cache()
    day = start
    while day <= end:
        following = (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        run = following - dt.timedelta(days=1)
        held = versions.where(F.lit(run).between(F.col("validFrom"), F.col("validTo"))).drop("validFrom", "validTo")
        assert spark_rows(held) == spark_rows(brand_market_series(inputs, "acme", "it", run, 2, strict=False)), run
        day = following
    assert versions.where("id = 'P1' and monthNum = 1").count() == (2 if start.year == 2016 else 1)


def test_classes_by_hand(spark):
    products = spark.createDataFrame([(i, i.lower()) for i in "ABCDEF"], "id string, name string")
    sales = spark.createDataFrame(
        [("A", 70), ("B", 10), ("A", 10), ("C", 5), ("D", 5), ("E", -3)], "productCode string, quantity bigint"
    )
    found = {r["id"]: (r["netUnits"], r["rank"], r["abcClass"], r["cumulativeShare"]) for r in reports.product_abc_classes(products, sales).collect()}
    assert found == {
        "A": (80, 1, "A", 0.8), "B": (10, 2, "B", 0.9), "C": (5, 3, "B", 0.95), "D": (5, 4, "C", 1.0),
        "F": (0, 5, "C", None), "E": (-3, 6, "C", None),
    }


def test_running_totals_across_ranges(spark):
    rows = with_running_totals(spark.range(5_000).repartition(7), [F.col("id").desc()], "id").collect()
    for r in rows:
        above = 4_999 - r["id"]
        assert (r["_rank"], r["_total"]) == (above + 1, 4_999 * 2_500)
        assert r["_before"] == (r["id"] + 5_000) * above // 2


def test_baskets_by_hand(spark):
    day, other = dt.date(2017, 1, 1), dt.date(2017, 1, 2)
    rows = [("S", day, "X", 1), ("S", day, "Y", 1), ("S", day, "Y", 2), ("S", other, "X", 1), ("S", other, "Y", 3),
            ("T", day, "X", 1), ("T", day, "Z", 1), ("T", other, "Y", -1), (None, day, "X", 1), ("U", day, "W", 4)]
    sales = spark.createDataFrame(rows, "sellerID string, date date, productCode string, quantity bigint")
    assert [tuple(r) for r in reports.products_sold_together(sales, 2).collect()] == [("X", "Y", 2, 2 / 3, 1.0, 2 * 4 / (3 * 2))]
    assert reports.products_sold_together(sales, 1).count() == 2
