"""Job variants: parameter checks, reruns and folder rules."""

import datetime as dt
import os

import pytest

from monthcast.plans import runs
from monthcast.plans.profile_job import ProfileInputs
from monthcast.plans.variants import brand_series_by_country, series_run_diff, year_month_series
from tests.compare import spark_rows


def test_variant_parameters_are_checked(spark, sf0001):
    inputs = ProfileInputs.from_folder(spark, sf0001)
    with pytest.raises(ValueError):
        year_month_series(inputs, "Velora", "it", dt.date(2017, 7, 1), dt.date(2017, 6, 30), 3)
    with pytest.raises(ValueError):
        series_run_diff(inputs, "Velora", "it", 3, dt.date(2017, 6, 30), dt.date(2017, 6, 30))


def test_run_diff_shows_only_the_changed_month(spark):
    from tests.fixtures import golden_inputs

    diff = series_run_diff(golden_inputs(spark), "acme", "it", 2, dt.date(2017, 6, 30), dt.date(2017, 7, 31))
    assert [tuple(r) for r in diff.collect()] == [("P1", 7, 0, 1, 0, 99, True)]


def test_rerun_into_the_same_folder_gives_the_same_rows(spark, sf0001, scratch):
    path = os.path.join(scratch, "rerun")
    first = spark_rows(runs.series_job_rerun(spark, sf0001, output_dir=path))
    second = spark_rows(runs.series_job_rerun(spark, sf0001, output_dir=path))
    assert first == second


def test_lenient_job_refuses_an_existing_folder(spark, sf0001, scratch):
    path = os.path.join(scratch, "lenient")
    runs.brand_market_series_lenient(spark, sf0001, output_dir=path)
    with pytest.raises(Exception):
        runs.brand_market_series_lenient(spark, sf0001, output_dir=path)


def test_year_month_series_is_dense(spark, sf0001):
    rows = runs.year_month_series(spark, sf0001, start=dt.date(2016, 11, 20), run_date=dt.date(2017, 2, 3))
    products = runs.products_of_interest(spark, sf0001).count()
    assert rows.count() == 4 * products
    months = {(r["year"], r["monthNum"]) for r in rows.select("year", "monthNum").distinct().collect()}
    assert months == {(2016, 11), (2016, 12), (2017, 1), (2017, 2)}


def test_rows_are_multiplied_by_country_after_the_join_only(spark):
    products = [("P1", "a"), ("P2", "b")]
    sales = [
        ("20170105", "P1", "S1", "IT1", "3"), ("20170105", "P1", "S2", "it2", "4"), ("20170205", "P1", "S1", "FR1", "5"),
        ("20170105", "P9", "S1", "DE1", "6"), ("20170105", "P2", "S1", "X", "7"),
    ]
    feed = spark.createDataFrame(sales, "date string, productCode string, sellerID string, nutsCode string, quantity string").selectExpr(
        "*", "'1.0' pricePerUnit", "'' sellerName", "'' sellerTown", "'' country", "timestamp'2017-03-01' loadedAt"
    )
    approvals = spark.createDataFrame([(code, "g:Velora:m:c") for code, _ in products], "productCode string, vehicle string")
    inputs = ProfileInputs(spark.createDataFrame(products, "id string, name string"), approvals, feed)
    series = brand_series_by_country(inputs, "velora", dt.date(2017, 6, 30), 3)
    rows = {(r["country"], r["id"], r["monthNum"]): r for r in series.collect()}
    assert series.count() == len(rows) == 3 * 2 * 12
    sold = {key: (r["totalSales"], r["topSellers"]) for key, r in rows.items() if r["transactionsCount"]}
    assert sold == {("IT", "P1", 1): (7, ["S2", "S1"]), ("FR", "P1", 2): (5, ["S1"])}
    assert rows["DE", "P2", 12].asDict() == {
        "country": "DE", "id": "P2", "name": "b", "monthNum": 12, "month": "DECEMBER", "totalSales": 0, "transactionsCount": 0,
        "averageSales": 0.0, "std": 0.0, "minSale": 0, "maxSale": 0, "topSellers": [],
    }
    plan = series._jdf.queryExecution().optimizedPlan().toString()
    spine = plan[plan.index("Join LeftOuter"):]
    assert "Generate inline" in plan[: plan.index("Join LeftOuter")]
    assert "Generate explode(scalar-subquery" not in spine
