"""Parsing rules of the raw feeds, one case per documented edge."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthcast.functions.parsing import parse_decimal_number, parse_signed_long, parse_yyyymmdd, split_vehicle
from monthcast.plans.profile_job import resolve_run_date


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("a:b:c:d", ("a", "b", "c", "d")),
    ("\ta:b:c:d ", ("a", "b", "c", "d")),
    ("a:b:c", ("a", "b", "c", "c")),
    ("a:b:c:", ("a", "b", "c", "c")),
    ("a:b:c:d:e", ("a", "b", "c", "e")),
    ("a::c:d", ("a", "", "c", "d")),
    ("a: b:c:d", ("a", " b", "c", "d")),
    ("\n G:Velora Trucks:M 1:X\t", ("G", "Velora Trucks", "M 1", "X")),
])
def test_vehicle_split(spark, text, expected):
    assert tuple(one(spark, split_vehicle("v"), text)) == expected


@pytest.mark.parametrize("text", ["a:b::", ":::", "", "a:b", None, "   "])
def test_vehicle_split_failures(spark, text):
    assert one(spark, split_vehicle("v"), text) is None


@pytest.mark.parametrize("text, expected", [
    ("20170230", dt.date(2017, 2, 28)),
    ("20160230", dt.date(2016, 2, 29)),
    ("20170431", dt.date(2017, 4, 30)),
    ("20170105", dt.date(2017, 1, 5)),
    ("00010101", dt.date(1, 1, 1)),
    ("99991231", dt.date(9999, 12, 31)),
])
def test_dates(spark, text, expected):
    assert one(spark, parse_yyyymmdd("v"), text) == expected


@pytest.mark.parametrize("text", [
    "20170132", "20170100", "20171301", "20170001", "00000105", "2017015", "201701055", "2017-01-05",
    "2017/01/05", " 20170105", "20170105 ", "", None, "2017O105", "２０１７０１０５",
])
def test_bad_dates(spark, text):
    assert one(spark, parse_yyyymmdd("v"), text) is None


@pytest.mark.parametrize("text, expected", [
    ("5", 5), ("+5", 5), (" 5", 5), ("4 ", 4), ("\t1", 1), ("1\n", 1), ("-7", -7), ("0", 0),
    ("9223372036854775807", 9223372036854775807), ("-9223372036854775808", -9223372036854775808),
])
def test_quantities(spark, text, expected):
    assert one(spark, parse_signed_long("v"), text) == expected


@pytest.mark.parametrize("text", ["5.0", "1e2", "two", "", None, "9223372036854775808", "+", "- 5", "5 5"])
def test_bad_quantities(spark, text):
    assert one(spark, parse_signed_long("v"), text) is None


@pytest.mark.parametrize("text, expected", [
    ("1e2", 100.0), ("1.2e2", 120.0), ("  9.90", 9.9), ("226.39", 226.39), (".5", 0.5), ("Infinity", float("inf")),
])
def test_prices(spark, text, expected):
    assert one(spark, parse_decimal_number("v"), text) == expected


def test_nan_price(spark):
    value = one(spark, parse_decimal_number("v"), "NaN")
    assert value != value


@pytest.mark.parametrize("text", ["1,5", "7,99", "€4.50", "", None, "1.5d", "0x10", "abc"])
def test_bad_prices(spark, text):
    assert one(spark, parse_decimal_number("v"), text) is None


def test_run_date_resolution():
    assert resolve_run_date("20170230") == dt.date(2017, 2, 28)
    assert resolve_run_date(None, dt.date(2020, 1, 2)) == dt.date(2020, 1, 2)
    assert resolve_run_date("", dt.date(2020, 1, 2)) == dt.date(2020, 1, 2)
    for bad in ("2017-06-30", "20171301", "00000101", "2017063"):
        with pytest.raises(ValueError):
            resolve_run_date(bad)


def test_brand_filter_is_case_insensitive_equality(spark):
    from monthcast.operators.ingest import parsed_homologations
    from monthcast.operators.selection import filter_brand
    # Made-up approvals covering a prefix brand and a padded brand.
    rows = [("P1", "G:Velora:M:C"), ("P2", "G:Velora Trucks:M:C"), ("P3", "G: Velora:M:C"), ("P4", "G:VELORA:M:C")]
    homs = parsed_homologations(spark.createDataFrame(rows, "productCode string, vehicle string"))
    for brand in ("velora", "VELORA", "Velora"):
        got = sorted(r["productCode"] for r in filter_brand(homs, brand).collect())
        assert got == ["P1", "P4"]
    assert sorted(r["productCode"] for r in filter_brand(homs, " velora").collect()) == ["P3"]


def test_market_prefix_is_literal_and_case_insensitive(spark):
    from monthcast.operators.selection import market_predicate
    rows = [("ITC4A",), ("itc1 ",), ("IT",), ("DE1",), ("I_C",), (None,)]
    df = spark.createDataFrame(rows, "nutsCode string")
    def keep(m):
        return sorted(r["nutsCode"] for r in df.where(market_predicate(m)).collect())
    assert keep("it") == ["IT", "ITC4A", "itc1 "]
    assert keep("ITC") == ["ITC4A", "itc1 "]
    assert keep("i_") == ["I_C"]
    assert keep(" it") == []
    assert len(keep("")) == 5
    assert set(keep("itc")) <= set(keep("it"))


def test_dedup_prefers_null_then_smallest_name(spark):
    from monthcast.operators.selection import dedup_by_key
    rows = [("A", "b"), ("A", "a"), ("B", None), ("B", "x"), ("C", "Zed"), ("C", "zed")]
    got = {r["id"]: r["name"] for r in dedup_by_key(spark.createDataFrame(rows, "id string, name string")).collect()}
    assert got == {"A": "a", "B": None, "C": "Zed"}


def test_null_codes_match_nothing(spark):
    from monthcast.operators.selection import products_of_interest
    products = spark.createDataFrame([(None, "n"), ("P", "p")], "id string, name string")
    approvals = spark.createDataFrame([(None,), ("P",)], "productCode string")
    assert [r["id"] for r in products_of_interest(products, approvals).collect()] == ["P"]


def test_null_seller_ranks_last_among_ties(spark):
    from monthcast.operators.measures import top_sellers
    rows = [("P", 1, None, 5), ("P", 1, "B", 5), ("P", 1, "A", 5), ("P", 1, "C", 1)]
    facts = spark.createDataFrame(rows, "productCode string, monthNum int, sellerID string, quantity bigint")
    assert top_sellers(facts, 4).first()["topSellers"] == ["A", "B", None, "C"]
    assert top_sellers(facts, 2).first()["topSellers"] == ["A", "B"]


def test_ties_compare_seller_ids_as_text(spark):
    from monthcast.operators.measures import top_sellers
    rows = [("P", 1, "9", 3), ("P", 1, "10", 3)]
    facts = spark.createDataFrame(rows, "productCode string, monthNum int, sellerID string, quantity bigint")
    assert top_sellers(facts, 2).first()["topSellers"] == ["10", "9"]


def test_month_filter_covers_every_parsed_row(spark, sf0001):
    from monthcast.plans import runs
    total = runs.load_sales(spark, sf0001).where(~F.col("parseError")).count()
    assert sum(runs.filter_month(spark, sf0001, m).count() for m in range(1, 13)) == total
