"""The whole job on a small hand-checked input."""

import datetime as dt

import pytest

from monthcast.plans.profile_job import ParseErrorsFound, ProfileInputs, brand_market_series
from monthcast.operators.series import nest_series
from tests.fixtures import golden_inputs, sale_row, sales_frame

RUN = dt.date(2017, 6, 30)

EXPECTED = {
    ("P1", 1): ("JANUARY", 20, 4, 5.0, 5.291503, 4, 10, ["S2", "S1"]),
    ("P1", 2): ("FEBRUARY", 7, 1, 7.0, 0.0, 7, 7, ["S1"]),
    ("P1", 6): ("JUNE", 5, 1, 5.0, 0.0, 5, 5, ["S1"]),
    ("P2", 3): ("MARCH", 12, 3, 4.0, 3.464102, 6, 6, ["S1", "S2"]),
    ("P2", 4): ("APRIL", -4, 2, -2.0, 1.414214, 0, -1, ["S2", "S1"]),
    ("P2", 12): ("DECEMBER", 3, 1, 3.0, 0.0, 3, 3, ["S1"]),
}


def test_golden_profiles(spark):
    rows = brand_market_series(golden_inputs(spark), "acme", "it", RUN, 2).collect()
    assert len(rows) == 36
    assert {r["id"] for r in rows} == {"P1", "P2", "P3"}
    names = {r["id"]: r["name"] for r in rows}
    assert names == {"P1": "Alpha", "P2": "Beta", "P3": "Gamma"}
    for r in rows:
        key = (r["id"], r["monthNum"])
        got = (r["month"], r["totalSales"], r["transactionsCount"], r["averageSales"], round(r["std"], 6),
               r["minSale"], r["maxSale"], r["topSellers"])
        if key in EXPECTED:
            assert got == EXPECTED[key], key
        else:
            assert got[1:] == (0, 0, 0.0, 0.0, 0, 0, []), key
            assert got[0] is not None


def test_nested_has_twelve_months(spark):
    series = brand_market_series(golden_inputs(spark), "ACME", "IT", RUN, 2)
    nested = nest_series(series).collect()
    assert len(nested) == 3
    for row in nested:
        assert sorted(row["months"].keys()) == list(range(1, 13))


def test_top_n_zero_and_negative_give_empty_lists(spark):
    for n in (0, -1):
        rows = brand_market_series(golden_inputs(spark), "acme", "it", RUN, n).collect()
        assert all(r["topSellers"] == [] for r in rows)


def test_top_n_is_prefix_of_top_n_plus_one(spark):
    inputs = golden_inputs(spark)
    by_n = {}
    for n in (1, 2, 3):
        by_n[n] = {(r["id"], r["monthNum"]): r["topSellers"]
                   for r in brand_market_series(inputs, "acme", "it", RUN, n).collect()}
    for key, lst in by_n[1].items():
        assert by_n[2][key][: len(lst)] == lst
        assert by_n[3][key][: len(by_n[2][key])] == by_n[2][key]


def test_strict_run_fails_on_any_bad_row(spark):
    good = golden_inputs(spark)
    # A malformed sale of another brand and market still stops a strict run.
    bad_sales = good.sales.unionByName(sales_frame(spark, [sale_row("2017-01-05", "P4", "S9", "DE1", "1")]))
    inputs = ProfileInputs(good.products, good.homologations, bad_sales)
    with pytest.raises(ParseErrorsFound):
        brand_market_series(inputs, "acme", "it", RUN, 2, strict=True)
    lenient = brand_market_series(inputs, "acme", "it", RUN, 2, strict=False).collect()
    assert len(lenient) == 36


def test_sum_overflow_raises(spark):
    good = golden_inputs(spark)
    huge = [sale_row("20170105", "P1", "S1", "ITC11", "9223372036854775807"),
            sale_row("20170106", "P1", "S2", "ITC11", "1")]
    inputs = ProfileInputs(good.products, good.homologations, sales_frame(spark, huge))
    with pytest.raises(Exception, match="(?i)overflow"):
        brand_market_series(inputs, "acme", "it", RUN, 2).collect()


def test_missing_run_date_means_today_and_bad_text_raises(spark):
    inputs = golden_inputs(spark)
    today_rows = brand_market_series(inputs, "acme", "it", None, 2).collect()
    assert sum(r["transactionsCount"] for r in today_rows) == 13  # the July sale counts too
    with pytest.raises(ValueError):
        brand_market_series(inputs, "acme", "it", "2017-06-30", 2)
