"""Sums and spreads of quantities near the ends of the 64-bit range."""

import datetime as dt
import statistics

import pytest

from monthcast.operators.measures import monthly_facts, monthly_stats, monthly_std, monthly_total

LARGEST = 2**63 - 1


def facts(spark, quantities):
    rows = [(dt.date(2016, 3, 1 + i), "P1", f"S{i % 2}", q) for i, q in enumerate(quantities)]
    return monthly_facts(spark.createDataFrame(rows, "date date, productCode string, sellerID string, quantity bigint"))


@pytest.mark.parametrize("quantities", [[LARGEST, -5], [LARGEST, LARGEST, -LARGEST], [-LARGEST - 1, 7, 9]])
def test_totals_that_fit_are_exact_whatever_the_parts(spark, quantities):
    sales = facts(spark, quantities)
    assert monthly_total(sales).first()["totalSales"] == sum(quantities)
    stats = monthly_stats(sales, 2).first()
    assert stats["totalSales"] == sum(quantities)
    assert stats["std"] == pytest.approx(statistics.stdev(quantities), rel=1e-9)
    assert monthly_std(sales).first()["std"] == pytest.approx(statistics.stdev(quantities), rel=1e-9)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_totals_beyond_the_range_fail(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="beyond 64 bits"):
            monthly_total(facts(spark, [LARGEST, 1])).collect()
        with pytest.raises(Exception, match="beyond 64 bits"):
            monthly_stats(facts(spark, [LARGEST, 1]), 2).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
