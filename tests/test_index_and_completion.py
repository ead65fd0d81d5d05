"""Price index and late-sales completion on rows worked by hand."""

import datetime as dt

import pytest

from monthcast.operators.completion import expected_units
from monthcast.operators.prices import price_index


def test_index_compares_products_with_themselves(spark):
    day = lambda month: dt.date(2017, month, 9)
    rows = [
        ("A", day(1), 2, 10.0), ("B", day(1), 1, 5.0), ("A", day(2), 2, 20.0), ("C", day(2), 9, 900.0),
        # March has no sales, so April follows February; D has no earlier month to compare with.
        ("C", day(4), 1, 450.0), ("D", day(4), 1, 1.0), ("A", day(6), 1, 7.0), ("A", day(6), -1, 7.0), ("A", day(6), 1, float("nan")),
    ]
    for factor in (1, 2):
        sales = spark.createDataFrame([(c, d, q, p * factor) for c, d, q, p in rows], "productCode string, date date, quantity bigint, pricePerUnit double")
        found = [tuple(r) for r in price_index(sales).orderBy("year", "monthNum").collect()]
        assert found == [(2017, 1, 0, 100.0), (2017, 2, 1, 200.0), (2017, 4, 1, 100.0), (2017, 6, 0, 100.0)]


def test_recent_months_grow_as_older_ones_did(spark):
    at = lambda month: dt.datetime(2017, month, 20)
    rows = [
        (dt.date(2017, 1, 5), 10, at(1)), (dt.date(2017, 1, 6), 10, at(2)), (dt.date(2017, 1, 7), 5, at(3)),
        (dt.date(2017, 2, 5), 20, at(2)), (dt.date(2017, 2, 5), 10, at(3)), (dt.date(2017, 3, 5), 30, at(3)),
        (dt.date(2017, 4, 1), 99, at(3)),
    ]
    found = expected_units(spark.createDataFrame(rows, "date date, quantity bigint, loadedAt timestamp"), dt.date(2017, 4, 1))
    # Within a month, 30 became 50; within the next, 20 became 25.
    assert [(r["monthNum"], r["deliveredUnits"], round(r["expectedUnits"], 9)) for r in found.orderBy("monthNum").collect()] == [
        (1, 25, 25.0), (2, 30, 37.5), (3, 30, 62.5),
    ]
    with pytest.raises(ValueError):
        expected_units(spark.createDataFrame(rows, "date date, quantity bigint, loadedAt timestamp"), dt.date(2017, 4, 2))
