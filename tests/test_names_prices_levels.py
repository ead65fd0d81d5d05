"""Hand-worked rows and brute-force versions of the catalogue, price and demand jobs."""

import datetime as dt
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from monthcast.operators import levels, prices

SALES = "productCode string, sellerID string, date date, pricePerUnit double, quantity bigint, loadedAt timestamp"


def test_last_price_is_of_an_earlier_day(spark):
    day, at = (lambda d: dt.date(2017, 1, d)), (lambda h: dt.datetime(2017, 2, 1, h))
    rows = [
        ("P", "S", day(1), 10.0, 1, at(1)), ("P", "S", day(1), 8.0, 1, at(5)), ("P", "S", day(1), 9.0, 1, at(5)),
        ("P", "S", day(3), 4.0, 1, at(0)), ("P", "S", day(3), 12.0, 1, at(0)), ("P", "S", day(4), float("nan"), 1, at(0)),
        ("P", "S", day(5), 0.0, 1, at(0)), ("P", "S", day(6), 5.0, 1, at(0)), ("P", "S", day(7), 5.0, -1, at(0)), ("P", "T", day(7), 5.0, 1, at(0)),
    ]
    found = prices.price_changes(spark.createDataFrame(rows, SALES)).orderBy("sellerID", "date", "pricePerUnit").collect()
    assert [(r["pricePerUnit"], r["previousDate"], r["previousPrice"], r["change"]) for r in found] == [
        (8.0, None, None, None), (9.0, None, None, None), (10.0, None, None, None),
        (4.0, day(1), 8.0, -0.5), (12.0, day(1), 8.0, 0.5), (0.0, day(3), 4.0, -1.0), (5.0, day(5), 0.0, None), (5.0, None, None, None),
    ]


def test_stretches_match_all_divisions():
    draw = random.Random(3)
    for _ in range(300):
        shortest, strictness = draw.randint(1, 4), draw.choice([0.5, 1.0, 4.0])
        units = np.array([draw.choice([0, 1, 5, 9]) if draw.random() < 0.3 else 3 for _ in range(draw.randint(1, 11))], float)
        step = np.mean(np.diff(units) ** 2) if len(units) > 1 else 0.0
        options = []
        for count in range(max(1, len(units) // shortest)):
            for cuts in itertools.combinations(range(1, len(units)), count):
                parts = np.split(units, cuts)
                if count == 0 or min(map(len, parts)) >= shortest:
                    options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + strictness * step * count, count, [0, *cuts]))
        least = min(cost for cost, _, _ in options)
        best = min((count, cuts) for cost, count, cuts in options if cost <= least * (1 + 1e-6) + 1e-12)
        assert levels.best_stretches(units, shortest, strictness) == best[1]


def test_a_level_shift_is_dated(spark):
    month = lambda k: dt.date(2016 + k // 12, k % 12 + 1, 15)
    rows = [("P", month(k), 10 if k < 9 else 30) for k in range(18)] + [("Q", month(k), 5 + k % 2) for k in range(18)]
    sales = spark.createDataFrame(rows, "productCode string, date date, quantity bigint")
    found = levels.level_shifts(sales, dt.date(2017, 6, 30), 6, 4.0).collect()
    assert [tuple(r) for r in found] == [("P", dt.date(2016, 10, 1), 10.0, 30.0)]
    assert levels.level_shifts(sales.limit(0), dt.date(2017, 6, 30), 6, 4.0).count() == 0
