"""Region forecasts against plain least squares, and silence alerts worked by hand."""

import datetime as dt
import os

import numpy as np
import pytest

from monthcast.operators.regions import regional_forecast
from monthcast.streaming import silence
from monthcast.streaming.sources import run_to_end
from tests.fixtures import sale_row, sales_frame

SALES = "nutsCode string, date date, quantity bigint"


def test_forecasts_add_up_with_the_least_changes(spark):
    draw = np.random.default_rng(5)
    codes = ["ITC11", "itc12 ", "ITC2", "ITF33", "ITF", "IT", "DE111", "DE1120", "FR", "I", " ", None]
    rows = [
        (codes[int(draw.integers(len(codes)))], dt.date(int(y), int(m), 15), int(draw.integers(-4, 20)))
        for y, m in zip(draw.integers(2013, 2018, 900), draw.integers(1, 13, 900))
    ]
    found = {r["regionPrefix"]: r for r in regional_forecast(spark.createDataFrame(rows, SALES), dt.date(2017, 6, 29)).collect()}

    full = lambda code: (code or "").rstrip().upper().ljust(5, "Z")[:5] if len((code or "").rstrip()) > 1 else None
    coming = 2017 * 12 + 5
    known = [(full(c), d.year * 12 + d.month - 1, q) for c, d, q in rows if full(c) and d < dt.date(2017, 6, 1)]
    prefixes = sorted({c[:n] for c, _, _ in known for n in range(2, 6)})
    finest = [p for p in prefixes if len(p) == 5]
    base, size = [], []
    for p in prefixes:
        units = lambda months: sum(q for c, m, q in known if c.startswith(p) and m in months)
        year, same, three = (units(range(coming - 12, coming)), units([coming - 12, coming - 24, coming - 36]), units(range(coming - 36, coming)))
        base.append(year * same / three if three > 0 else 0.0)
        size.append(max(year, 1))
    adds = np.array([[leaf.startswith(p) for leaf in finest] for p in prefixes], float)
    scale = 1 / np.sqrt(np.array(size, float))
    leaves = np.linalg.lstsq(adds * scale[:, None], np.array(base) * scale, rcond=None)[0]
    assert sorted(found) == prefixes
    assert [found[p]["level"] for p in prefixes] == [len(p) for p in prefixes]
    assert [found[p]["baseForecast"] for p in prefixes] == pytest.approx(base, abs=1e-9)
    assert [found[p]["forecast"] for p in prefixes] == pytest.approx(list(adds @ leaves), abs=1e-7)


def test_no_sales_give_no_regions(spark):
    assert regional_forecast(spark.createDataFrame([], SALES), dt.date(2017, 6, 30)).count() == 0


def _alerts(spark, scratch, slices, **options):
    landing, sink, ck = (os.path.join(scratch, n) for n in ("landing", "alerts", "checkpoints"))
    for rows in slices:
        sales_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        # A new start takes up where the last one ended, as after a stop.
        run_to_end([silence.start_silence_alerts(spark, landing, sink, ck, least_days=3, patience=2, partitions=2, **options)])
    found = silence.read_silence_alerts(spark, sink).orderBy("sellerID", "lastDelivery").collect()
    return [(r["sellerID"], r["lastDelivery"].day, r["deliveryDays"], r["meanGap"], r["alertDay"].day) for r in found]


@pytest.mark.parametrize("cuts", [[], [4], [7, 8, 9], list(range(1, 13))])
def test_silences_are_told_once_however_the_feed_is_cut(spark, scratch, cuts):
    at = lambda day, hour=9, minute=0: dt.datetime(2017, 1, day, hour, minute)
    feed = [
        ("A", at(1)), ("A", at(2)), ("B", at(2)), ("A", at(3)), ("A", at(3, 23, 59)),
        # A is due on the 6th: its third day, one more, and twice the mean gap of one day.
        (None, at(5, 23, 59)), ("B", at(6, 0)), ("A", at(6, 0)), ("A", at(7)), ("B", at(8)),
        # B's mean gap is three days, so it is due on the 15th. A's is 1.8 days, so it is due on the 14th.
        ("A", at(10)), (None, at(15, 0)), (None, at(15, 0)),
    ]
    rows = [sale_row("no date", "P1", seller, "ITC11", "1", loaded=time) for seller, time in feed]
    edges = [0, *cuts, len(rows)]
    found = _alerts(spark, scratch, [rows[a:b] for a, b in zip(edges, edges[1:])])
    assert found == [("A", 3, 3, 1.0, 6), ("A", 10, 6, 1.8, 14), ("B", 8, 3, 3.0, 15)]


def test_sellers_of_one_group_are_told_apart(spark, scratch):
    """B delivers on while A and C fall silent, on days of their own."""
    days = {"A": [1, 2, 3], "B": range(1, 21), "C": [1, 3, 5, 16]}
    feed = sorted((day, seller) for seller in days for day in days[seller])
    rows = [sale_row("20170101", "P1", seller, "ITC11", "1", loaded=dt.datetime(2017, 1, day, 9)) for day, seller in feed]
    found = _alerts(spark, scratch, [rows[:9], rows[9:14], rows[14:]], groups=1)
    assert found == [("A", 3, 3, 1.0, 6), ("C", 5, 3, 2.0, 10)]


def test_silence_needs_sensible_limits(spark, scratch):
    with pytest.raises(ValueError):
        silence.start_silence_alerts(spark, scratch, scratch, scratch, least_days=1)
