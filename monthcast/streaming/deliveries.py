"""Delivery windows: which sales a store takes in next, by delivery time.

Times are compared as microseconds, so that no session time zone plays a part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def delivered(sales: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Sales delivered at or after ``start`` and before ``end``, where given."""
    if start is not None:
        sales = sales.where(F.col("loadedAt") >= F.lit(start))
    if end is not None:
        sales = sales.where(F.col("loadedAt") < F.lit(end))
    return sales


def next_window(
    sales: DataFrame, windows: DataFrame, delivered_before: dt.datetime | None = None
) -> tuple[dt.datetime | None, dt.datetime] | None:
    """Start and end of the next delivery window, or None if there is nothing new.

    It starts where the recorded ``windows`` end, without a start if there are
    none, and ends at ``delivered_before``, or just after the newest delivery.
    """
    start = windows.agg(F.max(F.unix_micros("deliveredBefore"))).first()[0]
    if delivered_before is None:
        newest = sales.agg(F.max(F.unix_micros("loadedAt"))).first()[0]
        end = None if newest is None else newest + 1
    else:
        end = sales.sparkSession.range(1).select(F.unix_micros(F.lit(delivered_before).cast("timestamp"))).first()[0]
    if end is None or (start is not None and end <= start):
        return None
    return (None if start is None else _EPOCH + dt.timedelta(microseconds=start)), _EPOCH + dt.timedelta(microseconds=end)
