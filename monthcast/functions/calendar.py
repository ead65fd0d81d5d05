"""Calendar helpers: month names and month arithmetic as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case English month names, January first; a profile labels month m
# with MONTH_NAMES[m - 1].
MONTH_NAMES = (
    "JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE",
    "JULY", "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER",
)


def month_name(month_num: Column | str) -> Column:
    """Upper-case English name of a month number 1..12 (NULL otherwise)."""
    m = F.col(month_num) if isinstance(month_num, str) else month_num
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(m.between(1, 12), F.get(names, m - 1))


def month_index(date_col: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1): a dense calendar-month key."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(d) * 12 + F.month(d) - 1


def utc_day(ts_col: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_end(index: Column) -> Column:
    """The last day of a month given as months since year 0."""
    return F.last_day(F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)))
