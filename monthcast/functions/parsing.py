"""Text-to-value parsing rules of the raw feeds, as Spark column expressions.

The feeds deliver every field as text. These expressions validate the text
with a regular expression first and only then convert it, so malformed
values become NULL instead of raising under ANSI mode. The rules are strict on
purpose: a value that is not exactly in the documented form is rejected and the
row is flagged by the loaders.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020: control characters and the space.
_LOW_CHARS = "".join(map(chr, range(0x21)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str, chars: str = _LOW_CHARS) -> Column:
    """Remove every character in ``chars`` from both ends."""
    return F.btrim(_col(c), F.lit(chars))


def _trim_number_pad(c: Column | str) -> Column:
    return F.btrim(_col(c), F.lit(" \t\r\n"))


def parse_signed_long(c: Column | str) -> Column:
    """An optional sign and decimal digits, padding ignored, within 64 bits.

    ``'+5'`` and ``' 3'`` give 5 and 3; ``'5.0'``, ``'1e2'``, words, empty
    text, NULL and values beyond the signed 64-bit range give NULL.
    """
    s = _trim_number_pad(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("bigint"))


def parse_decimal_number(c: Column | str) -> Column:
    """A decimal number with optional exponent, or NaN / Infinity, padding ignored.

    Comma decimals, currency signs, empty text and NULL give NULL.
    """
    s = _trim_number_pad(c)
    pattern = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"
    return F.when(s.rlike(pattern), s.try_cast("double"))


def parse_yyyymmdd(c: Column | str) -> Column:
    """Calendar date of a ``yyyyMMdd`` text, clamping days past month end.

    The text must be exactly eight ASCII digits with year >= 1, month 01..12
    and day 01..31. A day past the end of its month moves to the month's last
    day (``20170230`` is 2017-02-28); anything else is NULL. Only string
    slicing and integer casts are used, so the check is cheap per row.
    """
    s = _col(c)
    year, month, day = (F.substring(s, start, length) for start, length in ((1, 4), (5, 2), (7, 2)))
    valid = (
        (F.length(s) == 8)
        & (F.translate(s, "0123456789", "") == "")
        & (year != "0000")
        & month.between("01", "12")
        & day.between("01", "31")
    )
    first = F.make_date(F.when(valid, year.try_cast("int")), month.try_cast("int"), F.lit(1))
    return F.least(F.date_add(first, day.try_cast("int") - 1), F.last_day(first))


def split_vehicle(c: Column | str) -> Column:
    """Split a ``group:brand:model:modelCode`` descriptor into a struct.

    Characters U+0000..U+0020 are removed from both ends, then trailing
    colons, then the text is split on ``:``. With three or more fields the
    struct is (first, second, third, last); fields keep inner and edge spaces
    and case. With fewer than three fields, or a NULL descriptor, the result
    is NULL.
    """
    stripped = F.regexp_replace(strip_blanks(c), r":+\z", "")
    parts = F.split(stripped, ":", -1)
    return F.when(
        F.size(parts) >= 3,
        F.struct(
            F.get(parts, 0).alias("group"),
            F.get(parts, 1).alias("brand"),
            F.get(parts, 2).alias("model"),
            F.element_at(parts, -1).alias("modelCode"),
        ),
    )
