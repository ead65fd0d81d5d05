"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them evaluates Python per row.
"""

from monthcast.functions.calendar import MONTH_NAMES, month_name
from monthcast.functions.parsing import (
    parse_decimal_number,
    parse_signed_long,
    parse_yyyymmdd,
    split_vehicle,
    strip_blanks,
)

__all__ = [
    "MONTH_NAMES",
    "month_name",
    "parse_decimal_number",
    "parse_signed_long",
    "parse_yyyymmdd",
    "split_vehicle",
    "strip_blanks",
]
