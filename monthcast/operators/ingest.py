"""Typed views of the raw feeds, each row flagged when it fails to parse.

Loaders never drop rows: a row that fails gets ``parseError = true`` and
NULL in the failed field, so the caller decides whether to stop the run
(strict mode), set the row aside (lenient mode) or report it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.parsing import (
    parse_decimal_number,
    parse_signed_long,
    parse_yyyymmdd,
    split_vehicle,
    strip_blanks,
)
from monthcast.sources.tables import RAW_SALES_COLUMNS

TYPED_SALES_COLUMNS = [
    "date", "productCode", "sellerName", "sellerTown", "sellerID",
    "country", "nutsCode", "quantity", "pricePerUnit", "loadedAt",
]


def load_products(products: DataFrame) -> DataFrame:
    """The catalogue as stored: ``id, name`` for every row, repeats kept."""
    return products.select("id", "name")


def load_homologations(homologations: DataFrame) -> DataFrame:
    """Approvals with the vehicle descriptor split into four fields.

    ``parseError`` is true (and ``vehicle`` NULL) when the descriptor is NULL
    or has fewer than three fields after stripping.
    """
    vehicle = split_vehicle("vehicle")
    return (
        homologations.select("productCode", vehicle.alias("vehicle"))
        .withColumn("parseError", F.col("vehicle").isNull())
    )


def normalize_dates(sales: DataFrame, column: str = "date") -> DataFrame:
    """``rawDate`` text next to its parsed, month-end clamped ``date``."""
    return sales.select(F.col(column).alias("rawDate"), parse_yyyymmdd(column).alias("date"))


def _with_parsed_fields(sales: DataFrame, *carried: str) -> DataFrame:
    """Raw sale columns plus the parsed fields under ``_``-prefixed names."""
    return sales.select(
        *RAW_SALES_COLUMNS,
        *carried,
        parse_yyyymmdd("date").alias("_date"),
        parse_signed_long("quantity").alias("_quantity"),
        parse_decimal_number("pricePerUnit").alias("_price"),
    )


def _first_failure() -> F.Column:
    return (
        F.when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(F.col("_quantity").isNull(), F.lit("bad_quantity"))
        .when(F.col("_price").isNull(), F.lit("bad_price"))
        .when(F.col("nutsCode").isNull(), F.lit("missing_region"))
    )


def load_sales(sales: DataFrame) -> DataFrame:
    """The sale feed as a typed fact table with a ``parseError`` flag.

    ``date`` follows ``normalize_dates``; ``quantity`` is a signed 64-bit
    integer; ``pricePerUnit`` a double; a NULL ``nutsCode`` is an error. The
    other columns pass through unchanged.
    """
    checked = _with_parsed_fields(sales)
    return checked.select(
        F.col("_date").alias("date"),
        "productCode", "sellerName", "sellerTown", "sellerID", "country", "nutsCode",
        F.col("_quantity").alias("quantity"),
        F.col("_price").alias("pricePerUnit"),
        "loadedAt",
        _first_failure().isNotNull().alias("parseError"),
    )


def keep_rows(df: DataFrame, condition: F.Column, parsed: list[str], passthrough: list[str]) -> DataFrame:
    """Rows meeting ``condition`` (a test on parsed values).

    ``parsed`` columns leave through ``inline`` over a one-element array (empty
    when the row fails); ``passthrough`` columns are carried alongside. A
    ``where`` on parsed values would be pushed below the parsing projection,
    where every parse expression is re-evaluated without sharing; here each
    row is parsed once, filters on parsed columns stay above the generator,
    and unused pass-through columns are still pruned from the scan.
    """
    return df.select(*passthrough, F.inline(F.when(condition, F.array(F.struct(*parsed)))))


_PARSED_SALE_FIELDS = ["date", "quantity", "pricePerUnit"]


def parsed_sales(sales: DataFrame) -> DataFrame:
    """Rows of ``load_sales`` that parse, without the flag."""
    passthrough = [c for c in TYPED_SALES_COLUMNS if c not in _PARSED_SALE_FIELDS]
    kept = keep_rows(load_sales(sales), ~F.col("parseError"), _PARSED_SALE_FIELDS, passthrough)
    return kept.select(*TYPED_SALES_COLUMNS)


def parsed_homologations(homologations: DataFrame) -> DataFrame:
    """Rows of ``load_homologations`` that parse, without the flag."""
    return keep_rows(load_homologations(homologations), ~F.col("parseError"), ["vehicle"], ["productCode"]).select(
        "productCode", "vehicle"
    )


def sales_with_reason(sales: DataFrame, *carried: str) -> DataFrame:
    """Raw sale columns, those ``carried``, the parsed ``_date``, ``_quantity``, ``_price`` and ``reason``.

    ``reason`` is the first failing field in the order date, quantity, price,
    region ('bad_date', 'bad_quantity', 'bad_price', 'missing_region'), or
    NULL when the row parses.
    """
    return _with_parsed_fields(sales, *carried).withColumn("reason", _first_failure())


def sales_parse_errors(sales: DataFrame) -> DataFrame:
    """Raw sale rows that fail to parse, with the first failing field as ``reason``."""
    return keep_rows(sales_with_reason(sales), F.col("reason").isNotNull(), ["reason"], RAW_SALES_COLUMNS)


def homologation_parse_errors(homologations: DataFrame) -> DataFrame:
    """Raw approval rows whose descriptor cannot be split into three fields."""
    checked = homologations_with_reason(homologations)
    return keep_rows(checked, F.col("reason").isNotNull(), ["reason"], ["productCode", "vehicle"])


def homologations_with_reason(homologations: DataFrame, *carried: str) -> DataFrame:
    """Raw approval columns, those ``carried`` and ``reason``: why the row fails to parse, or NULL."""
    reason = F.when(F.col("vehicle").isNull(), F.lit("missing_vehicle")).when(
        split_vehicle("vehicle").isNull(), F.lit("too_few_fields")
    )
    return homologations.select("productCode", "vehicle", *carried, reason.alias("reason"))


def trimmed(raw: DataFrame) -> DataFrame:
    """A raw table without blanks and control characters at the ends of its texts, and each row as delivered.

    NULL stays NULL; inner characters, case and other column types stay. The
    struct ``_delivered`` holds the untouched row.
    """
    texts = [strip_blanks(c).alias(c) if kind == "string" else F.col(c) for c, kind in raw.dtypes]
    return raw.select(*texts, F.struct(*raw.columns).alias("_delivered"))
