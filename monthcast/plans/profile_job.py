"""The profile job: twelve month-of-year statistics per product of a brand.

For every catalogue product approved for vehicles of brand B, using sales in
market M dated on or before run date D, the job returns for each month of the
year (all years pooled) the total, count, mean, sample standard deviation,
smallest positive and largest quantity sold and the top N sellers.

The whole job is one lazy plan: scan, parse, filter, two semi joins, one
statistics pass (see ``monthcast.operators.measures``), a twelve-month spine
and a left join. Parameters are plan literals; no row passes through Python.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators.ingest import (
    homologation_parse_errors,
    load_products,
    parsed_homologations,
    parsed_sales,
    sales_parse_errors,
)
from monthcast.operators.measures import monthly_stats, with_month
from monthcast.operators.selection import filter_brand, products_of_interest, sales_of_interest
from monthcast.operators.series import SERIES_COLUMNS, month_spine, zero_fill
from monthcast.sources.tables import read_homologations, read_products, read_sales, table_path


class ParseErrorsFound(ValueError):
    """Raised by a strict run when an input row fails to parse."""


@dataclass(frozen=True)
class ProfileInputs:
    """The three raw inputs of a profile run, as read (all text columns)."""

    products: DataFrame
    homologations: DataFrame
    sales: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, products: str, homologations: str, sales: str) -> "ProfileInputs":
        return cls(
            read_products(spark, products),
            read_homologations(spark, homologations),
            read_sales(spark, sales),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, tables_dir: str) -> "ProfileInputs":
        """Inputs stored as ``products``, ``homologations`` and ``cross_sales`` in one folder."""
        return cls.read(
            spark,
            table_path(tables_dir, "products"),
            table_path(tables_dir, "homologations"),
            table_path(tables_dir, "cross_sales"),
        )


def resolve_run_date(value: str | dt.date | None, today: dt.date | None = None) -> dt.date:
    """The cutoff of a run: a date, a ``yyyyMMdd`` text, or today when omitted.

    Days past the month's end clamp to its last day; any other malformed text
    raises ``ValueError`` rather than silently becoming today.
    """
    if value is None or value == "":
        return today or dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if len(text) != 8 or not text.isascii() or not text.isdigit():
        raise ValueError(f"run date must be yyyyMMdd, got {value!r}")
    year, month, day = int(text[:4]), int(text[4:6]), int(text[6:])
    if year < 1 or not 1 <= month <= 12 or not 1 <= day <= 31:
        raise ValueError(f"run date is not a calendar day: {value!r}")
    return dt.date(year, month, min(day, calendar.monthrange(year, month)[1]))


def raw_cutoff_prefilter(sales: DataFrame, run_date: dt.date) -> DataFrame:
    """A filter on the raw date text that Parquet can evaluate on row-group statistics.

    Every well-formed date on or before the cutoff is a text <= ``yyyyMM31``
    of the run month, so this never removes a row the exact filter keeps
    (``20170230`` still reaches a cutoff of 2017-02-28).
    """
    return sales.where(F.col("date") <= F.lit(f"{run_date.year:04d}{run_date.month:02d}31"))


def check_parse_errors(inputs: ProfileInputs) -> None:
    """Fail a strict run when any approval or sale row fails to parse.

    Each probe stops at the first bad row it finds; a clean input costs one
    parse pass over the approvals and the feed.
    """
    bad_h = not homologation_parse_errors(inputs.homologations).isEmpty()
    bad_s = not sales_parse_errors(inputs.sales).isEmpty()
    if bad_h or bad_s:
        raise ParseErrorsFound(
            "input rows fail to parse"
            + (" in homologations" if bad_h else "")
            + (" in cross_sales" if bad_s else "")
            + "; run with strict=False to set them aside"
        )


def selected_products(inputs: ProfileInputs, brand: str) -> DataFrame:
    """Deduplicated catalogue products approved for a vehicle of ``brand``."""
    approvals = filter_brand(parsed_homologations(inputs.homologations), brand)
    return products_of_interest(load_products(inputs.products), approvals)


def selected_sales(inputs: ProfileInputs, products: DataFrame, market: str, run_date: dt.date) -> DataFrame:
    """Parsed sales of ``products`` in ``market`` up to ``run_date``."""
    sales = parsed_sales(raw_cutoff_prefilter(inputs.sales, run_date))
    return sales_of_interest(sales, products, market, run_date)


def brand_market_series(
    inputs: ProfileInputs,
    brand: str,
    market: str,
    run_date: str | dt.date | None,
    top_n: int,
    strict: bool = True,
) -> DataFrame:
    """Dense long profiles: twelve rows per selected product.

    Columns: id, name, monthNum, month, totalSales, transactionsCount,
    averageSales, std, minSale, maxSale, topSellers.

    ``strict`` fails the run on any unparseable approval or sale row (of any
    brand or market); otherwise such rows are left out before selection.
    """
    cutoff = resolve_run_date(run_date)
    if strict:
        check_parse_errors(inputs)
    products = selected_products(inputs, brand)
    facts = with_month(selected_sales(inputs, products, market, cutoff))
    stats = monthly_stats(facts, top_n)
    return zero_fill(month_spine(products), stats).select(*SERIES_COLUMNS)


_RAW_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def quarantine(inputs: ProfileInputs) -> DataFrame:
    """Rows a lenient run sets aside: table name, raw row as JSON, reason."""
    sales_bad = sales_parse_errors(inputs.sales)
    sales_row = F.struct(*[c for c in sales_bad.columns if c != "reason"])
    homs_bad = homologation_parse_errors(inputs.homologations)
    return set_aside("cross_sales", sales_bad, sales_row).unionByName(
        set_aside("homologations", homs_bad, F.struct("productCode", "vehicle"))
    )


def set_aside(table: str, rows: DataFrame, raw_row: Column) -> DataFrame:
    """Quarantine rows of one table from its rejected rows, which have a ``reason``."""
    return rows.select(F.lit(table).alias("tableName"), F.to_json(raw_row, _RAW_JSON).alias("rawRow"), "reason")
