"""CSV export of profiles, in the nested (id + JSON cell) and flat layouts.

Options are chosen so text survives a round trip unchanged: every field is
quoted, quotes are doubled, leading and trailing blanks are kept, records may
span lines, and an unquoted empty field is the only NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators.series import SERIES_COLUMNS

_WRITE_OPTIONS = {
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "emptyValue": '""',
    "nullValue": "",
}

_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "emptyValue": "",
    "nullValue": "",
    "mode": "FAILFAST",
}

# JSON object keys are text, so month numbers are read as strings and cast back.
SERIES_JSON_SCHEMA = (
    "name string, months map<string, struct<month:string, totalSales:bigint, transactionsCount:bigint, "
    "averageSales:double, std:double, minSale:bigint, maxSale:bigint, topSellers:array<string>>>"
)

# Marks a NULL seller id inside the comma-joined seller list of a flat export.
NULL_SELLER = "\\N"

FLAT_TYPES = {
    "id": "string", "name": "string", "monthNum": "int", "month": "string",
    "totalSales": "bigint", "transactionsCount": "bigint", "averageSales": "double",
    "std": "double", "minSale": "bigint", "maxSale": "bigint",
}


def write_csv_nested(nested: DataFrame, path: str) -> None:
    """One line per product: its id and a JSON text of its name and months. No header."""
    out = nested.select(
        "id",
        F.to_json(F.struct("name", "months"), {"ignoreNullFields": "false"}).alias("series"),
    )
    out.write.mode("errorifexists").options(**_WRITE_OPTIONS).option("header", "false").csv(path)


def read_csv_nested(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**_READ_OPTIONS).option("header", "false").schema("id string, series string").csv(path)


def decode_series(series_text: DataFrame) -> DataFrame:
    """Parse the JSON cell of a nested export back into ``name`` and ``months``."""
    parsed = F.from_json("series", SERIES_JSON_SCHEMA)
    months = F.transform_keys(parsed["months"], lambda k, v: k.cast("int"))
    return series_text.select("id", parsed["name"].alias("name"), months.alias("months"))


def write_csv_flat(series: DataFrame, path: str) -> None:
    """Twelve lines per product with a header; seller ids joined by commas.

    An empty seller list is an empty field; a NULL seller id is written as
    ``\\N`` so it comes back as NULL.
    """
    out = series.select(
        *[F.col(c) for c in SERIES_COLUMNS if c != "topSellers"],
        F.array_join("topSellers", ",", NULL_SELLER).alias("topSellers"),
    )
    out.write.mode("errorifexists").options(**_WRITE_OPTIONS).option("header", "true").csv(path)


def read_csv_flat(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat export back with its declared column types."""
    schema = ", ".join(f"{c} string" for c in SERIES_COLUMNS)
    raw = spark.read.options(**_READ_OPTIONS).option("header", "true").schema(schema).csv(path)
    sellers = F.col("topSellers")
    return raw.select(
        *[F.col(c).cast(t).alias(c) for c, t in FLAT_TYPES.items()],
        F.when(sellers.isNull() | (sellers == ""), F.array().cast("array<string>"))
        .otherwise(F.transform(F.split(sellers, ",", -1), lambda x: F.when(x != NULL_SELLER, x)))
        .alias("topSellers"),
    )


def write_csv(profiles: DataFrame, path: str, layout: str = "nested") -> None:
    """Write profiles as CSV to a new folder: ``nested`` (id + JSON cell, no header) or ``flat``.

    ``nested`` expects the output of ``nest_series``; ``flat`` the long
    twelve-rows-per-product table.
    """
    if layout == "nested":
        write_csv_nested(profiles, path)
    elif layout == "flat":
        write_csv_flat(profiles, path)
    else:
        raise ValueError(f"layout must be 'nested' or 'flat', got {layout!r}")
