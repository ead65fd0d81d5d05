"""Parquet inputs of the profile job, read by column name with declared schemas.

Every raw column of the three feeds is text; typing happens in
``monthcast.operators.ingest``. Declaring the schema makes the reader bind
columns by name, ignore extra columns and skip footer-based inference, so the
scan's ``ReadSchema`` holds only what a plan uses after column pruning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRODUCTS_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("name", StringType()),
])

HOMOLOGATIONS_SCHEMA = StructType([
    StructField("productCode", StringType()),
    StructField("vehicle", StringType()),
])

SALES_SCHEMA = StructType([
    StructField("date", StringType()),
    StructField("productCode", StringType()),
    StructField("sellerName", StringType()),
    StructField("sellerTown", StringType()),
    StructField("sellerID", StringType()),
    StructField("country", StringType()),
    StructField("nutsCode", StringType()),
    StructField("quantity", StringType()),
    StructField("pricePerUnit", StringType()),
    StructField("loadedAt", TimestampType()),
])

REQUESTS_SCHEMA = StructType([
    StructField("requestId", LongType()),
    StructField("brand", StringType()),
    StructField("market", StringType()),
    StructField("runDate", StringType()),
    StructField("sellers", IntegerType()),
])

RAW_SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` datasets."""
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet dataset, binding columns by name when a schema is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return scan_parquet(spark, path, PRODUCTS_SCHEMA)


def read_homologations(spark: SparkSession, path: str) -> DataFrame:
    return scan_parquet(spark, path, HOMOLOGATIONS_SCHEMA)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    return scan_parquet(spark, path, SALES_SCHEMA)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return scan_parquet(spark, path, REQUESTS_SCHEMA)
