"""Readers and writers: Parquet inputs, output folders, CSV export, quarantine."""

from monthcast.sources.tables import (
    HOMOLOGATIONS_SCHEMA,
    PRODUCTS_SCHEMA,
    REQUESTS_SCHEMA,
    SALES_SCHEMA,
    read_homologations,
    read_products,
    read_requests,
    read_sales,
    scan_parquet,
    table_path,
)

__all__ = [
    "HOMOLOGATIONS_SCHEMA",
    "PRODUCTS_SCHEMA",
    "REQUESTS_SCHEMA",
    "SALES_SCHEMA",
    "read_homologations",
    "read_products",
    "read_requests",
    "read_sales",
    "scan_parquet",
    "table_path",
]
