"""Small hand-made inputs for the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from monthcast.plans.profile_job import ProfileInputs
from monthcast.sources.tables import HOMOLOGATIONS_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA

LOADED = dt.datetime(2017, 7, 1, 12, 0, 0)

PRODUCTS = [
    ("P1", "Alpha"), ("P1", "Alpha II"), ("P2", "Beta"), ("P3", "Gamma"), ("P4", "Delta"), ("P5", "Epsilon"),
]

HOMOLOGATIONS = [
    ("P1", "G1:Acme:Roadster:R1"),
    ("P1", " G1:ACME:Wagon:W2 "),
    ("P2", "G1:acme:Van"),
    ("P3", "G1:Acme:Coupe:Sport:C9"),
    ("P4", "G2:Acme Trucks:Hauler:H1"),
    ("P4", "G2: Acme:Hauler:H2"),
    ("P9", "G1:Acme:City:"),
]

# (date, productCode, sellerID, nutsCode, quantity)
SALES = [
    ("20170105", "P1", "S1", "ITC11", "10"),
    ("20170120", "P1", "S2", "itf33", "4"),
    ("20160110", "P1", "S2", "ITC11", "8"),
    ("20170125", "P1", "S3", "ITC11", "-2"),
    ("20170230", "P1", "S1", "ITC11", "7"),
    ("20170630", "P1", "S1", "ITC11", "5"),
    ("20170701", "P1", "S1", "ITC11", "99"),
    ("20170105", "P1", "S4", "DE111", "50"),
    ("20170310", "P2", "S2", "ITC11", "6"),
    ("20170311", "P2", "S1", "ITC11", "6"),
    ("20170312", "P2", "S3", "ITC11", "0"),
    ("20161215", "P2", "S1", "ITC11", "3"),
    ("20170105", "P4", "S1", "ITC11", "30"),
    ("20170105", "P9", "S1", "ITC11", "30"),
    ("20170402", "P2", "S1", "ITC11", "-3"),
    ("20170403", "P2", "S2", "ITC11", "-1"),
]


def sale_row(date, code, seller, nuts, qty, price="1.0", loaded=LOADED):
    return (date, code, "Seller", "Town", seller, "Italy", nuts, qty, price, loaded)


def sales_frame(spark: SparkSession, rows):
    return spark.createDataFrame(rows, SALES_SCHEMA)


def golden_inputs(spark: SparkSession) -> ProfileInputs:
    return ProfileInputs(
        spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA),
        spark.createDataFrame(HOMOLOGATIONS, HOMOLOGATIONS_SCHEMA),
        sales_frame(spark, [sale_row(*r) for r in SALES]),
    )
