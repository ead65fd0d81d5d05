"""The general dense profile works on another domain: customers and their orders."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from monthcast.operators.series import monthly_enrichment
from tests.compare import duck_rows, spark_rows


def test_customer_order_profile_matches_duckdb(spark, sf001):
    customers = spark.read.parquet(os.path.join(sf001, "customer.parquet"))
    orders = spark.read.parquet(os.path.join(sf001, "orders.parquet")).withColumn("date", F.to_date("o_orderdate"))
    profile = monthly_enrichment(
        customers,
        ["c_custkey"],
        orders,
        dt.date(1999, 6, 30),
        measures={"orders": F.count(F.lit(1)), "spent": F.round(F.sum("o_totalprice"), 2)},
        defaults={"orders": F.lit(0).cast("bigint"), "spent": F.lit(0.0)},
        fact_keys=["o_custkey"],
    )
    con = duckdb.connect()
    want = duck_rows(con, f"""
        SELECT c.c_custkey, m.monthNum, coalesce(o.n, 0) AS orders, coalesce(o.spent, 0.0) AS spent
        FROM read_parquet('{sf001}/customer.parquet') c
        CROSS JOIN (SELECT CAST(range AS INTEGER) AS monthNum FROM range(1, 13)) m
        LEFT JOIN (
            SELECT o_custkey, CAST(month(o_orderdate) AS INTEGER) AS monthNum, count(*) AS n,
                   round(sum(o_totalprice), 2) AS spent
            FROM read_parquet('{sf001}/orders.parquet')
            WHERE CAST(o_orderdate AS DATE) <= DATE '1999-06-30'
            GROUP BY ALL
        ) o ON o.o_custkey = c.c_custkey AND o.monthNum = m.monthNum
    """)
    got = spark_rows(profile)
    assert len(got) == 12 * customers.count()
    assert got == want
