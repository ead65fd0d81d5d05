"""Each job with a SQL statement returns exactly what DuckDB computes from the same tables."""

import os

import pytest

from monthcast.plans import runs, sql
from tests.compare import diff, duck, duck_rows, spark_rows

JOBS = sql.available()


@pytest.mark.parametrize("name", JOBS)
def test_matches_duckdb(spark, sf001, name):
    result = getattr(runs, name)(spark, sf001)
    got = spark_rows(result)
    want = duck_rows(duck(sf001), sql.statement(name))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", JOBS)
def test_matches_duckdb_on_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    got = spark_rows(getattr(runs, name)(spark, odd))
    want = duck_rows(duck(odd), sql.statement(name))
    assert got == want, diff(got, want)
