"""The command line runs the job end to end."""

import os

import pytest

from monthcast.__main__ import main
from monthcast.plans.profile_job import ParseErrorsFound
from monthcast.sources import csv_export


def args(tables, out, *extra):
    return [
        "profiles",
        "--products", os.path.join(tables, "products.parquet"),
        "--homologations", os.path.join(tables, "homologations.parquet"),
        "--sales", os.path.join(tables, "cross_sales.parquet"),
        "--brand", "Velora", "--market", "it", "--run-date", "20170630", "--sellers", "3",
        "--output", out, *extra,
    ]


def test_lenient_nested_csv(spark, sf0001, scratch):
    out = os.path.join(scratch, "profiles")
    main(args(sf0001, out, "--lenient", "--format", "csv-nested"))
    back = csv_export.decode_series(csv_export.read_csv_nested(spark, out)).collect()
    assert back and all(sorted(r["months"]) == list(range(1, 13)) for r in back)
    assert spark.read.parquet(out + "-quarantine").count() > 0


def test_strict_run_refuses_dirty_input_and_writes_nothing(spark, sf0001, scratch):
    out = os.path.join(scratch, "strict")
    with pytest.raises(ParseErrorsFound):
        main(args(sf0001, out))
    assert not os.path.exists(out)
