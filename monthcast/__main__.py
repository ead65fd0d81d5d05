"""Command line: run the profile job, or a batch of profile requests, with spark-submit.

    spark-submit monthcast/__main__.py profiles \\
        --products /data/products --homologations /data/homologations \\
        --sales /data/cross_sales --brand Velora --market it --run-date 20170630 \\
        --sellers 3 --output /data/profiles/velora-it --format csv-nested

``--run-date`` may be omitted (today). Without ``--lenient`` any unparseable
input row fails the run before anything is written; with it, bad rows go to
``<output>-quarantine``. The output folder must not exist.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from monthcast.operators.series import nest_series
from monthcast.plans.profile_job import ProfileInputs, brand_market_series, quarantine
from monthcast.plans.requests import requests_batch
from monthcast.sources import csv_export, outputs
from monthcast.sources.tables import read_requests


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="monthcast", description="Monthly sales profiles on Spark")
    sub = parser.add_subparsers(dest="command", required=True)

    def inputs(p):
        p.add_argument("--products", required=True, help="Parquet catalogue (id, name)")
        p.add_argument("--homologations", required=True, help="Parquet approvals (productCode, vehicle)")
        p.add_argument("--sales", required=True, help="Parquet sale feed")
        p.add_argument("--output", required=True, help="new output folder")
        p.add_argument("--lenient", action="store_true", help="set unparseable rows aside instead of failing")

    prof = sub.add_parser("profiles", help="twelve-month profiles of one brand in one market")
    inputs(prof)
    prof.add_argument("--brand", required=True)
    prof.add_argument("--market", required=True, help="region-code prefix; '' for all regions")
    prof.add_argument("--run-date", default=None, help="yyyyMMdd cutoff; today when omitted")
    prof.add_argument("--sellers", type=int, required=True, help="how many top sellers to list")
    prof.add_argument("--format", choices=["parquet", "csv-nested", "csv-flat"], default="parquet")

    batch = sub.add_parser("requests", help="profiles of every valid request in a request table")
    inputs(batch)
    batch.add_argument("--requests", required=True, help="Parquet profile requests")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"monthcast-{args.command}").getOrCreate()
    inputs = ProfileInputs.read(spark, args.products, args.homologations, args.sales)
    if args.lenient:
        outputs.write_new_parquet(quarantine(inputs), f"{args.output}-quarantine")
    if args.command == "profiles":
        series = brand_market_series(
            inputs, args.brand, args.market, args.run_date, args.sellers, strict=not args.lenient
        )
        if args.format == "parquet":
            outputs.write_new_parquet(series, args.output)
        elif args.format == "csv-nested":
            csv_export.write_csv(nest_series(series), args.output, "nested")
        else:
            csv_export.write_csv(series, args.output, "flat")
    else:
        result = requests_batch(
            read_requests(spark, args.requests), inputs.products, inputs.homologations, inputs.sales, dt.date.today()
        )
        result.hint("rebalance", "requestId").write.mode("errorifexists").partitionBy("requestId").parquet(args.output)


if __name__ == "__main__":
    main()
