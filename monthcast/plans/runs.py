"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding ``products``,
``homologations``, ``cross_sales`` (and, where used, ``profile_requests``) as
``<name>.parquet`` and returns the job's result as a DataFrame. Parameters
default to ``EXAMPLE``, a typical request; pass others as keyword arguments.
Jobs that write output put it in a new folder under the session's shared
``spark.checkpoint.dir`` unless a folder is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import (
    approx,
    centrality,
    completion,
    cube,
    forecast,
    graph,
    ingest,
    levels,
    measures,
    names,
    offers,
    prices,
    quality,
    regions,
    reports,
    segmentation,
    selection,
    series,
    spans,
)
from monthcast.plans import cleaning, profile_job, variants
from monthcast.plans import requests as request_plans
from monthcast.plans.profile_job import ProfileInputs
from monthcast.sources import csv_export, outputs
from monthcast.sources.tables import (
    read_homologations,
    read_products,
    read_requests,
    read_sales,
    table_path,
)
from monthcast.streaming import deliveries, incremental, month_store

# A typical request: one brand, one country market, a mid-year cutoff, top 3.
EXAMPLE = {
    "brand": "Velora",
    "market": "it",
    "run_date": dt.date(2017, 6, 30),
    "top_n": 3,
}


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_products(spark, table_path(tables_dir, "products"))


def _homologations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_homologations(spark, table_path(tables_dir, "homologations"))


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sales(spark, table_path(tables_dir, "cross_sales"))


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed sales with a product code, keyed by month of the year."""
    return measures.monthly_facts(ingest.parsed_sales(_sales(spark, tables_dir)))


# ---------------------------------------------------------------- ingest

def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue as stored: id and name of every row."""
    return ingest.load_products(_products(spark, tables_dir))


def load_homologations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approvals with the vehicle split into group, brand, model and model code, flagged when unsplittable."""
    return ingest.load_homologations(_homologations(spark, tables_dir))


def load_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale feed typed (dates, quantities, prices), each row flagged when a needed field fails to parse."""
    return ingest.load_sales(_sales(spark, tables_dir))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's date text next to its calendar date (days past month end clamped; NULL when not a date)."""
    return ingest.normalize_dates(_sales(spark, tables_dir))


def sales_parse_errors(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rejected sale rows, written to a quarantine table and read back."""
    path = quarantine_dir or outputs.fresh_folder(spark, "sales-quarantine")
    outputs.write_new_parquet(ingest.sales_parse_errors(_sales(spark, tables_dir)), path)
    return spark.read.parquet(path)


def homologation_parse_errors(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rejected approval rows, written to a quarantine table and read back."""
    path = quarantine_dir or outputs.fresh_folder(spark, "homologations-quarantine")
    outputs.write_new_parquet(ingest.homologation_parse_errors(_homologations(spark, tables_dir)), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- selection

def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalogue row per product code; the smallest name wins, NULL first."""
    return selection.dedup_by_key(ingest.load_products(_products(spark, tables_dir)))


def filter_brand(spark: SparkSession, tables_dir: str, brand: str = EXAMPLE["brand"]) -> DataFrame:
    """Parsed approvals for vehicles of one brand (case-insensitive equality)."""
    return selection.filter_brand(ingest.parsed_homologations(_homologations(spark, tables_dir)), brand)


def filter_market(spark: SparkSession, tables_dir: str, market: str = EXAMPLE["market"]) -> DataFrame:
    """Parsed sales in one market: a case-insensitive prefix of the region code."""
    return selection.filter_market(ingest.parsed_sales(_sales(spark, tables_dir)), market)


def filter_as_of(spark: SparkSession, tables_dir: str, run_date: dt.date = EXAMPLE["run_date"]) -> DataFrame:
    """Parsed sales dated on or before the run date."""
    sales = profile_job.raw_cutoff_prefilter(_sales(spark, tables_dir), run_date)
    return selection.filter_as_of(ingest.parsed_sales(sales), run_date)


def filter_month(spark: SparkSession, tables_dir: str, month: int = 2) -> DataFrame:
    """Parsed sales in one month of the year, from every year."""
    return selection.filter_month(ingest.parsed_sales(_sales(spark, tables_dir)), month)


def products_of_interest(spark: SparkSession, tables_dir: str, brand: str = EXAMPLE["brand"]) -> DataFrame:
    """Catalogue products approved for at least one vehicle of the brand, each once."""
    return profile_job.selected_products(ProfileInputs.from_folder(spark, tables_dir), brand)


def sales_of_interest(
    spark: SparkSession,
    tables_dir: str,
    brand: str = EXAMPLE["brand"],
    market: str = EXAMPLE["market"],
    run_date: dt.date = EXAMPLE["run_date"],
) -> DataFrame:
    """Parsed sales in the market up to the run date of the brand's approved products."""
    inputs = ProfileInputs.from_folder(spark, tables_dir)
    return profile_job.selected_sales(inputs, profile_job.selected_products(inputs, brand), market, run_date)


# ---------------------------------------------------------------- measures

def monthly_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net units per product and month of the year over the whole feed."""
    return measures.monthly_total(_facts(spark, tables_dir))


def monthly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale rows per product and month of the year over the whole feed."""
    return measures.monthly_count(_facts(spark, tables_dir))


def monthly_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean units per sale per product and month of the year."""
    return measures.monthly_avg(_facts(spark, tables_dir))


def monthly_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of units per sale per product and month of the year."""
    return measures.monthly_std(_facts(spark, tables_dir))


def monthly_min_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest positive sale per product and month of the year (0 when none)."""
    return measures.monthly_min_positive(_facts(spark, tables_dir))


def monthly_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest sale quantity per product and month of the year, returns included."""
    return measures.monthly_max(_facts(spark, tables_dir))


def seller_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net units and rows per seller within each product and month of the year."""
    return measures.seller_totals(_facts(spark, tables_dir))


def top_sellers(spark: SparkSession, tables_dir: str, top_n: int = EXAMPLE["top_n"]) -> DataFrame:
    """The N sellers with the most net units per product and month of the year, best first."""
    return measures.top_sellers(_facts(spark, tables_dir), top_n)


def monthly_stats(spark: SparkSession, tables_dir: str, top_n: int = EXAMPLE["top_n"]) -> DataFrame:
    """The full statistics record per product and month of the year, months with sales only."""
    return measures.monthly_stats(_facts(spark, tables_dir), top_n)


# ---------------------------------------------------------------- series

def enrich_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time sale figures attached to each catalogue product, defaults on a miss."""
    catalogue = selection.dedup_by_key(ingest.load_products(_products(spark, tables_dir)))
    per_code = (
        ingest.parsed_sales(_sales(spark, tables_dir))
        .groupBy("productCode")
        .agg(
            F.count(F.lit(1)).alias("transactionsCount"),
            F.sum("quantity").alias("totalSales"),
            F.max("date").alias("lastDate"),
        )
    )
    return series.enrich_left(
        catalogue,
        per_code,
        {"id": "productCode"},
        hit={c: F.col(c) for c in ("transactionsCount", "totalSales", "lastDate")},
        miss={
            "transactionsCount": F.lit(0).cast("bigint"),
            "totalSales": F.lit(0).cast("bigint"),
            "lastDate": F.lit(None).cast("date"),
        },
        flag="hasSales",
    )


def month_spine(spark: SparkSession, tables_dir: str, brand: str = EXAMPLE["brand"]) -> DataFrame:
    """Twelve month rows for every product approved for the brand."""
    return series.month_spine(products_of_interest(spark, tables_dir, brand))


def zero_fill(spark: SparkSession, tables_dir: str, top_n: int = EXAMPLE["top_n"]) -> DataFrame:
    """Dense statistics over the whole feed for every catalogue product."""
    catalogue = selection.dedup_by_key(ingest.load_products(_products(spark, tables_dir)))
    stats = measures.monthly_stats(_facts(spark, tables_dir), top_n)
    return series.zero_fill(series.month_spine(catalogue), stats).select(*series.SERIES_COLUMNS)


def nest_series(spark: SparkSession, tables_dir: str, top_n: int = EXAMPLE["top_n"]) -> DataFrame:
    return series.nest_series(zero_fill(spark, tables_dir, top_n))


def monthly_enrichment(
    spark: SparkSession, tables_dir: str, run_date: dt.date = EXAMPLE["run_date"]
) -> DataFrame:
    """Dense month-of-year activity profile of every seller."""
    sales = ingest.parsed_sales(_sales(spark, tables_dir))
    sellers = sales.where(F.col("sellerID").isNotNull()).select("sellerID").distinct()
    return series.monthly_enrichment(
        sellers,
        ["sellerID"],
        sales,
        run_date,
        measures={
            "transactionsCount": F.count(F.lit(1)),
            "totalSales": F.sum("quantity"),
            "productCount": F.count_distinct("productCode"),
        },
        defaults={
            "transactionsCount": F.lit(0).cast("bigint"),
            "totalSales": F.lit(0).cast("bigint"),
            "productCount": F.lit(0).cast("bigint"),
        },
    )


# ---------------------------------------------------------------- the job

def _series(spark: SparkSession, tables_dir: str, strict: bool, **params) -> DataFrame:
    p = {**EXAMPLE, **params}
    return profile_job.brand_market_series(
        ProfileInputs.from_folder(spark, tables_dir), p["brand"], p["market"], p["run_date"], p["top_n"], strict=strict
    )


def brand_market_series(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """The strict job: fails on any unparseable input row, else writes and returns the profiles."""
    path = output_dir or outputs.fresh_folder(spark, "profiles")
    outputs.write_new_parquet(_series(spark, tables_dir, strict=True, **params), path)
    return spark.read.parquet(path)


def brand_market_series_lenient(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params
) -> DataFrame:
    """The lenient job: bad rows go to ``<output>/quarantine``, profiles to ``<output>/profiles``."""
    root = output_dir or outputs.fresh_folder(spark, "profiles-lenient")
    inputs = ProfileInputs.from_folder(spark, tables_dir)
    outputs.write_new_parquet(profile_job.quarantine(inputs), f"{root}/quarantine")
    outputs.write_new_parquet(_series(spark, tables_dir, strict=False, **params), f"{root}/profiles")
    return spark.read.parquet(f"{root}/profiles")


def brand_market_series_nested(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The lenient job's profiles nested: one row per product with a month-keyed map."""
    return series.nest_series(_series(spark, tables_dir, strict=False, **params))


def series_csv_export_nested(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Nested profiles written as CSV (id and one JSON cell, no header) and read back."""
    path = output_dir or outputs.fresh_folder(spark, "profiles-csv-nested")
    csv_export.write_csv_nested(brand_market_series_nested(spark, tables_dir, **params), path)
    return csv_export.read_csv_nested(spark, path)


def series_csv_export_flat(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Long profiles written as CSV with a header and read back with their types."""
    path = output_dir or outputs.fresh_folder(spark, "profiles-csv-flat")
    csv_export.write_csv_flat(_series(spark, tables_dir, strict=False, **params), path)
    return csv_export.read_csv_flat(spark, path)


def series_job_rerun(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Run the lenient job into a restartable output folder and read the committed result.

    Rerunning into the same folder after a stop commits a new attempt; the
    stopped attempt's files are never read.
    """
    path = output_dir or outputs.fresh_folder(spark, "profiles-restartable")
    outputs.write_committed(_series(spark, tables_dir, strict=False, **params), path)
    return outputs.read_committed(spark, path)


def profile_request_validation(spark: SparkSession, tables_dir: str, today: dt.date | None = None) -> DataFrame:
    """Each profile request with its resolved run date and an 'ok' or 'bad_run_date' status."""
    requests = read_requests(spark, table_path(tables_dir, "profile_requests"))
    return request_plans.validate_requests(requests, today or dt.date.today())


def profile_requests_batch(
    spark: SparkSession, tables_dir: str, today: dt.date | None = None, output_dir: str | None = None
) -> DataFrame:
    """All valid requests' profiles in one plan, written partitioned by request."""
    result = request_plans.requests_batch(
        read_requests(spark, table_path(tables_dir, "profile_requests")),
        _products(spark, tables_dir),
        _homologations(spark, tables_dir),
        _sales(spark, tables_dir),
        today or dt.date.today(),
    )
    path = output_dir or outputs.fresh_folder(spark, "profile-requests")
    # Small requests get one file each; adaptive execution splits large ones over tasks.
    result.hint("rebalance", "requestId").write.mode("errorifexists").partitionBy("requestId").parquet(path)
    written = spark.read.parquet(path).withColumn("requestId", F.col("requestId").cast("bigint"))
    return written.select(*result.columns)


# ---------------------------------------------------------------- quality

def input_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every data problem in the three raw inputs."""
    return quality.input_quality_report(
        _products(spark, tables_dir), _homologations(spark, tables_dir), _sales(spark, tables_dir)
    )


def duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue codes listed more than once, with their row and name counts."""
    return quality.duplicate_product_ids(_products(spark, tables_dir))


def duplicate_sale_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale rows delivered more than once, as exact copies or re-deliveries."""
    return quality.duplicate_sale_rows(_sales(spark, tables_dir))


def orphan_homologations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval codes missing from the catalogue, with their rows and parsed brands."""
    return quality.orphan_homologations(_products(spark, tables_dir), _homologations(spark, tables_dir))


def unhomologated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products with no usable approval, and how many broken approvals they have."""
    return quality.unhomologated_products(_products(spark, tables_dir), _homologations(spark, tables_dir))


def orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed sales of codes missing from the catalogue, totalled per code."""
    return quality.orphan_sales(_products(spark, tables_dir), ingest.parsed_sales(_sales(spark, tables_dir)))


def unsold_selected_products(
    spark: SparkSession,
    tables_dir: str,
    brand: str = EXAMPLE["brand"],
    market: str = EXAMPLE["market"],
    run_date: dt.date = EXAMPLE["run_date"],
) -> DataFrame:
    """The brand's approved products without any sale in the market up to the run date."""
    inputs = ProfileInputs.from_folder(spark, tables_dir)
    products = profile_job.selected_products(inputs, brand)
    return quality.unsold_products(products, profile_job.selected_sales(inputs, products, market, run_date))


# ---------------------------------------------------------------- reports

def _scoped(spark: SparkSession, tables_dir: str, market: str, run_date: dt.date) -> DataFrame:
    """Parsed sales in a market up to a cutoff, any product."""
    sales = ingest.parsed_sales(profile_job.raw_cutoff_prefilter(_sales(spark, tables_dir), run_date))
    return selection.filter_as_of(selection.filter_market(sales, market), run_date)


def brand_seller_leaderboard(
    spark: SparkSession, tables_dir: str, k: int = 10, **params
) -> DataFrame:
    """The K sellers moving the most units of the brand's products in the market."""
    p = {**EXAMPLE, **params}
    return reports.seller_leaderboard(
        sales_of_interest(spark, tables_dir, p["brand"], p["market"], p["run_date"]), k
    )


def top_products_per_month(
    spark: SparkSession,
    tables_dir: str,
    k: int = 5,
    market: str = EXAMPLE["market"],
    run_date: dt.date = EXAMPLE["run_date"],
) -> DataFrame:
    """Per month of the year, the K products with the most net units in the market."""
    return reports.top_products_per_month(
        _scoped(spark, tables_dir, market, run_date), _products(spark, tables_dir), k
    )


def brand_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed vehicle with its approvals, known products and unknown codes."""
    homs = ingest.parsed_homologations(_homologations(spark, tables_dir))
    return reports.brand_catalogue(quality.mark_known(homs, _products(spark, tables_dir)))


def product_brand_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products shared by each pair of brands."""
    homs = ingest.parsed_homologations(_homologations(spark, tables_dir))
    ids = _products(spark, tables_dir).select(F.col("id").alias("productCode")).distinct()
    pairs = (
        homs.select("productCode", F.lower(F.col("vehicle.brand")).alias("brand"))
        .join(ids, "productCode", "left_semi")
        .distinct()
    )
    return reports.brand_overlap(pairs)


def monthly_returns(
    spark: SparkSession, tables_dir: str, market: str = EXAMPLE["market"], run_date: dt.date = EXAMPLE["run_date"]
) -> DataFrame:
    """Returns per product and month of the year in the market up to the run date."""
    return reports.monthly_returns(_scoped(spark, tables_dir, market, run_date))


def seller_share(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Each seller's share of a selected product's monthly net units."""
    p = {**EXAMPLE, **params}
    return reports.seller_share(sales_of_interest(spark, tables_dir, p["brand"], p["market"], p["run_date"]))


def year_over_year_growth(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Net units per product and calendar month next to the same month a year earlier."""
    p = {**EXAMPLE, **params}
    return reports.year_over_year(sales_of_interest(spark, tables_dir, p["brand"], p["market"], p["run_date"]))


def late_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month of sale, how many rows and units arrived more than a week late."""
    return reports.late_sales(ingest.parsed_sales(_sales(spark, tables_dir)))


def quantity_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale rows far from their product's median quantity."""
    facts = ingest.parsed_sales(_sales(spark, tables_dir)).where(F.col("productCode").isNotNull())
    return reports.quantity_outliers(facts)


def seasonality_index(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Each month's share of a selected product's twelve-month net units."""
    return reports.seasonality(_series(spark, tables_dir, strict=False, **params))


def nuts_level_rollup(
    spark: SparkSession, tables_dir: str, brand: str = EXAMPLE["brand"], run_date: dt.date = EXAMPLE["run_date"]
) -> DataFrame:
    """The brand's monthly totals at every level of the region-code hierarchy."""
    return reports.region_rollup(sales_of_interest(spark, tables_dir, brand, "", run_date))


def brand_monthly_summary(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Twelve brand-level rows: units, rows, products sold and sellers per month."""
    p = {**EXAMPLE, **params}
    return reports.brand_monthly_summary(
        sales_of_interest(spark, tables_dir, p["brand"], p["market"], p["run_date"])
    )


def vehicle_model_series(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Dense monthly totals per vehicle model of the brand through its approved products."""
    p = {**EXAMPLE, **params}
    approvals = filter_brand(spark, tables_dir, p["brand"])
    ids = _products(spark, tables_dir).select(F.col("id").alias("productCode")).distinct()
    model_products = (
        approvals.select(F.col("vehicle.model").alias("model"), "productCode")
        .join(ids, "productCode", "left_semi")
        .distinct()
    )
    sales = sales_of_interest(spark, tables_dir, p["brand"], p["market"], p["run_date"])
    return reports.model_series(model_products, sales)


# ---------------------------------------------------------------- variants

def market_series_all_products(
    spark: SparkSession,
    tables_dir: str,
    market: str = EXAMPLE["market"],
    run_date: dt.date = EXAMPLE["run_date"],
    top_n: int = EXAMPLE["top_n"],
) -> DataFrame:
    """Dense profiles of every catalogue product in the market, no brand filter."""
    return variants.market_series_all_products(ProfileInputs.from_folder(spark, tables_dir), market, run_date, top_n)


def all_brands_series(
    spark: SparkSession,
    tables_dir: str,
    market: str = EXAMPLE["market"],
    run_date: dt.date = EXAMPLE["run_date"],
    top_n: int = EXAMPLE["top_n"],
) -> DataFrame:
    """Dense profiles for every brand among the approvals, in one plan."""
    return variants.all_brands_series(ProfileInputs.from_folder(spark, tables_dir), market, run_date, top_n)


def brand_series_by_country(
    spark: SparkSession,
    tables_dir: str,
    brand: str = EXAMPLE["brand"],
    run_date: dt.date = EXAMPLE["run_date"],
    top_n: int = EXAMPLE["top_n"],
) -> DataFrame:
    """The brand's dense profiles for every two-letter country market."""
    return variants.brand_series_by_country(ProfileInputs.from_folder(spark, tables_dir), brand, run_date, top_n)


def year_month_series(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2016, 1, 1), **params
) -> DataFrame:
    """The brand's dense profiles by calendar month over a period."""
    p = {**EXAMPLE, **params}
    return variants.year_month_series(
        ProfileInputs.from_folder(spark, tables_dir), p["brand"], p["market"], start, p["run_date"], p["top_n"]
    )


def series_run_diff(
    spark: SparkSession,
    tables_dir: str,
    before: dt.date = dt.date(2016, 12, 31),
    after: dt.date = EXAMPLE["run_date"],
    brand: str = EXAMPLE["brand"],
    market: str = EXAMPLE["market"],
    top_n: int = EXAMPLE["top_n"],
) -> DataFrame:
    """Product-months whose profile changed between two run dates."""
    return variants.series_run_diff(ProfileInputs.from_folder(spark, tables_dir), brand, market, top_n, before, after)


# ---------------------------------------------------------------- graph, forecasts, segments

def vehicle_compatibility_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products grouped into components linked through shared vehicles."""
    return graph.connected_components(ingest.parsed_homologations(_homologations(spark, tables_dir)))


def demand_forecast_trend(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Next month's units per selected product from a least-squares trend."""
    p = {**EXAMPLE, **params}
    sales = sales_of_interest(spark, tables_dir, p["brand"], p["market"], p["run_date"])
    return forecast.trend_forecast(sales, p["run_date"])


def seasonal_demand_forecast(spark: SparkSession, tables_dir: str, horizon: int = 12, **params) -> DataFrame:
    """Twelve monthly forecasts per selected product from trend plus month effects."""
    p = {**EXAMPLE, **params}
    sales = sales_of_interest(spark, tables_dir, p["brand"], p["market"], p["run_date"])
    products = profile_job.selected_products(ProfileInputs.from_folder(spark, tables_dir), p["brand"])
    return forecast.seasonal_forecast(sales, p["run_date"], horizon, products)


def seller_segmentation(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Sellers clustered by the shape of their twelve-month profile."""
    return segmentation.segment_sellers(ingest.parsed_sales(_sales(spark, tables_dir)), k)


# ---------------------------------------------------------------- estimates

def approx_distinct_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sellers per product and month of the year."""
    return approx.approx_distinct_sellers(_facts(spark, tables_dir))


def approx_monthly_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median units per sale per product and month of the year."""
    return approx.approx_monthly_median(_facts(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Products holding at least a given share of a month's sale rows."""
    return approx.heavy_hitters(_facts(spark, tables_dir), share)


def sampled_monthly_totals(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 7,
    brand: str = EXAMPLE["brand"], run_date: dt.date = EXAMPLE["run_date"],
) -> DataFrame:
    """The brand's monthly totals per country estimated from a random sample of sales."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    inputs = ProfileInputs.from_folder(spark, tables_dir)
    sampled = ProfileInputs(inputs.products, inputs.homologations, inputs.sales.sample(fraction=fraction, seed=seed))
    products = profile_job.selected_products(inputs, brand)
    return approx.sampled_totals(profile_job.selected_sales(sampled, products, "", run_date), fraction)


# ---------------------------------------------------------------- incremental upkeep

def incremental_series_refresh(
    spark: SparkSession,
    tables_dir: str,
    delivered_cutoff: dt.datetime = dt.datetime(2017, 3, 1, tzinfo=dt.timezone.utc),
    store_dir: str | None = None,
    **params,
) -> DataFrame:
    """Build the store from deliveries before the cutoff, then merge the later ones (twice: a no-op)."""
    p = {**EXAMPLE, **params}
    store = store_dir or outputs.fresh_folder(spark, "profile-store")
    inputs = ProfileInputs.from_folder(spark, tables_dir)
    args = (p["brand"], p["market"], p["run_date"], p["top_n"], store)
    incremental.build_store(inputs, *args, delivered_cutoff)
    incremental.merge_deliveries(inputs, *args)
    incremental.merge_deliveries(inputs, *args)
    return incremental.read_store(inputs, store)


def price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-price profile per product and month of the year over the whole feed."""
    return reports.price_profile(_facts(spark, tables_dir))


def brand_market_share(
    spark: SparkSession, tables_dir: str, brand: str = EXAMPLE["brand"], run_date: dt.date = EXAMPLE["run_date"]
) -> DataFrame:
    """The brand's share of catalogue net units per country and month of the year up to the cutoff."""
    inputs = ProfileInputs.from_folder(spark, tables_dir)
    return reports.brand_market_share(
        _scoped(spark, tables_dir, "", run_date), _products(spark, tables_dir), profile_job.selected_products(inputs, brand)
    )


def seller_churn(
    spark: SparkSession, tables_dir: str, market: str = EXAMPLE["market"], run_date: dt.date = EXAMPLE["run_date"]
) -> DataFrame:
    """Sellers of a market whose sales in a month of the year stopped in the latest year."""
    return reports.seller_churn(_scoped(spark, tables_dir, market, run_date), run_date)


def clean_inputs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The inputs trimmed and without unparseable rows, written for strict runs; returns the cleaned sales.

    ``output_dir`` gets the three tables as ``<name>.parquet`` and the rows left
    out, as delivered, in ``quarantine``.
    """
    root = output_dir or outputs.fresh_folder(spark, "clean-inputs")
    kept, left_out = cleaning.cleaned(ProfileInputs.from_folder(spark, tables_dir))
    outputs.write_new_parquet(left_out, f"{root}/quarantine")
    outputs.write_new_parquet(kept.products, table_path(root, "products"))
    outputs.write_new_parquet(kept.homologations, table_path(root, "homologations"))
    outputs.write_new_parquet(kept.sales, table_path(root, "cross_sales"))
    return _sales(spark, root)


def sales_month_store(
    spark: SparkSession,
    tables_dir: str,
    delivered_cutoff: dt.datetime = dt.datetime(2017, 3, 1, tzinfo=dt.timezone.utc),
    store_dir: str | None = None,
) -> DataFrame:
    """Typed sales split by calendar month: built up to a delivery time, then the later ones merged in."""
    store = store_dir or outputs.fresh_folder(spark, "sales-by-month")
    month_store.create_store(spark, store)
    month_store.merge_deliveries(_sales(spark, tables_dir), store, delivered_cutoff)
    month_store.merge_deliveries(_sales(spark, tables_dir), store)
    return month_store.read_months(spark, store)


def series_history(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = dt.date(2016, 1, 1),
    end: dt.date = EXAMPLE["run_date"],
    brand: str = EXAMPLE["brand"],
    market: str = EXAMPLE["market"],
    top_n: int = EXAMPLE["top_n"],
) -> DataFrame:
    """The brand's profiles as they stood at every month end of a period, as versions."""
    return variants.series_history(ProfileInputs.from_folder(spark, tables_dir), brand, market, top_n, start, end)


def forecast_backtest(spark: SparkSession, tables_dir: str, origins: int = 12, **params) -> DataFrame:
    """How far the trend forecast was off over the last months, per selected product."""
    p = {**EXAMPLE, **params}
    sales = sales_of_interest(spark, tables_dir, p["brand"], p["market"], p["run_date"])
    return forecast.trend_backtest(sales, p["run_date"], origins)


def run_sales_audit(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Every row of the sale feed by what becomes of it in one profile run."""
    p = {**EXAMPLE, **params}
    inputs = ProfileInputs.from_folder(spark, tables_dir)
    selected = profile_job.selected_products(inputs, p["brand"])
    return quality.run_sales_audit(inputs.products, selected, inputs.sales, p["market"], p["run_date"])


def product_abc_classes(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The brand's products in classes A, B and C by their share of units sold in the market."""
    p = {**EXAMPLE, **params}
    inputs = ProfileInputs.from_folder(spark, tables_dir)
    products = profile_job.selected_products(inputs, p["brand"])
    return reports.product_abc_classes(products, profile_job.selected_sales(inputs, products, p["market"], p["run_date"]))


def products_sold_together(
    spark: SparkSession,
    tables_dir: str,
    min_baskets: int = 2,
    market: str = EXAMPLE["market"],
    run_date: dt.date = EXAMPLE["run_date"],
) -> DataFrame:
    """Pairs of products that the same seller often sells on the same day."""
    return reports.products_sold_together(_scoped(spark, tables_dir, market, run_date), min_baskets)


# ---------------------------------------------------------------- catalogue, prices and levels

def catalogue_name_matches(spark: SparkSession, tables_dir: str, similarity: float = 0.8) -> DataFrame:
    """Products that are probably the same part as another one, by their names."""
    return names.name_matches(ingest.load_products(_products(spark, tables_dir)), similarity)


def sale_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale beside the price that the same seller last asked for the product."""
    return prices.price_changes(ingest.parsed_sales(_sales(spark, tables_dir)))


def demand_level_shifts(spark: SparkSession, tables_dir: str, shortest: int = 6, strictness: float = 4.0, **params) -> DataFrame:
    """Months in which demand for a brand's products moved to a new level."""
    p = {**EXAMPLE, **params}
    sales = sales_of_interest(spark, tables_dir, p["brand"], p["market"], p["run_date"])
    return levels.level_shifts(sales, p["run_date"], shortest, strictness)


# ---------------------------------------------------------------- spans and subtotals

def selling_streaks(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Unbroken runs of months in which a product sells in a market, and the pauses between them."""
    p = {**EXAMPLE, **params}
    sales = profile_job.raw_cutoff_prefilter(_sales(spark, tables_dir), p["run_date"])
    scoped = selection.filter_market(selection.filter_as_of(ingest.parsed_sales(sales), p["run_date"]), p["market"])
    return spans.selling_streaks(scoped)


def product_lifetimes(spark: SparkSession, tables_dir: str, silence: int = 6, **params) -> DataFrame:
    """How long each brand's products keep selling in a market, those still selling counted correctly."""
    p = {**EXAMPLE, **params}
    sales = profile_job.raw_cutoff_prefilter(_sales(spark, tables_dir), p["run_date"])
    scoped = selection.filter_market(selection.filter_as_of(ingest.parsed_sales(sales), p["run_date"]), p["market"])
    return spans.product_lifetimes(scoped, variants.brand_products(ProfileInputs.from_folder(spark, tables_dir)), p["run_date"], silence)


def sales_cube(spark: SparkSession, tables_dir: str, run_date: dt.date = EXAMPLE["run_date"]) -> DataFrame:
    """Sales by country, vehicle brand and month of the year, with every subtotal in one table."""
    sales = filter_as_of(spark, tables_dir, run_date)
    return cube.sales_cube(sales, variants.brand_products(ProfileInputs.from_folder(spark, tables_dir)))


def central_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that share the most parts with other well-connected vehicles."""
    edges = graph.approval_edges(ingest.parsed_homologations(_homologations(spark, tables_dir)))
    known = ingest.load_products(_products(spark, tables_dir)).select(F.col("id").alias("productCode"))
    return centrality.central_vehicles(edges.join(known, "productCode", "left_semi"))


def regional_forecast(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The coming month's units in every region of a market, adding up to the country's."""
    p = {**EXAMPLE, **params}
    return regions.regional_forecast(sales_of_interest(spark, tables_dir, p["brand"], p["market"], p["run_date"]), p["run_date"])


def products_to_offer(spark: SparkSession, tables_dir: str, k: int = 10, output_dir: str | None = None, **params) -> DataFrame:
    """Products that each seller of a market lacks but similar sellers carry.

    ``output_dir`` gets the pairs carried (``carried``), those hidden for the test
    (``hidden``), and how many of them the offers find again (``test``).
    """
    p = {**EXAMPLE, **params}
    root = output_dir or outputs.fresh_folder(spark, "products-to-offer")
    outputs.write_new_parquet(offers.carried_products(_scoped(spark, tables_dir, p["market"], p["run_date"])), f"{root}/carried")
    carried = spark.read.parquet(f"{root}/carried")
    outputs.write_new_parquet(offers.hidden_products(carried), f"{root}/hidden")
    outputs.write_new_parquet(offers.offer_test(carried, spark.read.parquet(f"{root}/hidden"), k), f"{root}/test")
    return offers.products_to_offer(carried, k)


def market_price_index(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """How prices in a market move from month to month, each product compared only with itself."""
    p = {**EXAMPLE, **params}
    return prices.price_index(_scoped(spark, tables_dir, p["market"], p["run_date"]))


def late_sales_completion(
    spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2017, 3, 1), market: str = EXAMPLE["market"]
) -> DataFrame:
    """Units that recent sale months will reach once late deliveries are in."""
    end = dt.datetime(cutoff.year, cutoff.month, cutoff.day, tzinfo=dt.timezone.utc)
    delivered = deliveries.delivered(_sales(spark, tables_dir), None, end)
    return completion.expected_units(selection.filter_market(ingest.parsed_sales(delivered), market), cutoff)
