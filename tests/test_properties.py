"""Property tests: random small feeds against a brute-force profile, and plan shape."""

import contextlib
import datetime as dt
import io
import math
import statistics
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from monthcast.plans.profile_job import ProfileInputs, brand_market_series
from monthcast.plans import runs
from monthcast.sources.tables import HOMOLOGATIONS_SCHEMA, PRODUCTS_SCHEMA
from tests.fixtures import sale_row, sales_frame

# Made-up catalogue and approvals: P0..P3 fit brand "acme", P4 only "other".
PRODUCTS = [(f"P{i}", f"name {i}") for i in range(5)]
APPROVALS = [("P0", "g:Acme:m:c"), ("P1", "g:ACME:m:d"), ("P2", "g:acme:m"), ("P3", "g:Acme:x:y"),
             ("P3", "g:Acme:x:z"), ("P4", "g:Other:m:c")]
RUN = dt.date(2017, 6, 30)

sale = st.tuples(
    st.dates(dt.date(2015, 1, 1), dt.date(2017, 12, 31)),
    st.sampled_from(["P0", "P1", "P2", "P3", "P4", "P9"]),
    st.sampled_from(["S1", "S2", "S3", "S10", None]),
    st.sampled_from(["ITC1", "itd2", "IT", "DE1", "FR22"]),
    st.integers(-20, 60),
)


def brute_force(sales, n):
    groups = defaultdict(list)
    for d, code, seller, nuts, q in sales:
        if code in {"P0", "P1", "P2", "P3"} and nuts.lower().startswith("it") and d <= RUN:
            groups[(code, d.month)].append((seller, q))
    out = {}
    for key, rows in groups.items():
        qs = [q for _, q in rows]
        per = defaultdict(int)
        for s, q in rows:
            per[s] += q
        ranked = sorted(per.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
        positive = [q for q in qs if q > 0]
        out[key] = (sum(qs), len(qs), sum(qs) / len(qs), statistics.stdev(qs) if len(qs) > 1 else 0.0,
                    min(positive) if positive else 0, max(qs), [s for s, _ in ranked[:max(n, 0)]])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sale, min_size=0, max_size=40), st.integers(-1, 4))
def test_profiles_match_brute_force(spark, sales, n):
    rows = [sale_row(d.strftime("%Y%m%d"), code, seller, nuts, str(q)) for d, code, seller, nuts, q in sales]
    inputs = ProfileInputs(
        spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA),
        spark.createDataFrame(APPROVALS, HOMOLOGATIONS_SCHEMA),
        sales_frame(spark, rows),
    )
    result = brand_market_series(inputs, "acme", "it", RUN, n).collect()
    assert len(result) == 4 * 12
    want = brute_force(sales, n)
    for r in result:
        got = (r["totalSales"], r["transactionsCount"], r["averageSales"], r["std"], r["minSale"], r["maxSale"],
               r["topSellers"])
        key = (r["id"], r["monthNum"])
        if key not in want:
            assert got == (0, 0, 0.0, 0.0, 0, 0, [])
            continue
        exp = want[key]
        assert got[:2] == exp[:2] and got[4:] == exp[4:]
        assert math.isclose(got[2], exp[2], rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(got[3], exp[3], rel_tol=1e-9, abs_tol=1e-9)


def test_repartitioning_changes_nothing(spark, sf0001):
    inputs = ProfileInputs.from_folder(spark, sf0001)
    shuffled = ProfileInputs(inputs.products.repartition(7), inputs.homologations.repartition(3),
                             inputs.sales.repartition(11))
    a = brand_market_series(inputs, "Velora", "it", RUN, 3, strict=False).collect()
    b = brand_market_series(shuffled, "Velora", "it", RUN, 3, strict=False).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_totals_add_up_to_selected_sales(spark, sf0001):
    series = runs.brand_market_series_nested(spark, sf0001)
    total = sum(v["totalSales"] for r in series.collect() for v in r["months"].values())
    rows = runs.sales_of_interest(spark, sf0001).collect()
    assert total == sum(r["quantity"] for r in rows)


def test_flagship_plan_scans_sales_once_without_python(spark, sf0001):
    series = runs.brand_market_series_nested(spark, sf0001)
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        series.explain()
    plan = buffer.getvalue()
    assert plan.count("cross_sales.parquet") == 1, plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_repeated_approvals_change_nothing(spark, sf0001):
    inputs = ProfileInputs.from_folder(spark, sf0001)
    doubled = ProfileInputs(inputs.products, inputs.homologations.unionByName(inputs.homologations), inputs.sales)
    a = brand_market_series(inputs, "Velora", "it", RUN, 3, strict=False).collect()
    b = brand_market_series(doubled, "Velora", "it", RUN, 3, strict=False).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_flagship_scan_is_pruned_and_filtered(spark, sf0001):
    series = runs.brand_market_series_nested(spark, sf0001)
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        series.explain("formatted")
    plan = buffer.getvalue()
    sales_scan = next(block for block in plan.split("\n\n") if "cross_sales.parquet" in block)
    assert "LessThanOrEqual(date,20170631)" in sales_scan
    for unused in ("sellerName", "sellerTown", "country", "loadedAt"):
        assert unused not in sales_scan.split("ReadSchema:")[1]
