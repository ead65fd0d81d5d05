"""Estimates checked against exact answers computed by brute force."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from monthcast.plans import runs


def exact_groups(spark, tables_dir):
    facts = runs._facts(spark, tables_dir)
    return facts.select("productCode", "monthNum", "sellerID", "quantity").collect()


def test_approx_distinct_sellers_within_five_percent(spark, sf001):
    sellers = defaultdict(set)
    for r in exact_groups(spark, sf001):
        if r["sellerID"] is not None:
            sellers[(r["productCode"], r["monthNum"])].add(r["sellerID"])
    got = {(r["productCode"], r["monthNum"]): r["approxSellers"]
           for r in runs.approx_distinct_sellers(spark, sf001).collect()}
    assert len(got) == len({(r["productCode"], r["monthNum"]) for r in exact_groups(spark, sf001)})
    for key, estimate in got.items():
        exact = len(sellers.get(key, ()))
        assert abs(estimate - exact) <= 0.05 * exact, (key, estimate, exact)


def test_approx_median_rank_bound(spark, sf001):
    values = defaultdict(list)
    for r in exact_groups(spark, sf001):
        values[(r["productCode"], r["monthNum"])].append(r["quantity"])
    for r in runs.approx_monthly_median(spark, sf001).collect():
        qs = sorted(values[(r["productCode"], r["monthNum"])])
        n = len(qs)
        target = math.ceil(n / 2)
        slack = math.ceil(0.01 * n)
        positions = [i + 1 for i, q in enumerate(qs) if q == r["medianQuantity"]]
        assert any(abs(p - target) <= slack for p in positions), (r, n)
        if n <= 99:
            assert r["medianQuantity"] == qs[target - 1]


def test_heavy_hitters_bounds(spark, sf001):
    counts = defaultdict(lambda: defaultdict(int))
    for r in exact_groups(spark, sf001):
        counts[r["monthNum"]][r["productCode"]] += 1
    reported = {(r["monthNum"], r["productCode"]): r["estimatedCount"]
                for r in runs.approx_top_products(spark, sf001).collect()}
    for m, per in counts.items():
        rows = sum(per.values())
        for p, c in per.items():
            if c >= 0.01 * rows:
                assert (m, p) in reported
            if c < 0.005 * rows:
                assert (m, p) not in reported
    for (m, p), est in reported.items():
        assert abs(est - counts[m][p]) <= 0.005 * sum(counts[m].values())


def test_full_sample_is_exact(spark, sf001):
    est = runs.sampled_monthly_totals(spark, sf001, fraction=1.0)
    exact = (
        runs.sales_of_interest(spark, sf001, market="")
        .where(F.length("nutsCode") >= 2)
        .groupBy(F.upper(F.substring("nutsCode", 1, 2)).alias("country"), F.month("date").alias("monthNum"))
        .agg(F.sum("quantity").alias("t"))
    )
    joined = est.join(exact, ["country", "monthNum"], "full").collect()
    assert joined
    for r in joined:
        assert r["estimatedTotal"] == r["t"]
        assert r["standardError"] == 0.0


def test_sample_estimate_is_close_in_total(spark, sf001):
    est = runs.sampled_monthly_totals(spark, sf001, fraction=0.5, seed=3).agg(F.sum("estimatedTotal")).first()[0]
    exact = runs.sales_of_interest(spark, sf001, market="").where(F.length("nutsCode") >= 2).agg(
        F.sum("quantity")).first()[0]
    assert abs(est - exact) <= 0.1 * abs(exact)


def test_price_profile_against_brute_force(spark, sf001):
    prices = defaultdict(list)
    positive = defaultdict(lambda: [0.0, 0])
    facts = runs._facts(spark, sf001).select("productCode", "monthNum", "pricePerUnit", "quantity").collect()
    for r in facts:
        p = r["pricePerUnit"]
        if p is None or math.isnan(p) or math.isinf(p):
            continue
        key = (r["productCode"], r["monthNum"])
        prices[key].append(p)
        if r["quantity"] > 0:
            positive[key][0] += p * r["quantity"]
            positive[key][1] += r["quantity"]
    got = {(r["productCode"], r["monthNum"]): r for r in runs.price_profile(spark, sf001).collect()}
    assert set(got) == set(prices)
    for key, values in prices.items():
        r = got[key]
        ordered = sorted(values)
        n = len(ordered)
        assert r["pricedRows"] == n
        assert r["minPrice"] == ordered[0] and r["maxPrice"] == ordered[-1]
        assert math.isclose(r["meanPrice"], sum(values) / n, rel_tol=1e-9)
        positions = [i + 1 for i, v in enumerate(ordered) if v == r["approxMedianPrice"]]
        assert any(abs(p - math.ceil(n / 2)) <= math.ceil(n / 1000) for p in positions), key
        if positive[key][1]:
            assert math.isclose(r["unitWeightedPrice"], positive[key][0] / positive[key][1], rel_tol=1e-9)
        else:
            assert r["unitWeightedPrice"] is None
