"""Components against a union-find, forecasts and segments against their definitions."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from monthcast.operators.graph import connected_components
from monthcast.operators.ingest import parsed_homologations
from monthcast.plans import runs


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, v in edges:
        a, b = find(("p", p)), find(("v", v))
        if a != b:
            parent[a] = b
    groups = defaultdict(lambda: {"p": set(), "v": set()})
    for node in list(parent):
        groups[find(node)][node[0]].add(node[1])
    out = {}
    for g in groups.values():
        if not g["p"]:
            continue
        smallest = min(g["p"])
        for p in g["p"]:
            out[p] = (smallest, len(g["p"]), len(g["v"]))
    return out


def test_components_match_union_find(spark, sf001):
    homs = parsed_homologations(runs._homologations(spark, sf001)).where(F.col("productCode").isNotNull())
    edges = [(r["productCode"], (r["vehicle"]["group"], r["vehicle"]["brand"].lower(), r["vehicle"]["model"],
                                 r["vehicle"]["modelCode"])) for r in homs.collect()]
    want = union_find_components(edges)
    got = {r["productCode"]: (r["componentId"], r["componentSize"], r["vehicles"])
           for r in runs.vehicle_compatibility_components(spark, sf001).collect()}
    assert got == want


def test_chain_of_approvals_joins_components(spark):
    # Made-up approvals: A-v1-B-v2-C form one chain, D stands alone.
    rows = [("C", "g:b:m:2"), ("B", "g:b:m:2"), ("B", "g:b:m:1"), ("A", "g:b:m:1"), ("D", "g:b:m:9"),
            ("A", "g:B:m:1")]
    homs = parsed_homologations(spark.createDataFrame(rows, "productCode string, vehicle string"))
    got = {r["productCode"]: (r["componentId"], r["componentSize"], r["vehicles"])
           for r in connected_components(homs).collect()}
    assert got == {"A": ("A", 3, 2), "B": ("A", 3, 2), "C": ("A", 3, 2), "D": ("D", 1, 1)}


def test_trend_forecast_matches_numpy(spark, sf001):
    sales = runs.sales_of_interest(spark, sf001)
    end = 2017 * 12 + 5
    hist = defaultdict(dict)
    for r in sales.select("productCode", "date", "quantity").collect():
        m = r["date"].year * 12 + r["date"].month - 1
        hist[r["productCode"]][m] = hist[r["productCode"]].get(m, 0) + r["quantity"]
    got = {r["id"]: r for r in runs.demand_forecast_trend(spark, sf001).collect()}
    assert set(got) == set(hist)
    for pid, months in list(hist.items())[:50]:
        first = min(months)
        t = np.arange(0, end - first + 1)
        y = np.array([months.get(first + i, 0) for i in t], dtype=float)
        if len(t) > 1:
            slope, intercept = np.polyfit(t, y, 1)
        else:
            slope, intercept = 0.0, y[0]
        r = got[pid]
        assert r["monthsUsed"] == len(t)
        assert abs(r["slope"] - slope) < 1e-6 * max(1, abs(slope))
        assert abs(r["forecast"] - (intercept + slope * len(t))) < 1e-6 * max(1, abs(intercept) + abs(slope) * len(t))


def test_seasonal_forecast_shape(spark, sf001):
    fc = runs.seasonal_demand_forecast(spark, sf001)
    per = fc.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min("horizon").alias("lo"), F.max("horizon").alias("hi"))
    assert per.where("n != 12 OR lo != 1 OR hi != 12").count() == 0
    first = fc.where("horizon = 1").select("year", "monthNum").distinct().collect()
    assert [(r["year"], r["monthNum"]) for r in first] == [(2017, 7)]
    assert fc.where(F.isnan("forecast") | F.col("forecast").isNull()).count() == 0


def test_segments_cover_every_seller(spark, sf001):
    seg = runs.seller_segmentation(spark, sf001, k=3)
    sellers = runs.load_sales(spark, sf001).where("NOT parseError AND sellerID IS NOT NULL").select("sellerID").distinct()
    assert seg.count() == sellers.count()
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}
    shares = seg.select(sum(F.abs(F.col(f"m{m:02d}")) for m in range(1, 13)).alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 or r["s"] == 0.0 for r in shares)
