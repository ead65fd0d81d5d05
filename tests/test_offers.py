"""Offers to sellers: complete, never carried already, from like sellers, and tested on hidden products."""

import random
from collections import defaultdict

from monthcast.operators import offers
from monthcast.plans import runs

PAIRS = "sellerID string, productCode string"


def _by_seller(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["sellerID"], r["rank"])):
        found[r["sellerID"]].append(r)
    return found


def test_offers_come_from_sellers_that_share_products(spark):
    draw = random.Random(2)
    pairs = {(f"{side}{s}", f"{side}-{p}") for side in "AB" for s in range(40) for p in draw.sample(range(60), 12)}
    carried = spark.createDataFrame(sorted(pairs), PAIRS)
    found = _by_seller(offers.products_to_offer(carried, 8).collect())
    assert len(found) == 80 and all([r["rank"] for r in rows] == list(range(1, 9)) for rows in found.values())
    rows = [r for of_one in found.values() for r in of_one]
    assert len({(r["sellerID"], r["productCode"]) for r in rows}) == 640
    assert not pairs & {(r["sellerID"], r["productCode"]) for r in rows}
    assert sum(r["sellerID"][0] == r["productCode"][0] for r in rows) >= 0.9 * len(rows)


def test_sellers_that_lack_few_products_get_all_of_them(spark):
    pairs = [("all but one", f"P{n}") for n in range(300)] + [("one", "P300"), ("one ", "P0"), ("", "P1")]
    found = _by_seller(offers.products_to_offer(spark.createDataFrame(pairs, PAIRS), 7).collect())
    assert {s: len(rows) for s, rows in found.items()} == {"all but one": 1, "one": 7, "one ": 7, "": 7}
    assert found["all but one"][0]["productCode"] == "P300"
    assert offers.products_to_offer(spark.createDataFrame([], PAIRS), 7).count() == 0


def test_hidden_products_are_found_about_as_often_as_common_ones(spark, sf001, scratch):
    out = f"{scratch}/offers"
    assert runs.products_to_offer(spark, sf001, output_dir=out).count() > 0
    test = spark.read.parquet(f"{out}/test").first()
    common = test["mostCarriedFound"]
    assert test["sellers"] > 100
    assert test["offersFound"] >= common - 3 * (common * (1 - common) / test["sellers"]) ** 0.5


def _plan_nodes(plan):
    yield plan
    children = plan.children()
    for k in range(children.size()):
        yield from _plan_nodes(children.apply(k))


def test_no_vectors_travel_to_the_join_with_carried_products(spark):
    carried = spark.createDataFrame([("S", "A"), ("S", "B"), ("T", "A")], "sellerID string, productCode string")
    vector = "array(1.0, 2.0)"
    sellers = carried.select("sellerID").distinct().selectExpr("sellerID", "0 AS taste", f"{vector} AS vector")
    listed = spark.createDataFrame([("A", 3.0), ("B", 2.0), ("C", 1.0)], "productCode string, score double").selectExpr(
        "0 AS taste", "productCode", f"{vector} AS vector", "score"
    )
    found = offers._offers(carried, sellers, listed, 2)
    assert {(r["sellerID"], r["productCode"], r["score"]) for r in found.collect()} == {("S", "C", 5.0), ("T", "B", 5.0), ("T", "C", 5.0)}
    joins = [n for n in _plan_nodes(found._jdf.queryExecution().optimizedPlan()) if "LeftAnti" in n.simpleString(100)]
    assert len(joins) == 1
    assert [joins[0].output().apply(k).name() for k in range(joins[0].output().size())] == ["sellerID", "productCode", "score"]
