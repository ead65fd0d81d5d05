"""Vehicle scores against the walk itself, repeated in plain numpy."""

import numpy as np
import pytest

from monthcast.plans import runs


def test_scores_are_the_shares_of_an_endless_walk(spark, sf001):
    found = runs.central_vehicles(spark, sf001).collect()
    products = {r["id"] for r in runs.load_products(spark, sf001).collect()}
    approvals = [r for r in runs.load_homologations(spark, sf001).collect() if not r["parseError"] and r["productCode"] in products]
    fields = lambda v: (v["group"], v["brand"].lower(), v["model"], v["modelCode"])
    edges = {(r["productCode"], fields(r["vehicle"])) for r in approvals}
    vehicles, parts = sorted({v for _, v in edges}), sorted({p for p, _ in edges})
    place, part = {v: n for n, v in enumerate(vehicles)}, {p: n for n, p in enumerate(parts)}
    links = np.zeros((len(vehicles), len(parts)))
    for p, v in edges:
        links[place[v], part[p]] = 1
    there, back = links / links.sum(axis=1, keepdims=True), links / links.sum(axis=0)
    score = np.full(len(vehicles), 1 / len(vehicles))
    for _ in range(200):
        score = 0.85 * (back @ (there.T @ score)) + 0.15 / len(vehicles)
    assert {fields(r): r["products"] for r in found} == {v: int(links[n].sum()) for v, n in place.items()}
    assert [r["score"] for r in found] == pytest.approx([score[place[fields(r)]] for r in found], rel=1e-4)
    assert sum(r["score"] for r in found) == pytest.approx(1, rel=1e-6)
