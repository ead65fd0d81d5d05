"""Vehicles whose parts matter most, by an endless walk over the approvals.

Each step goes from a vehicle to one of its products and on to one of that product's
vehicles, or now and then to any vehicle. A vehicle's score is the share of steps that
end there.

The scores solve a linear system whose matrix has eigenvalues between the chance to
jump and 1. So Chebyshev's iteration reaches them in a third of the rounds that
repeating the walk would take. A round sends one number over each approval, to its
product and back; no pair of vehicles is ever formed, however many share a part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chance to go on over a product; else the walk jumps to any vehicle.
FOLLOW = 0.85
#: Each round cuts the error to less than a half, so these leave far less than a thousandth.
ROUNDS = 20


def central_vehicles(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score and number of products of every vehicle in distinct edges (productCode, vehicle)."""
    sizes = edges.groupBy("productCode").agg(F.count(F.lit(1)).alias("vehicles"))
    edges = edges.join(sizes, "productCode").checkpoint()
    count = edges.select("vehicle").distinct().count()
    middle, reach = (2 - FOLLOW) / 2, FOLLOW / 2
    jump = F.lit((1 - FOLLOW) / max(count, 1))
    state = edges.groupBy("vehicle").agg(F.count(F.lit(1)).alias("products")).select(
        "vehicle", "products", F.lit(0.0).alias("score"), jump.alias("rest"), F.lit(0.0).alias("move")
    ).checkpoint()
    step = 0.0
    for number in range(rounds):
        if number == 0:
            keep, step = 0.0, 1 / middle
        else:
            keep = (reach * step) ** 2 / (2 if number == 1 else 4)
            step = 1 / (middle - keep / step)
        moved = state.withColumn("move", F.col("rest") + keep * F.col("move"))
        shares = edges.join(moved.select("vehicle", (F.col("move") / F.col("products")).alias("share")), "vehicle")
        passed = shares.groupBy("productCode").agg((F.sum("share") / F.first("vehicles")).alias("passed"))
        walked = edges.select("productCode", "vehicle").join(passed, "productCode").groupBy("vehicle").agg(F.sum("passed").alias("walked"))
        state = moved.join(walked, "vehicle").select(
            "vehicle", "products", (F.col("score") + step * F.col("move")).alias("score"),
            (F.col("rest") - step * (F.col("move") - FOLLOW * F.col("walked"))).alias("rest"), "move",
        ).checkpoint()
    return state.select("vehicle.*", "products", "score")
