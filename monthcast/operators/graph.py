"""Connected components of the product-vehicle approval graph.

Products and vehicles form a bipartite graph; each parsed approval is an
edge. Components are found by alternating minimum-label propagation, all as
DataFrame joins and aggregations:

* every vehicle takes the smallest label of its products,
* every product takes the smallest label of its vehicles,
* every product takes the label of its label's product when smaller
  (pointer jumping, which shortens long chains of approvals geometrically),

starting from each product's own code, until no label changes. Labels are
always product codes of the same component and only ever shrink, so the loop
ends with every product labelled by the smallest product code of its
component. Each round's labels are checkpointed to the
session's checkpoint folder, which keeps the plan short and lets a lost
executor recompute from the last round rather than from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approval_edges(parsed_homologations: DataFrame) -> DataFrame:
    """Distinct (productCode, vehicle) edges; the vehicle's brand is lower-cased."""
    v = F.col("vehicle")
    vehicle = F.struct(
        v["group"].alias("group"), F.lower(v["brand"]).alias("brand"), v["model"].alias("model"),
        v["modelCode"].alias("modelCode"),
    )
    return (
        parsed_homologations.where(F.col("productCode").isNotNull())
        .select("productCode", vehicle.alias("vehicle"))
        .distinct()
    )


def propagate_min_labels(edges: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Per product, the smallest product code reachable through shared vehicles."""
    edges = edges.checkpoint()
    labels = edges.select("productCode").distinct().withColumn("label", F.col("productCode")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        by_vehicle = edges.join(labels, "productCode").groupBy("vehicle").agg(F.min("label").alias("vlabel"))
        hopped = edges.join(by_vehicle, "vehicle").groupBy("productCode").agg(F.min("vlabel").alias("label"))
        # Each distinct label is looked up once, however many products carry it.
        parents = hopped.select("label").distinct().join(
            hopped.select(F.col("productCode").alias("label"), F.col("label").alias("_parent")), "label"
        )
        updated = hopped.join(parents, "label", "left").select(
            "productCode", F.least(F.col("label"), F.coalesce(F.col("_parent"), F.col("label"))).alias("label")
        )
        if rounds % checkpoint_every == 0:
            updated = updated.checkpoint()
        changed = (
            updated.alias("n").join(labels.alias("o"), "productCode")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels


def connected_components(parsed_homologations: DataFrame) -> DataFrame:
    """Per product: componentId (smallest code in its component), its product and vehicle counts."""
    edges = approval_edges(parsed_homologations)
    labels = propagate_min_labels(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("componentSize"))
    vehicles = (
        edges.join(labels, "productCode").groupBy("label").agg(F.count_distinct("vehicle").alias("vehicles"))
    )
    return labels.join(sizes, "label").join(vehicles, "label").select(
        "productCode", F.col("label").alias("componentId"), "componentSize", "vehicles"
    )
