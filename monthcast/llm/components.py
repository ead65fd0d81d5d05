"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Rows (id, smallest) for every id in the links (a, b): the smallest id that they reach.

    In each round every id takes the smallest label among its neighbours, and
    then that label's own label, which halves long chains. Labels that many ids
    have are looked up once. Rounds are checkpointed, so a lost executor costs
    one round at most.
    """
    both = links.select(F.col("a").alias("id"), F.col("b").alias("to")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("to"))
    ).distinct().checkpoint()
    labels = both.groupBy("id").agg(F.least("id", F.min("to")).alias("smallest")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("id").alias("to"), "smallest"), "to").groupBy("id").agg(
            F.min("smallest").alias("near")
        )
        nearer = labels.join(near, "id").select("id", F.col("smallest").alias("old"), F.least("smallest", "near").alias("new"))
        hops = nearer.select(F.col("new").alias("id")).distinct().join(labels, "id").select(
            F.col("id").alias("new"), F.col("smallest").alias("hop")
        )
        moved = nearer.join(hops, "new", "left").select(
            "id", "old", F.least("new", F.coalesce("hop", "new")).alias("smallest")
        ).checkpoint()
        labels = moved.select("id", "smallest")
        if moved.where("old != smallest").isEmpty():
            return labels
