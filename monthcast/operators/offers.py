"""Products to offer to sellers: what similar sellers carry and they don't.

Matrix factorisation gives every seller and product a short vector, whose product
says how well the two fit. Comparing every seller with every product would grow with
the square of the feed, so sellers of like taste share one list of products, best
first. A seller reads its list just far enough: past as many products as it carries
itself, and a few times as many as it needs. Its own vector then puts these in order.
So each seller gets all its offers, and the work grows with the pairs carried.

The factorisation knows sellers and products by 32-bit hashes. Two that share a hash
share a vector, but never what they carry, which is compared by the codes themselves.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Products of a shared list that travel together.
PIECE = 100
#: How many times more products a seller's own vector puts in order than it needs.
CHOICE = 5


def carried_products(sales: DataFrame) -> DataFrame:
    """The different (sellerID, productCode) pairs with a sale above zero."""
    known = F.col("sellerID").isNotNull() & F.col("productCode").isNotNull() & (F.col("quantity") > 0)
    return sales.where(known).select("sellerID", "productCode").distinct()


def _fit(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def _offers(carried: DataFrame, sellers: DataFrame, listed: DataFrame, k: int) -> DataFrame:
    """The ``k`` best offers per seller.

    ``sellers`` has sellerID, taste and vector; ``listed`` has taste, productCode,
    its vector, and the score that orders the list of that taste.
    """
    needed = carried.groupBy("sellerID").agg((F.count(F.lit(1)) + CHOICE * k).alias("needed"))
    longest = needed.agg(F.max("needed")).first()[0] or 0
    in_list = Window.partitionBy("taste").orderBy(F.desc("score"), "productCode")
    pieces = (
        listed.withColumn("place", F.row_number().over(in_list))
        .where(F.col("place") <= longest)
        .groupBy("taste", F.floor((F.col("place") - 1) / PIECE).alias("piece"))
        .agg(F.collect_list(F.struct("productCode", F.col("vector").alias("productVector"))).alias("products"))
    )
    readers = sellers.join(needed, "sellerID").withColumn(
        "piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("needed") - 1) / PIECE)))
    )
    # Scored before the carried products go, so that no vectors travel to that join.
    scored = F.transform(
        "products", lambda p: F.struct(p["productCode"].alias("productCode"), _fit(F.col("vector"), p["productVector"]).alias("score"))
    )
    choice = (
        readers.join(pieces, ["taste", "piece"])
        .select("sellerID", F.inline(scored))
        .join(carried, ["sellerID", "productCode"], "left_anti")
    )
    best = Window.partitionBy("sellerID").orderBy(F.desc("score"), "productCode")
    return choice.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("sellerID", "rank", "productCode", "score")


def _taste_vectors(carried: DataFrame, rank: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Vectors (sellerID, vector) and (productCode, vector); a product's grows with its number of sellers.

    A few sales say little about a product, so that widely carried ones are the safer offers.
    """
    known = carried.select(F.hash("sellerID").alias("seller"), F.hash("productCode").alias("product"), F.lit(1.0).alias("carried"))
    model = ALS(
        userCol="seller", itemCol="product", ratingCol="carried", implicitPrefs=True, rank=rank, alpha=40.0, regParam=0.1, seed=seed
    ).fit(known)
    found = []
    for code, factors in (("sellerID", model.userFactors), ("productCode", model.itemFactors)):
        counts = carried.groupBy(code).agg(F.count(F.lit(1)).alias("n"))
        found.append(counts.join(factors.select(F.col("id").alias("hashed"), "features"), F.hash(code) == F.col("hashed")))
    of_sellers, of_products = found
    weighted = F.transform("features", lambda x: x.cast("double") * F.col("n"))
    return of_sellers.select("sellerID", F.col("features").alias("vector")), of_products.select("productCode", weighted.alias("vector"))


def _taste_groups(of_sellers: DataFrame, tastes: int, seed: int) -> tuple[DataFrame, list]:
    """Sellers with the number of their taste, and the middle of each taste."""
    points = of_sellers.withColumn("point", array_to_vector("vector"))
    different = points.dropDuplicates(["vector"])
    # Clustering needs at least two groups, and as many different points as groups.
    count = min(tastes, different.count())
    if count < 2:
        return of_sellers.withColumn("taste", F.lit(0)), [different.first()["vector"]]
    groups = KMeans(k=count, seed=seed, initMode="random", featuresCol="point", predictionCol="taste").fit(different)
    return groups.transform(points).drop("point"), groups.clusterCenters()


def products_to_offer(carried: DataFrame, k: int, tastes: int = 16, rank: int = 8, seed: int = 7) -> DataFrame:
    """``k`` products per seller that it doesn't carry, or all of them if there are fewer.

    ``carried`` is read several times, so it should be a stored table.
    """
    if carried.isEmpty():
        return carried.select("sellerID", F.lit(0).alias("rank"), "productCode", F.lit(0.0).alias("score"))
    of_sellers, of_products = _taste_vectors(carried, rank, seed)
    placed, middles = _taste_groups(of_sellers, tastes, seed)
    centres = F.array(*(
        F.struct(F.lit(n).alias("taste"), F.array(*(F.lit(float(x)) for x in middle)).alias("centre")) for n, middle in enumerate(middles)
    ))
    listed = of_products.select("productCode", "vector", F.inline(centres)).withColumn("score", _fit(F.col("vector"), F.col("centre")))
    return _offers(carried, placed, listed, k)


def most_carried(carried: DataFrame, k: int) -> DataFrame:
    """For comparison: the most widely carried products that each seller lacks."""
    listed = carried.groupBy("productCode").agg(F.count(F.lit(1)).cast("double").alias("score"))
    one = F.array(F.lit(1.0))
    return _offers(
        carried, carried.select("sellerID").distinct().select("sellerID", F.lit(0).alias("taste"), one.alias("vector")),
        listed.select(F.lit(0).alias("taste"), "productCode", F.array("score").alias("vector"), "score"), k,
    )


def hidden_products(carried: DataFrame) -> DataFrame:
    """One random product of each seller that carries several."""
    drawn = F.min_by("productCode", F.xxhash64("sellerID", "productCode", F.lit("hidden")))
    return carried.groupBy("sellerID").agg(drawn.alias("productCode"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")


def offer_test(carried: DataFrame, hidden: DataFrame, k: int) -> DataFrame:
    """How many hidden products are found again by offers that are made without them.

    One row: the sellers tested, the share of them whose hidden product is among
    their offers, and the same share for the most widely carried products.
    """
    rest = carried.join(hidden, ["sellerID", "productCode"], "left_anti")
    found = lambda offers: offers.select("sellerID", "productCode", F.lit(1).alias("hit"))
    tested = hidden.join(found(products_to_offer(rest, k)).withColumnRenamed("hit", "offered"), ["sellerID", "productCode"], "left")
    tested = tested.join(found(most_carried(rest, k)).withColumnRenamed("hit", "common"), ["sellerID", "productCode"], "left")
    share = lambda hit: F.avg(F.coalesce(F.col(hit), F.lit(0)))
    return tested.agg(F.count(F.lit(1)).alias("sellers"), share("offered").alias("offersFound"), share("common").alias("mostCarriedFound"))
