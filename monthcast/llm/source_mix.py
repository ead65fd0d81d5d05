"""Mix sources to target weights, to the word.

Every source gets a budget: its weight's share of a total, at most a fixed
number of times its own size, with what is cut off shared out again by weight.
Documents then get hash-random keys, are range-sorted by key within their
source, and a distributed prefix sum of their sizes tells which of them fit
into the budget:

1. key ranges ("slices") of each source are summed, which combines before the
   shuffle, and the sums of a source's earlier slices are accumulated;
2. inside one slice a window adds up the documents in key order.

A source that holds most of the corpus has as many slices as its rows need, so
no task holds more than one slice. A budget above the source's size takes the
whole source as often as it fits, and the rest from the front of the order. The
document at the cut gives only its first words, so a source's words meet its
budget exactly.

Defined results for unusual rows: null text has size 0 and takes 0; null
sources are one source, ordered last; repeated rows count each; an empty table
gives an empty result. Ties in the key are broken by id and size, so reruns
agree. Columns made on the way are named after none of the input's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from monthcast.llm.words import text_of, words_of

MIX_FIELDS = ("source_size", "target", "taken")


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Weights go to the sources in code-point order, repeating. With ``level``
    as the number of words for one unit of weight, a target is
    ``min(most * size, level * weight)``: sources are ordered by the level at
    which they reach their limit, and the first one that stays below it fixes
    the level. One row per source meets in one task.
    """
    ordered = sizes.withColumn("n", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("n") - 1) % len(weights) + 1).cast("int"))
    everything = W.partitionBy(F.lit(0))
    by_level = W.partitionBy(F.lit(0)).orderBy("full_at", "n")
    before = by_level.rowsBetween(W.unboundedPreceding, -1)
    here_on = by_level.rowsBetween(W.currentRow, W.unboundedFollowing)
    levels = (
        ordered.withColumn("weight", weight)
        .withColumn("full_at", most * F.col("source_size") / F.col("weight"))
        .withColumn("total", share * F.sum("source_size").over(everything))
        .withColumn("full", F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.sum("weight").over(here_on))
    )
    fits = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "n", "level"))
    target = F.least(
        most * F.col("source_size"),
        F.coalesce(F.min(fits).over(everything)["level"], F.lit(float("inf"))) * F.col("weight"),
    )
    return levels.select("source", "source_size", target.alias("target"))


def mixed(
    rows: DataFrame,
    id_column: str,
    source_column: str,
    size_column: str,
    weights: tuple[float, ...],
    share: float,
    most: float = 2.0,
    seed: int = 17,
    rows_per_slice: int = 10_000,
    into: str = "mix",
) -> DataFrame:
    """``rows`` with a struct column: source_size, target and taken (words, repeats counted).

    ``share`` is the mix's size as a part of all sizes; ``most`` limits how
    often a source may repeat. ``rows`` is read twice: once for the sums, once
    for the result.
    """
    slices = max(1024, rows.count() // rows_per_slice)
    key = F.xxhash64(F.lit(seed), f"`{id_column}`", f"`{size_column}`")
    # The key's place in its range, as a slice number; it rises with the key.
    place = F.floor((key.cast("double") / F.lit(2.0**64) + 0.5) * slices).cast("long")
    inner = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")
    keyed = rows.select(
        inner,
        F.col(f"`{source_column}`").alias("source"),
        F.col(f"`{size_column}`").cast("long").alias("size"),
        F.col(f"`{id_column}`").alias("id"),
        key.alias("key"),
        place.alias("slice"),
    )
    sums = keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    # A checkpoint keeps the one small table of sums from being computed three times.
    sums = sums.checkpoint()
    targets = source_targets(
        sums.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, most
    )
    earlier = W.partitionBy("source").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("source").alias("s"), F.col("slice").alias("k"),
        F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset"),
    )
    plan = offsets.join(targets, _same(F.col("s"), F.col("source"))).select(
        "s", "k", "offset", "source_size", "target"
    )
    within = W.partitionBy("source", "slice").orderBy("key", "id", "size").rowsBetween(W.unboundedPreceding, -1)
    started = keyed.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = started.join(plan, _same(F.col("s"), F.col("source")) & (F.col("k") == F.col("slice")))
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - rounds * F.col("source_size") - F.col("offset") - F.col("ahead")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    found = F.struct("source_size", "target", taken.cast("long").alias("taken"))
    return placed.select(*(F.col("row")[c].alias(c) for c in rows.columns if c != into), found.alias(into))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space kept."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...],
    share: float,
    most: float = 2.0,
    text: str = "text",
    id_column: str = "doc_id",
    source_column: str = "source",
    length_column: str | None = "n_chars",
) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last one cut at the budget.

    A document without words belongs to no mix. ``length_column``, if given
    and present, is renewed where the text was cut.
    """
    size, into = "_words", "_mix"
    while {size, into} & set(docs.columns):
        size, into = size + "_", into + "_"
    sized = docs.withColumn(size, F.size(words_of(text_of(text))).cast("long"))
    found = mixed(sized, id_column, source_column, size, weights, share, most, into=into)
    taken, whole = F.col(into)["taken"], F.col(size)
    # How many words each copy has: all of them, but for the copy at the cut.
    copies = found.where(taken > 0).withColumn(
        into, F.explode(F.transform(F.sequence(F.lit(0), taken - 1, whole), lambda done: F.least(whole, taken - done)))
    )
    cut = F.when(F.col(into) < whole, first_words(F.col(text), F.col(into))).otherwise(F.col(text))
    changed = {text: cut}
    if length_column in docs.columns:
        changed[length_column] = (
            F.when(F.col(into) < whole, F.length(cut)).otherwise(F.col(length_column)).cast(docs.schema[length_column].dataType)
        )
    return copies.select(*(changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns))
