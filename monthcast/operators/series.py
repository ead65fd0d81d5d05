"""Dense twelve-month series: spine, left enrichment, zero fill and nesting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.calendar import month_name
from monthcast.operators.measures import STATS_COLUMNS


def empty_stats() -> dict[str, Column]:
    """Statistics of a month without sales: zeros and an empty seller list."""
    return {
        "totalSales": F.lit(0).cast("bigint"),
        "transactionsCount": F.lit(0).cast("bigint"),
        "averageSales": F.lit(0.0),
        "std": F.lit(0.0),
        "minSale": F.lit(0).cast("bigint"),
        "maxSale": F.lit(0).cast("bigint"),
        "topSellers": F.array().cast("array<string>"),
    }


SERIES_COLUMNS = ["id", "name", "monthNum", *STATS_COLUMNS]


def month_spine(entities: DataFrame) -> DataFrame:
    """Twelve rows per entity row: ``monthNum`` 1..12 and the month's name."""
    return entities.withColumn("monthNum", F.explode(F.sequence(F.lit(1), F.lit(12)))).withColumn(
        "month", month_name("monthNum")
    )


def enrich_left(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    hit: Mapping[str, Column],
    miss: Mapping[str, Column],
    flag: str | None = None,
) -> DataFrame:
    """Left outer equi-join with a caller's rule for hits and misses.

    ``on`` lists shared key names, or maps left key names to right key names.
    Each output column ``c`` in ``hit`` is taken from the matched right row;
    on a miss it is ``miss[c]``. A marker column on the right tells a miss from
    a right row whose value is NULL. ``flag`` optionally names a boolean output
    column that is true on a hit.
    """
    pairs = list(on.items()) if isinstance(on, Mapping) else [(k, k) for k in on]
    marker = "_hit"
    right_cols = [F.col(r).alias(f"_k{i}") for i, (_, r) in enumerate(pairs)]
    shaped = right.select(*right_cols, *[expr.alias(f"_v_{c}") for c, expr in hit.items()], F.lit(True).alias(marker))
    cond = [left[left_key] == F.col(f"_k{i}") for i, (left_key, _) in enumerate(pairs)]
    joined = left.join(shaped, on=cond, how="left")
    found = F.col(marker).isNotNull()
    out = [F.col(c) for c in left.columns]
    if flag:
        out.append(found.alias(flag))
    out += [F.when(found, F.col(f"_v_{c}")).otherwise(miss[c]).alias(c) for c in hit]
    return joined.select(*out)


def zero_fill(spine: DataFrame, stats: DataFrame, keys: Sequence[str] = ("id", "monthNum"),
              stat_keys: Sequence[str] = ("productCode", "monthNum"), every: tuple[str, Column] | None = None) -> DataFrame:
    """Attach statistics to a spine; months without statistics get empty values.

    ``spine`` carries ``month``; a hit keeps the statistics' own values.

    ``every`` names one more key of ``stats`` and an array of its distinct values, which
    must hold all that occur there. Each spine row is returned once for every one of
    them. The rows are multiplied after the join only, so it shuffles and sorts the
    spine as it is given.
    """
    empty = empty_stats()
    if every is None:
        hit = {c: F.col(c) for c in empty}
        return enrich_left(spine, stats, dict(zip(keys, stat_keys)), hit, empty)
    key, values = every
    found = stats.groupBy(*stat_keys).agg(F.collect_list(F.struct(key, *empty)).alias("_found"))
    none = F.array().cast(found.schema["_found"].dataType)
    joined = enrich_left(spine, found, dict(zip(keys, stat_keys)), {"_found": F.col("_found")}, {"_found": none})
    missing = F.transform(
        "_missing",
        lambda value: F.struct(value.alias(key), *(default.alias(c) for c, default in empty.items())),
    )
    left = joined.withColumn("_missing", F.array_except(values, F.col(f"_found.{key}")))
    return left.select(*spine.columns, F.inline(F.concat("_found", missing)))


def nest_series(series: DataFrame, keys: Sequence[str] = ("id", "name")) -> DataFrame:
    """One row per entity with ``months``: a map from month number to statistics."""
    record = F.struct(*[F.col(c) for c in STATS_COLUMNS])
    return series.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("monthNum"), record))).alias("months")
    )


def monthly_enrichment(
    entities: DataFrame,
    entity_keys: Sequence[str],
    facts: DataFrame,
    run_date: dt.date,
    measures: Mapping[str, Column],
    defaults: Mapping[str, Column],
    fact_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Dense month-of-year profile of any entity table over any fact table.

    Facts dated after ``run_date`` are ignored; the rest are grouped once by
    (entity key, month of year) with the caller's aggregate ``measures``, and
    every entity gets all twelve months, ``defaults`` where it has no facts.
    """
    fact_keys = list(fact_keys or entity_keys)
    grouped = (
        facts.where(F.col("date") <= F.lit(run_date))
        .withColumn("monthNum", F.month("date"))
        .groupBy(*fact_keys, "monthNum")
        .agg(*[expr.alias(name) for name, expr in measures.items()])
    )
    spine = entities.select(*entity_keys).withColumn("monthNum", F.explode(F.sequence(F.lit(1), F.lit(12))))
    hit = {name: F.col(name) for name in measures}
    keys = dict(zip([*entity_keys, "monthNum"], [*fact_keys, "monthNum"]))
    return enrich_left(spine, grouped, keys, hit, defaults)
