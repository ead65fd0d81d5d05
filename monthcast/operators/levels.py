"""Months in which a product's demand moved to a new level.

A product's monthly units are divided into stretches of constant demand at the
lowest cost: squared distances from each stretch's mean, plus a price for every
further stretch. That price follows the product's own month-to-month noise, so
restless products need larger shifts.

Months are first summed per product in Spark. What reaches Python is one short array
for each product, in Arrow batches; its best division is found exactly, by dynamic
programming over the last stretches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.operators.forecast import monthly_history

#: Costs this close to each other, relatively, count as equal.
EQUAL = 1e-6
_SHIFT = pa.list_(pa.struct([("month", pa.int32()), ("before", pa.float64()), ("after", pa.float64())]))


def best_stretches(units: np.ndarray, shortest: int, strictness: float) -> list[int]:
    """First months (from 0) of the stretches at the lowest cost; of equal ones the fewest and earliest."""
    count = len(units)
    most = max(1, count // shortest)
    if most == 1:
        return [0]
    units = units - units.mean()  # small numbers keep the sums exact enough
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (units, units**2))
    start, stop = np.arange(count + 1)[:, None], np.arange(count + 1)[None, :]
    length = stop - start
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = squares[None, :] - squares[:, None] - (sums[None, :] - sums[:, None]) ** 2 / length
    cost = np.where(length >= shortest, np.maximum(spread, 0), np.inf)
    price = strictness * np.mean(np.diff(units) ** 2)
    # rest[k][i]: the lowest cost of the months from i on in k + 1 stretches.
    rest = [cost[:, count]]
    for _ in range(1, most):
        rest.append((cost + rest[-1][None, :]).min(axis=1) + price)
    limit = min(r[0] for r in rest) * (1 + EQUAL)
    left = next(k for k, r in enumerate(rest) if r[0] <= limit)
    found, paid = [0], 0.0
    while left:
        left -= 1
        totals = paid + cost[found[-1]] + price + rest[left]
        # Rounding may put even the best a little over the limit.
        following = int(np.flatnonzero(totals <= max(limit, totals.min()))[0])
        paid += cost[found[-1], following] + price
        found.append(following)
    return found


def level_shifts(selected_sales: DataFrame, run_date: dt.date, shortest: int, strictness: float) -> DataFrame:
    """One row per product and shift: its month, and the mean monthly units before and after it."""
    if shortest < 1 or strictness <= 0:
        raise ValueError("the shortest stretch must be at least 1 month, and strictness above 0")
    end = run_date.year * 12 + run_date.month - 1

    def divide(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for history in batch.to_pylist():
                first = min(month["m"] for month in history)
                units = np.zeros(end - first + 1)
                for month in history:
                    units[month["m"] - first] = month["y"]
                starts = best_stretches(units, shortest, strictness)
                means = [float(units[a:b].mean()) for a, b in zip(starts, [*starts[1:], len(units)])]
                rows.append([{"month": first + a, "before": m, "after": n} for a, m, n in zip(starts[1:], means, means[1:])])
            yield pa.array(rows, _SHIFT)

    found = F.arrow_udf(divide, "array<struct<month: int, before: double, after: double>>")
    history = F.collect_list(F.struct("m", F.col("y").cast("double").alias("y")))
    shifts = monthly_history(selected_sales).groupBy("id").agg(history.alias("history")).select("id", F.explode(found("history")).alias("s"))
    month = F.make_date(F.floor(F.col("s.month") / 12).cast("int"), (F.col("s.month") % 12 + 1).cast("int"), F.lit(1))
    return shifts.select("id", month.alias("shiftMonth"), F.col("s.before").alias("unitsBefore"), F.col("s.after").alias("unitsAfter"))
