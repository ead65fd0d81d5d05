"""Live alerts for sellers that stop delivering for much longer than they usually pause.

Each seller's delivery days live in keyed streaming state: the first, the last and
their number. A call for every seller would cost more than its work, so sellers share
the state of a group, dealt by hash. A group's timer is set for the first day on which
one of its sellers' silence becomes unusual. Spark fires it as soon as any delivery in
the feed reaches that day. A seller that returns later than that, before the timer could
fire, gets its alert from the gap itself. So the alerts don't depend on how the feed was
cut into batches.

The alerts go to a Parquet sink that writes each batch once, also after a restart.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from monthcast.streaming.sources import sales_stream, state_partitions

ALERT_SCHEMA = "sellerID string, lastDelivery date, deliveryDays bigint, meanGap double, alertDay date"
_STATE_SCHEMA = "sellers array<struct<sellerID: string, first: int, last: int, days: bigint, told: boolean>>"
_DAY_MS = 86_400_000


def _delivery_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per seller and day of each batch, so that a busy seller's rows don't all travel."""
    for batch in batches:
        days = pa.Table.from_batches([batch]).group_by(["sellerID", "day"]).aggregate([("deliveredAt", "max")])
        yield from days.select(["sellerID", "day", "deliveredAt_max"]).rename_columns(["sellerID", "day", "deliveredAt"]).to_batches()


def alert_day(first: int, last: int, days: int, patience: int) -> int:
    """The first day on which a silence since ``last`` is unusual; days count from 1970."""
    return last + 1 + patience * (last - first) // (days - 1)


def start_silence_alerts(
    spark: SparkSession, landing_dir: str, sink_path: str, checkpoint_dir: str, least_days: int = 5, patience: int = 3,
    max_files_per_trigger: int | None = 1, partitions: int | None = None, groups: int = 1024,
) -> StreamingQuery:
    """Start (or resume) the alerts.

    A seller is watched from its ``least_days``-th delivery day on. It is reported
    once no delivery came for ``patience`` times its mean gap, after the day itself.
    ``groups`` is how many groups the sellers are dealt to; it must stay the same
    when the alerts resume.
    """
    if least_days < 2 or patience < 1:
        raise ValueError("least_days must be at least 2, and patience at least 1")

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sellers = {seller: tuple(known) for seller, *known in state.get[0]} if state.exists else {}
        found = []

        def due(first: int, last: int, days: int) -> int | None:
            return alert_day(first, last, days, patience) if days >= least_days else None

        def tell(seller: str, first: int, last: int, days: int) -> None:
            found.append((seller, last, days, (last - first) / (days - 1), due(first, last, days)))

        if not state.hasTimedOut:
            delivered = {pair for frame in frames for pair in zip(frame["sellerID"], frame["day"].tolist()) if pair[0] is not None}
            for seller, day in sorted(delivered):
                first, last, days, told = sellers.get(seller, (day, None, 0, False))
                if last is not None and day <= last:
                    continue
                until = due(first, last, days)
                if until is not None and day >= until and not told:
                    tell(seller, first, last, days)
                sellers[seller] = (first, day, days + 1, False)
        timer = None
        for seller, (first, last, days, told) in sellers.items():
            until = due(first, last, days)
            if until is None or told:
                continue
            # The watermark is 1 ms behind the newest delivery and has to pass the timer.
            at = until * _DAY_MS - 2
            if at < state.getCurrentWatermarkMs():
                tell(seller, first, last, days)
                sellers[seller] = (first, last, days, True)
            else:
                timer = at if timer is None else min(timer, at)
        state.update(([(seller, *known) for seller, known in sellers.items()],))
        if timer is not None:
            state.setTimeoutTimestamp(timer)
        if found:
            alerts = pd.DataFrame(found, columns=["sellerID", "lastDelivery", "deliveryDays", "meanGap", "alertDay"])
            for column in ("lastDelivery", "alertDay"):
                alerts[column] = pd.to_datetime(alerts[column], unit="D").dt.date
            yield alerts

    day = F.floor(F.unix_micros("loadedAt") / F.lit(_DAY_MS * 1000)).cast("int")
    # Rows without a seller stay in until the end, since they too show how far the feed is.
    deliveries = (
        sales_stream(spark, landing_dir, max_files_per_trigger)
        .select("sellerID", day.alias("day"), F.col("loadedAt").alias("deliveredAt"))
        .mapInArrow(_delivery_days, "sellerID string, day int, deliveredAt timestamp")
        .withWatermark("deliveredAt", "1 millisecond")
        .withColumn("group", F.pmod(F.hash("sellerID"), F.lit(int(groups))))
    )
    alerts = deliveries.groupBy("group").applyInPandasWithState(
        watch, ALERT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    with state_partitions(spark, partitions):
        return (
            alerts.writeStream.outputMode("append").format("parquet")
            .option("path", sink_path)
            .option("checkpointLocation", os.path.join(checkpoint_dir, "silence-alerts"))
            .trigger(availableNow=True)
            .start()
        )


def read_silence_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    """All alerts sent so far, one row per seller and silence."""
    return spark.read.schema(ALERT_SCHEMA).parquet(sink_path)
