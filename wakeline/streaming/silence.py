"""Streaming alerts for vessels that stop reporting, raised in event time while the silence is ongoing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wakeline.functions.times import epoch_micros, from_epoch_micros
from wakeline.sources.warehouse import Warehouse, partition_by_day
from wakeline.streaming.feed import CLOSING_MICROS, timely_reports, with_event_time
from wakeline.streaming.runner import for_each_batch

SILENCE_ALERTS = "silence_alerts"

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS

# A Python UDF call costs far more than evaluating one vessel, so group vessels into a prime number of state shards.
_NUM_SHARDS = 2039

# Start and end timestamps, in microseconds, of a run of reports with no gap over the silence threshold.
ActivityInterval = tuple[int, int]


def _preaggregate_reports(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch to one activity interval per vessel and time slot to reduce shuffle size."""
    for batch in batches:
        intervals = (
            pa.table(batch)
            .group_by(["mmsi", "slot"])
            .aggregate([("micros", "min"), ("micros", "max")])
        )
        yield from intervals.select(["mmsi", "micros_min", "micros_max"]).to_batches()


def _merge_intervals(
    intervals: Iterable[ActivityInterval], limit: int
) -> list[ActivityInterval]:
    merged: list[ActivityInterval] = []
    for start, end in sorted(intervals):
        if merged and start - merged[-1][1] <= limit:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _detect_silences(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState, limit: int
) -> Iterator[pd.DataFrame]:
    """Emit a silence once the watermark confirms it, and re-emit it whenever its end time may have changed."""
    if pd.isna(key[0]):
        return
    watermark = state.getCurrentWatermarkMs() * 1000
    previous_watermark, *state_columns = state.get if state.exists else (watermark,)
    new_intervals = []
    for pdf in [] if state.hasTimedOut else arrivals:
        new_intervals += zip(
            *(pdf[name].tolist() for name in ("mmsi", "micros_min", "micros_max"))
        )
    updated_mmsis = {mmsi for mmsi, _, _ in new_intervals}

    retained_intervals = []
    deadlines = []
    confirmed_silences = []
    for mmsi, rows in groupby(
        sorted([*zip(*state_columns), *new_intervals]), itemgetter(0)
    ):
        intervals = _merge_intervals((row[1:] for row in rows), limit)
        for (start, end), (next_start, _) in pairwise([*intervals, (None, None)]):
            if next_start is None or next_start > watermark:
                retained_intervals.append((mmsi, start, end))
            if end + limit >= watermark:
                deadlines.append(end + limit)
            elif mmsi in updated_mmsis or end + limit >= previous_watermark:
                confirmed_silences.append((mmsi, end, next_start, watermark))

    state.update((watermark, *map(list, zip(*retained_intervals))))
    if deadlines:
        state.setTimeoutTimestamp(min(deadlines) // 1000 + 1)
    if confirmed_silences:
        yield pd.DataFrame(
            confirmed_silences,
            columns=["mmsi", "since", "resumed", "now"],
            dtype="Int64",
        )


def silence_alerts(
    feed: DataFrame, warehouse: Warehouse, hours: int = 24
) -> list[DataStreamWriter]:
    """Upsert an alert when a vessel sends no on-time report for over ``hours``; set ``resumed_at`` when it resumes."""
    table = warehouse[SILENCE_ALERTS]
    threshold_micros = hours * _HOUR_MICROS
    intervals_df = (
        timely_reports(feed)
        .select("mmsi", epoch_micros("base_datetime").alias("micros"))
        .withColumn("slot", F.expr(f"micros DIV {threshold_micros}"))
        .mapInArrow(
            _preaggregate_reports, "mmsi long, micros_min long, micros_max long"
        )
    )
    silences_df = (
        with_event_time(intervals_df, feed, F.col("micros_max"))
        .withColumn("shard", F.col("mmsi") % _NUM_SHARDS)
        .groupBy("shard")
        .applyInPandasWithState(
            partial(_detect_silences, limit=threshold_micros),
            "mmsi long, since long, resumed long, now long",
            "judged_at long, vessels array<long>, firsts array<long>, lasts array<long>",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )

    def upsert_alerts(df: DataFrame, _: str) -> None:
        # Closing the feed makes every vessel appear silent. Keep only silences that exceeded the
        # threshold before the feed's last report.
        feed_end = (
            df.where(f"now > {CLOSING_MICROS - _DAY_MICROS}")
            .agg(F.max("since"))
            .first()[0]
        )
        alerts_df = (
            df
            if feed_end is None
            else df.where(f"since + {threshold_micros} < {feed_end}")
        ).select(
            "mmsi",
            from_epoch_micros("since").alias("silent_since"),
            from_epoch_micros("resumed").alias("resumed_at"),
        )
        table.upsert(
            alerts_df, ["mmsi", "silent_since"], partition_by_day("silent_since")
        )

    return [for_each_batch(silences_df, table, upsert_alerts, "update")]
