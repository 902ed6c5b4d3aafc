"""Downsample trajectories or resample them at fixed intervals for display and replay."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import wrap_degrees
from wakeline.functions.times import (
    ceil_time_bucket,
    seconds_between,
    floor_time_bucket,
    time_bucket_start,
)
from wakeline.operators.batches import group_start_mask, rebatch_by_group
from wakeline.operators.lookups import (
    DEFAULT_MAX_POINTS,
    MAX_POINTS,
    Time,
    position_history,
    validate_range,
)
from wakeline.operators.outliers import MAX_SPEED_KPH
from wakeline.operators.sequencing import Sequencer, apply_per_vessel
from wakeline.operators.skew import repartition_light_keys
from wakeline.operators.walking import filter_accepted_batches, with_fix_columns
from wakeline.schemas import POSITION_COLUMNS

# Fetch this multiple of a display trajectory's point limit to allow for rejected points.
FETCH_FACTOR = 5

_HOUR = 3600


def thin(
    positions: DataFrame, sequencer: Sequencer, max_points: int | str
) -> DataFrame:
    """Keep every n-th position, up to ``max_points`` (a number or a column), plus the last if the limit allows.

    ``source_index`` is the 0-based index among the ``source_points`` input rows; ``point_no`` is the 1-based output index.
    """
    numbered = sequencer.number(
        positions, [F.asc_nulls_last(name) for name in POSITION_COLUMNS], "source_index"
    )
    return (
        sequencer.count_peers(numbered, [], "source_points")
        .withColumns(
            {
                "source_index": F.expr("source_index - 1"),
                "step": F.expr(f"ceil(source_points / {max_points})"),
            }
        )
        .withColumn("point_no", F.expr("ceil(source_index / step) + 1"))
        .filter(
            f"source_index % step = 0 OR (source_index = source_points - 1 AND point_no <= {max_points})"
        )
        .drop("step")
    )


def downsample(positions: DataFrame, max_points: int) -> DataFrame:
    """Downsample each vessel's positions evenly to at most ``max_points``, always keeping the first."""
    validate_range("max_points", max_points, 1)
    sampled = apply_per_vessel(
        positions, lambda df, sequencer: thin(df, sequencer, max_points)
    )
    return sampled.select("mmsi", "source_index", *POSITION_COLUMNS)


def display_positions(
    cleaned: DataFrame,
    mmsi: int | None = None,
    start: Time | None = None,
    end: Time | None = None,
    max_points: int = DEFAULT_MAX_POINTS,
    max_kph: float = MAX_SPEED_KPH,
    fetch_factor: int = FETCH_FACTOR,
) -> DataFrame:
    """Return each vessel's earliest reports in the time range, filtered for speed outliers and downsampled.

    At most ``fetch_factor * max_points`` reports are used per vessel, which bounds downstream group sizes. A task
    can therefore apply the sampling rule of :func:`thin` right after outlier filtering, without another shuffle.
    """
    validate_range("max_points", max_points, 1, MAX_POINTS)
    history = position_history(cleaned, mmsi, start, end, fetch_factor * max_points)

    def filter_and_downsample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for points in rebatch_by_group(
            filter_accepted_batches(batches, ["mmsi"], max_kph), ["mmsi"]
        ):
            group_starts = np.flatnonzero(group_start_mask(points, ["mmsi"]))
            counts = np.diff(group_starts, append=len(points))
            index = np.arange(len(points)) - np.repeat(group_starts, counts)
            count = np.repeat(counts, counts)
            step = -(-count // max_points)
            point_no = -(-index // step) + 1
            keep_mask = (index % step == 0) | (index == count - 1) & (
                point_no <= max_points
            )
            numbered = points.set_column(
                points.schema.get_field_index("point_no"), "point_no", [point_no]
            )
            yield from numbered.filter(keep_mask).to_batches()

    sorted_points = with_fix_columns(
        repartition_light_keys(history).sortWithinPartitions("mmsi", "point_no")
    )
    return sorted_points.mapInArrow(filter_and_downsample, history.schema)


def resample(
    positions: DataFrame, interval_seconds: int = 600, max_gap_hours: int = 2
) -> DataFrame:
    """Resample each vessel's positions onto a shared time grid, interpolating across short gaps only.

    Timestamps must be unique per vessel. Only the first and last point of each time bucket are
    needed, so the window processes one row per bucket regardless of reporting frequency.
    """
    fields = {"time": "position_timestamp", "lat": "double(lat)", "lon": "double(lon)"}
    first, last = (
        F.expr(
            "struct("
            + ", ".join(
                f"{agg_fn}({v}, position_timestamp) AS {k}" for k, v in fields.items()
            )
            + ")"
        )
        for agg_fn in ("min_by", "max_by")
    )
    is_short_gap = f"after.time - before.time <= INTERVAL {max_gap_hours} HOURS"
    first_tick = F.when(
        F.expr(is_short_gap), floor_time_bucket("before.time", interval_seconds) + 1
    ).otherwise(F.col("slot"))
    return (
        positions.groupBy(
            "mmsi",
            floor_time_bucket("position_timestamp", interval_seconds).alias("slot"),
        )
        .agg(first.alias("after"), last.alias("last"))
        .withColumn(
            "before", F.lag("last").over(Window.partitionBy("mmsi").orderBy("slot"))
        )
        .withColumn("tick_no", F.explode(F.sequence(first_tick, "slot")))
        .withColumn("tick", time_bucket_start("tick_no", interval_seconds))
        .withColumn("interpolated", F.expr("tick != after.time"))
        .filter(f"NOT interpolated OR {is_short_gap}")
        .withColumns(
            {
                "share": seconds_between("before.time", "tick")
                / seconds_between("before.time", "after.time"),
                "eastward": wrap_degrees("after.lon - before.lon"),
            }
        )
        .select(
            "mmsi",
            "tick",
            F.expr(
                "if(interpolated, before.lat + share * (after.lat - before.lat), after.lat)"
            ).alias("lat"),
            wrap_degrees(
                "if(interpolated, before.lon + share * eastward, after.lon)"
            ).alias("lon"),
            "interpolated",
        )
    )


def hourly_snapshots(tracks: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Return each vessel's latest track position as of each full hour, if at most ``max_age_hours`` old.

    Tracks are pre-aggregated to one row per vessel and hour before the window function is applied.
    """
    snapshot_columns = (
        "position_timestamp",
        "lat",
        "lon",
        "sog",
        "movement_classification",
    )
    next_update_hour = F.lead("hour").over(Window.partitionBy("mmsi").orderBy("hour"))
    return (
        tracks.groupBy(
            "mmsi", ceil_time_bucket("position_timestamp", _HOUR).alias("hour")
        )
        .agg(F.max_by(F.struct(*snapshot_columns), "position_sequence").alias("latest"))
        .withColumn(
            "last_hour",
            F.least(
                next_update_hour - 1,
                floor_time_bucket("latest.position_timestamp", _HOUR) + max_age_hours,
            ),
        )
        .filter("hour <= last_hour")
        .withColumn("shown_hour", F.explode(F.sequence("hour", "last_hour")))
        .select(
            time_bucket_start("shown_hour", _HOUR).alias("snapshot_time"),
            "mmsi",
            "latest.*",
        )
    )
