"""Detect voyage segments, stops and reporting gaps along vessel tracks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import KNOTS_PER_KPH, great_circle_km
from wakeline.functions.times import hours_between, floor_time_bucket
from wakeline.operators.cleaning import is_zero_position
from wakeline.operators.sequencing import Sequencer, apply_per_vessel
from wakeline.operators.tracks import is_under_way


def label_runs(positions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``run`` column that identifies consecutive track rows within each vessel and ``by`` group.

    Uses the gaps-and-islands technique: sequence minus row number changes only at a gap in the sequence.
    """

    def assign_run_ids(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        numbered = sequencer.number(df, [*by, "position_sequence"], "run")
        return numbered.withColumn("run", F.expr("position_sequence - run"))

    return apply_per_vessel(positions, assign_run_ids)


def group_consecutive_runs(
    positions: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> GroupedData:
    """Group rows by the runs from :func:`label_runs` so that ``columns`` can be aggregated."""
    return label_runs(
        positions.select("mmsi", "position_sequence", *by, *columns), by
    ).groupBy("mmsi", *by, "run")


def voyage_segments(tracks: DataFrame) -> DataFrame:
    """Aggregate consecutive legs under way into segments with time range, end position, distance and mean speed."""
    columns = (
        "prev_position_timestamp",
        "position_timestamp",
        "lat",
        "lon",
        "distance_km_from_prev",
    )
    return (
        group_consecutive_runs(tracks.filter(is_under_way()), columns)
        .agg(
            F.min("position_sequence").alias("first_sequence"),
            F.count("*").alias("leg_count"),
            F.min("prev_position_timestamp").alias("started_at"),
            F.max("position_timestamp").alias("ended_at"),
            F.max_by("lat", "position_sequence").alias("end_lat"),
            F.max_by("lon", "position_sequence").alias("end_lon"),
            F.sum("distance_km_from_prev").alias("distance_km"),
        )
        .withColumn(
            "mean_speed_knots",
            F.col("distance_km")
            / hours_between("started_at", "ended_at")
            * KNOTS_PER_KPH,
        )
        .drop("run")
    )


def vessel_stops(tracks: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Return the location and duration of each vessel stop lasting at least ``min_minutes``."""
    columns = ("prev_position_timestamp", "position_timestamp", "lat", "lon")
    return (
        group_consecutive_runs(
            tracks.filter("movement_classification = 'anchored'"), columns
        )
        .agg(
            F.min("prev_position_timestamp").alias("started_at"),
            F.max("position_timestamp").alias("ended_at"),
            hours_between(
                "min(prev_position_timestamp)", "max(position_timestamp)"
            ).alias("stop_hours"),
            F.count("*").alias("leg_count"),
            F.min_by("lat", "position_sequence").alias("lat"),
            F.min_by("lon", "position_sequence").alias("lon"),
        )
        .filter(f"ended_at - started_at >= INTERVAL {min_minutes} MINUTES")
        .drop("run")
    )


def reporting_gaps(cleaned: DataFrame, min_hours: int = 24) -> DataFrame:
    """Return reporting gaps longer than ``min_hours``, with the distance between their start and end positions.

    Reports at (0, 0) are ignored as invalid. A qualifying gap cannot fit within a ``min_hours`` time bucket,
    so the window only needs the first and last report of each bucket.
    """
    position = F.struct("base_datetime", "lat", "lon")
    return (
        cleaned.filter(~is_zero_position())
        .groupBy(
            "mmsi", floor_time_bucket("base_datetime", 3600 * min_hours).alias("slot")
        )
        .agg(F.min(position).alias("after"), F.max(position).alias("last"))
        .withColumn(
            "before", F.lag("last").over(Window.partitionBy("mmsi").orderBy("slot"))
        )
        .filter(
            f"after.base_datetime - before.base_datetime > INTERVAL {min_hours} HOURS"
        )
        .select(
            "mmsi",
            F.col("before.base_datetime").alias("gap_start"),
            F.col("after.base_datetime").alias("gap_end"),
            hours_between("before.base_datetime", "after.base_datetime").alias(
                "gap_hours"
            ),
            *(
                F.col(f"before.{axis}").alias(f"start_{axis}")
                for axis in ("lat", "lon")
            ),
            *(F.col(f"after.{axis}").alias(f"end_{axis}") for axis in ("lat", "lon")),
            great_circle_km("before.lat", "before.lon", "after.lat", "after.lon").alias(
                "distance_km"
            ),
        )
    )
