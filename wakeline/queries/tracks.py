"""Queries for the track table, its intermediate stages and vessel activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import activity, sketches, tracks, voyages
from wakeline.operators.simplification import simplify_tracks
from wakeline.operators.trajectories import hourly_snapshots
from wakeline.plans.models import MODELS, TRACKS
from wakeline.plans.runs import Run
from wakeline.queries import inputs
from wakeline.sources.warehouse import Warehouse

_POSITION_KEY = ("mmsi", "position_sequence")


def vessel_tracks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and store the track table: unflagged reports in time order, with metrics and scores."""
    tracks_df = inputs.load_cleaned(spark, data_dir, tracks.build_tracks)
    return (
        MODELS[TRACKS]
        .store(warehouse or Warehouse.temporary(spark), tracks_df, Run())
        .select(*tracks.TRACK_COLUMNS)
    )


def track_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elapsed time, distance, speed and course change between each vessel's consecutive unflagged reports."""
    legs = inputs.load_motion(spark, data_dir, tracks.link_positions)
    return legs.select(*_POSITION_KEY, "position_timestamp", *tracks.LEG_COLUMNS)


def track_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's gap and speed classifications, quality score and potential anomaly flag."""
    return inputs.load_motion(spark, data_dir, tracks.link_positions).select(
        *_POSITION_KEY, *tracks.CLASS_COLUMNS
    )


def track_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running metrics for each track: distance, position count, recent speed and quality."""
    return inputs.load_motion(spark, data_dir, tracks.link_positions).select(
        *_POSITION_KEY, *tracks.RUNNING_COLUMNS
    )


def great_circle_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute great-circle distance and implied speed between all consecutive reports of each vessel."""
    return inputs.reports(spark, data_dir, tracks.great_circle_legs)


def vessel_tracks_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tracks using great-circle distances.

    This avoids the speed errors caused by map projection at high latitudes and across the antimeridian.
    """
    return inputs.load_motion(
        spark, data_dir, tracks.build_true_distance_tracks
    ).select(
        *_POSITION_KEY,
        "position_timestamp",
        "distance_km_from_prev",
        "calculated_speed_knots",
        "cumulative_distance_km",
        "movement_classification",
        "position_quality_score",
        "has_potential_anomaly",
        "class_changed",
    )


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track's geometry with a tolerance of 500 metres."""
    return inputs.load_tracks(spark, data_dir, simplify_tracks)


def fleet_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of each vessel's latest position, excluding positions more than a day old."""
    return inputs.load_tracks(spark, data_dir, hourly_snapshots)


def vessel_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance, time stationary and under way, maximum speed and track quality per vessel and day."""
    return activity.daily_activity(inputs.load_tracks(spark, data_dir))


def fleet_movement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet movement by vessel type and movement class, with subtotals."""
    return activity.movement_totals(
        inputs.load_cleaned(spark, data_dir, tracks.build_tracks)
    )


def approx_leg_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of speed, reporting gap and course change per vessel type."""
    return sketches.leg_quantiles(
        inputs.load_cleaned(spark, data_dir, tracks.build_tracks)
    )


def voyage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments of continuous movement with their endpoints, distance and mean speed."""
    return inputs.load_tracks(spark, data_dir, voyages.voyage_segments)


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of vessel stops lasting at least 30 minutes."""
    return inputs.load_tracks(spark, data_dir, voyages.vessel_stops)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting gaps longer than a day, with the last known position and distance to the next report."""
    return voyages.reporting_gaps(inputs.reports(spark, data_dir))
