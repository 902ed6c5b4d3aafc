"""Dashboard aggregates of the track table: per vessel and day, per vessel type, and per map tile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.tracks import is_under_way

# Latitude limit of Web Mercator tiles.
MAX_TILE_LATITUDE = 85.05


def daily_activity(tracks: DataFrame) -> DataFrame:
    """Aggregate distance, anchored and moving hours, maximum speed and track quality per vessel and day.

    Each leg is attributed entirely to the day it ends.
    """
    hours = F.col("hours_since_prev_position")
    return tracks.groupBy(
        "mmsi", F.expr("date(position_timestamp) AS activity_date")
    ).agg(
        F.count("*").alias("position_count"),
        F.zeroifnull(F.sum("distance_km_from_prev")).alias("distance_km"),
        F.zeroifnull(
            F.sum(F.when(F.expr("movement_classification = 'anchored'"), hours))
        ).alias("anchored_hours"),
        F.zeroifnull(F.sum(F.when(is_under_way(), hours))).alias("moving_hours"),
        F.max("calculated_speed_knots").alias("max_speed_knots"),
        F.avg("position_quality_score").alias("mean_quality"),
        F.count_if("has_potential_anomaly").alias("suspect_positions"),
    )


def movement_totals(tracks: DataFrame) -> DataFrame:
    """Aggregate movement by vessel type and movement class, with subtotals labelled ``all``.

    Rows are pre-aggregated per vessel, so the cube expands those totals rather than every track row.
    """
    dimensions = ("vessel_type", "movement_classification")
    vessel_totals = (
        tracks.withColumn(
            "vessel_type", F.expr("coalesce(string(vessel_type), 'unknown')")
        )
        .groupBy("mmsi", *dimensions)
        .agg(
            F.count("*").alias("positions"),
            F.sum("hours_since_prev_position").alias("hours"),
            F.sum("distance_km_from_prev").alias("km"),
        )
    )
    return (
        vessel_totals.cube(*dimensions)
        .agg(
            F.sum("positions").alias("position_count"),
            F.count_distinct("mmsi").alias("vessel_count"),
            F.zeroifnull(F.sum("hours")).alias("total_hours"),
            F.zeroifnull(F.sum("km")).alias("distance_km"),
        )
        .fillna("all", list(dimensions))
    )


def density_tiles(
    tracks: DataFrame, zoom_levels: Sequence[int] = (2, 6, 10)
) -> DataFrame:
    """Count positions, vessels and suspect positions per Web Mercator tile at each zoom level.

    Rows are aggregated once at the highest zoom and rolled up, as a parent tile's index is a bit prefix of its child's.
    """
    max_zoom = max(zoom_levels)
    tiles_per_axis = 2**max_zoom
    northing = "if(lat = 0, 0, ln(tan(pi() / 4 + radians(lat) / 2)) / pi())"
    max_zoom_tiles = (
        tracks.filter(f"abs(lat) <= {MAX_TILE_LATITUDE}")
        .groupBy(
            "mmsi",
            F.expr(
                f"int(least((lon + 180) * {tiles_per_axis} DIV 360, {tiles_per_axis - 1})) AS x"
            ),
            F.expr(f"int(floor((1 - {northing}) / 2 * {tiles_per_axis})) AS y"),
        )
        .agg(
            F.count("*").alias("positions"),
            F.count_if("has_potential_anomaly").alias("suspects"),
        )
    )
    return (
        max_zoom_tiles.withColumn("zoom", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            "zoom",
            *(
                F.expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}")
                for axis in "xy"
            ),
        )
        .agg(
            F.sum("positions").alias("position_count"),
            F.count_distinct("mmsi").alias("vessel_count"),
            F.sum("suspects").alias("suspect_positions"),
        )
    )
