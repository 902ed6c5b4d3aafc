"""Queries that prepare and export trajectories for map display."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import format_iso_timestamp, seconds_between
from wakeline.operators.lookups import DEFAULT_MAX_POINTS
from wakeline.operators.map_layers import point_feature, track_paths
from wakeline.operators.outliers import positions_of, reachable_positions
from wakeline.operators.trajectories import display_positions, downsample, resample
from wakeline.plans import exports
from wakeline.queries import inputs
from wakeline.sources.scratch import materialize, new_scratch_path
from wakeline.sources.warehouse import Warehouse


def speed_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's full position history with speed outliers removed."""
    return inputs.reports(spark, data_dir, positions_of, reachable_positions)


def downsample_track(
    spark: SparkSession, data_dir: str, max_points: int = 500
) -> DataFrame:
    """Uniformly downsample each vessel's full position history to ``max_points``."""
    return inputs.reports(
        spark, data_dir, positions_of, partial(downsample, max_points=max_points)
    )


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all trajectories to a common ten-minute grid, interpolating between non-outlier positions."""
    return resample(speed_outlier_filter(spark, data_dir))


def clean_positions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each vessel's display trajectory. ``options`` are passed to :func:`display_positions`."""
    return inputs.reports(spark, data_dir, partial(display_positions, **options))


def geojson_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write display points as newline-delimited GeoJSON Point features and return them with their attributes."""
    points = materialize(clean_positions(spark, data_dir), "display-points")
    exports.write_feature_lines(points, folder or new_scratch_path(spark, "features"))
    return points.select(
        "mmsi",
        "point_no",
        point_feature().alias("feature"),
        F.expr("double(lon) AS x"),
        F.expr("double(lat) AS y"),
        format_iso_timestamp("position_timestamp").alias("timestamp_text"),
        F.expr("double(sog) AS sog"),
        F.expr("double(cog) AS cog"),
        "heading",
    )


def geojson_collection(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return each vessel's display trajectory as a GeoJSON FeatureCollection."""
    feature_collections = exports.store_collections(
        warehouse or Warehouse.temporary(spark), clean_positions(spark, data_dir)
    )
    time_columns = (
        format_iso_timestamp(f"{prefix}_time").alias(f"{prefix}_timestamp")
        for prefix in ("first", "last")
    )
    return feature_collections.select(
        "mmsi", "geojson", "feature_count", *time_columns, "last_lon", "last_lat"
    )


def playback_layer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return each vessel's display trajectory as a timestamped layer for animated playback."""
    layers = exports.store_playback_layers(
        warehouse or Warehouse.temporary(spark), clean_positions(spark, data_dir)
    )
    return layers.select(
        "mmsi",
        F.col("geojson").alias("layer"),
        F.col("feature_count").alias("frame_count"),
        *(
            format_iso_timestamp(column).alias(column)
            for column in ("first_time", "last_time")
        ),
        seconds_between("first_time", "last_time").alias("duration_seconds"),
    )


def map_preview_layers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each vessel's path and markers, and return the markers with the map centre and zoom level."""
    warehouse = warehouse or Warehouse.temporary(spark)
    markers = exports.store_markers(warehouse, clean_positions(spark, data_dir))
    exports.store_paths(warehouse, markers)
    return markers


def track_path(
    spark: SparkSession, data_dir: str, max_points: int = DEFAULT_MAX_POINTS
) -> DataFrame:
    """Return each vessel's full history as a JSON polyline of [lat, lon], with the map centre and zoom level.

    Speed outliers are removed before downsampling to ``max_points``.
    """
    downsample_points = partial(downsample, max_points=max_points)
    points = inputs.reports(
        spark, data_dir, positions_of, reachable_positions, downsample_points
    )
    return track_paths(points.withColumnRenamed("source_index", "point_no")).withColumn(
        "path", F.to_json("path")
    )
