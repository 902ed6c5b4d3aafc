"""Build GeoJSON and map layers from display trajectories.

The input has one row per point, numbered by ``point_no`` within a ``key`` such as the vessel. The
number of points per trajectory is capped, so collecting one into an array or document is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.times import format_iso_timestamp

# Zoom level for a map with a trajectory, and the default centre and zoom for an empty map.
TRACK_ZOOM = 6
EMPTY_MAP = {"center_lat": 0.0, "center_lon": 0.0, "zoom": 2}

POPUP_FORMAT = "<b>time</b>: %s<br><b>sog</b>: %s<br><b>cog</b>: %s"
POPUP_NULL = "None"

_COLLECTION_START = '{"type":"FeatureCollection","features":['
_COLLECTION_END = "]}"
EMPTY_COLLECTION = _COLLECTION_START + _COLLECTION_END


def point_feature(time_property: str = "timestamp") -> Column:
    """Serialize a position as a GeoJSON Point feature, including null properties."""
    feature = F.struct(
        F.expr("'Feature' AS type"),
        F.expr("struct('Point' AS type, array(lon, lat) AS coordinates) AS geometry"),
        F.struct(
            format_iso_timestamp("position_timestamp").alias(time_property),
            "sog",
            "cog",
            "heading",
        ).alias("properties"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def _collect_in_point_order(value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("point_no", value.alias("value"))))[
        "value"
    ]


def feature_collection(time_property: str = "timestamp") -> Column:
    """Aggregate a trajectory's points into a GeoJSON FeatureCollection string."""
    features = F.array_join(_collect_in_point_order(point_feature(time_property)), ",")
    return F.concat(F.lit(_COLLECTION_START), features, F.lit(_COLLECTION_END))


def map_view(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregate expressions for a trajectory's map centre (its mean position), plus the zoom level."""

    def aggregate_as_double(agg_expr: Column) -> Column:
        return (agg_expr if window is None else agg_expr.over(window)).cast("double")

    centre = (
        (aggregate_as_double(F.sum(axis)) / aggregate_as_double(F.count("*"))).alias(
            f"center_{axis}"
        )
        for axis in ("lat", "lon")
    )
    return [*centre, F.lit(TRACK_ZOOM).alias("zoom")]


def feature_collections(
    points: DataFrame, time_property: str = "timestamp", key: str = "mmsi"
) -> DataFrame:
    """Return one ``geojson`` document per trajectory, with its feature count, time range and last position.

    Players for animated layers expect the timestamp in a property named ``time``.
    """
    return points.groupBy(key).agg(
        feature_collection(time_property).alias("geojson"),
        F.count("*").alias("feature_count"),
        F.min("position_timestamp").alias("first_time"),
        F.max("position_timestamp").alias("last_time"),
        *(
            F.max_by(axis, "point_no").cast("double").alias(f"last_{axis}")
            for axis in ("lon", "lat")
        ),
    )


def single_map(points: DataFrame) -> DataFrame:
    """Return one row with the ``geojson``, centre and zoom of a single trajectory, even if it has no points."""
    map_df = points.agg(feature_collection().alias("geojson"), *map_view())
    return map_df.withColumn("zoom", F.expr("nvl2(center_lat, zoom, NULL)")).fillna(
        EMPTY_MAP
    )


def track_paths(points: DataFrame, key: str = "mmsi") -> DataFrame:
    """Return one row per trajectory with its ``path`` of time-ordered [lat, lon] vertices, centre and zoom."""
    path = _collect_in_point_order(F.expr("array(double(lat), double(lon))"))
    return points.groupBy(key).agg(path.alias("path"), *map_view())


def map_markers(points: DataFrame, key: str = "mmsi") -> DataFrame:
    """Return one marker per point, with its popup text and its trajectory's map centre and zoom."""
    popup_values = (
        F.coalesce(F.col(name).cast("string"), F.lit(POPUP_NULL))
        for name in ("sog", "cog")
    )
    popup = F.format_string(
        POPUP_FORMAT, format_iso_timestamp("position_timestamp"), *popup_values
    )
    return points.select(
        key,
        "point_no",
        "lat",
        "lon",
        popup.alias("popup"),
        *map_view(Window.partitionBy(key)),
    )
