"""Point-in-polygon join of track positions to sea areas, and aggregation of the matches into visits.

Uses ray casting: a point is inside a polygon if an eastward ray from it crosses an odd number of
edges. Edges are indexed on a grid of thin latitude bands, so each point is joined only to the few
edges its ray can intersect, regardless of the polygon's vertex count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.voyages import group_consecutive_runs
from wakeline.sources.scratch import materialize

# Grid cell height and width. These affect performance only, not results.
BAND_DEGREES = 0.05
STRIP_DEGREES = 4.0

VISIT_COLUMNS = (
    "area_id",
    "mmsi",
    "first_sequence",
    "area_kind",
    "entered_at",
    "last_inside_at",
    "position_count",
    "max_sog",
)


def _lat_band_expr(lat: str) -> str:
    return f"floor(greatest(-90D, least(90D, {lat})) / {BAND_DEGREES})"


def _lon_strip_expr(lon: str) -> str:
    return f"floor(greatest(-180D, least(180D, {lon})) / {STRIP_DEGREES})"


def _build_edge_index(areas: DataFrame) -> DataFrame:
    """Index each polygon edge, oriented south to north, by every grid cell in which it must be tested.

    A polygon with a null or non-finite vertex produces no edges. A degenerate polygon that retraces
    itself has each edge twice, so it contains no points either.
    """
    is_valid_vertex = "(abs(corner.lon) + abs(corner.lat) < double('inf')) IS TRUE"
    band_window = Window.partitionBy("area_id", "band")
    return (
        areas.filter(f"forall(ring, corner -> {is_valid_vertex})")
        .selectExpr(
            "area_id",
            "area_kind",
            "inline(transform(ring, (corner, i) -> struct(corner AS a, ring[(i + 1) % size(ring)] AS b)))",
        )
        .filter("a.lat != b.lat")
        .selectExpr(
            "area_id",
            "area_kind",
            "if(a.lat < b.lat, a, b) AS south",
            "if(a.lat < b.lat, b, a) AS north",
        )
        .withColumn(
            "band",
            F.expr(
                f"explode(sequence({_lat_band_expr('south.lat')}, {_lat_band_expr('north.lat')}))"
            ),
        )
        .withColumn("west", F.min(F.least("south.lon", "north.lon")).over(band_window))
        .withColumn(
            "strip",
            F.expr(
                f"explode(sequence({_lon_strip_expr('west')}, {_lon_strip_expr('greatest(south.lon, north.lon)')}))"
            ),
        )
    )


def positions_in_areas(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per position and containing area, with the area's id and kind. ``positions`` must be distinct."""
    crossing_lon = "south.lon + (y - south.lat) / (north.lat - south.lat) * (north.lon - south.lon)"
    return (
        positions.selectExpr("*", "double(lon) AS x", "double(lat) AS y")
        .selectExpr(
            "*", f"{_lat_band_expr('y')} AS band", f"{_lon_strip_expr('x')} AS strip"
        )
        .join(materialize(_build_edge_index(areas), "area-edges"), ["band", "strip"])
        .filter(
            f"x >= west AND y >= south.lat AND y < north.lat AND x < {crossing_lon}"
        )
        .groupBy(*positions.columns, "area_id", "area_kind")
        .count()
        .filter("count % 2 = 1")
        .drop("count")
    )


def area_visits(tracks: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one visit per run of a vessel's consecutive positions in an area. Overlapping areas count separately."""
    positions = tracks.select(
        "mmsi", "position_sequence", "position_timestamp", "lat", "lon", "sog"
    )
    return (
        group_consecutive_runs(
            positions_in_areas(positions, areas),
            ["position_timestamp", "sog"],
            ["area_id", "area_kind"],
        )
        .agg(
            F.min("position_sequence").alias("first_sequence"),
            F.min("position_timestamp").alias("entered_at"),
            F.max("position_timestamp").alias("last_inside_at"),
            F.count("*").alias("position_count"),
            F.max("sog").alias("max_sog"),
        )
        .select(*VISIT_COLUMNS)
    )
