"""Vessel proximity analysis: encounters, collision risks, nearest neighbours and anchorage clusters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    sphere_xyz,
    wrap_degrees,
)
from wakeline.functions.times import hours_between, floor_time_bucket, time_bucket_start
from wakeline.operators.columns import with_non_inlined_columns
from wakeline.operators.graphs import connected_components, nearest_sources
from wakeline.operators.skew import repartition_by_keys, estimate_sort_partitions
from wakeline.sources.scratch import materialize

CUBE_KEYS = ("cube_x", "cube_y", "cube_z")

_RADII_PER_CUBE = 3
_ROUNDING_MARGIN = 1.000001
_KPH_PER_KNOT = 1.852

# Expanding radii for the nearest-neighbour search. The last covers the whole globe.
_SEARCH_RADII_KM = (15.0, 120.0, 1000.0, math.pi * EARTH_RADIUS_KM + 1)

# Limits on the points sent to every task, and on the pairs a task compares per batch.
_MAX_SHARED_POINTS = 10_000
_PAIRS_PER_BATCH = 250_000
_COSINE_MARGIN = 1e-12


def with_cube_keys(points: DataFrame, radius_km: float) -> DataFrame:
    """Add spatial join keys identifying the Earth-centred grid cube that contains each ``lat`` and ``lon``.

    Joining the result to :func:`with_nearby_cubes` on :data:`CUBE_KEYS` matches every pair of points within
    the radius exactly once, with few false positives, at any latitude and across the antimeridian.
    """
    side_km = _RADII_PER_CUBE * radius_km
    return points.withColumns(
        {
            f"cube_{axis}": F.floor(km / side_km)
            for axis, km in sphere_xyz("lat", "lon").items()
        }
    )


def with_nearby_cubes(points: DataFrame, radius_km: float) -> DataFrame:
    """Explode each point into the one to eight cubes that its search radius overlaps."""
    side_km = _RADII_PER_CUBE * radius_km
    buffer_km = _ROUNDING_MARGIN * radius_km
    exploded = points.withColumns(sphere_xyz("lat", "lon"))
    for axis in "xyz":
        cubes = f"sequence(floor(({axis} - {buffer_km}) / {side_km}), floor(({axis} + {buffer_km}) / {side_km}))"
        exploded = exploded.withColumn(f"cube_{axis}", F.expr(f"explode({cubes})"))
    return exploded.drop(*"xyz")


def _latest_positions_per_slot(
    tracks: DataFrame, slot_seconds: int, *columns: str
) -> DataFrame:
    """Return each vessel's latest position per time slot, with its timestamp and the given numeric ``columns``."""
    latest = (
        F.max_by(name, "position_sequence").cast("double").alias(name)
        for name in ("lat", "lon", *columns)
    )
    grouped = tracks.groupBy(
        "mmsi", floor_time_bucket("position_timestamp", slot_seconds).alias("slot")
    )
    return grouped.agg(*latest, F.max("position_timestamp").alias("time"))


def _find_pairs_within_radius(
    positions: DataFrame, radius_km: float, crowd: int
) -> DataFrame:
    """Return vessel pairs within the radius per ``slot``, with distance ``km`` and columns suffixed ``_a`` and ``_b``.

    Only vessels in neighbouring cubes are compared. A cube with more than ``crowd`` vessels is
    salted into buckets of about that size, which the shuffle distributes across tasks.
    """
    positions, join_keys = materialize(positions, "slot-positions"), [
        "slot",
        *CUBE_KEYS,
    ]
    a_cols, b_cols = (
        [f"{name} AS {name}_{side}" for name in positions.columns if name != "slot"]
        for side in "ab"
    )
    indexed = with_cube_keys(positions, radius_km)
    hot_cubes = materialize(
        indexed.groupBy(*join_keys)
        .agg(F.expr(f"ceil(count(*) / {crowd}) AS parts"))
        .filter("parts > 1"),
        "crowded-cubes",
    )
    build_side = indexed.join(hot_cubes, join_keys, "left").selectExpr(
        *join_keys, "pmod(xxhash64(mmsi), coalesce(parts, 1)) AS part", *b_cols
    )
    probe_side = (
        with_nearby_cubes(positions, radius_km)
        .join(hot_cubes, join_keys, "left")
        .selectExpr(
            *join_keys, "explode(sequence(0, coalesce(parts, 1) - 1)) AS part", *a_cols
        )
    )
    return (
        probe_side.join(build_side.hint("shuffle_hash"), [*join_keys, "part"])
        .filter("mmsi_a < mmsi_b")
        .withColumn("km", great_circle_km("lat_a", "lon_a", "lat_b", "lon_b"))
        .filter(f"km <= {radius_km}")
    )


def find_encounters(
    tracks: DataFrame, radius_km: float = 0.5, slot_seconds: int = 600, crowd: int = 256
) -> DataFrame:
    """Find vessel pairs whose latest positions in a time slot were within ``radius_km``."""
    return (
        _find_pairs_within_radius(
            _latest_positions_per_slot(tracks, slot_seconds).drop("time"),
            radius_km,
            crowd,
        )
        .groupBy("mmsi_a", "mmsi_b")
        .agg(
            F.count("*").alias("slot_count"),
            time_bucket_start("min(slot)", slot_seconds).alias("first_slot"),
            time_bucket_start("max(slot)", slot_seconds).alias("last_slot"),
            F.min("km").alias("closest_km"),
        )
    )


def collision_risks(
    tracks: DataFrame,
    safe_km: float = 0.5,
    horizon_minutes: float = 30,
    min_relative_kph: float = 5,
    search_radius_km: float = 20.0,
    slot_seconds: int = 600,
    crowd: int = 256,
) -> DataFrame:
    """Find pairs of moving vessels whose closest point of approach (CPA) is within ``safe_km``, per time slot.

    Assumes constant course and speed. Each pair is projected onto its own local plane, and the
    horizon starts at the later of its two reports.
    """
    positions = _latest_positions_per_slot(tracks, slot_seconds, "sog", "cog")
    angular_offsets = {
        "east": F.radians(wrap_degrees("lon_b - lon_a"))
        * F.expr("cos(radians((lat_a + lat_b) / 2))"),
        "north": F.expr("radians(lat_b - lat_a)"),
    }
    pairs = _find_pairs_within_radius(
        positions.filter("sog BETWEEN 1 AND 60 AND cog >= 0 AND cog < 360"),
        search_radius_km,
        crowd,
    )
    relative_motion = {}
    for axis, trig_func in (("east", "sin"), ("north", "cos")):
        a_kph, b_kph = (
            F.expr(f"sog_{side} * {_KPH_PER_KNOT} * {trig_func}(radians(cog_{side}))")
            for side in "ab"
        )
        a_hours, b_hours = (
            hours_between(f"time_{side}", "greatest(time_a, time_b)") for side in "ab"
        )
        offset_km = (
            EARTH_RADIUS_KM * angular_offsets[axis] + b_kph * b_hours - a_kph * a_hours
        )
        relative_motion |= {f"{axis}_km": offset_km, f"{axis}_kph": b_kph - a_kph}
    return (
        with_non_inlined_columns(pairs, **relative_motion)
        .withColumn("relative_kph", F.hypot("east_kph", "north_kph"))
        .withColumn(
            "hours",
            F.expr(
                "try_divide(-east_km * east_kph - north_km * north_kph, pow(relative_kph, 2))"
            ),
        )
        .select(
            time_bucket_start("slot", slot_seconds).alias("slot_start"),
            "mmsi_a",
            "mmsi_b",
            "relative_kph",
            F.expr(
                "hypot(east_km + hours * east_kph, north_km + hours * north_kph) AS closest_km"
            ),
            F.expr("60 * hours AS minutes_to_closest"),
        )
        .filter(f"relative_kph >= {min_relative_kph} AND closest_km <= {safe_km}")
        .filter(f"minutes_to_closest > 0 AND minutes_to_closest <= {horizon_minutes}")
    )


def _to_unit_vectors(lat: pa.Array, lon: pa.Array) -> np.ndarray:
    lat_rad, lon_rad = (
        np.radians(degrees.to_numpy(zero_copy_only=False)) for degrees in (lat, lon)
    )
    return np.stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def _nearest_candidate_indices(
    origins: np.ndarray, points: np.ndarray, count: int
) -> pa.Array:
    """Return the indices of each origin's ``count`` nearest points, including ties within rounding error."""
    sizes, indices = [[0]], []
    for batch in np.array_split(
        origins, origins.shape[1] * points.shape[1] // _PAIRS_PER_BATCH + 1, axis=1
    ):
        cosines = np.einsum("ao,ap->op", batch, points)
        is_candidate = (
            cosines
            >= np.partition(cosines, -count, axis=1)[:, [-count]] - _COSINE_MARGIN
        )
        sizes.append(is_candidate.sum(axis=1))
        indices.append(is_candidate.nonzero()[1].astype(np.int16))
    return pa.ListArray.from_arrays(
        np.concatenate(sizes).cumsum().astype(np.int32), np.concatenate(indices)
    )


def _with_nearest_candidates(
    origins: DataFrame, points: pa.Table, keys: Sequence[str], count: int
) -> DataFrame:
    """Join each origin to its candidate points as ``near``. Only origins are shuffled, never the pairs."""
    spark = origins.sparkSession
    point_vectors = _to_unit_vectors(points["lat"], points["lon"])
    point_lookup = spark.createDataFrame(
        pa.table({"point_no": np.arange(len(points)), "near": points["near"]})
    )

    @F.arrow_udf("array<smallint>")
    def find_candidates(lat: pa.Array, lon: pa.Array) -> pa.Array:
        return _nearest_candidate_indices(
            _to_unit_vectors(lat, lon), point_vectors, count
        )

    candidates = origins.withColumn(
        "shortlist", find_candidates(F.expr("double(lat)"), F.expr("double(lon)"))
    )
    return (
        repartition_by_keys(
            candidates, estimate_sort_partitions(spark, origins.count() * count), *keys
        )
        .withColumn("point_no", F.explode_outer("shortlist"))
        .join(F.broadcast(point_lookup), "point_no")
        .drop("shortlist", "point_no")
    )


def nearest_points(
    origins: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    count: int,
    ties: str,
    join_keys: Sequence[str] = (),
    predicate: str = "true",
) -> DataFrame:
    """Join each origin to its ``count`` nearest points at any distance, adding ``near``, ``distance_km`` and ``place``.

    ``keys`` identify an origin, which only matches points that share its ``join_keys`` and satisfy ``predicate``.
    The search radius expands in a few steps, each only for the origins that still have too few neighbours.

    A small set of points with no join keys or predicate is searched in one step. The result is then not
    materialized, and is partitioned by ``keys``, so further per-origin operations need no shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("distance_km", ties))
    distance_km = great_circle_km("lat", "lon", "near.lat", "near.lon")
    if not join_keys and predicate == "true":
        point_coords = points.selectExpr(
            "double(lat) AS lat", "double(lon) AS lon", "struct(*) AS near"
        )
        local_points = (
            point_coords.filter("abs(lat) + abs(lon) < double('inf')")
            .limit(_MAX_SHARED_POINTS + 1)
            .toArrow()
        )
        if 0 < len(local_points) <= _MAX_SHARED_POINTS:
            pairs = _with_nearest_candidates(
                origins, local_points, keys, min(count, len(local_points))
            )
            return (
                pairs.withColumn("distance_km", distance_km)
                .withColumn("place", rank)
                .filter(f"place <= {count}")
            )

    pending = materialize(origins, "origins")
    results = []
    for radius in _SEARCH_RADII_KM:
        indexed = with_cube_keys(
            points.withColumn("near", F.struct("*")), radius
        ).select(*join_keys, *CUBE_KEYS, "near")
        nearest = (
            with_nearby_cubes(pending, radius)
            .join(indexed, [*join_keys, *CUBE_KEYS])
            .drop(*CUBE_KEYS)
            .withColumn("distance_km", distance_km)
            .filter(f"distance_km <= {radius} AND {predicate}")
            .withColumn("place", rank)
            .filter(f"place <= {count}")
            .withColumn(
                "settled", F.max("place").over(Window.partitionBy(*keys)) == count
            )
        )
        nearest = (
            nearest if radius == _SEARCH_RADII_KM[-1] else nearest.filter("settled")
        )
        results.append(materialize(nearest.drop("settled"), "nearest"))
        pending = pending.join(results[-1].filter("place = 1"), list(keys), "anti")
    return reduce(DataFrame.unionByName, results)


def nearest_vessels(gaps: DataFrame, snapshots: DataFrame, count: int = 5) -> DataFrame:
    """Find the ``count`` other vessels nearest to each reporting gap's start, as of the preceding hourly snapshot."""
    hour = floor_time_bucket("gap_start", 3600).alias("hour")
    gap_starts = gaps.select(
        "mmsi",
        "gap_start",
        hour,
        F.expr("start_lat AS lat"),
        F.expr("start_lon AS lon"),
    )
    fleet = snapshots.select(
        floor_time_bucket("snapshot_time", 3600).alias("hour"),
        "mmsi",
        "position_timestamp",
        "lat",
        "lon",
    )
    fleet = materialize(fleet, "snapshots")
    nearest = nearest_points(
        gap_starts,
        fleet,
        ["mmsi", "gap_start"],
        count,
        "near.mmsi",
        ["hour"],
        "near.mmsi != mmsi",
    )
    neighbour_cols = (
        "near.mmsi AS neighbour_mmsi",
        "near.position_timestamp",
        "near.lat",
        "near.lon",
    )
    return nearest.selectExpr(
        "mmsi", "gap_start", "place", *neighbour_cols, "distance_km"
    )


def hops_to_dark_vessels(encounters: DataFrame, gaps: DataFrame) -> DataFrame:
    """Count the hops in the encounter graph from each vessel to the nearest vessel with a reporting gap."""
    edges = encounters.selectExpr("mmsi_a AS src", "mmsi_b AS dst")
    return nearest_sources(edges, gaps.selectExpr("mmsi AS node")).toDF(
        "mmsi", "hop_count", "dark_mmsi"
    )


def anchorage_clusters(
    tracks: DataFrame, cells_per_degree: int = 100, min_vessels: int = 2
) -> DataFrame:
    """Cluster adjacent grid cells in which at least ``min_vessels`` vessels anchored.

    A cluster is identified by its lowest cell ID, and may span the antimeridian.
    """
    grid_width = 360 * cells_per_degree
    y_offset = 90 * cells_per_degree

    def encode_cell_id(y: str, x: str) -> str:
        return f"bigint({y} + {y_offset}) * {grid_width} + pmod({x} + {grid_width // 2}, {grid_width})"

    def decode_cell_id(id_col: str, prefix: str) -> list[str]:
        return [
            f"int({id_col} DIV {grid_width} - {y_offset}) AS {prefix}_y",
            f"int({id_col} % {grid_width} - {grid_width // 2}) AS {prefix}_x",
        ]

    cell_id = encode_cell_id(
        f"floor(lat * {cells_per_degree})", f"bigint(floor(lon * {cells_per_degree}))"
    )
    dense_cells = materialize(
        tracks.filter("movement_classification = 'anchored'")
        .groupBy(F.expr(f"{cell_id} AS node"))
        .agg(F.count_distinct("mmsi").alias("vessel_count"))
        .filter(f"vessel_count >= {min_vessels}")
        .selectExpr("*", *decode_cell_id("node", "cell")),
        "busy-cells",
    )
    neighbour_offsets = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]
    neighbour_ids = ", ".join(
        encode_cell_id(f"cell_y + {dy}", f"cell_x + {dx}")
        for dy, dx in neighbour_offsets
    )
    edges = dense_cells.selectExpr(
        "node AS src", f"explode(array({neighbour_ids})) AS dst"
    ).join(dense_cells.selectExpr("node AS dst"), "dst", "semi")
    return dense_cells.join(connected_components(edges), "node").selectExpr(
        "cell_y",
        "cell_x",
        "vessel_count",
        *decode_cell_id("component", "cluster"),
        "component_size AS cluster_cells",
    )
