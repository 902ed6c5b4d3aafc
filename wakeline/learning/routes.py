"""Shipping route detection: group passages that share an origin, a destination and a corridor.

Avoids pairwise comparison of passages. Endpoints are clustered into terminals by grid-based density
hill climbing. For each terminal pair, several intermediate waypoints are clustered the same way, and
passages that share every cluster form a route. Each passage belongs to exactly one route.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import great_circle_km, sphere_xyz
from wakeline.functions.times import hours_between
from wakeline.operators.graphs import connected_components
from wakeline.operators.sequencing import Sequencer, apply_per_vessel
from wakeline.operators.tracks import is_under_way
from wakeline.operators.voyages import label_runs
from wakeline.sources.scratch import materialize

# Each path is resampled into this many equal-length segments. Passages are compared at the waypoints.
PATH_SEGMENTS = 24
_WAYPOINT_INDICES = range(4, PATH_SEGMENTS, 4)

# Shorter passages, such as a change of berth, are classified as local and form separate routes.
LOCAL_KM = 10

_PASSAGE_KEY = ["mmsi", "run"]
_ENDPOINT_INDICES = {"origin": 0, "destination": PATH_SEGMENTS}


def _chord_km_sql(a: str, b: str) -> str:
    """Return SQL for the Euclidean distance between two structs of Earth-centred coordinates."""
    return (
        "sqrt(" + " + ".join(f"pow({a}.{axis} - {b}.{axis}, 2)" for axis in "xyz") + ")"
    )


def _build_passage_legs(tracks: DataFrame, sequencer: Sequencer) -> DataFrame:
    """Build the legs between valid fixes from one stop to the next. Invalid fixes are skipped without ending a ``run``."""
    fixes = sequencer.previous(tracks, "position_sequence", {"before": "fix"})
    moving_fixes = fixes.filter(
        "movement_classification NOT IN ('anchored', 'stationary_or_gap')"
    )
    valid_fixes = label_runs(moving_fixes.select(*tracks.columns, "before")).filter(
        is_under_way()
    )
    numbered_fixes = sequencer.number(valid_fixes, ["position_sequence"], "step")
    start_sql = "CASE WHEN last_run = run THEN last_fix WHEN before.place = fix.place - 1 THEN before ELSE fix END"
    metres = F.ceil(
        1000 * great_circle_km("start.lat", "start.lon", "fix.lat", "fix.lon") - 0.5
    )
    legs = (
        sequencer.previous(
            numbered_fixes, "step", {"last_fix": "fix", "last_run": "run"}
        )
        .withColumn("start", F.expr(start_sql))
        .withColumns(dict.fromkeys(("metres", "logged"), F.greatest(metres, F.lit(1))))
    )
    return sequencer.accumulate(legs, "step", sums=["logged"]).select(
        *_PASSAGE_KEY, "start", "fix", "metres", "logged"
    )


def find_passages(tracks: DataFrame) -> DataFrame:
    """Return one row per trip between two stops, with ``km`` travelled, ``hours`` and an evenly spaced ``path``."""
    fix = F.expr(
        "struct(position_sequence AS place, position_timestamp AS time, lat, lon) AS fix"
    )
    fixes = tracks.select("mmsi", "position_sequence", "movement_classification", fix)
    legs = materialize(apply_per_vessel(fixes, _build_passage_legs), "passage-legs")
    passages = legs.groupBy(*_PASSAGE_KEY).agg(
        F.sum("metres").alias("length"),
        F.expr("min(logged - metres) AS logged_before"),
        hours_between("min(start.time)", "max(fix.time)").alias("hours"),
    )
    first_index_sql = (
        f"if(sailed = metres, 0, {PATH_SEGMENTS} * (sailed - metres) DIV length + 1)"
    )
    last_index_sql = f"{PATH_SEGMENTS} * sailed DIV length"
    start_weight = F.expr(f"(sailed - mark * length / {PATH_SEGMENTS}) / metres")
    start = sphere_xyz("start.lat", "start.lon")
    end = sphere_xyz("fix.lat", "fix.lon")
    point = F.struct(
        *(
            (start_weight * start[axis] + (1 - start_weight) * end[axis]).alias(axis)
            for axis in "xyz"
        )
    )
    return (
        legs.join(materialize(passages, "passages"), _PASSAGE_KEY)
        .withColumn("sailed", F.expr("logged - logged_before"))
        .filter(f"{first_index_sql} <= {last_index_sql}")
        .withColumn(
            "mark", F.expr(f"explode(sequence({first_index_sql}, {last_index_sql}))")
        )
        .groupBy(*_PASSAGE_KEY, F.expr("length / 1000 AS km"), "hours")
        .agg(
            F.sort_array(F.collect_list(F.struct("mark", point.alias("point"))))[
                "point"
            ].alias("path")
        )
    )


def _assign_density_peaks(
    df: DataFrame,
    point_col: str,
    group_cols: Sequence[str],
    cell_km: float,
    output_col: str,
) -> DataFrame:
    """Cluster ``point_col`` within each ``group_cols`` group, adding the density peak's id as ``output_col``.

    Each grid cell is linked to the densest cell in its neighbourhood. Unlike linking all adjacent cells,
    this prevents a sparse chain of points from merging two dense clusters.
    """
    cell_coords = {
        f"cell_{axis}": F.floor(F.col(f"{point_col}.{axis}") / cell_km)
        for axis in "xyz"
    }
    binned = df.withColumns(cell_coords).withColumn(
        "node", F.xxhash64(*group_cols, *cell_coords)
    )
    cell_counts = materialize(
        binned.groupBy("node", *group_cols, *cell_coords).count(), "cells"
    )
    neighbour_ids_sql = ", ".join(
        "xxhash64("
        + ", ".join(
            [
                *group_cols,
                *(f"{axis} + {offset}" for axis, offset in zip(cell_coords, offsets)),
            ]
        )
        + ")"
        for offsets in product((-1, 0, 1), repeat=3)
    )
    edges = (
        cell_counts.selectExpr(
            "node AS src", f"explode(array({neighbour_ids_sql})) AS node"
        )
        .join(cell_counts, "node")
        .groupBy("src")
        .agg(F.max_by("node", F.struct("count", "node")).alias("dst"))
    )
    peaks = connected_components(edges).select(
        "node", F.col("component").alias(output_col)
    )
    return binned.join(materialize(peaks, "peaks"), "node").select(
        *df.columns, output_col
    )


def assign_routes(
    passages: DataFrame, terminal_km: float = 15.0, corridor_km: float = 30.0
) -> DataFrame:
    """Add ``route_id`` and ``kind`` to each passage. The two distances set the grid cell sizes for clustering."""
    passages = materialize(passages, "passages")

    def explode_path_points(df: DataFrame, indices: Iterable[int]) -> DataFrame:
        exploded = df.withColumn("mark", F.explode(F.lit(list(indices))))
        return exploded.withColumn("point", F.expr("path[mark]")).drop("path")

    endpoints = _assign_density_peaks(
        explode_path_points(passages, _ENDPOINT_INDICES.values()),
        "point",
        [],
        terminal_km,
        "peak",
    )
    terminals = endpoints.groupBy(*_PASSAGE_KEY).agg(
        F.min_by("peak", "mark").alias("a"), F.max_by("peak", "mark").alias("b")
    )
    kind = F.expr(
        f"CASE WHEN km < {LOCAL_KM} THEN 'local' WHEN a = b THEN 'round_trip' ELSE 'transit' END"
    )
    waypoints = materialize(
        explode_path_points(
            passages.join(terminals, _PASSAGE_KEY).withColumn("kind", kind),
            _WAYPOINT_INDICES,
        ),
        "marks",
    )
    corridors = _assign_density_peaks(
        waypoints, "point", ["a", "b", "kind", "mark"], corridor_km, "peak"
    )
    return passages.join(
        corridors.groupBy(*_PASSAGE_KEY, "kind").agg(
            F.bit_xor("peak").alias("route_id")
        ),
        _PASSAGE_KEY,
    )


def summarize_routes(passages: DataFrame, min_passages: int = 2) -> DataFrame:
    """Return one row per route with traffic statistics and a representative ``path``.

    ``outcome`` is ``route`` for routes with at least ``min_passages`` passages, otherwise ``lone_passage``.
    The path is a GeoJSON LineString of the actual passage whose endpoints and waypoints are closest to the
    route's centroids; ``spread_km`` is the mean distance of all its passages from those centroids. The
    input from :func:`assign_routes` is read twice, so it should be materialized.
    """
    indices = (*_ENDPOINT_INDICES.values(), *_WAYPOINT_INDICES)
    centroids = passages.groupBy("route_id").agg(
        *(
            F.struct(
                *(F.expr(f"avg(path[{i}].{axis}) AS {axis}") for axis in "xyz")
            ).alias(f"mean_{i}")
            for i in indices
        )
    )
    deviation_km = F.expr(
        " + ".join(_chord_km_sql(f"path[{i}]", f"mean_{i}") for i in indices)
    ) / len(indices)
    lon, lat = (
        f"round(degrees(atan2({args})), 6)"
        for args in ("at.y, at.x", "at.z, hypot(at.x, at.y)")
    )
    return (
        passages.join(materialize(centroids, "route-means"), "route_id")
        .withColumn("off_km", deviation_km)
        .groupBy("route_id", "kind")
        .agg(
            F.expr(
                f"if(count(*) >= {min_passages}, 'route', 'lone_passage') AS outcome"
            ),
            F.count("*").alias("passage_count"),
            F.count_distinct("mmsi").alias("vessel_count"),
            F.avg("km").alias("mean_km"),
            F.avg("hours").alias("mean_hours"),
            F.avg("off_km").alias("spread_km"),
            F.expr("min(struct(round(off_km, 6), mmsi, run, path)) AS typical"),
        )
        .withColumn(
            "line", F.expr(f"transform(typical.path, at -> array({lon}, {lat}))")
        )
        .selectExpr(
            "* EXCEPT (typical, line)",
            *(
                f"line[{i}][{j}] AS {endpoint}_{axis}"
                for endpoint, i in _ENDPOINT_INDICES.items()
                for axis, j in (("lat", 1), ("lon", 0))
            ),
            "typical.mmsi AS representative_mmsi",
            "to_json(struct('LineString' AS type, line AS coordinates)) AS path",
        )
    )
