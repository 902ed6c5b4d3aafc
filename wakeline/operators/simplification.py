"""Douglas-Peucker simplification of tracks in the Web Mercator plane.

Once a point is retained, the sections before and after it can be simplified independently. A long track
is therefore split until every *span* between retained points fits in one task. The spans are then
simplified in batches by Arrow functions.

The point of a block that is farthest from a segment lies on the block's convex hull. A task can therefore
use the hulls of a long span to find the block containing the next split point, and keep splitting as long
as that block is fully loaded. The number of passes depends on track length, not on the number of turns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import mercator_x, mercator_y
from wakeline.operators.batches import group_start_mask, rebatch_by_group
from wakeline.operators.sequencing import Sequencer, apply_per_vessel
from wakeline.operators.skew import (
    repartition_light_keys,
    get_shuffle_partitions,
    get_skew_stats,
)
from wakeline.sources.scratch import materialize

# Distances within this tolerance of the maximum are treated as ties, which resolve to the earliest point.
TIE_KM = 1e-9

# Maximum number of points from a single span that a task holds in memory.
MAX_SPAN_POINTS = 1_000_000

_OUTPUT_COLUMNS = ("mmsi", "position_sequence", "position_timestamp", "lat", "lon")
_SPAN_FIELDS = ("mmsi", "first", "last", "wanted_block")
_BLOCKS_PER_PASS = 16


def _distance_to_segment_km(
    points: np.ndarray, start: np.ndarray | complex, end: np.ndarray | complex
) -> np.ndarray:
    """Return point-to-segment distances, with coordinates encoded as complex numbers."""
    chord, offset = end - start, points - start
    length_sq = chord.real**2 + chord.imag**2
    projection = np.divide(
        (offset * chord.conj()).real,
        length_sq,
        out=np.zeros(len(points)),
        where=length_sq > 0,
    )
    return np.abs(offset - projection.clip(0, 1) * chord)


def _to_complex_points(points: pa.Table) -> np.ndarray:
    return points["x"].to_numpy() + 1j * points["y"].to_numpy()


def _douglas_peucker_mask(
    points: np.ndarray, starts: np.ndarray, limit_km: float
) -> np.ndarray:
    """Return a mask of the complex-valued points to retain. ``starts`` marks the first point of each polyline."""
    keep_mask = starts | np.append(starts[1:], True)
    pending = np.flatnonzero(~keep_mask)
    endpoints = np.flatnonzero(keep_mask)
    next_endpoint = np.searchsorted(endpoints, pending)
    left = endpoints[next_endpoint - 1]
    right = endpoints[next_endpoint]
    while len(pending):
        dist_km = _distance_to_segment_km(points[pending], points[left], points[right])
        is_span_start = np.append(True, left[1:] != left[:-1])
        span_starts = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        is_farthest = (
            dist_km >= np.maximum.reduceat(dist_km, span_starts)[span_ids] - TIE_KM
        )
        farthest_idx = np.minimum.reduceat(
            np.where(is_farthest, np.arange(len(dist_km)), len(dist_km)), span_starts
        )
        should_split = dist_km[farthest_idx] > limit_km
        keep_mask[pending[farthest_idx[should_split]]] = True
        split_idx = pending[farthest_idx][span_ids]
        left = np.where(pending > split_idx, split_idx, left)
        right = np.where(pending < split_idx, split_idx, right)
        still_pending = should_split[span_ids] & (pending != split_idx)
        pending = pending[still_pending]
        left = left[still_pending]
        right = right[still_pending]
    return keep_mask


def _simplify_spans(points: DataFrame, keys: list[str], limit_km: float) -> DataFrame:
    """Simplify each span. The input must already be partitioned by the span ``keys``."""

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for spans in rebatch_by_group(batches, keys):
            keep_mask = _douglas_peucker_mask(
                _to_complex_points(spans), group_start_mask(spans, keys), limit_km
            )
            yield from spans.select(list(_OUTPUT_COLUMNS)).filter(
                keep_mask
            ).to_batches()

    sorted_points = points.sortWithinPartitions(*keys, "position_sequence")
    return sorted_points.mapInArrow(
        simplify_partition, points.select(*_OUTPUT_COLUMNS).schema
    )


def _mark_convex_hull(block: pa.Table) -> pa.Table:
    """Add an ``on_hull`` flag for the block's convex hull vertices, using Andrew's monotone chain algorithm."""
    coords, indices = np.unique(_to_complex_points(block), return_index=True)
    on_hull = np.zeros(len(block), bool)
    candidates = list(zip(coords.tolist(), indices.tolist()))
    for sweep in (candidates, candidates[::-1]):
        chain: list[tuple[complex, int]] = []
        for point, idx in sweep:
            while (
                len(chain) > 1
                and (
                    (chain[-1][0] - chain[-2][0]).conjugate() * (point - chain[-2][0])
                ).imag
                <= 0
            ):
                chain.pop()
            chain.append((point, idx))
        on_hull[[idx for _, idx in chain]] = True
    return block.append_column("on_hull", [on_hull])


def _split_span(points: pa.Table, span_points: int, limit_km: float) -> pa.Table:
    """Split a long span within its fully loaded (``whole``) blocks. Other blocks contain only hull vertices.

    Each returned span is either short enough or identifies the block needed for its next split. A span
    that needs no split is reduced to its endpoints, each returned as a single-point span.
    """
    points = points.sort_by("position_sequence")
    coords = _to_complex_points(points)
    hull_idx = np.flatnonzero(points["on_hull"])
    sequence, block_ids, is_full_block = (
        points[name].to_numpy() for name in ("position_sequence", "block", "whole")
    )
    spans, pending = [], [(0, len(points) - 1)]
    while pending:
        first, last = pending.pop()
        if sequence[last] - sequence[first] <= span_points:
            spans.append((first, last, first))
            continue
        inner_start = min(np.searchsorted(block_ids, block_ids[first], "right"), last)
        inner_end = max(np.searchsorted(block_ids, block_ids[last]), inner_start)
        candidates = np.r_[
            first:inner_start,
            hull_idx[slice(*np.searchsorted(hull_idx, [inner_start, inner_end]))],
            inner_end:last,
        ]
        dist_km = _distance_to_segment_km(
            coords[candidates], coords[first], coords[last]
        )
        tie_threshold = dist_km.max() - TIE_KM
        split_idx = candidates[np.argmax(dist_km >= tie_threshold)]
        if dist_km.max() > limit_km and not is_full_block[split_idx]:
            spans.append((first, last, split_idx))
            continue
        candidates = np.arange(
            max(np.searchsorted(block_ids, block_ids[split_idx]), first), split_idx + 1
        )
        dist_km = _distance_to_segment_km(
            coords[candidates], coords[first], coords[last]
        )
        earliest = np.argmax(dist_km >= min(tie_threshold, dist_km[-1]))
        if dist_km[earliest] > limit_km:
            pending += [(first, candidates[earliest]), (candidates[earliest], last)]
        else:
            spans += [(first, first, first), (last, last, last)]
    starts, ends, splits = np.array(spans).T
    return pa.table(
        [
            points["mmsi"].take(starts),
            sequence[starts],
            sequence[ends],
            block_ids[splits],
        ],
        names=_SPAN_FIELDS,
    )


def _join_points_to_spans(
    points: DataFrame, spans: DataFrame, block_points: int
) -> DataFrame:
    """Range-join points to their spans (endpoints inclusive), using vessel and block as the join key."""
    span_blocks = F.expr(
        f"explode(sequence(first DIV {block_points}, last DIV {block_points}))"
    )
    joined = points.join(spans.withColumn("block", span_blocks), ["mmsi", "block"])
    return joined.filter("position_sequence BETWEEN first AND last")


def _cut_long_spans(
    points: DataFrame, spans: DataFrame, block_points: int, cut: Callable
) -> DataFrame:
    """Run one splitting pass, fully loading each span's two end blocks and the blocks around ``wanted_block``."""
    first_block = f"first DIV {block_points}"
    last_block = f"last DIV {block_points}"
    start = f"greatest({first_block}, least(wanted_block - {_BLOCKS_PER_PASS // 2}, {last_block} - {_BLOCKS_PER_PASS - 1}))"
    is_full_block = F.expr(
        f"block IN ({first_block}, {last_block}) OR block - {start} BETWEEN 0 AND {_BLOCKS_PER_PASS - 1}"
    )
    candidates = (
        _join_points_to_spans(points, spans, block_points)
        .withColumn("whole", is_full_block)
        .filter("whole OR on_hull")
    )
    candidates = candidates.select(
        "mmsi", "first", "position_sequence", "x", "y", "block", "whole", "on_hull"
    )
    schema = ", ".join(f"{name} long" for name in _SPAN_FIELDS)
    return candidates.groupBy("mmsi", "first").applyInArrow(
        lambda span: cut(span), schema
    )


def _simplify_long_tracks(
    points: DataFrame, span_points: int, max_span_points: int, limit_km: float
) -> DataFrame:
    block_points = max(max_span_points // _BLOCKS_PER_PASS, 1)
    blocks = points.withColumn("block", F.expr(f"position_sequence DIV {block_points}"))
    with_hulls = blocks.groupBy("mmsi", "block").applyInArrow(
        _mark_convex_hull, f"{blocks.schema.toDDL()}, on_hull boolean"
    )
    points = materialize(with_hulls, "track-points")
    is_too_long = F.expr(f"last - first > {span_points}")
    track_bounds = points.groupBy("mmsi").agg(
        F.min("position_sequence"), F.max("position_sequence"), F.min("block")
    )
    spans = materialize(track_bounds.toDF(*_SPAN_FIELDS), "spans")
    split_fn = partial(_split_span, span_points=span_points, limit_km=limit_km)
    while not (long_spans := spans.filter(is_too_long)).isEmpty():
        subspans = _cut_long_spans(points, long_spans, block_points, split_fn)
        spans = materialize(spans.filter(~is_too_long).union(subspans), "spans")
    keys = ["mmsi", "first", "last"]
    joined = _join_points_to_spans(points, spans.distinct(), block_points)
    return _simplify_spans(
        joined.repartition(get_shuffle_partitions(points.sparkSession), *keys),
        keys,
        limit_km,
    ).distinct()


def simplify_tracks(
    tracks: DataFrame, limit_km: float = 0.5, max_span_points: int = MAX_SPAN_POINTS
) -> DataFrame:
    """Simplify each track so that every dropped point lies within ``limit_km`` of the resulting polyline."""

    def simplify_short_tracks(points: DataFrame) -> DataFrame:
        return _simplify_spans(repartition_light_keys(points), ["mmsi"], limit_km)

    def simplify(points: DataFrame, _: Sequencer) -> DataFrame:
        skew = get_skew_stats(points)
        span_points = min(skew.task_rows // 2 + 1, max_span_points)
        if skew.heavy_keys:
            return _simplify_long_tracks(points, span_points, max_span_points, limit_km)
        if skew.task_rows <= max_span_points:
            return simplify_short_tracks(points)
        points = materialize(points, "track-points")
        long_track_keys = materialize(
            points.groupBy("mmsi").count().filter(f"count > {max_span_points}"),
            "long-tracks",
        )
        long_tracks, short_tracks = (
            points.join(long_track_keys, "mmsi", how) for how in ("semi", "anti")
        )
        return simplify_short_tracks(short_tracks).union(
            _simplify_long_tracks(long_tracks, span_points, max_span_points, limit_km)
        )

    projected = tracks.filter("abs(lat) < 90").select(
        *_OUTPUT_COLUMNS, mercator_x("lon").alias("x"), mercator_y("lat").alias("y")
    )
    return apply_per_vessel(projected, simplify)
