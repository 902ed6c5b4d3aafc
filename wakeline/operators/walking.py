"""Sequential speed-based outlier filtering of sorted positions, implemented as Arrow functions.

Each fix is compared with the last accepted fix, the *anchor*. The anchor is the only state carried
between batches, so memory usage is independent of track length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_KM
from wakeline.functions.times import epoch_micros
from wakeline.operators.batches import group_start_mask

# A fix is a timestamp in microseconds with a latitude and longitude in radians.
Fix = tuple[int, float, float]
FIX_COLUMNS = ["_micros", "_lat", "_lon"]

_FIX_TYPE = np.dtype(list(zip(FIX_COLUMNS, ("i8", "f8", "f8"))))
_MICROS_PER_HOUR = 3.6e9


def with_fix_columns(positions: DataFrame) -> DataFrame:
    values = (epoch_micros("position_timestamp"), F.radians("lat"), F.radians("lon"))
    return positions.withColumns(dict(zip(FIX_COLUMNS, values)))


def extract_fixes(batch: pa.RecordBatch) -> np.ndarray:
    fixes = np.empty(batch.num_rows, _FIX_TYPE)
    for name in FIX_COLUMNS:
        fixes[name] = batch[name].to_numpy()
    return fixes


def _is_reachable(
    origins: np.ndarray, targets: np.ndarray, max_kph: float
) -> np.ndarray:
    hours = (targets["_micros"] - origins["_micros"]) / _MICROS_PER_HOUR
    hav_lat, hav_lon = (
        np.sin((targets[axis] - origins[axis]) / 2) ** 2 for axis in ("_lat", "_lon")
    )
    haversine = np.minimum(
        hav_lat + np.cos(origins["_lat"]) * np.cos(targets["_lat"]) * hav_lon, 1
    )
    return (hours > 0) & (
        2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine)) <= max_kph * hours
    )


def _next_accepted_index(
    fixes: np.ndarray, start_mask: np.ndarray, anchor_index: int, max_kph: float
) -> int:
    """Return the next index that is reachable from the anchor or starts a track, scanning in growing chunks."""
    offset, chunk_size = anchor_index + 1, 16
    while offset < len(fixes):
        chunk = slice(offset, offset + chunk_size)
        matches = np.flatnonzero(
            start_mask[chunk]
            | _is_reachable(fixes[anchor_index], fixes[chunk], max_kph)
        )
        if len(matches):
            return offset + int(matches[0])
        offset = offset + chunk_size
        chunk_size = 4 * chunk_size
    return len(fixes)


def _accepted_mask(
    fixes: np.ndarray, start_mask: np.ndarray, max_kph: float
) -> np.ndarray:
    """Return a mask of the accepted fixes. ``start_mask`` marks track starts and must include the first fix.

    A fix that is reachable from an accepted predecessor is accepted, so a search is needed only where
    consecutive fixes are unreachable. Most of these breaks are caused by a single outlier.
    """
    breaks = 1 + np.flatnonzero(
        ~(start_mask[1:] | _is_reachable(fixes[:-1], fixes[1:], max_kph))
    )
    next_indices = np.minimum(breaks + 1, len(fixes) - 1)
    single_outlier_mask = start_mask[next_indices] | _is_reachable(
        fixes[breaks - 1], fixes[next_indices], max_kph
    )
    accepted = np.ones(len(fixes), dtype=bool)
    resume_index = 0
    for index, is_single_outlier in zip(breaks.tolist(), single_outlier_mask.tolist()):
        if index > resume_index:
            resume_index = (
                index + 1
                if is_single_outlier
                else _next_accepted_index(fixes, start_mask, index - 1, max_kph)
            )
            accepted[index:resume_index] = False
    return accepted


def accepted_mask_from_anchor(
    anchor: Fix, fixes: np.ndarray, max_kph: float
) -> np.ndarray:
    """Return a mask of the fixes that are accepted when continuing a track from ``anchor``."""
    track = np.concatenate([np.array([anchor], _FIX_TYPE), fixes])
    return _accepted_mask(track, np.arange(len(track)) == 0, max_kph)[1:]


def filter_accepted_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], max_kph: float
) -> Iterator[pa.RecordBatch]:
    """Yield the accepted rows of sorted batches. The fix columns are required on input and dropped on output."""
    anchor: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*anchor, batch])
        accepted = rows.filter(
            _accepted_mask(extract_fixes(rows), group_start_mask(rows, keys), max_kph)
        )
        yield accepted.slice(len(anchor)).drop_columns(FIX_COLUMNS)
        anchor = [accepted.slice(accepted.num_rows - 1)]


def filter_reachable_positions(
    positions: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    max_kph: float,
) -> DataFrame:
    """Return the accepted positions per group. The input must already be partitioned by the integer ``keys``."""
    sorted_positions = with_fix_columns(
        positions.sortWithinPartitions(*keys, *order_by)
    )
    return sorted_positions.mapInArrow(
        lambda batches: filter_accepted_batches(batches, keys, max_kph),
        positions.schema,
    )
