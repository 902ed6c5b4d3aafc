"""Filters out positions that a vessel could not have reached from its last accepted position.

Whether a point is accepted depends on every previous decision, which window functions cannot express.
Spark partitions and sorts the points, and :mod:`wakeline.operators.walking` scans them sequentially.

A heavy vessel's track is split into blocks that are scanned in parallel from guessed anchors (the last
accepted fix before each block). Scans from different anchors converge as soon as they accept the same
point, so the guesses are nearly always right. They are verified in block order, and a block is rescanned
until its true anchor has been tried. The result always matches a single sequential scan; only an MMSI
shared by many distant vessels needs about one pass per block to converge.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.batches import stream_groups
from wakeline.operators.sequencing import (
    BLOCK,
    Sequencer,
    BlockSequencer,
    apply_per_vessel,
)
from wakeline.operators.skew import repartition_light_keys
from wakeline.operators.walking import (
    FIX_COLUMNS,
    Fix,
    accepted_mask_from_anchor,
    extract_fixes,
    filter_reachable_positions,
    with_fix_columns,
)
from wakeline.schemas import MOTION_COLUMNS, POSITION_COLUMNS

MAX_SPEED_KPH = 200.0

_BLOCK_KEYS = ["mmsi", BLOCK]
_GUESSES_PER_BLOCK = 4
_BLOCKS_PER_RETRY = 16
_SCAN_RESULT_FIELDS = {
    "mmsi": "long",
    "block": "long",
    "anchor_micros": "long",
    "anchor_lat": "double",
    "anchor_lon": "double",
    "first_place": "long",
    "exit_micros": "long",
    "exit_lat": "double",
    "exit_lon": "double",
}

BlockKey = tuple[int, int]
ScanAttempt = tuple[BlockKey, Fix]


class BlockScanResult(NamedTuple):
    """Result of scanning a block from an anchor: the first accepted ``place`` (0 if none) and the exit anchor."""

    first_place: int
    exit: Fix


def positions_of(cleaned: DataFrame) -> DataFrame:
    """Select the MMSI, timestamp and motion columns from cleaned reports."""
    return cleaned.selectExpr(
        "mmsi", "base_datetime AS position_timestamp", *MOTION_COLUMNS
    )


def reachable_positions(
    positions: DataFrame, max_kph: float = MAX_SPEED_KPH
) -> DataFrame:
    """Keep each vessel's first position and every later one reachable at ``max_kph`` from the last one kept."""
    order_by = [F.asc_nulls_last(name) for name in POSITION_COLUMNS]

    def filter_outliers(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        if not isinstance(sequencer, BlockSequencer):
            return filter_outliers_by_group(df, ["mmsi"], order_by, max_kph)
        blocks = sequencer.number(df, order_by, "place")
        first_indices = [
            (*block, index)
            for block, index in _find_first_accepted_indices(
                blocks, sequencer, max_kph
            ).items()
        ]
        joined = blocks.join(
            _create_block_lookup(df.sparkSession, first_indices, "first_place"),
            _BLOCK_KEYS,
        )
        trimmed_blocks = sequencer.spread(joined.filter("place >= first_place"))
        return filter_reachable_positions(
            trimmed_blocks, _BLOCK_KEYS, ["place"], max_kph
        ).select(*df.columns)

    return apply_per_vessel(
        positions.dropna(subset=["position_timestamp", "lat", "lon"]), filter_outliers
    )


def filter_outliers_by_group(
    positions: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    max_kph: float = MAX_SPEED_KPH,
) -> DataFrame:
    """Drop unreachable positions within each group of integer ``keys``. Groups must be of bounded size."""
    return filter_reachable_positions(
        repartition_light_keys(positions, *keys), keys, order_by, max_kph
    )


def _create_block_lookup(
    spark: SparkSession, rows: Sequence[tuple], *columns: str
) -> DataFrame:
    """Create an integer lookup with one row per block. :class:`BlockSequencer` keeps it small enough to broadcast."""
    names = [*_BLOCK_KEYS, *columns]
    table = pa.table(
        {
            name: pa.array([row[index] for row in rows], pa.int64())
            for index, name in enumerate(names)
        }
    )
    return F.broadcast(spark.createDataFrame(table))


def _guess_anchors(fixes: np.ndarray, max_kph: float) -> list[Fix]:
    """Pick candidate anchors whose scans cover different fixes, e.g. when several vessels share an MMSI."""
    uncovered = np.ones(len(fixes), dtype=bool)
    anchors = []
    while uncovered.any() and len(anchors) < _GUESSES_PER_BLOCK:
        start = int(uncovered.argmax())
        anchors.append(fixes[start].item())
        uncovered &= ~accepted_mask_from_anchor(anchors[-1], fixes, max_kph)
        uncovered[start] = False
    return anchors


def _scan_blocks(
    batches: Iterator[pa.RecordBatch],
    anchors: Mapping[BlockKey, list[Fix]],
    max_kph: float,
) -> Iterator[pa.RecordBatch]:
    for block, block_batches in stream_groups(batches, _BLOCK_KEYS):
        scans: dict[Fix, BlockScanResult] = {}
        for batch in block_batches:
            fixes = extract_fixes(batch)
            if not scans:
                scans = {
                    anchor: BlockScanResult(0, anchor)
                    for anchor in anchors.get(block) or _guess_anchors(fixes, max_kph)
                }
            for anchor, scan in scans.items():
                accepted = np.flatnonzero(
                    accepted_mask_from_anchor(scan.exit, fixes, max_kph)
                )
                if len(accepted):
                    scans[anchor] = BlockScanResult(
                        scan.first_place or batch["place"][accepted[0]].as_py(),
                        fixes[accepted[-1]].item(),
                    )
        rows = [
            (*block, *anchor, scan.first_place, *scan.exit)
            for anchor, scan in scans.items()
        ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_SCAN_RESULT_FIELDS, row)) for row in rows]
        )


def _collect_scan_results(
    blocks: DataFrame,
    sequencer: BlockSequencer,
    attempts: set[ScanAttempt],
    max_kph: float,
) -> dict[ScanAttempt, BlockScanResult]:
    """Run the scan ``attempts``, or if empty, scan all blocks from guessed anchors. Only results are collected."""
    anchors = defaultdict(list)
    for block, anchor in attempts:
        anchors[block].append(anchor)
    if anchors:
        block_ids = [block_id for _, block_id in anchors]
        blocks_in_range = blocks.filter(
            F.col(BLOCK).between(min(block_ids), max(block_ids))
        )
        blocks = blocks_in_range.join(
            _create_block_lookup(blocks.sparkSession, list(anchors)),
            _BLOCK_KEYS,
            "semi",
        )
        sequencer = replace(sequencer, tasks=min(sequencer.tasks, len(anchors)))
    results = (
        sequencer.spread(
            with_fix_columns(blocks).select(*_BLOCK_KEYS, "place", *FIX_COLUMNS)
        )
        .sortWithinPartitions(*_BLOCK_KEYS, "place")
        .mapInArrow(
            partial(_scan_blocks, anchors=anchors, max_kph=max_kph),
            ", ".join(
                f"{name} {data_type}" for name, data_type in _SCAN_RESULT_FIELDS.items()
            ),
        )
    )
    return {
        (row[:2], row[2:5]): BlockScanResult(row.first_place, row[6:])
        for row in results.collect()
    }


@dataclass
class _Frontier:
    """A vessel's unverified blocks, and the true anchor for the first of them."""

    anchor: Fix
    blocks: list[BlockKey]

    def attempts(
        self, exit_anchors: Mapping[BlockKey, set[Fix]], max_blocks: int | None
    ) -> Iterator[ScanAttempt]:
        """Yield scan attempts for the next ``max_blocks`` blocks, using each preceding block's latest exit anchors.

        Several blocks are also tried from the current anchor: a distant anchor can reject entire
        blocks, which are then skipped in a single pass.
        """
        yield from ((block, self.anchor) for block in self.blocks[:_BLOCKS_PER_RETRY])
        yield from (
            (block, fix)
            for prev, block in pairwise(self.blocks[:max_blocks])
            for fix in exit_anchors[prev]
        )

    def advance(
        self, scans: Mapping[ScanAttempt, BlockScanResult]
    ) -> Iterator[tuple[BlockKey, int]]:
        """Advance past blocks scanned from their true anchor, yielding each one's first accepted ``place``, if any."""
        while self.blocks and (scan := scans.get((self.blocks[0], self.anchor))):
            block, self.anchor = self.blocks.pop(0), scan.exit
            if scan.first_place:
                yield block, scan.first_place


def _find_first_accepted_indices(
    blocks: DataFrame, sequencer: BlockSequencer, max_kph: float
) -> dict[BlockKey, int]:
    """Return the first accepted row number (``place``) of every block that has one."""
    latest_scans = _collect_scan_results(blocks, sequencer, set(), max_kph)
    first_fixes = (
        with_fix_columns(blocks.filter("place = 1"))
        .select("mmsi", *FIX_COLUMNS)
        .collect()
    )
    frontiers = {row.mmsi: _Frontier(row[1:], []) for row in first_fixes}
    for block in sorted({block for block, _ in latest_scans}):
        frontiers[block[0]].blocks.append(block)
    track_starts = {frontier.blocks[0]: 1 for frontier in frontiers.values()}

    first_indices: dict[BlockKey, int] = {}
    scans: dict[ScanAttempt, BlockScanResult] = {}
    while pending := [frontier for frontier in frontiers.values() if frontier.blocks]:
        exit_anchors = defaultdict(set)
        for (block, _), scan in latest_scans.items():
            exit_anchors[block].add(scan.exit)
        max_blocks = _BLOCKS_PER_RETRY if scans else None
        attempts = {
            attempt
            for frontier in pending
            for attempt in frontier.attempts(exit_anchors, max_blocks)
        }
        latest_scans = _collect_scan_results(
            blocks, sequencer, attempts - scans.keys(), max_kph
        )
        scans |= latest_scans
        for frontier in pending:
            first_indices.update(frontier.advance(scans))
    return first_indices | track_starts
