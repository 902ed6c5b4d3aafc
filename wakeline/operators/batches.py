"""Helpers for Arrow functions that receive a partition sorted by key columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa


def group_start_mask(
    batch: pa.RecordBatch | pa.Table, keys: Sequence[str]
) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal keys."""
    is_start = np.zeros(batch.num_rows, dtype=bool)
    is_start[:1] = True
    for key in keys:
        values = batch[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def _key_at(batch: pa.RecordBatch, keys: Sequence[str], row_index: int) -> tuple:
    return tuple(batch[key][row_index].as_py() for key in keys)


def stream_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Iterate over each group's key and batch slices, holding at most one batch in memory."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                [*np.flatnonzero(group_start_mask(batch, keys)), batch.num_rows]
            ):
                yield batch.slice(start, stop - start)

    return groupby(iter_slices(), lambda batch_slice: _key_at(batch_slice, keys, 0))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch rows into tables without splitting any group. The caller must bound the group size."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = int(np.flatnonzero(group_start_mask(batch, keys))[-1])
        if last_start or (
            buffer and _key_at(buffer[-1], keys, 0) != _key_at(batch, keys, 0)
        ):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_start)])
            buffer = []
        buffer.append(batch.slice(last_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of at most ``max_rows`` rows."""
    buffer: list[pa.RecordBatch] = []
    remaining_capacity = max_rows
    for batch in batches:
        while batch.num_rows >= remaining_capacity:
            yield pa.Table.from_batches([*buffer, batch.slice(0, remaining_capacity)])
            buffer = []
            batch = batch.slice(remaining_capacity)
            remaining_capacity = max_rows
        if batch.num_rows:
            buffer.append(batch)
            remaining_capacity -= batch.num_rows
    if buffer:
        yield pa.Table.from_batches(buffer)
