"""Tests that Arrow rebatching preserves all rows and keeps groups intact for any input batch boundaries."""

from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wakeline.operators.batches import rebatch_by_size, stream_groups, rebatch_by_group

given_batched_partition = given(
    keys=st.lists(st.integers(0, 5)).map(sorted),
    cuts=st.lists(st.integers(0, 30)).map(sorted),
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def make_batches(keys: list[int], split_offsets: list[int]) -> list[pa.RecordBatch]:
    return [
        pa.record_batch({"key": pa.array(keys[start:stop], pa.int64())})
        for start, stop in pairwise([0, *split_offsets, None])
    ]


def get_batch_keys(batches) -> list[list[int]]:
    return [batch["key"].to_pylist() for batch in batches]


@deterministic_settings
@given_batched_partition
def test_stream_groups_yields_groups_in_order(keys, cuts):
    actual = [
        (key, sum(get_batch_keys(batches), []))
        for (key,), batches in stream_groups(make_batches(keys, cuts), ["key"])
    ]
    assert actual == [(key, list(rows)) for key, rows in groupby(keys)]


@deterministic_settings
@given_batched_partition
def test_rebatch_by_group_does_not_split_groups(keys, cuts):
    batch_keys = get_batch_keys(rebatch_by_group(make_batches(keys, cuts), ["key"]))
    assert sum(batch_keys, []) == keys
    assert all(previous[-1] != current[0] for previous, current in pairwise(batch_keys))


@deterministic_settings
@given_batched_partition
def test_rebatch_by_size_respects_size_limit(keys, cuts):
    assert get_batch_keys(rebatch_by_size(make_batches(keys, cuts), 4)) == [
        keys[i : i + 4] for i in range(0, len(keys), 4)
    ]
