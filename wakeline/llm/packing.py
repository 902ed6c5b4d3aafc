"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al. 2021).

The plan is built only from the histogram of piece lengths, so its size depends on the sequence length
rather than the corpus size. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.frames import (
    unique_column_name,
    deterministic_uniform,
    with_exclusive_running_total,
)
from wakeline.llm.tokenizing import ID_TYPE, Vocabulary
from wakeline.llm.words import from_raw_bytes
from wakeline.sources.scratch import materialize

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "offset",
)


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences, with ``repeats`` pieces for each ``(length, repeats)`` run."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> PackingPattern:
        *previous_runs, (last_length, repeats) = self.runs
        runs = (
            (*previous_runs, (length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return PackingPattern(self.filled + length, runs, count)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest pack if they fit and otherwise to a new pack.

    Packs with the same layout are updated together. Each length splits at most one pattern and creates at
    most two new ones, so there are at most ``2 * capacity`` patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            remaining -= n_assigned
        # No existing pack has room for this length, so fill each new pack with as many pieces as fit.
        n_full_packs, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, n_full_packs), (remainder, 1)):
            if repeats and count:
                heapq.heappush(
                    patterns,
                    PackingPattern(length * repeats, ((length, repeats),), count),
                )
    return sorted(patterns, reverse=True)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a table with one row per run of each pattern, holding the rank range of the pieces assigned to it."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.count
            slots.append(
                (length, first_rank, next_rank[length], repeats, first_sequence, offset)
            )
            offset += length * repeats
        first_sequence += pattern.count
    return pa.table(
        dict(
            zip(
                _SLOT_FIELDS, np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
            )
        )
    )


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each ``text`` in full and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and
    ``ids``. A null or empty text yields only the EOS token. Rows with a null or duplicate ``doc_id`` are
    processed like any other. Other columns are ignored.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in vocabulary.encode_documents(batches):
            doc_tokens = np.diff(offsets)
            doc_indices = np.repeat(np.arange(len(doc_ids)), -(-doc_tokens // capacity))
            starts = capacity * (
                np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
            )
            bounds = np.append(offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "start": starts,
                    "length": np.diff(bounds),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": from_raw_bytes(
                        token_ids, bounds * ID_TYPE.itemsize, pa.large_binary()
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        split_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Both are zero-based with no gaps.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Other columns are preserved, except that the two output columns are overwritten. Pieces
    of equal length are ranked by a hash of ``doc_id`` and ``start``, in parallel even when lengths are
    skewed. Duplicate pieces each get their own slot. Empty input returns no rows.

    ``pieces`` is evaluated twice so that token ids are shuffled only once and never materialized in between.
    """
    piece_lengths = materialize(
        pieces.select("doc_id", "start", "length"), "piece-lengths"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    rank_col = unique_column_name(pieces, "rank")
    slot_col = unique_column_name(pieces, "slot")
    # Safe to broadcast: at most 2 * capacity patterns, each with fewer than sqrt(2 * capacity) distinct lengths.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, capacity))
    )
    slots = F.broadcast(slots.select(F.struct("*").alias(slot_col)))
    length, first_rank, end_rank, repeats, first_sequence, offset = (
        F.col(slot_col)[name] for name in _SLOT_FIELDS
    )
    sort_key = deterministic_uniform("doc_id", "start", F.lit(seed))
    ranked = with_exclusive_running_total(
        pieces,
        rank_col,
        "length",
        sort_key,
        F.lit(1),
        ties=("doc_id", "start"),
        narrow_copy=piece_lengths,
    )
    assigned = ranked.join(
        slots,
        (F.col("length") == length)
        & (F.col(rank_col) >= first_rank)
        & (F.col(rank_col) < end_rank),
    )
    index = F.col(rank_col) - first_rank
    position_cols = {
        "sequence_id": first_sequence + F.call_function("div", index, repeats),
        "offset": offset + index % repeats * length,
    }
    return assigned.withColumns(position_cols).drop(rank_col, slot_col)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``pieces`` and ``ids``.

    ``pieces`` records document boundaries for attention masks. Token ids are padded to ``capacity``
    unless the token count is a power of two.
    """
    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    padded_nbytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        F.rpad(
            token_ids,
            padded_nbytes.cast("int"),
            F.lit(np.array([pad_id], ID_TYPE).tobytes()),
        ).alias("ids"),
    )
