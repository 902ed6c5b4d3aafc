"""Exact set membership over a known universe of keys, using a Bloom filter cascade (Larisch et al. 2017).

The first level stores the member keys. The second stores the first level's false positives from the rest of
the universe, the third stores the members that pass the second, and so on until a level has no false
positives. Size grows linearly with the member count and only logarithmically with the universe.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.words import hash_strings, mix64
from wakeline.sources.scratch import materialize

MAX_CASCADE_BYTES = 128 << 20


def _iter_bit_positions(
    keys: pa.Array, seed: int, n_hashes: int, n_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the 64-bit word index and bit mask of every key, once per hash function."""
    hashes = hash_strings(keys, seed)
    for _ in range(n_hashes):
        hashes = mix64(hashes)
        yield (hashes % np.uint64(n_words)).astype(np.int64), np.uint64(1) << (
            hashes >> np.uint64(58)
        )


def _make_predicate_udf(
    predicate: Callable[[pa.Array], np.ndarray],
) -> Callable[[Column | str], Column]:
    def apply_predicate(keys: pa.Array) -> pa.Array:
        return pa.array(predicate(keys))

    return F.arrow_udf(apply_predicate, "boolean")


@dataclass(frozen=True)
class BloomLevel:
    words: np.ndarray
    n_hashes: int
    seed: int

    def passes(self, keys: pa.Array) -> np.ndarray:
        maybe_present = np.ones(len(keys), bool)
        for word_indices, bit_masks in _iter_bit_positions(
            keys, self.seed, self.n_hashes, len(self.words)
        ):
            maybe_present &= (self.words[word_indices] & bit_masks) != 0
        return maybe_present


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. Lookups are exact within the universe it was built for and may be wrong outside it."""

    levels: tuple[BloomLevel, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. Members pass an odd number of levels before any rejection; nulls are never members."""
        encoded = keys.dictionary_encode()
        is_member = np.zeros(len(encoded.dictionary) + 1, bool)
        candidates = np.arange(len(encoded.dictionary))
        for level in self.levels:
            candidates = candidates[level.passes(encoded.dictionary.take(candidates))]
            is_member[candidates] ^= True
        return is_member[encoded.indices.fill_null(-1).to_numpy()]


def _build_level(keys: DataFrame, seed: int, n_hashes: int, n_words: int) -> BloomLevel:
    def compute_bit_masks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_indices, bit_masks in _iter_bit_positions(
                batch["key"], seed, n_hashes, n_words
            ):
                yield pa.record_batch(
                    {"word": word_indices, "bits": bit_masks.view(np.int64)}
                )

    merged = (
        keys.mapInArrow(compute_bit_masks, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    table = merged.toArrow()
    words = np.zeros(n_words, np.int64)
    words[table["word"].to_numpy()] = table["bits"].to_numpy()
    return BloomLevel(words.view(np.uint64), n_hashes, seed)


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that distinguishes the ``key`` strings in ``members`` from all others in ``universe``.

    The universe is scanned twice and never shuffled: only keys that pass the first level are processed further.
    Null and duplicate keys are ignored, and either table may be empty. Only the filter bits are collected to
    the driver. Raises ``ValueError`` before building a level that would take the cascade over ``max_bytes``
    (tens of millions of keys by default).
    """
    has_key = F.col("key").isNotNull()
    included = materialize(
        members.select("key").filter(has_key).distinct(), "listed-keys"
    )
    excluded = universe.select("key").filter(has_key)
    levels: list[BloomLevel] = []
    while n_included := included.count():
        # Cascade size is minimized when each level stores sqrt(2) times as many keys as it has false positives.
        n_excluded = excluded.agg(F.approx_count_distinct("key")).first()[0]
        n_hashes = max(
            2, math.ceil(math.log2(math.sqrt(2) * max(n_excluded, 1) / n_included))
        )
        n_words = math.ceil(n_included * n_hashes / math.log(2) / 64)
        if 8 * (n_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise ValueError(
                f"The cascade needs over {max_bytes} bytes; split the list or raise max_bytes"
            )
        levels.append(_build_level(included, len(levels), n_hashes, n_words))
        false_positives = excluded.filter(_make_predicate_udf(levels[-1].passes)("key"))
        if len(levels) == 1:
            false_positives = materialize(
                false_positives.distinct(), "passing-keys"
            ).join(included, "key", "left_anti")
        included, excluded = materialize(false_positives, "false-positives"), included
    return BloomCascade(tuple(levels))
