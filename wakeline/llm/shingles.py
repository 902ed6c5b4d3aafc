"""Word shingling and prefix filtering for set similarity joins.

Each shingle is represented by a 64-bit hash, so the probability of a hash collision between two documents
of ``n`` shingles is about ``n**2 / 2**64``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.words import hash_strings, split_words, iter_text_slices, ngram_hashes
from wakeline.operators.batches import stream_groups

# Similar sets share at least this many prefix entries.
PREFIX_OVERLAP = 2

_STRIPE_CELLS = 1 << 14


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their sets of ``words``-word shingles have a Jaccard index of ``percent`` or more."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage must be from 1 to 100"
            )


@dataclass(frozen=True)
class PrefixRule:
    """Defines a set's prefix: its rarest shingles, ordered by their bucket in ``counts`` and then by hash.

    Under any global ordering, similar sets share ``n`` prefix entries if each prefix is ``n`` entries longer than
    the number of shingles a match can be missing (Wang, Li and Feng 2012). Ordering by rarity only prunes false
    candidates. Bucket collisions let frequent shingles into prefixes, so prefixes get *spare* entries beyond
    ``PREFIX_OVERLAP``: a set may skip one oversized posting list per spare entry.
    """

    similarity: Similarity
    counts: np.ndarray
    spare_percent: int

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, similarity: Similarity, n_buckets: int
    ) -> PrefixRule:
        """Build a rule from corpus counts, scaling ``spare_percent`` from 0 to 100 over 64 to 4,096 shingles/bucket."""
        counts = count_shingles(docs, similarity.words, n_buckets)
        return cls(
            similarity,
            counts,
            int(np.interp(np.log2(counts.mean() + 1), [6, 12], [0, 100])),
        )

    def length(self, size: int) -> int:
        max_missing = size * (100 - self.similarity.percent) // 100
        return (
            max_missing
            + PREFIX_OVERLAP
            + min(max_missing, size - max_missing - 1) * self.spare_percent // 100
        )

    def lacking(self, size: Column) -> Column:
        return F.floor(size * (100 - self.similarity.percent) / 100)

    def spare(self, size: Column) -> Column:
        return F.floor(
            F.least(self.lacking(size), size - self.lacking(size) - 1)
            * self.spare_percent
            / 100
        )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order, after ASCII lowercasing.

    A text with fewer than ``width`` words has a single shingle of all its words. A text with no words has none.
    """
    for chunk in iter_text_slices(texts):
        words = split_words(pc.ascii_lower(chunk))
        hashes = hash_strings(words.vocabulary)[words.codes]
        ngrams = ngram_hashes(hashes, width).view(np.int64)
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start < width:
                yield ngram_hashes(hashes[start:stop], max(stop - start, 1)).view(
                    np.int64
                )
            else:
                shingles = np.sort(ngrams[start : stop - width + 1])
                yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int64), *arrays])
    )


def shingle_set(text: Column | str, width: int) -> Column:
    """Apply :func:`shingle_sets` to a text column as an Arrow UDF."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return _to_list_array(list(shingle_sets(texts, width)))

    return F.arrow_udf(compute_shingles, "array<long>")(text)


def count_shingles(docs: DataFrame, width: int, n_buckets: int) -> np.ndarray:
    """Return shingle document frequencies over the whole corpus, summed into ``n_buckets`` hash buckets."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.uint32)
        for chunk in (
            chunk for batch in batches for chunk in iter_text_slices(batch["text"])
        ):
            np.add.at(
                counts,
                np.concatenate(list(shingle_sets(chunk, width))) % n_buckets,
                np.uint32(1),
            )
        starts = range(0, n_buckets, _STRIPE_CELLS) if counts.any() else ()
        stripes = pa.array(
            [counts[start : start + _STRIPE_CELLS].tobytes() for start in starts],
            pa.binary(),
        )
        yield pa.record_batch(
            {"start": pa.array(starts, pa.int64()), "counts": stripes}
        )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (start,), parts in stream_groups(batches, ["start"]):
            stripes = (
                np.frombuffer(stripe.as_buffer(), np.uint32)
                for part in parts
                for stripe in part["counts"]
            )
            total = (
                sum(stripes, np.int64(0))
                .clip(max=np.iinfo(np.uint32).max)
                .astype(np.uint32)
            )
            yield pa.record_batch({"start": [start], "counts": [total.tobytes()]})

    schema = "start long, counts binary"
    by_stripe = (
        docs.select("text")
        .mapInArrow(count_partition, schema)
        .repartition("start")
        .sortWithinPartitions("start")
    )
    counts = np.zeros(n_buckets, np.uint32)
    for start, stripe in by_stripe.mapInArrow(merge_counts, schema).collect():
        counts[start : start + _STRIPE_CELLS] = np.frombuffer(stripe, np.uint32)
    return counts


def size_and_prefix(text: Column | str, rule: PrefixRule) -> Column:
    """Return a struct column with each text's shingle set ``size`` and its ``prefix``, rarest shingle first.

    Every set is padded with a trailing sentinel, 0, so that even single-shingle sets can share two entries.
    """

    def compute_prefixes(texts: pa.Array) -> pa.Array:
        sizes, prefixes = [], []
        for shingles in shingle_sets(texts, rule.similarity.words):
            counts = rule.counts[shingles % len(rule.counts)].astype(np.int64)
            sort_keys = counts * len(shingles) + np.arange(len(shingles))
            length = rule.length(len(shingles))
            sizes.append(len(shingles))
            prefixes.append(
                np.append(
                    shingles[np.sort(sort_keys)[:length] % max(len(shingles), 1)], 0
                )[:length]
            )
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), _to_list_array(prefixes)], ["size", "prefix"]
        )

    return F.arrow_udf(
        compute_prefixes, "size long, prefix array<long>"
    ).asNondeterministic()(text)
