"""Vectorized tokenization of text batches into NumPy arrays, without a Python object per word.

A word is a run of characters other than ASCII whitespace. Null texts are treated as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words or lines. Text ``i`` has the tokens ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(value in byte_set for value in range(256))), bool
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.LargeStringArray]:
    """Yield the texts in order, in slices of a few megabytes to bound memory use. A text is never split."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1, len(texts)]
    ):
        yield texts.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a large string or large binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. The inverse of :func:`raw_bytes`."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between each pair of consecutive offsets."""
    return np.array(
        [
            np.count_nonzero(mask[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ],
        np.int64,
    )


def _encode_non_empty_tokens(token_lists: pa.ListArray) -> TokenizedTexts:
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() == 0
    )
    blank_idx = np.flatnonzero(is_blank[codes])
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, blank_idx),
        offsets - np.searchsorted(blank_idx, offsets),
    )


def split_words(texts: pa.LargeStringArray) -> TokenizedTexts:
    return _encode_non_empty_tokens(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.LargeStringArray) -> TokenizedTexts:
    """Split texts into non-blank lines. Line feed is the only delimiter."""
    return _encode_non_empty_tokens(pc.split_pattern(texts, "\n"))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxhash.xxh3_64_intdigest(value, seed) for value in values], np.uint64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash for each window of ``ngram_size`` consecutive word hashes."""
    n_windows = max(len(word_hashes) - ngram_size + 1, 0)
    window_hashes = mix64(word_hashes[:n_windows])
    for shift in range(1, ngram_size):
        window_hashes = mix64(window_hashes + word_hashes[shift : shift + n_windows])
    return window_hashes


def word_count(text: Column | str) -> Column:
    """Return the number of words in each text."""

    def count_words(texts: pa.Array) -> pa.Array:
        counts = []
        for data, offsets in map(raw_bytes, iter_text_slices(texts)):
            is_space = is_whitespace(data)
            follows_boundary = np.append(True, is_space)
            follows_boundary[offsets] = True
            counts.append(count_per_segment(follows_boundary[:-1] & ~is_space, offsets))
        return pa.array(np.concatenate(counts))

    return F.arrow_udf(count_words, "long")(text)
