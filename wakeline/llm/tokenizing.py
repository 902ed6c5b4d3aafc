"""Document tokenization using a vocabulary file from the ``tokenizers`` library.

In Spark, token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wakeline.llm.words import (
    from_raw_bytes,
    byte_mask,
    raw_bytes,
    mix64,
    iter_text_slices,
)

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_500_000

_KEY_BYTES = 24
# Possible UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_ACCENTED = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = ".,!?;:"
_PROBE_PARTS = (" ", "\n", "\t", "\xa0", "the", "S", "É", "́", "Σ", "7", "'", ".", "!")


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / file_name)


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.LargeBinaryArray:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return from_raw_bytes(
        np.array(ids, ID_TYPE), np.array(offsets) * ID_TYPE.itemsize, pa.large_binary()
    )


def _interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays in order, taking from ``true_values`` where ``mask`` is set and ``false_values`` elsewhere."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


class WordCache:
    """Fixed-size cache of token ids for short words, with vectorized lookups. It is cleared when full."""

    def __init__(self, max_words: int):
        self._entry_at = np.zeros(4 * max_words, np.int32)
        self._keys = np.zeros((max_words, _KEY_BYTES // 8), np.uint64)
        self._offsets = np.zeros(max_words + 1, np.int64)
        self._ids = np.zeros(_KEY_BYTES * max_words, np.uint8)
        self._count = 0

    def _locate(
        self, words: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's key (padded with 0xFF, never valid in UTF-8), hash slot, and whether it fits the key."""
        data, offsets = raw_bytes(words)
        keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[
            offsets[:-1]
        ].view(np.uint64)
        padding = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
            np.uint64
        )
        keys |= padding.take(np.diff(offsets), axis=0, mode="clip")
        hashes = mix64(mix64(mix64(keys[:, 0]) + keys[:, 1]) + keys[:, 2])
        return (
            keys,
            (hashes % np.uint64(len(self._entry_at))).view(np.int64),
            np.diff(offsets) <= _KEY_BYTES,
        )

    def find(
        self, words: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Return a mask of cache hits and the token ids for those hits."""
        keys, slots, is_cacheable = self._locate(words)
        entries = self._entry_at[slots]
        is_cached = (
            is_cacheable
            & (entries < self._count)
            & (self._keys.take(entries, axis=0) == keys).all(axis=1)
        )
        cached_ids = from_raw_bytes(
            self._ids, self._offsets[: self._count + 1], pa.large_binary()
        )
        return is_cached, cached_ids.take(entries[is_cached])

    def add(self, words: pa.LargeBinaryArray, word_ids: pa.LargeBinaryArray) -> None:
        keys, slots, is_cacheable = self._locate(words)
        ids, offsets = raw_bytes(word_ids.filter(is_cacheable))
        start = self._count
        end = self._count + len(offsets) - 1
        used_bytes = self._offsets[self._count]
        if end > len(self._keys) or used_bytes + len(ids) > len(self._ids):
            self._count = 0
            return
        self._entry_at[slots[is_cacheable]] = np.arange(start, end)
        self._keys[start:end] = keys[is_cacheable]
        self._offsets[start : end + 1] = used_bytes + offsets
        self._ids[used_bytes : used_bytes + len(ids)] = ids
        self._count = end


class WordCachingEncoder:
    """Produces the same ids as the underlying tokenizer, caching them per word to avoid repeated tokenization.

    A tokenizer that pre-tokenizes into words never forms a token across certain boundaries: before the last
    space or line feed preceding a word, after that line feed, and between a letter and punctuation. Texts are
    split at these boundaries and each piece's ids are cached. Pieces of only Latin letters skip pre-tokenization
    and go straight to the tokenizer's model. A probe text covering these contexts checks that this is valid
    for the given tokenizer; if it is not, the encoder falls back to tokenizing each text whole.
    """

    def __init__(self, definition: str, max_words: int = MAX_CACHED_WORDS):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(max_words)
        self._spellings = {
            ord(letter): self._spelling(letter)
            for letter in f" {ascii_letters}{_ACCENTED}"
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._not_word_leads = _WHITESPACE_LEAD_BYTES + bytes(
            token.content.encode()[0] for token in added_tokens
        )
        probe = pa.array(
            ["".join(map("".join, product(_PROBE_PARTS, repeat=3)))], pa.large_binary()
        )
        self.cuts_at_words = (
            self._tokenizer.pre_tokenizer is not None
            and not any(
                token.lstrip or token.rstrip or token.content.isalpha()
                for token in added_tokens
            )
            and not any(
                char in token.content
                for token in added_tokens
                for char in f" \n{_PUNCTUATION}"
            )
            and self._encode_by_words(probe).equals(self._encode_each(probe))
        )

    def encode(self, texts: pa.LargeStringArray) -> pa.LargeBinaryArray:
        texts = texts.cast(pa.large_binary())
        return (
            self._encode_by_words(texts)
            if self.cuts_at_words
            else self._encode_each(texts)
        )

    def _spelling(self, letter: str) -> str:
        """Return a letter after normalization and pre-tokenization, as the tokenizer's model receives it."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        )

    def _encode_each(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        decoded = (
            text.decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        )
        return _pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        )

    def _encode_new_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        strings = words.view(pa.large_string())
        tokenize = self._tokenizer.model.tokenize
        is_latin = np.array(
            pc.match_substring_regex(strings, f"^ ?[{ascii_letters}{_ACCENTED}]+$"),
            bool,
        )
        normalized = "\0".join(
            ["", *strings.filter(is_latin).to_numpy(zero_copy_only=False)]
        ).translate(self._spellings)
        latin_ids = _pack_token_ids(
            [token.id for token in tokenize(word)]
            for word in normalized.split("\0")[1:]
        )
        return _interleave(
            is_latin, latin_ids, self._encode_each(words.filter(~is_latin))
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        before_word = ~byte_mask(data[1:], self._not_word_leads) & ~is_boundary[1:-1]
        is_line_feed = (data[:-1] == ord("\n")) & before_word
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & before_word | is_line_feed
        is_boundary[1:-1] |= is_line_feed
        punct_offsets = np.flatnonzero(byte_mask(data[2:], _PUNCTUATION.encode())) + 2
        is_accented = (data[punct_offsets - 2] == 0xC3) & byte_mask(
            data[punct_offsets - 1], _ACCENTED.encode()[1::2]
        )
        is_boundary[
            punct_offsets[
                is_accented | byte_mask(data[punct_offsets - 1], ascii_letters.encode())
            ]
        ] = True
        return np.flatnonzero(is_boundary)

    def _encode_by_words(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        data, offsets = raw_bytes(texts)
        boundaries = self._cuts(data, offsets)
        words = from_raw_bytes(data, boundaries, pa.large_binary()).dictionary_encode()
        is_cached, cached_ids = self._cache.find(words.dictionary)
        new_words = words.dictionary.filter(~is_cached)
        new_ids = self._encode_new_words(new_words)
        self._cache.add(new_words, new_ids)
        ids, word_offsets = raw_bytes(
            _interleave(is_cached, cached_ids, new_ids).take(words.indices)
        )
        return from_raw_bytes(
            ids, word_offsets[np.searchsorted(boundaries, offsets)], pa.large_binary()
        )


class Vocabulary:
    """A tokenizer definition, read on the driver and broadcast to the executors, and its end-of-text token id."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        cached_words: int = MAX_CACHED_WORDS,
    ):
        self._cached_words = cached_words
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def encode_documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Tokenize a task's batches a few megabytes at a time, yielding document ids, token ids and document offsets.

        Each ``text`` is encoded in full without adding special tokens, followed by the end-of-text id.
        Null text is treated as empty.
        """
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                suffix_and_sep = (
                    pa.scalar(value, pa.large_binary()) for value in (self._end, b"")
                )
                ids, offsets = raw_bytes(
                    pc.binary_join_element_wise(
                        self._encoder().encode(texts), *suffix_and_sep
                    )
                )
                yield batch["doc_id"].slice(row_offset, len(texts)), ids.view(
                    ID_TYPE
                ), offsets // ID_TYPE.itemsize
                row_offset += len(texts)

    def _encoder(self) -> WordCachingEncoder:
        # Workers retain broadcast values across tasks, so the encoder stored here is reused along with its cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = WordCachingEncoder(
                state["definition"], self._cached_words
            )
        return state["encoder"]
