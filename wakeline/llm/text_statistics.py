"""Per-document text counts and the derived ratios used as quality features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.llm.words import (
    TokenizedTexts,
    count_per_segment,
    byte_mask,
    is_whitespace,
    raw_bytes,
    mix64,
    split_lines,
    split_words,
    iter_text_slices,
    ngram_hashes,
)

REPEAT_WINDOW = 3
LEXICAL_DIVERSITY_WINDOW = 200

# The characters included in each count.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _per_text_codes(tokens: TokenizedTexts) -> np.ndarray:
    """Pack the text index and token code into a composite key that sorts by text first."""
    return tokens.owners() << 32 | tokens.codes


def _per_window_codes(words: TokenizedTexts) -> np.ndarray:
    """Like :func:`_per_text_codes`, but keyed by non-overlapping windows of ``LEXICAL_DIVERSITY_WINDOW`` words."""
    positions = np.arange(len(words.codes)) - words.offsets[words.owners()]
    return np.cumsum(positions % LEXICAL_DIVERSITY_WINDOW == 0) << 32 | words.codes


def _distinct_counts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return count_per_segment(np.diff(np.sort(codes), prepend=-1) != 0, offsets)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    # An n-gram that spans two texts includes both text indices, so it is never counted as a duplicate.
    ngrams = ngram_hashes(mix64(_per_text_codes(words).view(np.uint64)), REPEAT_WINDOW)
    order = np.argsort(ngrams)
    duplicates = np.flatnonzero(np.diff(ngrams[order]) == 0)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        np.append(order[duplicates], order[duplicates + 1])[:, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return count_per_segment(is_repeated, words.offsets)


def _count(texts: pa.LargeStringArray) -> pa.StructArray:
    (data, offsets), words, lines = (
        raw_bytes(texts),
        split_words(texts),
        split_lines(texts),
    )
    is_char_start = (data & 0xC0) != 0x80
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": count_per_segment(is_char_start & ~is_whitespace(data), offsets),
        "n_distinct_words": _distinct_counts(_per_window_codes(words), words.offsets),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": np.diff(lines.offsets),
        "n_dup_lines": np.diff(lines.offsets)
        - _distinct_counts(_per_text_codes(lines), lines.offsets),
    }
    for name, characters in CHARACTER_CLASSES.items():
        counts[name] = count_per_segment(byte_mask(data, characters.encode()), offsets)
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def text_counts(text: Column | str) -> Column:
    """Return a struct column of ``COUNTS`` over the full text. All counts are 0 for null or empty text.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts words in any repeated trigram, including its
    first occurrence. ``n_distinct_words`` is summed over windows of ``LEXICAL_DIVERSITY_WINDOW`` words, so
    that length alone does not lower a text's lexical diversity.
    """

    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_count(chunk) for chunk in iter_text_slices(texts)])

    # Marked nondeterministic so that the optimizer does not duplicate the UDF call in filters on its result.
    return F.arrow_udf(
        compute_counts, ", ".join(f"{name} long" for name in COUNTS)
    ).asNondeterministic()(text)


def quality_features(counts: Column) -> dict[str, Column]:
    """Return the ``RATIOS`` and word count from a :func:`text_counts` struct. A zero denominator gives 0."""
    ratios = {
        name: counts[num] / F.greatest(counts[denom], F.lit(1))
        for name, (num, denom) in RATIOS.items()
    }
    return {**ratios, "n_words": counts["n_words"].cast("double")}
