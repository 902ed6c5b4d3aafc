"""Synthetic test documents and per-document reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import make_df
from wakeline.llm.tokenizing import vocabulary_path

EOS_TOKEN_ID = 2
VOCABULARY_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  TWO",
    "no\xa0break\x1fhere nor here",
    "É é \U0001f6a2 \x00 ΟΔΟΣ",
    "a line\n\na line\r\na line\n \n \n",
    "it's <|endoftext|>\n\n<|endoftext|>  'll #1 $2 & <b>|",
    "la la la la",
)


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution, as in natural text."""
    syllables = (
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sa",
        "vo",
        "né",
        "dar",
        "pi",
        "el",
        "on",
    )
    return [
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3))))
        for _ in range(n_words)
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return make_df(spark, rows, schema).repartition(3)


def with_clashing_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns, plus one with a dotted name."""
    return df.withColumns({name: F.lit("mine") for name in (*column_names, "odd.name")})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def reference_text_counts(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
        "n_distinct_words": len({(i // 200, word) for i, word in enumerate(words)}),
    }


@cache
def _tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(file_name))


def reference_token_ids(text: str | None, file_name: str) -> list[int]:
    return [
        *_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
