import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.texts import (
    EOS_TOKEN_ID,
    EDGE_CASE_TEXTS,
    VOCABULARY_FILES,
    make_documents_df,
    reference_token_ids,
    generate_words,
    unpack_token_ids,
    with_clashing_columns,
)
from wakeline.llm.rans import BlockCoder, CorruptBlockError, serialize_frequency_table
from wakeline.llm.token_files import read_token_files, write_token_files
from wakeline.llm.tokenizing import Vocabulary, WordCachingEncoder, vocabulary_path

TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x85 　'.,!7éÉΣ́\x1c\x00",
    "\n\n",
    "the",
    "s",
    "ll",
    "<|endoftext|>",
    "船",
]


@cache
def encoder(file_name: str) -> WordCachingEncoder:
    return WordCachingEncoder(
        Path(vocabulary_path(file_name)).read_text(encoding="utf-8"), max_words=2000
    )


@pytest.mark.parametrize("file_name", VOCABULARY_FILES)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=30
        ).map("".join),
        max_size=8,
    )
)
@example(["\n\n", "the next text"])
@settings(deadline=None, max_examples=150)
def test_word_caching_encoder_matches_full_text_encoding(file_name, texts):
    assert encoder(file_name).cuts_at_words
    encoded = encoder(file_name).encode(pa.array(texts, pa.large_string())).to_pylist()
    assert [unpack_token_ids(ids) for ids in encoded] == [
        reference_token_ids(text, file_name)[:-1] for text in texts
    ]


def test_encoder_falls_back_to_full_text_when_word_splitting_is_unsafe():
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY_FILES[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    fallback_encoder = WordCachingEncoder(tokenizer.to_str())
    assert not fallback_encoder.cuts_at_words
    assert (
        unpack_token_ids(fallback_encoder.encode(pa.array(["a, b\nc"]))[0].as_py())
        == tokenizer.encode("a, b\nc").ids
    )


@given(
    st.lists(st.sampled_from([0, 0, 1, 7, 70_000]), max_size=200),
    st.integers(1, 9),
    st.integers(1, 9),
    st.data(),
)
@settings(deadline=None, max_examples=60)
def test_decodes_any_block_range_from_checkpoint(ids, lanes, steps, data):
    ids = np.array(ids, np.uint32)
    coder = BlockCoder(serialize_frequency_table(np.bincount(ids)))
    block = coder.encode(ids, lanes, steps)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert coder.decode(block).tolist() == ids.tolist()
    assert coder.decode(block, start, stop).tolist() == ids[start:stop].tolist()


def test_compressed_block_size_is_near_entropy_bound():
    ids = np.minimum(np.random.default_rng(1).zipf(1.2, 500_000), 50_000).astype(
        np.uint32
    )
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        len(BlockCoder(serialize_frequency_table(counts)).encode(ids))
        < 1.04 * entropy_bytes
    )


def test_detects_corrupt_blocks_and_frequency_table_mismatch():
    ids = np.arange(600, dtype=np.uint32) % 37
    coder = BlockCoder(serialize_frequency_table(np.bincount(ids)))
    block = coder.encode(ids)
    # Deliberately corrupt the block. The last case has a valid outer checksum but an invalid token ID checksum.
    bit_flipped = block[:100] + bytes([block[100] ^ 1]) + block[101:]
    tampered_body = block[:24] + b"\0\0\0\0" + block[28:-4]
    for corrupt_block in (
        bit_flipped,
        block[:-5],
        b"",
        tampered_body + zlib.crc32(tampered_body).to_bytes(4, "little"),
    ):
        with pytest.raises(CorruptBlockError, match="checksum"):
            coder.decode(corrupt_block)
    with pytest.raises(CorruptBlockError, match="another frequency table"):
        BlockCoder(serialize_frequency_table(np.arange(40))).decode(block)
    with pytest.raises(ValueError, match="lacks an id"):
        coder.encode(ids + 1)


def test_round_trip_preserves_document_tokens_and_order(any_spark, tmp_path):
    rng = Random(2)
    output_dir = str(tmp_path / "tokens")
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 60_000)),
        *(" ".join(generate_words(rng, 40)) for _ in range(150)),
    ]
    rows = [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        (None, "nameless"),
        *[(600, "again")] * 80,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(any_spark, rows), "ids", "origin", "text_hash"
    )
    vocabulary = Vocabulary(
        any_spark, vocabulary_path(VOCABULARY_FILES[0]), EOS_TOKEN_ID
    )
    write_token_files(
        docs_df, output_dir, vocabulary, block_tokens=700, blocks_per_table=3
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids = [reference_token_ids(text, VOCABULARY_FILES[0]) for _, text in rows]
    expected = list(
        zip(
            [row[0] for row in rows],
            [0, *accumulate(map(len, ids))],
            map(len, ids),
            ids,
        )
    )

    def read_documents(*bounds: int) -> list[tuple]:
        token_rows = read_token_files(any_spark, output_dir, *bounds).collect()
        return sorted(
            ((*row[:3], unpack_token_ids(row.ids)) for row in token_rows),
            key=lambda row: row[1],
        )

    assert read_documents() == expected
    assert read_documents(expected[40][1] - 1, expected[90][1]) == expected[40:90]
    blocks_df = any_spark.read.parquet(f"{output_dir}/blocks")
    assert 1 < blocks_df.select("table").distinct().count() < blocks_df.count()


def test_token_offsets_are_contiguous_across_shards(spark, tmp_path):
    session = spark.newSession()
    output_dir = str(tmp_path / "tokens")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = make_documents_df(session, [(doc_id, "a b") for doc_id in range(100)])
    write_token_files(
        docs_df,
        output_dir,
        Vocabulary(session, vocabulary_path(VOCABULARY_FILES[0]), EOS_TOKEN_ID),
    )
    assert session.read.parquet(f"{output_dir}/shards").count() == 8
    assert {
        row.doc_id: row.start for row in read_token_files(session, output_dir).collect()
    } == {doc_id: 3 * doc_id for doc_id in range(100)}
