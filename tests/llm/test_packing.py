from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import make_df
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
from wakeline.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_patterns,
)
from wakeline.llm.tokenizing import Vocabulary, vocabulary_path

CAPACITY = 48


@given(st.lists(st.integers(1, CAPACITY), max_size=120))
def test_patterns_match_worst_fit_decreasing_packing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= CAPACITY:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)

    patterns = plan_patterns(Counter(lengths), CAPACITY)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.filled == sum(
            length * repeats for length, repeats in pattern.runs
        )
        packed_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert packed_counts == Counter(lengths)
    assert sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_sizes)


def test_pattern_count_is_bounded_for_trillions_of_pieces():
    rng = Random(1)
    assert (
        len(
            plan_patterns(
                {length: rng.randrange(10**10) for length in range(1, 513)}, 512
            )
        )
        <= 2 * 512
    )


def test_packs_every_token_exactly_once_without_gaps(any_spark):
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 20_000)),
        *(" ".join(generate_words(rng, rng.randrange(40))) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (None, "nameless"), *[(900, "again and again")] * 100]
    vocabulary = Vocabulary(
        any_spark, vocabulary_path(VOCABULARY_FILES[1]), EOS_TOKEN_ID
    )
    pieces = tokenize_and_split(
        with_clashing_columns(make_documents_df(any_spark, rows), "length", "pieces"),
        vocabulary,
        CAPACITY,
    )
    packed = pack_pieces(
        with_clashing_columns(pieces, "offset", "_rank", "_slot", "_stretch"), CAPACITY
    )
    actual = sorted(
        packed.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    expected = Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + CAPACITY]))
        for doc_id, ids in (
            (doc_id, reference_token_ids(text, VOCABULARY_FILES[1]))
            for doc_id, text in rows
        )
        for start in range(0, len(ids), CAPACITY)
    )
    assert (
        Counter(
            (p.doc_id, p.start, p.doc_tokens, tuple(unpack_token_ids(p.ids)))
            for p in actual
        )
        == expected
    )
    assert {
        piece[name]
        for piece in actual
        for name in ("_rank", "_slot", "_stretch", "odd.name")
    } == {"mine"}

    sequences = sorted(assemble_sequences(packed, CAPACITY, pad_id=9).collect())
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    for sequence, (_, sequence_pieces) in zip(
        sequences, groupby(actual, lambda piece: piece.sequence_id), strict=True
    ):
        sequence_pieces = list(sequence_pieces)
        ids = [
            token for piece in sequence_pieces for token in unpack_token_ids(piece.ids)
        ]
        assert [piece.offset for piece in sequence_pieces] == [
            0,
            *accumulate(piece.length for piece in sequence_pieces),
        ][:-1]
        assert unpack_token_ids(sequence.ids) == ids + [9] * (
            0 if len(ids).bit_count() == 1 else CAPACITY - len(ids)
        )
        assert sequence.n_tokens == len(ids) <= CAPACITY


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(
            make_df(spark, [(1, 0, length)], "doc_id long, start long, length long"),
            CAPACITY,
        )
