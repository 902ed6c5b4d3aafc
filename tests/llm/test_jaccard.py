from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import cache
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    reference_shingles,
    with_clashing_columns,
)
from wakeline.llm.jaccard import (
    JoinTuning,
    choose_size_threshold,
    drop_near_duplicates,
    jaccard_components,
    find_similar_pairs,
)
from wakeline.llm.shingles import PrefixRule, Similarity

# Use tiny limits so that a few hundred documents produce long posting lists and groups spanning many tiles.
SMALL_LIMITS_TUNING = JoinTuning(sketch_cells=5000, short_list=4, block_sets=12)
CASES = {
    "by cost": (Similarity(3, 90), replace(SMALL_LIMITS_TUNING, sketch_cells=150)),
    "all small": (Similarity(2, 50), replace(SMALL_LIMITS_TUNING, boundary=60)),
    "all large, blind order": (
        Similarity(5, 80),
        replace(SMALL_LIMITS_TUNING, boundary=0, sketch_cells=1),
    ),
}


def build_corpus() -> list[tuple]:
    """Build a corpus of edge cases, short texts, a similarity chain, near-duplicates, a shared passage and threshold pairs."""
    rng = Random(7)

    def replace_random_words(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"x{rng.random()}" if position in positions else word
            for position, word in enumerate(words)
        ]

    chain = generate_words(rng, 400)
    base_doc = generate_words(rng, 120)
    passage = generate_words(rng, 60)
    large_doc = generate_words(rng, 30_000)
    distinct_words = [f"w{index}" for index in range(22)]
    texts = [
        *(rng.choices("abc", k=rng.randint(1, 9)) for _ in range(60)),
        *(chain[start : start + 100] for start in range(0, 120, 4)),
        *(
            replace_random_words(base_doc, rng.choice((1, 1, 1, 2, 3, 6)))
            for _ in range(90)
        ),
        *(passage + generate_words(rng, rng.randrange(1, 30)) for _ in range(30)),
        *(
            distinct_words,
            distinct_words[:20],
            distinct_words[:18],
            large_doc,
            replace_random_words(large_doc, 40),
            large_doc[:15_000],
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(" ".join, texts),
        " ".join(base_doc).upper(),
        *[" ".join(passage)] * 100,
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    return [
        *rows,
        rows[-1],
        rows[100],
        (None, " ".join(distinct_words)),
        (None, "nameless and alone"),
    ]


CORPUS_ROWS = build_corpus()


@cache
def brute_force(similarity: Similarity) -> tuple[list[tuple], list[tuple]]:
    """Compare all pairs of distinct texts. Return the similar pairs, and each row's id, shingle count and component."""
    shingles = {
        text: reference_shingles(text, similarity.words) for _, text in CORPUS_ROWS
    }
    components, pairs = {text: {text} for text in shingles}, []
    for a, b in combinations(filter(shingles.get, shingles), 2):
        intersection = len(shingles[a] & shingles[b])
        if 100 * intersection >= similarity.percent * (
            union := len(shingles[a]) + len(shingles[b]) - intersection
        ):
            pairs.append((a, b, intersection, union))
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return pairs, [
        (
            doc_id,
            len(shingles[text]),
            min_doc_id(components[text]) if shingles[text] else doc_id,
        )
        for doc_id, text in CORPUS_ROWS
    ]


def min_doc_id(texts) -> int | None:
    return min(
        (
            doc_id
            for doc_id, text in CORPUS_ROWS
            if text in texts and doc_id is not None
        ),
        default=None,
    )


@pytest.fixture(scope="module")
def results(spark, hostile_spark):
    """Run all similarity joins concurrently, because each is a long series of tiny Spark jobs."""

    def make_docs(session):
        return with_clashing_columns(
            make_documents_df(session, CORPUS_ROWS),
            "size",
            "text_key",
            "set_id",
            "_key",
            "_verdict",
        )

    jobs = {
        name: lambda case=case: jaccard_components(make_docs(spark), *case).collect()
        for name, case in CASES.items()
    }
    jobs["kept"] = lambda: drop_near_duplicates(
        make_docs(hostile_spark), tuning=SMALL_LIMITS_TUNING
    ).collect()
    jobs["pairs"] = lambda: [
        df.collect()
        for df in find_similar_pairs(
            make_docs(spark), Similarity(3, 90), SMALL_LIMITS_TUNING
        )
    ]
    with ThreadPoolExecutor(len(jobs)) as pool:
        yield {name: pool.submit(job) for name, job in jobs.items()}


@pytest.mark.parametrize("case", CASES)
def test_components_match_brute_force(results, case):
    assert Counter(map(tuple, results[case].result())) == Counter(
        brute_force(CASES[case][0])[1]
    )


def test_finds_all_similar_pairs_of_distinct_texts(results):
    pairs, membership = results["pairs"].result()
    expected = [
        (*sorted([min_doc_id({a}), min_doc_id({b})]), *sizes)
        for a, b, *sizes in brute_force(Similarity(3, 90))[0]
    ]
    assert sorted(map(tuple, pairs)) == sorted(expected)
    assert (18, 20) in {(pair.intersection, pair.union) for pair in pairs}
    assert len(membership) == len(CORPUS_ROWS)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(results):
    deduplicated = results["kept"].result()
    components = {row[2] for row in brute_force(Similarity())[1]}
    assert Counter(row.doc_id for row in deduplicated) == Counter(components)
    assert {row[:2] for row in deduplicated} <= set(CORPUS_ROWS)
    assert {row[2:] for row in deduplicated} == {("mine",) * 6}


def test_size_threshold_prefers_subsets_when_cheaper_than_posting_lists(spark):
    sets_df = make_df(spark, zip([15, 25, 500]), "size long")
    rule = PrefixRule(Similarity(3, 90), np.zeros(1), spare_percent=0)

    def compute_threshold(*entries: tuple[int, int]) -> int:
        return choose_size_threshold(
            sets_df,
            make_df(spark, entries, "size long, length long"),
            rule,
            JoinTuning(),
        )

    assert compute_threshold() == 1
    assert compute_threshold((15, 9), (25, 2), *[(500, 16)] * 52) == 15
    assert compute_threshold((15, 2), (25, 16)) == 25


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2),
    st.integers(1, 100),
    st.integers(0, 100),
)
def test_similar_sets_meet_minimum_prefix_overlap(sets, percent, spare_percent):
    rule = PrefixRule(Similarity(1, percent), np.zeros(1), spare_percent)
    for a, b in combinations(sets, 2):
        if 100 * len(a & b) >= percent * len(a | b):
            size = min(len(a), len(b))
            prefix_a, prefix_b = (
                {*[*sorted(shingles), "filler"][: rule.length(len(shingles))]}
                for shingles in (a, b)
            )
            assert (
                len(prefix_a & prefix_b)
                >= rule.length(size) - size * (100 - percent) // 100
                >= 2
            )
