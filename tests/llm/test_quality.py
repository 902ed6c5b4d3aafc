from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    reference_text_counts,
    make_documents_df,
    generate_words,
    with_clashing_columns,
)
from wakeline.llm.decision_lists import (
    Condition,
    DecisionList,
    QualityRules,
    Rule,
    learn_decision_list,
)
from wakeline.llm.labelled import clean_binary_labels
from wakeline.llm.site_quality import MAX_STRENGTH, Site, fit_site_quality
from wakeline.llm.text_statistics import text_counts
from wakeline.llm.words import word_count

LABELS_SCHEMA = "doc_id long, quality int"
PAGES_SCHEMA = "doc_id long, text string, url string"


def test_text_counts_match_reference_implementation(any_spark):
    rng = Random(1)
    random_texts = [
        "".join(
            rng.choices(["a ", "a ", "b ", "\n", "é", "#", "\r"], k=rng.randrange(30))
        )
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *["a b"] * 5,
        "\n".join(generate_words(rng, 100_000)),
    ]
    counts_df = make_df(any_spark, zip(texts), "text string").select(
        "text", text_counts("text"), word_count("text")
    )
    for text, counts, n_words in counts_df.collect():
        assert reference_text_counts(text).items() <= counts.asDict().items()
        assert n_words == counts.n_words


def test_drops_invalid_and_conflicting_labels(spark):
    labels = make_df(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (2, 1),
            (3, None),
            (4, 7),
            (None, 1),
            (5, 0),
            (5, None),
        ],
        LABELS_SCHEMA,
    )
    assert values(clean_binary_labels(labels, "quality"), "doc_id", "label") == [
        (1, 1),
        (5, 0),
    ]


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(3)
    train_features, holdout_features = (
        {name: rng.random(6000) for name in "abcd"} for _ in range(2)
    )

    def compute_true_labels(features: dict) -> np.ndarray:
        return (features["a"] > 0.6) & (features["b"] <= 0.3) | (features["c"] > 0.9)

    model = learn_decision_list(
        train_features, compute_true_labels(train_features) ^ (rng.random(6000) < 0.03)
    )
    rule_conditions = {
        frozenset((condition.feature, condition.above) for condition in rule.conditions)
        for rule in model.rules[:2]
    }
    assert rule_conditions == {
        frozenset({("a", True), ("b", False)}),
        frozenset({("c", True)}),
    }

    holdout_df = make_df(
        spark,
        zip(range(6000), *holdout_features.values()),
        "n long, a double, b double, c double, d double",
    )
    passes_rules = model.first_match(
        {name: F.col(name) for name in holdout_features}
    ).isNull()
    predictions_df = holdout_df.withColumns(
        {"kept": passes_rules, "sql": F.expr(model.to_sql())}
    )
    predictions = np.array(values(predictions_df, "kept", "sql", by="n"))
    assert (predictions[:, 0] == predictions[:, 1]).all()
    assert (predictions[:, 0] != compute_true_labels(holdout_features)).mean() > 0.99


@pytest.mark.parametrize("is_bad", [[], [False] * 9, [True] * 9, [True, False] * 9])
def test_learns_no_rules_from_inseparable_examples(is_bad):
    model = learn_decision_list({"a": np.ones(len(is_bad))}, np.array(is_bad, bool))
    assert (model.rules, model.to_sql()) == ((), "true")


def test_applies_base_filters_first_and_reports_first_matching_rule(spark):
    distinct_words = [f"w{index}" for index in range(50)]
    symbols_rule, capitals_rule = (
        Rule((Condition(name, True, 0.2),))
        for name in ("symbols_per_word", "capital_share")
    )
    expected = {
        None: (True, None, False),
        " ".join(distinct_words[:49]): (True, None, False),
        " ".join(distinct_words): (False, None, True),
        " ".join(distinct_words[:25] + ["la"] * 25): (False, None, True),
        " ".join(distinct_words[:24] + ["la"] * 26): (True, None, False),
        "# ".join(distinct_words).upper(): (False, "symbols_per_word > 0.2", False),
        " ".join(distinct_words).upper(): (False, "capital_share > 0.2", False),
    }
    docs = with_clashing_columns(
        make_df(spark, zip([*expected] * 2), "text string"),
        "kept",
        "n_words",
        "_counts",
    )
    result_df = QualityRules(DecisionList((symbols_rule, capitals_rule))).judge(docs)
    actual = Counter(
        values(result_df, "text", "base_failed", "rule", "kept", "_counts")
    )
    assert actual == {(text, *result, "mine"): 2 for text, result in expected.items()}


def test_ambiguous_text_score_follows_site_prior_weighted_by_evidence(any_spark):
    rng = Random(5)
    # Synthetic pages: clean prose, spam, and one ambiguous text that is labelled good half of the time.
    ambiguous_text = " 7 ".join(generate_words(rng, 30))
    sites = {"good.org/a": (200, 0.97), "bad.org/a": (200, 0.03), "tiny.org/a": (1, 1)}
    sites |= {"mixed.org/blog": (100, 0.95), "mixed.org/ads": (100, 0.05)}
    examples = [(ambiguous_text, None, index % 2) for index in range(60)]
    for site, (count, good_rate) in sites.items():
        for is_good in (rng.random() < good_rate for _ in range(count)):
            examples.append(
                (
                    (" " if is_good else "$$$ ").join(generate_words(rng, 60)),
                    f"http://{site}/x",
                    int(is_good),
                )
            )
    probes = [
        (None, ambiguous_text, f"http://{site}/probe")
        for site in (*sites, "good.org/new", "new.org/a")
    ]
    rows = [
        *((n, *example[:2]) for n, example in enumerate(examples)),
        *probes,
        *((-1, t, "") for t in EDGE_CASE_TEXTS),
    ]
    docs = with_clashing_columns(
        make_documents_df(any_spark, rows, PAGES_SCHEMA),
        "score",
        "features",
        "_described",
        "_totals",
    )
    labels = make_df(
        any_spark,
        [(n, example[2]) for n, example in enumerate(examples) if n < 60 or n % 3],
        LABELS_SCHEMA,
    )

    model, scored_df = fit_site_quality(docs, labels, Site.of_url())
    actual = model.score(docs).collect()
    probe_scores = {row.url[7:-6]: row.score for row in actual if row.doc_id is None}
    assert (
        probe_scores["bad.org/a"]
        < 0.1
        < probe_scores["new.org/a"]
        < probe_scores["tiny.org/a"]
        < probe_scores["good.org/a"]
    )
    assert probe_scores["new.org/a"] == pytest.approx(0.5, abs=0.05)
    assert (
        probe_scores["mixed.org/ads"]
        < 0.15
        < 0.85
        < min(probe_scores["mixed.org/blog"], probe_scores["good.org/new"])
    )
    assert all(
        row.kept == examples[row.doc_id][2] for row in actual if (row.doc_id or 0) >= 60
    )
    assert sorted(row.score for row in actual) == pytest.approx(
        values(scored_df, "score")
    )
    assert len(actual) == len(rows)
    assert {(row.features, row["_described"], row["_totals"]) for row in actual} == {
        ("mine",) * 3
    }


def test_keeps_all_documents_and_ignores_sites_when_labels_are_empty(spark):
    docs = make_documents_df(
        spark,
        [(n, text, f"http://{n % 2}.org/") for n, text in enumerate(EDGE_CASE_TEXTS)],
        PAGES_SCHEMA,
    )
    model, scored_df = fit_site_quality(
        docs, make_df(spark, [], LABELS_SCHEMA), Site.of_url()
    )
    assert set(values(scored_df, "score", "kept")) == {(0.5, True)}
    assert model.host_strength == model.path_strength == MAX_STRENGTH
