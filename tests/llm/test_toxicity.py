"""Tests for the toxicity classifier. All toxic terms are invented words inserted into synthetic text."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
)
from wakeline.llm import convolution, toxicity
from wakeline.llm.convolution import NetworkSettings, compute_gradients, train_network
from wakeline.llm.toxicity import ToxicitySettings, calibrate_thresholds, fit_toxicity


def make_text_with_phrase(rng: Random, phrase: str, n_words: int = 20) -> str:
    words = generate_words(rng, n_words)
    words.insert(rng.randrange(n_words + 1), phrase)
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = Random(1)
    labels = np.array([1, 0] * 6)
    settings = NetworkSettings(steps=3)
    texts = pa.array([make_text_with_phrase(rng, "grumf" * label) for label in labels])
    network = train_network(texts, labels, settings)
    param_names = (
        "embeddings",
        "filters",
        "filter_biases",
        "output_weights",
        "output_bias",
    )
    network = replace(
        network, **{name: getattr(network, name).astype(float) for name in param_names}
    )
    examples, buckets = convolution._encode_examples(texts, settings)
    gradients, embedding_rows, row_gradients = compute_gradients(
        network, examples, network.rows_of(buckets), labels
    )
    gradients["embeddings"] = np.zeros_like(network.embeddings)
    np.add.at(gradients["embeddings"], embedding_rows, row_gradients)
    gradients["embeddings"][-1] = 0

    for name, gradient in gradients.items():
        perturbed_networks = (
            replace(network, **{name: getattr(network, name) + step * gradient})
            for step in (1e-3, -1e-3)
        )
        loss_plus, loss_minus = (
            -np.log(np.abs(1 - labels - perturbed.score(texts))).mean()
            for perturbed in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2e-3 == pytest.approx(
            np.square(gradient).sum(), rel=0.02
        )


def test_wider_filters_learn_word_order():
    rng, labels = Random(2), np.arange(1200) % 2
    texts = pa.array(
        [
            make_text_with_phrase(rng, "grumf you" if label else "you grumf", 8)
            for label in labels
        ]
    )
    network = train_network(texts[:1000], labels[:1000])
    assert ((network.score(texts[1000:]) >= 0.5) == labels[1000:]).mean() >= 0.97


def test_classifies_unseen_documents_using_full_text(any_spark, monkeypatch):
    rng, sample_sizes = Random(3), []
    toxic_terms = {"en": "Grumf!", "fr": "«zorglé»", None: "blarg,"}
    rows = [
        (n, make_text_with_phrase(rng, toxic_terms[lang] * (n % 5 == 0)), lang)
        for n, lang in enumerate([*toxic_terms] * 500)
    ]
    long_text = " ".join(generate_words(rng, 100_000))
    edge_case_rows = [
        (2000, f"{long_text} GRUMF", "en"),
        (2001, long_text, "en"),
        rows[0],
        *((None, text, "xx") for text in EDGE_CASE_TEXTS),
    ]
    docs_df = make_documents_df(
        any_spark, rows + edge_case_rows, "doc_id long, text string, lang string"
    )
    docs_df = with_clashing_columns(docs_df, "label", "draw", "score", "_calibrated")
    labels_df = make_df(
        any_spark,
        [*((n, int(n % 5 == 0)) for n in range(1000)), (5000, 1)],
        "doc_id long, toxic int",
    )

    def train_network_spy(texts, labels, settings):
        sample_sizes.append((len(texts), sum(len(text.as_buffer()) for text in texts)))
        return train_network(texts, labels, settings)

    monkeypatch.setattr(toxicity, "train_network", train_network_spy)
    model = fit_toxicity(
        docs_df, labels_df, ToxicitySettings(rows_per_class=150, bytes_per_class=15_000)
    )
    predictions = model.judge(docs_df).collect()
    assert len(predictions) == len(rows + edge_case_rows)
    assert all(
        row.toxic == (row.doc_id is not None and row.doc_id % 5 == 0)
        for row in predictions
    )
    assert len({row.score for row in predictions if not row.text}) == 1
    assert {(row.label, row["_calibrated"]) for row in predictions} == {
        ("mine", "mine")
    }
    assert {row.lang for row in model.thresholds.collect()} == set(toxic_terms)
    assert [
        200 < n_rows < 300 and n_bytes <= 30_000 for n_rows, n_bytes in sample_sizes
    ] == [True]


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "high": (0.605, 0.9),
        "low": (0.02, 0.155),
        "clear": (0.0, 1.0),
        None: (0.405, 0.5),
    }
    rows = [
        (lang, label, scores[label])
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 3
    rows += [("rare", 1, 0.1), *[("rare", 0, 0.0)] * 9]
    thresholds_df = calibrate_thresholds(
        make_df(spark, rows, "lang string, label int, score double"),
        0.3,
        min_examples=3,
    )
    assert dict(thresholds_df.collect()) == {
        "high": 0.61,
        "low": 0.15,
        "clear": 0.3,
        None: 0.41,
    }


def test_predicts_non_toxic_when_labels_are_empty(spark):
    docs_df = make_documents_df(
        spark,
        [(1, text, "en") for text in EDGE_CASE_TEXTS],
        "doc_id long, text string, lang string",
    )
    predictions = (
        fit_toxicity(docs_df, make_df(spark, [], "doc_id long, toxic int"))
        .judge(docs_df)
        .collect()
    )
    assert {(round(row.score, 2), row.toxic) for row in predictions} == {(0.12, False)}
