"""Toxicity scoring with a convolutional network and a rejection threshold calibrated per language."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.convolution import NetworkSettings, TextNetwork, train_network
from wakeline.llm.frames import (
    unique_column_name,
    materialize_lookup,
    deterministic_uniform,
)
from wakeline.llm.labelled import clean_binary_labels
from wakeline.sources.scratch import materialize


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and calibration settings for the toxicity model.

    The training sample is capped at ``rows_per_class`` untruncated texts and ``bytes_per_class`` bytes per class.
    The remaining labelled rows, at least ``calibration_share`` of the total, are held out to calibrate thresholds.
    A language with fewer than ``min_examples`` held-out rows in either class uses ``default_threshold``.
    """

    network: NetworkSettings = NetworkSettings()
    rows_per_class: int = 4000
    bytes_per_class: int = 16 << 20
    calibration_share: float = 0.125
    min_examples: int = 10
    default_threshold: float = 0.3


def toxicity_score(text: Column | str, network: TextNetwork) -> Column:
    """Return a toxicity score from 0 to 1 that depends only on the full text. Null is scored as an empty string."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(network.score(texts))

    # Marked nondeterministic so that the optimizer does not duplicate the UDF call in filters on its result.
    return F.arrow_udf(score_batch, "double").asNondeterministic()(text)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. ``thresholds`` has one (``lang``, ``threshold``) row per calibrated language."""

    network: TextNetwork
    thresholds: DataFrame
    default_threshold: float

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add each ``text``'s ``score``, the ``threshold`` for its ``lang``, and ``toxic`` (``score >= threshold``).

        Null and empty texts get the same score, and long texts are never truncated. A null ``lang`` is treated
        as a separate language. Every row is scored, including duplicates, and empty input returns no rows.
        Other columns are preserved unless they share a name with an output column, which overwrites them.
        """
        lookup_name = unique_column_name(docs, "calibrated")
        thresholds = self.thresholds.select(F.struct("*").alias(lookup_name))
        lookup_col = F.col(lookup_name)
        return (
            docs.withColumn("score", toxicity_score("text", self.network))
            .join(thresholds, F.col("lang").eqNullSafe(lookup_col["lang"]), "left")
            .withColumn(
                "threshold",
                F.coalesce(lookup_col["threshold"], F.lit(self.default_threshold)),
            )
            .withColumn("toxic", F.col("score") >= F.col("threshold"))
            .drop(lookup_name)
        )


def calibrate_thresholds(
    scored: DataFrame, default: float, min_examples: int
) -> DataFrame:
    """Return the threshold per ``lang`` that minimizes misclassifications, given each row's ``score`` and ``label``.

    Candidates range from 0.05 to 0.95 in steps of 0.01. Ties go to the threshold closest to ``default``.
    """
    histogram = scored.groupBy(
        "lang", "label", F.floor(F.col("score") * 100).alias("hundredths")
    ).count()
    label = F.col("label")
    count = F.col("count")
    threshold = F.col("cut") / 100
    errors = (
        histogram.withColumn("cut", F.explode(F.sequence(F.lit(5), F.lit(95))))
        .groupBy("lang", "cut")
        .agg(
            F.sum(
                ((F.col("hundredths") >= F.col("cut")) != (label == 1)).cast("long")
                * count
            ).alias("errors"),
            F.least(F.sum(label * count), F.sum((1 - label) * count)).alias("examples"),
        )
    )
    best_threshold = F.min_by(
        threshold, F.struct("errors", F.abs(threshold - default), "cut")
    )
    return (
        errors.filter(F.col("examples") >= min_examples)
        .groupBy("lang")
        .agg(best_threshold.alias("threshold"))
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    """Collect labelled texts in ``doc_id`` hash order, up to the per-class row and byte limits."""
    candidates = labels.withColumn("draw", deterministic_uniform("doc_id")).filter(
        F.col("draw") >= settings.calibration_share
    )
    non_toxic, toxic = (
        candidates.filter(F.col("label") == label)
        .orderBy("draw", "doc_id")
        .limit(settings.rows_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.join(F.broadcast(non_toxic.union(toxic)), "doc_id")
    # Drop oversized texts so that a single document cannot exhaust the byte budget.
    texts = texts.filter(F.octet_length("text") <= settings.bytes_per_class // 16)
    sample = materialize(
        texts.groupBy("doc_id", "label", "draw").agg(F.min("text").alias("text")),
        "toxicity-sample",
    )
    sizes = (
        sample.select("label", "draw", F.octet_length("text").alias("bytes"))
        .toPandas()
        .sort_values("draw")
    )
    draws_in_budget = sizes[
        sizes.groupby("label")["bytes"].cumsum() <= settings.bytes_per_class
    ].groupby("label")["draw"]
    draw_cutoff = F.lit(
        [float(draws_in_budget.max().get(label, -1)) for label in (0, 1)]
    )[F.col("label")]
    return sample.filter(F.col("draw") <= draw_cutoff).toArrow().sort_by("draw")


def _log_odds(n_toxic: int, n_rows: int) -> float:
    return math.log((n_toxic + 1) / (n_rows - n_toxic + 1))


def _train_on_sample(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[TextNetwork, DataFrame]:
    """Train the network and return it with the ``doc_id`` of every training example."""
    sample = _collect_training_sample(docs, labels, settings)
    is_toxic = sample["label"].to_numpy()
    network = train_network(sample["text"].combine_chunks(), is_toxic, settings.network)
    # The sample overrepresents the minority class, so correct the bias to match the overall class prior.
    overall_counts = labels.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    network.output_bias += _log_odds(*overall_counts) - _log_odds(
        np.count_nonzero(is_toxic), len(is_toxic)
    )
    return network, docs.sparkSession.createDataFrame(sample.select(["doc_id"]))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train the network on a bounded sample of the ``docs`` labelled by ``labels.toxic``, and calibrate on the rest.

    Null labels, conflicting labels and labels with no matching document are ignored. Training rows are
    deduplicated by id, keeping the lexicographically smallest text. With no labels, every text scores
    about 0.12 and none is flagged as toxic.
    """
    labels = clean_binary_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labels = materialize(labels, "toxicity-labels")
    network, training_ids = _train_on_sample(docs, labels, settings)
    pa.default_memory_pool().release_unused()

    holdout = labels.join(training_ids, "doc_id", "left_anti")
    scored = docs.select("doc_id", "lang", "text").join(
        materialize_lookup(holdout, "calibration-labels"), "doc_id"
    )
    scored = scored.select(
        "lang", "label", toxicity_score("text", network).alias("score")
    )
    thresholds = calibrate_thresholds(
        scored, settings.default_threshold, settings.min_examples
    )
    return ToxicityModel(
        network,
        materialize_lookup(thresholds, "thresholds"),
        settings.default_threshold,
    )
