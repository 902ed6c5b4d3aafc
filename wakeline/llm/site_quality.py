"""Document quality scoring with hierarchical empirical Bayes, combining text features with site-level priors.

A classifier maps text features to *evidence*, a log likelihood ratio. Its predicted probabilities are summed
per host and per path over all documents. Each host's rate of good documents has a beta prior centered on the
corpus rate, and each path's rate has one centered on its host's. Prior strength is estimated from the
between-site variance, so sites with few documents shrink toward their parent level. A document's prior is
the leave-one-out posterior of its path, which is then updated with the document's evidence.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.frames import unique_column_name, materialize_lookup
from wakeline.llm.labelled import clean_binary_labels, collect_feature_sample, sigmoid
from wakeline.llm.text_statistics import quality_features, text_counts
from wakeline.llm.url_filter import url_host, url_path
from wakeline.operators.columns import with_non_inlined_columns
from wakeline.sources.scratch import materialize

# Bounds on the prior strength, expressed as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6
# Clip priors away from 0 and 1 so that the text always affects the score.
MIN_PRIOR = 0.001

_KNOTS = np.array([0.0, 0.5, 1.0, 2.0, 4.0])
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Site:
    """Column expressions for a document's host and its path within the host. Null is a valid grouping value."""

    host: Column
    path: Column

    @classmethod
    def of_url(cls, url_col: str = "url") -> Site:
        """Build a site from the URL's host and top-level directory."""
        return cls(
            url_host(url_col), F.regexp_extract(url_path(url_col), "^/[^/]*/", 0)
        )

    def keys(self) -> tuple[Column, Column]:
        host_key = F.xxhash64(self.host, self.host.isNull())
        return host_key, F.xxhash64(host_key, self.path, self.path.isNull())


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression with a piecewise linear term per feature, constant beyond the outermost knots."""

    knots: np.ndarray
    slopes: np.ndarray
    intercept: float
    sample_log_odds: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_good: np.ndarray,
        penalty: float = 0.3,
        n_iter: int = 25,
    ) -> TextClassifier:
        """Fit using Newton's method with a ridge penalty. With no training examples, evidence is always 0."""
        center, scale = (
            (np.median(features, axis=0), features.std(axis=0))
            if len(features)
            else (0.0, 0.0)
        )
        scale = np.broadcast_to(np.where(scale > 1e-9, scale, 1.0), features.shape[1])
        knots = center + np.append(-_KNOTS[:0:-1], _KNOTS)[:, None] * scale
        widths = np.diff(knots, axis=0)
        log_odds = float(
            np.log((is_good.sum() + 1) / (len(is_good) - is_good.sum() + 1))
        )
        weights = np.zeros(widths.size + 1)
        for _ in range(n_iter):
            gradient = -penalty * weights
            neg_hessian = penalty * np.eye(len(weights))
            for batch in (
                slice(i, i + _ROW_BATCH_SIZE)
                for i in range(0, len(features), _ROW_BATCH_SIZE)
            ):
                basis = np.clip(
                    (features[batch, None, :] - knots[:-1]) / widths, 0, 1
                ).reshape(-1, widths.size)
                design = np.column_stack([basis, np.ones(len(basis))])
                probabilities = sigmoid(design @ weights + log_odds)
                gradient += design.T @ (is_good[batch] - probabilities)
                neg_hessian += (
                    design.T * (probabilities * (1 - probabilities))
                ) @ design
            step = np.linalg.solve(neg_hessian, gradient)
            weights += step / max(1.0, np.linalg.norm(step) / 2)
        return cls(
            knots,
            weights[:-1].reshape(widths.shape) / widths,
            float(weights[-1]),
            log_odds,
        )

    def evidence(self, features: Column) -> Column:
        """Return the log likelihood ratio of good to bad for a feature array column."""
        segments = [
            {
                "feature": feature,
                "low": self.knots[i, feature],
                "high": self.knots[i + 1, feature],
                "slope": slope,
            }
            for (i, feature), slope in np.ndenumerate(self.slopes)
        ]

        def add_segment(acc: Column, segment: Column) -> Column:
            clipped = F.least(
                F.greatest(features[segment["feature"]], segment["low"]),
                segment["high"],
            )
            return acc + segment["slope"] * (clipped - segment["low"])

        schema = "array<struct<feature: int, low: double, high: double, slope: double>>"
        return F.aggregate(
            F.from_json(F.lit(json.dumps(segments)), schema),
            F.lit(self.intercept),
            add_segment,
        )


def _sigmoid_column(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _smoothed_rate(
    n_good: Column, n: Column, prior_mean: Column, strength: float
) -> Column:
    return (n_good + strength * prior_mean) / (n + strength)


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the beta prior's pseudo-count from group and parent totals, using the method of moments.

    A group's rate differs from the rest of its parent through sampling noise and between-group variance.
    The variance in excess of sampling noise gives the intraclass correlation, ``1 / (1 + strength)``.
    """
    n, good, parent_n, parent_good = map(
        F.col, ("n", "good", "parent_n", "parent_good")
    )
    parent_rate = F.try_divide(parent_good, parent_n)
    correction = 1 - F.try_divide(n, parent_n)
    variance = parent_rate * (1 - parent_rate)
    excess, scale = groups.agg(
        F.sum(n * (good / n - parent_rate) ** 2 - variance * correction),
        F.sum(variance * correction * (n - 1)),
    ).first()
    correlation = excess / scale if scale else 0.0
    return (
        float(np.clip(1 / correlation - 1, MIN_STRENGTH, MAX_STRENGTH))
        if correlation > 0
        else MAX_STRENGTH
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted text classifier with site-level priors.

    ``paths`` holds the document count ``n`` and expected ``good`` count for each ``path_key`` and its parent host.
    """

    classifier: TextClassifier
    site: Site
    paths: DataFrame
    corpus_share: float
    host_strength: float
    path_strength: float
    min_score: float = 0.5

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``evidence``, ``host_posterior``, ``path_posterior``, ``score`` (probability of good) and ``kept``.

        Intended for documents from the training corpus; unseen paths use the corpus rate as their prior.
        Null text is scored as empty. Every row is scored, including duplicates, and the ``min_score`` threshold
        is inclusive. Input columns are preserved, except that any named like an output column are overwritten.
        """
        features_col = unique_column_name(docs, "described")
        return self.score_described(
            _with_document_features(docs, self.site, features_col), features_col
        )

    def score_described(self, df: DataFrame, features_col: str) -> DataFrame:
        """Like :meth:`score`, but use features and site keys precomputed in a struct column, which is dropped."""
        evidence_col = unique_column_name(df, "evidence")
        totals_col = unique_column_name(df, "totals")
        paths = self.paths.select(F.struct("*").alias(totals_col))
        df = df.join(
            paths,
            F.col(features_col)["path_key"] == F.col(totals_col)["path_key"],
            "left",
        )
        df = with_non_inlined_columns(
            df,
            **{evidence_col: self.classifier.evidence(F.col(features_col)["features"])},
        )
        doc_prob = _sigmoid_column(
            F.col(evidence_col) + self.classifier.sample_log_odds
        )

        def leave_one_out(good: str, n: str) -> tuple[Column, Column]:
            return F.greatest(F.col(totals_col)[good] - doc_prob, F.lit(0)), F.greatest(
                F.col(totals_col)[n] - 1, F.lit(0)
            )

        host = _smoothed_rate(
            *leave_one_out("parent_good", "parent_n"),
            F.lit(self.corpus_share),
            self.host_strength,
        )
        path = _smoothed_rate(
            *leave_one_out("good", "n"), F.col("host_posterior"), self.path_strength
        )
        prior = F.least(
            F.greatest("path_posterior", F.lit(MIN_PRIOR)), F.lit(1 - MIN_PRIOR)
        )
        return (
            df.withColumns({"evidence": F.col(evidence_col), "host_posterior": host})
            .withColumn("path_posterior", path)
            .withColumn(
                "score", _sigmoid_column(F.col("evidence") + F.log(prior / (1 - prior)))
            )
            .withColumn("kept", F.col("score") >= self.min_score)
            .drop(features_col, evidence_col, totals_col)
        )


def _with_document_features(docs: DataFrame, site: Site, output_col: str) -> DataFrame:
    host_key, path_key = site.keys()
    features = F.array(*quality_features(F.col(output_col)).values())
    feature_struct = F.struct(
        features.alias("features"),
        host_key.alias("host_key"),
        path_key.alias("path_key"),
    )
    return docs.withColumn(output_col, text_counts("text")).withColumn(
        output_col, feature_struct
    )


def fit_site_quality(
    docs: DataFrame, labels: DataFrame, site: Site, max_rows: int = 50_000
) -> tuple[QualityModel, DataFrame]:
    """Fit the model to ``labels.quality`` (1 is good), and score every ``doc_id`` in the same pass over the texts.

    Only the classifier is fitted on a sample, of at most ``max_rows`` labelled rows. Site totals and prior
    strengths are computed over all documents with partial aggregation, so a dominant host causes no skew.
    Null and conflicting labels are ignored; with no usable labels, every score is 0.5 and all rows are kept.
    Empty input produces no rows.
    """
    features_col = unique_column_name(docs, "described")
    features_df = materialize(
        _with_document_features(docs, site, features_col).select(
            "doc_id", features_col
        ),
        "quality-features",
    )
    flat_df = features_df.select("doc_id", f"{features_col}.*")
    features = {
        key: F.col("features")[index]
        for index, key in enumerate(quality_features(F.col(features_col)))
    }
    classifier = TextClassifier.fit(
        *collect_feature_sample(
            flat_df, features, clean_binary_labels(labels, "quality"), max_rows
        )
    )

    expected_good = F.sum(
        _sigmoid_column(
            classifier.evidence(F.col("features")) + classifier.sample_log_odds
        )
    )
    paths = materialize(
        flat_df.groupBy("host_key", "path_key").agg(
            F.count("*").alias("n"), expected_good.alias("good")
        ),
        "paths",
    )
    hosts = materialize(
        paths.groupBy("host_key").agg(
            F.sum("n").alias("n"), F.sum("good").alias("good")
        ),
        "hosts",
    )
    n, n_good = (total or 0 for total in hosts.agg(F.sum("n"), F.sum("good")).first())
    paths = materialize_lookup(
        paths.join(hosts.toDF("host_key", "parent_n", "parent_good"), "host_key"),
        "site-totals",
    )
    model = QualityModel(
        classifier,
        site,
        paths,
        corpus_share=(n_good + 1) / (n + 2),
        host_strength=_estimate_prior_strength(
            hosts.withColumns({"parent_n": F.lit(n), "parent_good": F.lit(n_good)})
        ),
        path_strength=_estimate_prior_strength(paths),
    )
    return model, model.score_described(features_df, features_col)
