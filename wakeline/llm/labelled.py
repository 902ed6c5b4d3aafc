"""Label cleaning and bounded sampling of labelled rows for model training."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null ids, other values and ids with conflicting labels."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    bounds = valid_labels.groupBy("doc_id").agg(
        F.min(label_col).alias("lowest"), F.max(label_col).alias("highest")
    )
    return bounds.filter("lowest = highest").select(
        "doc_id", F.col("highest").cast("int").alias("label")
    )


def collect_feature_sample(
    df: DataFrame, features: Mapping[str, Column], labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a feature matrix and label vector for at most ``max_rows`` labelled rows.

    Rows are selected and ordered by a hash of ``doc_id``, so the sample does not depend on partitioning.
    """
    feature_df = df.select(
        "doc_id", *(column.alias(name) for name, column in features.items())
    )
    table = (
        feature_df.join(labels, "doc_id")
        .orderBy(F.xxhash64("doc_id"), *features)
        .limit(max_rows)
        .toArrow()
    )
    return (
        np.column_stack([table[name].to_numpy() for name in features]),
        table["label"].to_numpy(),
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
