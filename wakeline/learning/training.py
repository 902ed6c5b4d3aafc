"""Shared helpers for the supervised models: train/test splitting and model fitting."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Hold out all rows for one in five vessels, so models are evaluated on unseen vessels.
HOLDOUT_MODULUS = 5


def fold(label_col: str | None = None) -> Column:
    """Assign each row to the train or test fold by MMSI, or to ``unlabelled`` if its ``label_col`` value is null."""
    vessel_fold = F.when(F.col("mmsi") % HOLDOUT_MODULUS == 0, TEST).otherwise(TRAIN)
    return (
        vessel_fold
        if label_col is None
        else F.when(F.isnull(label_col), UNLABELLED).otherwise(vessel_fold)
    )


def fit_and_save(
    estimator: Estimator, examples: DataFrame, model_dir: str
) -> Model | None:
    """Fit on the training fold and save the model to a new directory. Return None if the fold is empty."""
    train_df = examples.filter(F.col("fold") == TRAIN)
    if train_df.isEmpty():
        return None
    model = estimator.fit(train_df)
    model.save(model_dir)
    return model
