"""Impute a vessel's missing kind or draft from its movement and size features."""

from __future__ import annotations

from itertools import pairwise

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import sphere_xyz
from wakeline.functions.ordering import report_rank
from wakeline.learning.training import fit_and_save, fold
from wakeline.operators.matching import semi_join
from wakeline.sources.scratch import materialize

# AIS ship type codes for each vessel kind. Any other positive code maps to "other".
KIND_CODES = {
    "fishing": [30],
    "tug": [31, 32, 52],
    "leisure": [36, 37],
    "fast": range(40, 50),
    "passenger": range(60, 70),
    "cargo": range(70, 80),
    "tanker": range(80, 90),
}
KINDS = (*KIND_CODES, "other")

_SPEED_BANDS = list(pairwise((1, 5, 9, 13, 18, 25, 60)))
MOVEMENT_AND_SIZE_FEATURES = (
    "length",
    "width",
    "slenderness",
    "still_share",
    "mean_knots",
    "knots_deviation",
    "cruising_knots",
    "range_km",
    *(f"from_{low}_knots" for low, _ in _SPEED_BANDS),
)

# Valid feature values are non-negative, so trees can split this sentinel into its own branch.
_MISSING_VALUE = -1.0

# Use feature subsampling only: bootstrapping a handful of vessels would leave some trees with no training rows.
_RANDOM_FOREST_PARAMS = {
    "numTrees": 30,
    "maxDepth": 7,
    "featureSubsetStrategy": "0.4",
    "bootstrap": False,
    "seed": 1,
}


def vessel_kind(vessel_type: str = "vessel_type") -> Column:
    """Map an AIS ship type code to a vessel kind, or to null if the code is not positive."""
    when_clauses = " ".join(
        f"WHEN {vessel_type} IN ({', '.join(map(str, codes))}) THEN '{kind}'"
        for kind, codes in KIND_CODES.items()
    )
    return F.expr(f"CASE {when_clauses} WHEN {vessel_type} > 0 THEN '{KINDS[-1]}' END")


def vessel_profiles(reports: DataFrame) -> DataFrame:
    """Return each vessel's :data:`MOVEMENT_AND_SIZE_FEATURES`, latest positive ``vessel_type`` and ``mean_draft``.

    The aggregation buffers are fixed-width, so tasks can aggregate without sorting. Report order is only
    needed to break ties among the latest typed reports of a vessel that has reported multiple types.
    """
    moving_sog = f"if(sog >= {_SPEED_BANDS[0][0]} AND sog < {_SPEED_BANDS[-1][1]}, double(sog), NULL)"
    profile_aggs = {
        "length": "avg(if(length > 0, double(length), NULL))",
        "width": "avg(if(width > 0, double(width), NULL))",
        "still_share": "avg(int(sog BETWEEN 0 AND 0.5))",
        "mean_knots": f"avg({moving_sog})",
        "knots_deviation": f"stddev_pop({moving_sog})",
        "cruising_knots": f"try_divide(sum(pow({moving_sog}, 4)), sum(pow({moving_sog}, 3)))",
        "range_km": "sqrt(var_pop(x) + var_pop(y) + var_pop(z))",
        **{
            f"from_{low}_knots": f"avg(int({moving_sog} >= {low} AND {moving_sog} < {high}))"
            for low, high in _SPEED_BANDS
        },
        "mean_draft": "try_divide(double(sum(if(draft > 0, draft, NULL))), count_if(draft > 0))",
    }
    type_aggs = {
        "lowest_type": "min(vessel_type)",
        "highest_type": "max(vessel_type)",
        "typed_at": "max(base_datetime)",
    }
    all_aggs = profile_aggs | {
        name: f"{expr} FILTER (WHERE vessel_type > 0)"
        for name, expr in type_aggs.items()
    }
    by_vessel = reports.withColumns(sphere_xyz("lat", "lon")).groupBy("mmsi")
    vessels = materialize(
        by_vessel.agg(*(F.expr(v).alias(k) for k, v in all_aggs.items())),
        "vessel-figures",
    )
    multi_type_vessels = vessels.filter("lowest_type < highest_type").selectExpr(
        "mmsi", "typed_at AS base_datetime"
    )
    latest_types = (
        semi_join(reports, materialize(multi_type_vessels, "retyped-vessels"))
        .filter("vessel_type > 0")
        .groupBy("mmsi")
        .agg(F.max(report_rank())["vessel_type"].alias("last_type"))
    )
    return (
        vessels.join(latest_types, "mmsi", "left")
        .selectExpr(
            "mmsi", "coalesce(last_type, highest_type) AS vessel_type", *profile_aggs
        )
        .withColumn("slenderness", F.expr("length / width"))
        .fillna(_MISSING_VALUE, list(MOVEMENT_AND_SIZE_FEATURES))
    )


def predict_kinds(reports: DataFrame, model_dir: str) -> DataFrame:
    """Train a random forest and return each vessel's reported kind (``label``) and ``predicted`` kind.

    The saved model takes the output of :func:`vessel_profiles` and predicts an index into :data:`KINDS`.
    """
    kinds = F.lit(list(KINDS))
    vessels = materialize(
        vessel_profiles(reports)
        .withColumn("label", vessel_kind())
        .withColumns(
            {
                "fold": fold("label"),
                "target": F.array_position(kinds, F.col("label")) - 1.0,
            }
        ),
        "vessel-profiles",
    )
    assembler = VectorAssembler(
        inputCols=list(MOVEMENT_AND_SIZE_FEATURES), outputCol="features"
    )
    classifier = RandomForestClassifier(labelCol="target", **_RANDOM_FOREST_PARAMS)
    model = fit_and_save(Pipeline(stages=[assembler, classifier]), vessels, model_dir)
    predictions = (
        model.transform(vessels)
        if model
        else vessels.withColumn("prediction", F.lit(None))
    )
    return predictions.select(
        "mmsi",
        "fold",
        "label",
        F.get(kinds, F.col("prediction").cast("int")).alias("predicted"),
    )


def predict_drafts(reports: DataFrame, model_dir: str) -> DataFrame:
    """Train a random forest and return each vessel's reported ``mean_draft`` and its ``predicted_draft``."""
    vessels = materialize(
        vessel_profiles(reports)
        .fillna({"vessel_type": 0})
        .withColumn("fold", fold("mean_draft")),
        "vessel-profiles",
    )
    assembler = VectorAssembler(
        inputCols=[*MOVEMENT_AND_SIZE_FEATURES, "vessel_type"], outputCol="features"
    )
    regressor = RandomForestRegressor(labelCol="mean_draft", **_RANDOM_FOREST_PARAMS)
    model = fit_and_save(Pipeline(stages=[assembler, regressor]), vessels, model_dir)
    predictions = (
        model.transform(vessels)
        if model
        else vessels.withColumn("prediction", F.lit(None))
    )
    return predictions.select(
        "mmsi",
        "fold",
        "mean_draft",
        F.col("prediction").cast("double").alias("predicted_draft"),
    )
