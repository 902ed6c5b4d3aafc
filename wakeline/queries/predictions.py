"""Queries that train and apply ML models on fleet data. Each saves its fitted model to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.learning import behaviour, normality, routes, vessels
from wakeline.learning.arrivals import predict_arrivals
from wakeline.learning.next_position import predict_next_positions
from wakeline.operators.tracks import build_tracks, build_true_distance_tracks
from wakeline.plans.runs import Run
from wakeline.queries import inputs
from wakeline.sources.dataset import read_table
from wakeline.sources.scratch import materialize
from wakeline.sources.warehouse import Warehouse


def _model_folder(spark: SparkSession, warehouse: Warehouse | None, name: str) -> str:
    return (
        (warehouse or Warehouse.temporary(spark)).location
        / "models"
        / name
        / Run().run_id
    ).path


def vessel_type_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each vessel's type from its movement and size, including vessels with no reported type."""
    return vessels.predict_kinds(
        inputs.reports(spark, data_dir), _model_folder(spark, warehouse, "vessel_type")
    )


def draft_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate each vessel's draft. Vessels with no reported draft are excluded from the track table."""
    return vessels.predict_drafts(
        inputs.reports(spark, data_dir), _model_folder(spark, warehouse, "draft")
    )


def next_position_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each moving vessel's position at its next report, up to 30 minutes ahead."""
    return predict_next_positions(
        inputs.load_tracks(spark, data_dir),
        _model_folder(spark, warehouse, "next_position"),
    )


def arrival_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict the next harbour call and hours to arrival for each vessel under way."""
    tracks = inputs.load_cleaned(spark, data_dir, build_tracks)
    harbours = read_table(spark, data_dir, "harbours")
    return predict_arrivals(
        tracks, harbours, _model_folder(spark, warehouse, "arrival")
    )


def behaviour_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Group vessel-days into five clusters by their mix of stationary, slow, cruising and fast movement."""
    clustered_days = behaviour.cluster_days(inputs.load_tracks(spark, data_dir))
    (warehouse or Warehouse.temporary(spark))["behaviour_centres"].replace(
        behaviour.cluster_centres(clustered_days)
    )
    return clustered_days


def learned_anomaly_scores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each leg's anomaly score relative to normal movement for its vessel type and location."""
    legs = materialize(
        normality.bin_legs(
            inputs.load_cleaned(spark, data_dir, build_true_distance_tracks)
        ),
        "legs",
    )
    model_table = (warehouse or Warehouse.temporary(spark))["normal_movement"]
    model_table.replace(normality.fit_normal_movement(legs))
    return normality.score_legs(legs, model_table.read())


def route_discovery(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster passages into shipping routes or label them as singletons, with a representative path for each."""
    passages = routes.find_passages(
        inputs.load_motion(spark, data_dir, build_true_distance_tracks)
    )
    routed_table = (warehouse or Warehouse.temporary(spark))["routed_passages"]
    routed_table.replace(routes.assign_routes(passages))
    return routes.summarize_routes(routed_table.read())
