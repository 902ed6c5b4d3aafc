"""Queries for anomaly detection, publishing and triage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import anomalies, triage
from wakeline.operators.anomalies import (
    EVENT_COLUMNS,
    flatten_details,
    measure_turns,
    sweep_thresholds,
)
from wakeline.operators.tracks import build_tracks
from wakeline.plans.build import build_models
from wakeline.plans.models import ANOMALIES, MART, MODELS
from wakeline.plans.runs import Run
from wakeline.queries import inputs
from wakeline.sources.scratch import materialize
from wakeline.sources.warehouse import Warehouse


def detect_anomalies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and store the anomaly table: excessive speeds, sudden course changes and duplicate timestamps."""
    events = MODELS[ANOMALIES].store(
        warehouse or Warehouse.temporary(spark),
        inputs.load_events(spark, data_dir),
        Run(),
    )
    return flatten_details(events).select(*EVENT_COLUMNS)


def anomaly_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and validate the anomalies, then publish and return the mart view with ``details`` as JSON."""
    warehouse = warehouse or Warehouse.temporary(spark)
    detect_anomalies(spark, data_dir, warehouse)
    build_models(warehouse, models=[MART])
    return spark.table(warehouse[MART].qualified_name).drop("created_at")


def vessel_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vessels per day by anomaly count, with their names and anomaly rates."""
    return triage.rank_vessels_by_events(
        inputs.load_events(spark, data_dir), inputs.reports(spark, data_dir)
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vessel's events into episodes, so that one incident raises one alert."""
    return triage.sessionize_events(inputs.load_events(spark, data_dir))


def anomaly_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each anomaly to its vessel's latest track position as of the event time."""
    cleaned = materialize(inputs.load_motion(spark, data_dir), "cleaned")
    return triage.locate_events(
        anomalies.detect_anomalies(cleaned), build_tracks(cleaned)
    )


def anomaly_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detections from the track table's suspicion flag and the anomaly rules for each vessel."""
    cleaned = materialize(inputs.load_motion(spark, data_dir), "cleaned")
    return triage.rule_agreement(
        build_tracks(cleaned), anomalies.detect_anomalies(cleaned)
    )


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that the speed and course rules would raise at alternative thresholds."""
    return sweep_thresholds(inputs.reports(spark, data_dir, measure_turns))
