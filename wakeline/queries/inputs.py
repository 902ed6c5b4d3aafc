"""Load models from a data directory as unmaterialized DataFrames with only the columns callers need.

Per-vessel operators passed as ``operators`` are appended to the model's chain, so they share its shuffle
and skewed vessels are detected once, from a single raw column. Passing ``mmsi`` filters the raw table scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.anomalies import detect_anomalies
from wakeline.operators.cleaning import clean_reports, typed_reports
from wakeline.operators.lookups import filter_by_vessel_and_time
from wakeline.operators.sequencing import chain_per_vessel
from wakeline.operators.tracks import build_tracks
from wakeline.schemas import DESCRIPTIVE_COLUMNS
from wakeline.sources.csv_files import restore_files
from wakeline.sources.dataset import read_table
from wakeline.sources.scratch import new_scratch_path

Operator = Callable[[DataFrame], DataFrame]


def materialize_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV files from the ``ais_csv_lines`` table to a new scratch directory and return its path."""
    csv_dir = new_scratch_path(spark, "csv")
    restore_files(read_table(spark, data_dir, "ais_csv_lines"), csv_dir)
    return csv_dir


def load_raw(spark: SparkSession, data_dir: str, mmsi: int | None = None) -> DataFrame:
    return filter_by_vessel_and_time(read_table(spark, data_dir, "ais_reports"), mmsi)


def reports(
    spark: SparkSession, data_dir: str, *operators: Operator, mmsi: int | None = None
) -> DataFrame:
    """Return cleaned reports without the quality flag columns."""
    raw_df = load_raw(spark, data_dir, mmsi)
    return (
        chain_per_vessel(raw_df, typed_reports, *operators)
        if operators
        else typed_reports(raw_df)
    )


def load_cleaned(
    spark: SparkSession, data_dir: str, *operators: Operator, mmsi: int | None = None
) -> DataFrame:
    """Return the cleaned table, computed from the raw reports."""
    return chain_per_vessel(load_raw(spark, data_dir, mmsi), clean_reports, *operators)


def load_motion(
    spark: SparkSession, data_dir: str, *operators: Operator, mmsi: int | None = None
) -> DataFrame:
    """Like :func:`load_cleaned`, but drop descriptive columns such as vessel name and dimensions."""
    return load_cleaned(
        spark, data_dir, lambda df: df.drop(*DESCRIPTIVE_COLUMNS), *operators, mmsi=mmsi
    )


def load_tracks(
    spark: SparkSession, data_dir: str, *operators: Operator, mmsi: int | None = None
) -> DataFrame:
    """Return the track table without the descriptive vessel columns."""
    return load_motion(spark, data_dir, build_tracks, *operators, mmsi=mmsi)


def load_events(
    spark: SparkSession, data_dir: str, mmsi: int | None = None
) -> DataFrame:
    return reports(spark, data_dir, detect_anomalies, mmsi=mmsi)
