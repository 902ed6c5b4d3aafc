"""Queries for cleaning raw reports and monitoring data quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import cleaning, identity, monitoring, sketches
from wakeline.operators.checks import NotNull, count_violations, find_invalid_values
from wakeline.operators.skew import ensure_skew_metadata
from wakeline.operators.tracks import build_tracks
from wakeline.plans.exports import write_sorted_reports
from wakeline.plans.models import ANOMALIES, CLEANED, MODELS, TRACKS
from wakeline.plans.runs import Run
from wakeline.queries import inputs
from wakeline.schemas import MOTION_COLUMNS, RAW_COLUMNS, REPORT_COLUMNS
from wakeline.sources.scratch import materialize, new_scratch_path
from wakeline.sources.warehouse import Warehouse

# The navigation status codes and transceiver classes that AIS defines.
REPORT_CODES = {"status": range(16), "transceiver_class": ("A", "B")}


def clean_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and store the cleaned table of valid, typed reports with quality flags. Duplicates are retained."""
    cleaned_df = MODELS[CLEANED].store(
        warehouse or Warehouse.temporary(spark),
        inputs.load_cleaned(spark, data_dir),
        Run(),
    )
    point_exprs = ("location_point.lon AS point_lon", "location_point.lat AS point_lat")
    return cleaned_df.selectExpr(
        *REPORT_COLUMNS, "flag_reason", "duplicate_count", *point_exprs
    )


def rejected_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return reports lacking a valid MMSI, timestamp or position, with the rejection reason."""
    table = (warehouse or Warehouse.temporary(spark))["rejected"]
    table.replace(cleaning.rejected_reports(inputs.load_raw(spark, data_dir)))
    return table.read().select(
        "mmsi", "basedatetime", "lat", "lon", "ingested_at", "reason"
    )


def duplicate_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated (MMSI, timestamp) keys and the number of distinct positions for each."""
    return cleaning.summarize_duplicates(
        cleaning.valid_reports(inputs.load_raw(spark, data_dir))
    )


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid raw report with its quality flags and duplicate count."""
    flagged_df = cleaning.flag_reports(
        cleaning.valid_reports(ensure_skew_metadata(inputs.load_raw(spark, data_dir)))
    )
    return flagged_df.select(
        "mmsi", "basedatetime", "lat", "lon", "flag_reason", "duplicate_count"
    )


def deduplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one report per vessel and timestamp, with its duplicate count."""
    return cleaning.deduplicate_reports(inputs.reports(spark, data_dir))


def track_order(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the cleaned reports to sorted files and return them with per-vessel sequence numbers."""
    folder = folder or new_scratch_path(spark, "sorted-reports")
    write_sorted_reports(inputs.load_cleaned(spark, data_dir), folder)
    return spark.read.parquet(folder).select(
        "mmsi", "report_no", "base_datetime", *MOTION_COLUMNS, "vessel_name"
    )


def vessel_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each vessel's name, call sign and IMO number, with validity periods."""
    return inputs.reports(spark, data_dir, identity.identity_history)


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group MMSIs into connected components linked by shared IMO numbers and call signs."""
    return identity.identity_groups(inputs.reports(spark, data_dir))


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MMSIs used by multiple vessels at the same time, which corrupts their tracks."""
    return identity.identity_conflicts(inputs.reports(spark, data_dir))


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, flagged, usable and late reports per load date."""
    return monitoring.feed_quality(
        inputs.load_raw(spark, data_dir), inputs.load_cleaned(spark, data_dir)
    )


def track_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vessel's reports that reach the track table and flag stale or missing positions."""
    cleaned_df = materialize(inputs.load_motion(spark, data_dir), "cleaned")
    coverage = monitoring.track_coverage(cleaned_df, build_tracks(cleaned_df))
    count_columns = ("cleaned_rows", "flagged_rows", "gap_dropped_rows", "track_rows")
    return coverage.select(
        "mmsi", *count_columns, "last_seen", "last_tracked", "position_state"
    )


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter MMSIs in the raw feed with approximate row counts."""
    return sketches.find_heavy_hitters(inputs.load_raw(spark, data_dir))


def _union_by_model(results: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.select(F.lit(model).alias("model"), "*") for model, df in results.items()),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required track and anomaly columns and in every raw report column."""
    check_inputs = {
        ANOMALIES: (
            inputs.load_events(spark, data_dir),
            MODELS[ANOMALIES].required_columns,
        ),
        TRACKS: (inputs.load_tracks(spark, data_dir), MODELS[TRACKS].required_columns),
        "raw": (inputs.load_raw(spark, data_dir), RAW_COLUMNS),
    }
    null_counts = {
        model: count_violations(df, list(map(NotNull, columns)))
        for model, (df, columns) in check_inputs.items()
    }
    return _union_by_model(null_counts).selectExpr(
        "model",
        "column_name",
        "total_rows",
        "offending_rows AS null_rows",
        "offending_rows = 0 AS passed",
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside the accepted set in the categorical columns of cleaned reports, anomalies and tracks."""
    return _union_by_model(
        {
            CLEANED: find_invalid_values(inputs.reports(spark, data_dir), REPORT_CODES),
            ANOMALIES: find_invalid_values(
                inputs.load_events(spark, data_dir), MODELS[ANOMALIES].accepted_values
            ),
            TRACKS: find_invalid_values(
                inputs.load_tracks(spark, data_dir), MODELS[TRACKS].accepted_values
            ),
        }
    )
