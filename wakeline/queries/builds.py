"""Full and incremental warehouse builds, including failure and recovery scenarios."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.anomalies import (
    COG_JUMP,
    EVENT_COLUMNS,
    HIGH_SPEED,
    count_by_type,
    flatten_details,
)
from wakeline.operators.monitoring import track_coverage
from wakeline.operators.tracks import CLASS_COLUMNS, RUNNING_COLUMNS
from wakeline.plans import build, lookup_tables, merge, upkeep
from wakeline.plans.ingest import RAW, append_delivery
from wakeline.plans.models import ANOMALIES, CLEANED, MART, TRACKS, Settings
from wakeline.plans.runs import FAILED, RunJournal, Outcome, Run
from wakeline.queries import inputs
from wakeline.schemas import POSITION_COLUMNS, REPORT_COLUMNS
from wakeline.sources.dataset import read_table, table_path
from wakeline.sources.warehouse import Warehouse

# Event-time column, audit timestamp column and flagged-row condition for each table.
_EVENT_TIME_COLUMNS = {RAW: "ingested_at", CLEANED: "base_datetime"} | dict.fromkeys(
    (TRACKS, ANOMALIES, MART), "position_timestamp"
)
_AUDIT_TIME_COLUMNS = {
    CLEANED: "processed_at",
    TRACKS: "track_processed_at",
    ANOMALIES: "created_at",
    MART: "created_at",
}
_FLAG_CONDITIONS = {
    RAW: "false",
    CLEANED: "flag_reason IS NOT NULL",
    TRACKS: "has_potential_anomaly",
    ANOMALIES: "true",
}


def _init_raw_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse[RAW].adopt(
        table_path(data_dir, "ais_reports"), inputs.load_raw(spark, data_dir).schema
    )
    return warehouse


def _load_next_delivery(spark: SparkSession, data_dir: str) -> merge.Delivery:
    return merge.Delivery("ais_delivery", read_table(spark, data_dir, "ais_delivery"))


def _describe_model(warehouse: Warehouse, model: str) -> DataFrame:
    """Summarize the model's current snapshot. Later writes go to other files and do not affect the result."""
    time_column = _EVENT_TIME_COLUMNS[model]
    return (
        warehouse[model]
        .read()
        .agg(
            F.lit(model).alias("model"),
            F.count("*").alias("row_count"),
            F.count_distinct("mmsi").alias("vessel_count"),
            F.min(time_column).alias("first_time"),
            F.max(time_column).alias("last_time"),
        )
    )


def _describe_build(warehouse: Warehouse, step_results: list[Outcome]) -> DataFrame:
    def describe_with_checks(model: str) -> DataFrame:
        statuses = [
            result.status
            for result in step_results
            if result.step.startswith(f"{model}.")
        ]
        check_counts = {
            "checks_run": F.lit(len(statuses)),
            "checks_failed": F.lit(statuses.count(FAILED)),
        }
        return _describe_model(warehouse, model).withColumns(check_counts)

    return reduce(DataFrame.union, map(describe_with_checks, build.ALL_MODELS))


def transform_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild all models from the raw table and return each model's summary and check results."""
    warehouse = _init_raw_warehouse(spark, data_dir, warehouse)
    return _describe_build(warehouse, build.build_models(warehouse))


def incremental_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the warehouse, merge the next delivery into all models including the mart, and summarize each."""
    warehouse = _init_raw_warehouse(spark, data_dir, warehouse)
    build.build_models(warehouse)
    return _describe_build(
        warehouse, merge.apply_delivery(warehouse, _load_next_delivery(spark, data_dir))
    )


def daily_rebuild(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the daily pipeline from CSV ingestion to the mart and summarize its output per vessel."""
    warehouse = warehouse or Warehouse.temporary(spark)
    build.daily_rebuild(warehouse, [inputs.materialize_csv_files(spark, data_dir)])
    event_counts = warehouse[MART].read().groupBy("mmsi").agg(*count_by_type())
    return (
        track_coverage(warehouse[CLEANED].read(), warehouse[TRACKS].read())
        .select(
            "mmsi",
            "cleaned_rows",
            "flagged_rows",
            "last_seen",
            "track_rows",
            "track_km",
        )
        .join(event_counts, "mmsi", "left")
        .fillna(0)
    )


def rebuild_after_stop(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarize each model when a rebuild is interrupted after the cleaned table, and again after resuming."""
    warehouse, delivery = _init_raw_warehouse(
        spark, data_dir, warehouse
    ), _load_next_delivery(spark, data_dir)
    build.build_models(warehouse)
    append_delivery(warehouse, delivery.reports, delivery.delivery_id)

    def snapshot_counts(phase: str) -> list[DataFrame]:
        columns = (F.lit(phase).alias("phase"), "model", "row_count", "vessel_count")
        return [
            _describe_model(warehouse, model).select(*columns)
            for model in build.ALL_MODELS
        ]

    run = Run()
    next(build.run_build_steps(warehouse, run))
    stopped_counts = snapshot_counts("stopped")
    build.build_models(warehouse, run)
    return reduce(DataFrame.union, stopped_counts + snapshot_counts("resumed"))


def failed_check_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the run journal of a build where duplicate events fail an accepted-values check and block the mart."""
    warehouse = _init_raw_warehouse(spark, data_dir, warehouse)
    run = Run()
    build.build_models(
        warehouse,
        run,
        Settings(accepted_values={"anomaly_type": (HIGH_SPEED, COG_JUMP)}),
    )
    return RunJournal(warehouse, run).read()


def merge_clean_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the cleaned table after merging the next delivery and updating duplicate flags on existing rows."""
    warehouse = _init_raw_warehouse(spark, data_dir, warehouse)
    build.build_models(warehouse, models=[CLEANED])
    merge.merge_cleaned(warehouse, _load_next_delivery(spark, data_dir), Run())
    return (
        warehouse[CLEANED]
        .read()
        .select(*REPORT_COLUMNS, "flag_reason", "duplicate_count")
    )


def merge_vessel_tracks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the track table after merging the next delivery and resequencing for late-arriving reports."""
    warehouse = _init_raw_warehouse(spark, data_dir, warehouse)
    delivery = _load_next_delivery(spark, data_dir)
    build.build_models(warehouse, models=[CLEANED, TRACKS])
    run = Run()
    merge.merge_cleaned(warehouse, delivery, run)
    merge.merge_tracks(warehouse, delivery, run)
    position_columns = ("mmsi", "position_sequence", "position_timestamp", "lat", "lon")
    leg_columns = (
        "hours_since_prev_position",
        "distance_km_from_prev",
        "calculated_speed_knots",
    )
    return (
        warehouse[TRACKS]
        .read()
        .select(*position_columns, *leg_columns, *RUNNING_COLUMNS, *CLASS_COLUMNS)
    )


def merge_anomalies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the next delivery into the anomaly table and return the added and retracted events."""
    warehouse = _init_raw_warehouse(spark, data_dir, warehouse)
    delivery = _load_next_delivery(spark, data_dir)
    build.build_models(warehouse, models=[CLEANED, ANOMALIES])
    run = Run()
    merge.merge_cleaned(warehouse, delivery, run)
    merge.merge_anomalies(warehouse, delivery, run)
    return flatten_details(
        merge.anomaly_changes(warehouse, delivery.delivery_id)
    ).select("change_type", *EVENT_COLUMNS)


def upsert_vessel_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the next delivery and return the vessel summaries, each marked inserted, updated or unchanged."""
    warehouse = warehouse or Warehouse.temporary(spark)
    delivery = _load_next_delivery(spark, data_dir)
    lookup_tables.overwrite_summaries(warehouse, inputs.reports(spark, data_dir))
    merge.merge_summaries(warehouse, delivery)
    return lookup_tables.read_summaries_with_outcome(warehouse, delivery.delivery_id)


def refresh_lookup_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the next delivery and return each vessel's summary, latest position and position change type."""
    warehouse = _init_raw_warehouse(spark, data_dir, warehouse)
    build.build_models(warehouse)
    previous_positions = (
        warehouse[lookup_tables.POSITIONS]
        .read()
        .selectExpr("mmsi", "position_timestamp AS before")
    )
    merge.apply_delivery(warehouse, _load_next_delivery(spark, data_dir))
    change_expr = """
        CASE WHEN position_timestamp <=> before THEN 'same' WHEN before IS NULL THEN 'added'
             WHEN position_timestamp IS NULL THEN 'removed' WHEN position_timestamp > before THEN 'later'
             ELSE 'earlier' END AS position_change
    """
    return (
        lookup_tables.read_summaries(warehouse)
        .select("mmsi", "vessel_name", "imo", "call_sign", "last_seen")
        .join(
            warehouse[lookup_tables.POSITIONS].read().select("mmsi", *POSITION_COLUMNS),
            "mmsi",
            "left",
        )
        .join(previous_positions, "mmsi", "left")
        .selectExpr("* EXCEPT (before)", change_expr)
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build, merge the next delivery and compact, then return each table's live-row and storage statistics.

    ``marked_rows`` counts flagged reports, potentially anomalous legs or anomaly events.
    ``running_km`` sums the tracks' cumulative distances.
    """
    warehouse = _init_raw_warehouse(spark, data_dir, warehouse)
    build.build_models(warehouse)
    merge.apply_delivery(warehouse, _load_next_delivery(spark, data_dir))
    upkeep.compact_tables(warehouse)

    def compute_table_stats(model: str) -> DataFrame:
        row_stats = (
            warehouse[model]
            .read()
            .agg(
                F.lit(model).alias("model"),
                F.count("*").alias("row_count"),
                F.count_distinct("mmsi").alias("vessel_count"),
                F.max(_EVENT_TIME_COLUMNS[model]).alias("last_time"),
                F.count_if(F.expr(_FLAG_CONDITIONS[model])).alias("marked_rows"),
                F.expr(
                    "sum(cumulative_distance_km)" if model == TRACKS else "double(NULL)"
                ).alias("running_km"),
            )
        )
        storage_stats = (
            upkeep.measure_storage(warehouse[model]).select(F.struct("*")).scalar()
        )
        return row_stats.withColumn("storage", storage_stats).selectExpr(
            "* EXCEPT (storage)", "storage.*"
        )

    return reduce(DataFrame.union, map(compute_table_stats, _FLAG_CONDITIONS))


def publish_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the warehouse, reopen it by path, publish its tables to the catalog and summarize each by day."""
    warehouse = _init_raw_warehouse(spark, data_dir, warehouse)
    build.build_models(warehouse, Run("2024-03-15T05:00:00Z"))
    reader_warehouse = Warehouse(
        spark, warehouse.location.path, f"{warehouse.namespace}_reader"
    )
    for _ in range(2):
        upkeep.publish_tables(reader_warehouse)

    def summarize_by_day(model: str) -> DataFrame:
        data_date = F.col(_EVENT_TIME_COLUMNS[model]).cast("date").alias("data_date")
        return (
            spark.table(reader_warehouse[model].qualified_name)
            .groupBy(F.lit(model).alias("model"), data_date)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("mmsi").alias("vessel_count"),
                F.max(_AUDIT_TIME_COLUMNS[model]).alias("built_at"),
            )
        )

    return reduce(DataFrame.union, map(summarize_by_day, _AUDIT_TIME_COLUMNS))
