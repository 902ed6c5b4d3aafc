"""Incrementally merge a delivery into the stored tables, with the same result as a full rebuild.

A delivery may contain new, late-arriving and duplicate reports. Each merge recomputes only the
affected rows, writes them as a patch, and commits the patch together with the delivery ID. Merges
are therefore idempotent, and an interrupted merge can safely be retried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import floor_time_bucket, time_bucket_start
from wakeline.operators.anomalies import RULE_INPUT_COLUMNS, detect_anomalies
from wakeline.operators.cleaning import (
    clean_reports,
    recompute_duplicate_flags,
    typed_reports,
)
from wakeline.operators.matching import semi_join
from wakeline.operators.skew import (
    clear_skew_metadata,
    get_shuffle_partitions,
    estimate_sort_partitions,
    ensure_skew_metadata,
)
from wakeline.operators.tracks import build_tracks, get_track_end_states, track_tails
from wakeline.plans import lookup_tables
from wakeline.plans.build import publish_if_checks_pass
from wakeline.plans.ingest import append_delivery
from wakeline.plans.models import ANOMALIES, CLEANED, MODELS, TRACKS, Settings
from wakeline.plans.runs import RunJournal, Outcome, Run
from wakeline.sources.scratch import materialize, scratch_scope
from wakeline.sources.warehouse import Table, Warehouse

ANOMALY_CHANGES = "anomaly_changes"

_DUPLICATE_KEYS = ["mmsi", "basedatetime"]
_COPIES_AT_ONCE = 10_000


@dataclass(frozen=True)
class Delivery:
    """A batch of raw reports, with an ID that is stable across resubmissions."""

    delivery_id: str
    reports: DataFrame


def merge_cleaned(
    warehouse: Warehouse, delivery: Delivery, run: Run, settings: Settings = Settings()
) -> None:
    """Merge a delivery into the cleaned table and recompute duplicate flags for rows with matching keys."""
    table, model = warehouse[CLEANED], MODELS[CLEANED]
    if table.includes(delivery.delivery_id):
        return
    incoming = materialize(
        model.stamp(clean_reports(delivery.reports, settings.strict), run), "delivery"
    )
    existing = table.read(model.layout.partitions_of(incoming))
    # A delivery's keys can easily be too large to broadcast, so join only the key columns. Few keys match.
    matched_keys = semi_join(
        existing.select(*_DUPLICATE_KEYS), incoming.select(*_DUPLICATE_KEYS)
    )
    duplicate_keys = materialize(matched_keys.distinct(), "repeated-keys")
    existing_duplicates = materialize(semi_join(existing, duplicate_keys), "repeated")
    reports = clear_skew_metadata(incoming.unionByName(existing_duplicates))
    flagged_reports = model.stamp(recompute_duplicate_flags(reports), run)
    table.patch(
        flagged_reports,
        duplicate_keys,
        delivery.delivery_id,
        tasks=estimate_sort_partitions(warehouse.spark, reports.count()),
    )


def _get_merged_cleaned_table(warehouse: Warehouse, delivery: Delivery) -> Table:
    if not warehouse[CLEANED].includes(delivery.delivery_id):
        raise LookupError(
            f"Merge delivery {delivery.delivery_id!r} into the cleaned table first"
        )
    return warehouse[CLEANED]


def _get_tails_before_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return each changed vessel's last track rows before ``changed_from``, scanning history only for late reports."""
    known_vessels = materialize(
        warehouse[lookup_tables.POSITIONS].read().join(changes, "mmsi"), "known-vessels"
    )
    is_before_change = F.expr("position_timestamp < changed_from")
    tails = known_vessels.filter(is_before_change).select("mmsi", F.inline("tail"))
    late_changes = known_vessels.filter(~is_before_change).select(changes.columns)
    if max_changed_from := late_changes.agg(F.max("changed_from")).first()[0]:
        history = (
            warehouse[TRACKS]
            .read_days(end=max_changed_from)
            .join(late_changes, "mmsi")
            .filter(is_before_change)
        )
        tails = tails.union(track_tails(history.select(tails.columns)))
    return materialize(tails, "track-tails")


def merge_tracks(
    warehouse: Warehouse, delivery: Delivery, run: Run, settings: Settings = Settings()
) -> None:
    """Recompute each affected vessel's track from its last row before the earliest change, and update its position."""
    table, model = warehouse[TRACKS], MODELS[TRACKS]
    # No-op unless a previous job was interrupted between writing the tracks and writing their positions.
    lookup_tables.refresh_positions(warehouse)
    if table.includes(delivery.delivery_id):
        return
    cleaned_table = _get_merged_cleaned_table(warehouse, delivery)
    changes = materialize(
        typed_reports(delivery.reports)
        .groupBy("mmsi")
        .agg(F.min("base_datetime").alias("changed_from")),
        "changes",
    )
    tails = _get_tails_before_changes(warehouse, changes)
    end_states = materialize(
        changes.join(get_track_end_states(tails), "mmsi", "left"), "track-heads"
    )
    # A vessel with no end state (null `head`) had no usable report before the change, so its track starts there.
    cutoffs = end_states.selectExpr(
        "mmsi",
        "coalesce(head.time + INTERVAL 1 MICROSECOND, changed_from) AS redo_from",
    )
    earliest_cutoff = cutoffs.agg(F.min("redo_from")).first()[0]

    reports = ensure_skew_metadata(
        cleaned_table.read_days(earliest_cutoff)
        .join(cutoffs, "mmsi")
        .filter("base_datetime >= redo_from")
    )
    rebuilt_tracks = materialize(
        model.stamp(build_tracks(reports, settings.distance, end_states), run),
        "redone-tracks",
    )
    superseded_ranges = cutoffs.toDF("mmsi", "position_timestamp")
    num_partitions = estimate_sort_partitions(warehouse.spark, rebuilt_tracks.count())
    table.patch(
        rebuilt_tracks,
        superseded_ranges,
        delivery.delivery_id,
        onward="position_timestamp",
        tasks=num_partitions,
    )
    lookup_tables.replace_positions(
        warehouse,
        changes.select("mmsi"),
        tails.union(rebuilt_tracks.select(tails.columns)),
    )


def _get_adjacent_slots(reports: DataFrame, seconds: int) -> DataFrame:
    """Return each report's time slot and the next, marked ``affected``, plus the previous slot as lookback context."""
    return (
        reports.selectExpr("mmsi", "base_datetime", "explode(array(-1, 0, 1)) AS shift")
        .groupBy(
            "mmsi",
            (floor_time_bucket("base_datetime", seconds) + F.col("shift")).alias(
                "slot"
            ),
        )
        .agg(F.expr("max(shift) >= 0 AS affected"))
    )


def _diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return a multiset diff with one row per added or retracted copy, exploding large counts across multiple tasks."""
    return (
        new_df.withColumn("surplus", F.lit(1))
        .union(old_df.withColumn("surplus", F.lit(-1)))
        .groupBy(*new_df.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .withColumn(
            "remaining",
            F.expr(f"explode(sequence(abs(surplus), 1, -{_COPIES_AT_ONCE}))"),
        )
        .repartition(
            get_shuffle_partitions(new_df.sparkSession), *new_df.columns, "remaining"
        )
        .withColumn(
            "copy", F.expr(f"explode(sequence(1, least(remaining, {_COPIES_AT_ONCE})))")
        )
        .selectExpr(
            *new_df.columns, "if(surplus > 0, 'added', 'retracted') AS change_type"
        )
    )


def merge_anomalies(
    warehouse: Warehouse, delivery: Delivery, run: Run, settings: Settings = Settings()
) -> None:
    """Update the anomaly table and append to the change log read by :func:`anomaly_changes`.

    A report affects only its vessel's events from its timestamp to one turn window later. Timestamps
    are bucketed into slots of that length, and only the slots around incoming reports are re-evaluated.
    """
    table = warehouse[ANOMALIES]
    model = MODELS[ANOMALIES]
    slot_seconds = max(settings.rules.turn_seconds, 1)
    if table.includes(delivery.delivery_id):
        return
    cleaned_table = _get_merged_cleaned_table(warehouse, delivery)
    slots = materialize(
        _get_adjacent_slots(typed_reports(delivery.reports), slot_seconds), "slots"
    )
    slot_dates = F.sequence(
        time_bucket_start("slot", slot_seconds).cast("date"),
        time_bucket_start("slot + 1", slot_seconds).cast("date"),
    )
    partitions = model.layout.partitions_of(
        slots.select(F.explode(slot_dates).alias("position_timestamp"))
    )

    def filter_nearby_reports(reports: DataFrame) -> DataFrame:
        bucketed = reports.withColumn(
            "slot", floor_time_bucket("base_datetime", slot_seconds)
        )
        return semi_join(bucketed, slots.select("mmsi", "slot")).drop("slot")

    def filter_affected_events(events: DataFrame) -> DataFrame:
        bucketed = events.withColumn(
            "slot", floor_time_bucket("position_timestamp", slot_seconds)
        )
        return bucketed.join(slots.filter("affected"), ["mmsi", "slot"], "semi").drop(
            "slot"
        )

    # The rules read a high-volume vessel's reports several times, so scan history once and materialize the result.
    nearby_reports = materialize(
        cleaned_table.read(partitions, filter_nearby_reports).select(
            *RULE_INPUT_COLUMNS
        ),
        "nearby-reports",
    )
    new_events = materialize(
        filter_affected_events(detect_anomalies(nearby_reports, settings.rules)),
        "events",
    )
    old_events = filter_affected_events(table.read(partitions))
    changes = _diff_rows(old_events.select(new_events.columns), new_events).withColumn(
        "delivery_id", F.lit(delivery.delivery_id)
    )
    warehouse[ANOMALY_CHANGES].append(changes, delivery.delivery_id)
    changed_keys = (
        anomaly_changes(warehouse, delivery.delivery_id)
        .select("mmsi", "position_timestamp")
        .distinct()
    )
    table.patch(
        model.stamp(new_events.join(changed_keys, changed_keys.columns, "semi"), run),
        changed_keys,
        delivery.delivery_id,
    )


def anomaly_changes(warehouse: Warehouse, delivery_id: str) -> DataFrame:
    """Return the events ``added`` or ``retracted`` by merging a delivery, with one row per copy."""
    return warehouse[ANOMALY_CHANGES].read_load(delivery_id, "delivery_id")


def merge_summaries(warehouse: Warehouse, delivery: Delivery) -> None:
    """Upsert summaries for the delivery's vessels, backfilling from the cleaned table if no summary table exists."""
    if not warehouse[lookup_tables.SUMMARIES].exists():
        lookup_tables.rebuild_lookups(warehouse, CLEANED)
    lookup_tables.upsert_summaries(
        warehouse, typed_reports(delivery.reports), delivery.delivery_id
    )


def _run_delivery_steps(
    warehouse: Warehouse, delivery: Delivery, run: Run, settings: Settings
) -> Iterator[Outcome]:
    append_delivery(warehouse, delivery.reports, delivery.delivery_id)
    with scratch_scope(warehouse.spark):
        for merge in (merge_cleaned, merge_tracks, merge_anomalies):
            merge(warehouse, delivery, run, settings)
        merge_summaries(warehouse, delivery)
    for model in MODELS.values():
        model.publish(warehouse)
    yield from MODELS[TRACKS].check(warehouse, settings)
    anomaly_checks = MODELS[ANOMALIES].check(warehouse, settings)
    yield from anomaly_checks
    yield publish_if_checks_pass(warehouse, anomaly_checks)


def apply_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    run: Run | None = None,
    settings: Settings = Settings(),
) -> list[Outcome]:
    """Merge a delivery into every table of a built warehouse, run data quality checks, and refresh the mart."""
    run = run or Run()
    return RunJournal(warehouse, run).see_through(
        _run_delivery_steps(warehouse, delivery, run, settings)
    )
