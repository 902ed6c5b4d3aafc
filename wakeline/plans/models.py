"""Model definitions: the transformation, partition layout and data quality checks for each table.

raw -> cleaned -> tracks
               -> anomalies -> mart
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wakeline.functions.geo import mercator_km
from wakeline.operators.anomalies import ANOMALY_TYPES, AnomalyRules, detect_anomalies
from wakeline.operators.checks import AcceptedValues, Check, NotNull, count_violations
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.sequencing import Sequencer, WindowSequencer, apply_per_vessel
from wakeline.operators.skew import (
    SkewStats,
    repartition_light_keys_by_range,
    set_skew_metadata,
    estimate_sort_partitions,
)
from wakeline.operators.tracks import (
    CONTINUITY_VALUES,
    MOVEMENT_VALUES,
    DistanceFn,
    build_tracks,
)
from wakeline.plans.ingest import RAW
from wakeline.plans.runs import FAILED, PASSED, Outcome, Run
from wakeline.sources.scratch import materialize, scratch_scope
from wakeline.sources.warehouse import PartitionLayout, Warehouse, partition_by_day

CLEANED = "cleaned"
TRACKS = "tracks"
ANOMALIES = "anomalies"
MART = "mart"

MART_COMMENT = "Checked anomaly events, with their evidence as JSON"
MART_COLUMNS = (
    "mmsi, position_timestamp, anomaly_type, to_json(details) AS details, created_at"
)

_BY_REPORT_DAY = partition_by_day("base_datetime")
_BY_POSITION_DAY = partition_by_day("position_timestamp")

# A task that holds whole tracks writes one file per day, which produces small files for longer histories.
_MAX_DAYS_PER_TASK = 62


@dataclass(frozen=True)
class Settings:
    """Build configuration. ``accepted_values`` overrides the allowed values per column."""

    strict: bool = False
    distance: DistanceFn = mercator_km
    rules: AnomalyRules = AnomalyRules()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)


def stamp_cleaned(cleaned: DataFrame, run: Run) -> DataFrame:
    return cleaned.withColumn("processed_at", run.stamp())


def stamp_tracks(tracks: DataFrame, run: Run) -> DataFrame:
    return tracks.withColumns(
        {"track_processed_at": run.stamp(), "run_timestamp": run.stamp_text()}
    )


def stamp_anomalies(events: DataFrame, run: Run) -> DataFrame:
    return events.withColumn("created_at", run.stamp())


def _derive_cleaned(raw: DataFrame, settings: Settings, _: int) -> DataFrame:
    def clean_and_partition(reports: DataFrame, sequencer: Sequencer) -> DataFrame:
        if isinstance(sequencer, WindowSequencer):
            return clean_reports(reports, settings.strict, _BY_REPORT_DAY.column)
        return _BY_REPORT_DAY.deal(
            clean_reports(reports, settings.strict), sequencer.tasks
        )

    return apply_per_vessel(raw, clean_and_partition)


def _derive_tracks(cleaned: DataFrame, settings: Settings, days: int) -> DataFrame:
    def build_partitioned_tracks(reports: DataFrame, sequencer: Sequencer) -> DataFrame:
        if isinstance(sequencer, WindowSequencer) and days <= _MAX_DAYS_PER_TASK:
            return _BY_POSITION_DAY.with_partition(
                build_tracks(
                    repartition_light_keys_by_range(reports, ["mmsi"]),
                    settings.distance,
                )
            )
        return _BY_POSITION_DAY.deal(
            build_tracks(reports, settings.distance), sequencer.tasks
        )

    return apply_per_vessel(cleaned, build_partitioned_tracks)


def _derive_anomalies(cleaned: DataFrame, settings: Settings, _: int) -> DataFrame:
    # Materialize the small event set so that range partition sampling does not rerun detection on all reports.
    events = materialize(detect_anomalies(cleaned, settings.rules), "events")
    return _BY_POSITION_DAY.deal(
        events, estimate_sort_partitions(events.sparkSession, events.count())
    )


@dataclass(frozen=True)
class Model:
    """A table derived from the upstream table ``source``, with the data quality checks it must pass.

    ``derive`` takes the source DataFrame, the settings and the source's partition count. It returns rows already
    repartitioned for ``layout``, reusing the transformation's own shuffle where possible.
    """

    name: str
    source: str
    derive: Callable[[DataFrame, Settings, int], DataFrame]
    stamp: Callable[[DataFrame, Run], DataFrame]
    layout: PartitionLayout
    comment: str
    required_columns: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    analyze: bool = False

    def rebuild(
        self, warehouse: Warehouse, run: Run, settings: Settings, skew: SkewStats
    ) -> DataFrame:
        """Rebuild and publish the model from its upstream table, inheriting that table's delivery IDs."""
        source = warehouse[self.source]
        with scratch_scope(warehouse.spark):
            df = self.derive(
                set_skew_metadata(source.read(), "mmsi", skew),
                settings,
                len(source.version().row_folders()),
            )
            warehouse[self.name].replace_dealt(
                self.stamp(df, run), self.layout, source.version().labels
            )
        self.publish(warehouse)
        return warehouse[self.name].read()

    def store(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        run: Run,
        delivery_ids: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite and publish the model's table, and return its new contents."""
        warehouse[self.name].replace(self.stamp(df, run), self.layout, delivery_ids)
        self.publish(warehouse)
        return warehouse[self.name].read()

    def publish(self, warehouse: Warehouse) -> None:
        warehouse[self.name].publish(self.comment, analyze=self.analyze)

    def checks(self, settings: Settings = Settings()) -> list[Check]:
        allowed = {
            name: settings.accepted_values.get(name, values)
            for name, values in self.accepted_values.items()
        }
        return [
            *map(NotNull, self.required_columns),
            *(AcceptedValues(*rule) for rule in allowed.items()),
        ]

    def check(
        self, warehouse: Warehouse, settings: Settings = Settings()
    ) -> list[Outcome]:
        """Run the model's data quality checks on its stored table."""
        results = count_violations(
            warehouse[self.name].read(), self.checks(settings)
        ).collect()
        return [
            Outcome(
                f"{self.name}.{column}.{check_type}",
                FAILED if violation_count else PASSED,
                violation_count,
            )
            for column, check_type, _, violation_count in results
        ]


MODELS = {
    model.name: model
    for model in (
        Model(
            name=CLEANED,
            source=RAW,
            derive=_derive_cleaned,
            stamp=stamp_cleaned,
            layout=_BY_REPORT_DAY,
            comment="Valid position reports, typed, normalised and flagged",
        ),
        Model(
            name=TRACKS,
            source=CLEANED,
            derive=_derive_tracks,
            stamp=stamp_tracks,
            layout=_BY_POSITION_DAY,
            comment="Unflagged reports linked per vessel, with leg metrics, classes and running totals",
            required_columns=("mmsi", "position_timestamp"),
            accepted_values={
                "track_continuity": CONTINUITY_VALUES,
                "movement_classification": MOVEMENT_VALUES,
            },
            analyze=True,
        ),
        Model(
            name=ANOMALIES,
            source=CLEANED,
            derive=_derive_anomalies,
            stamp=stamp_anomalies,
            layout=_BY_POSITION_DAY,
            comment="One event per firing of an anomaly rule, with its evidence",
            required_columns=("mmsi", "position_timestamp", "anomaly_type"),
            accepted_values={"anomaly_type": ANOMALY_TYPES},
        ),
    )
}


def publish_mart(warehouse: Warehouse) -> DataFrame:
    """Point the mart view at the stored anomalies, which must have passed their checks.

    The view is pinned to that table version, so it never exposes later versions that fail validation.
    """
    warehouse[MART].mirror(warehouse[ANOMALIES])
    warehouse[MART].publish(MART_COMMENT, MART_COLUMNS)
    return warehouse.spark.table(warehouse[MART].qualified_name)
