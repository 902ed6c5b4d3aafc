"""Anomaly detection rules: excessive reported speed, sudden course changes and duplicate timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import course_change
from wakeline.functions.ordering import report_order
from wakeline.operators.sequencing import Sequencer, apply_per_vessel

HIGH_SPEED = "high_speed"
COG_JUMP = "cog_jump"
DUPLICATE = "duplicate_mmsi_timestamp"
ANOMALY_TYPES = (HIGH_SPEED, COG_JUMP, DUPLICATE)

# AIS sentinel values for "speed not available" and "course not available". The rules treat them as real readings.
SOG_NOT_AVAILABLE = 102.3
COG_NOT_AVAILABLE = 360

DETAIL_TYPES = {
    "sog": "decimal(5,2)",
    "prev_cog": "decimal(5,2)",
    "cur_cog": "decimal(5,2)",
    "diff": "decimal(7,2)",
    "count": "bigint",
}
EVENT_COLUMNS = (
    "mmsi",
    "position_timestamp",
    "anomaly_type",
    "sog",
    "prev_cog",
    "cur_cog",
    "diff",
    "duplicate_count",
)
RULE_INPUT_COLUMNS = ("mmsi", "base_datetime", "lat", "lon", "sog", "cog")


@dataclass(frozen=True)
class AnomalyRules:
    """Thresholds above which a reported speed, or a course change within a short interval, is an anomaly."""

    max_knots: float = 60
    max_turn_degrees: float = 90
    turn_seconds: int = 300

    def too_fast(self) -> str:
        return f"sog > {self.max_knots}"

    def turned_suddenly(self) -> str:
        return f"diff > {self.max_turn_degrees} AND gap <= INTERVAL {self.turn_seconds} SECONDS"


def _with_course_changes(reports: DataFrame, sequencer: Sequencer) -> DataFrame:
    """Add ``prev_cog``, the course change ``diff`` and the time ``gap`` since the vessel's previous report."""
    numbered = sequencer.number(reports, report_order(RULE_INPUT_COLUMNS), "report_no")
    return sequencer.previous(
        numbered, "report_no", {"prev_time": "base_datetime", "prev_cog": "cog"}
    ).withColumns(
        {
            "diff": course_change("prev_cog", "cog"),
            "gap": F.expr("base_datetime - prev_time"),
        }
    )


def _event_expr(anomaly_type: str, condition: str, **evidence: str) -> str:
    details = ", ".join(
        f"cast({evidence.get(key, 'NULL')} AS {dtype}) AS {key}"
        for key, dtype in DETAIL_TYPES.items()
    )
    return f"if({condition}, struct('{anomaly_type}' AS anomaly_type, struct({details}) AS details), NULL)"


def detect_anomalies(
    cleaned: DataFrame,
    rules: AnomalyRules = AnomalyRules(),
    types: Sequence[str] = ANOMALY_TYPES,
) -> DataFrame:
    """Return one event per rule violation, with its evidence in ``details``. Flagged reports are included.

    All rules are evaluated in a single pass. A report can trigger several, and events are not deduplicated.
    """
    conditions = {
        HIGH_SPEED: rules.too_fast(),
        COG_JUMP: rules.turned_suddenly(),
        DUPLICATE: "copies > 1 AND prev_time IS DISTINCT FROM base_datetime",
    }
    evidence = {
        HIGH_SPEED: {"sog": "sog"},
        COG_JUMP: {"prev_cog": "prev_cog", "cur_cog": "cog", "diff": "diff"},
        DUPLICATE: {"count": "copies"},
    }

    def add_rule_inputs(reports: DataFrame, sequencer: Sequencer) -> DataFrame:
        reports = _with_course_changes(reports, sequencer)
        return (
            sequencer.count_peers(reports, ["base_datetime"], "copies")
            if DUPLICATE in types
            else reports
        )

    reports = cleaned.select(*RULE_INPUT_COLUMNS)
    if set(types) != {HIGH_SPEED}:
        reports = apply_per_vessel(reports, add_rule_inputs)
    event_exprs = ", ".join(
        _event_expr(name, conditions[name], **evidence[name]) for name in types
    )
    return (
        reports.filter(" OR ".join(conditions[name] for name in types))
        .selectExpr(
            "mmsi",
            "base_datetime AS position_timestamp",
            f"explode(array({event_exprs})) AS event",
        )
        .filter("event IS NOT NULL")
        .select("mmsi", "position_timestamp", "event.*")
    )


def flatten_details(events: DataFrame) -> DataFrame:
    """Flatten the ``details`` struct into columns. Fields that do not apply to an event's rule are null."""
    return (
        events.select("*", "details.*")
        .drop("details")
        .withColumnRenamed("count", "duplicate_count")
    )


def count_by_type() -> list:
    """Return aggregate expressions that count events per anomaly type."""
    aliases = {
        HIGH_SPEED: "high_speed_events",
        COG_JUMP: "cog_jump_events",
        DUPLICATE: "duplicate_events",
    }
    return [
        F.expr(f"count_if(anomaly_type = '{anomaly_type}')").alias(name)
        for anomaly_type, name in aliases.items()
    ]


def measure_turns(cleaned: DataFrame) -> DataFrame:
    """Return every report with the columns needed to evaluate the speed and course rules."""
    return apply_per_vessel(cleaned.select(*RULE_INPUT_COLUMNS), _with_course_changes)


def sweep_thresholds(
    turns: DataFrame,
    knot_thresholds: Sequence[int] = (30, 40, 50, 60, 80),
    degree_thresholds: Sequence[int] = (45, 90, 135),
    window_minutes: Sequence[int] = (1, 5, 15),
) -> DataFrame:
    """Count the events and vessels that each speed and course setting flags in the output of :func:`measure_turns`.

    ``placeholder_events`` counts the events that involve a "not available" sentinel value.
    """
    conditions = {
        (HIGH_SPEED, limit, 0): AnomalyRules(max_knots=limit).too_fast()
        for limit in knot_thresholds
    } | {
        (COG_JUMP, limit, minutes): AnomalyRules(
            max_turn_degrees=limit, turn_seconds=60 * minutes
        ).turned_suddenly()
        for limit in degree_thresholds
        for minutes in window_minutes
    }
    is_sentinel = {
        HIGH_SPEED: f"sog = {SOG_NOT_AVAILABLE}",
        COG_JUMP: f"{COG_NOT_AVAILABLE} IN (prev_cog, cog)",
    }
    vessel_aggs, total_exprs = [], []
    for index, ((anomaly_type, limit, minutes), condition) in enumerate(
        conditions.items()
    ):
        vessel_aggs += [
            F.expr(f"count_if({condition}) AS events_{index}"),
            F.expr(
                f"count_if({condition} AND {is_sentinel[anomaly_type]}) AS placeholders_{index}"
            ),
        ]
        total_exprs.append(f"""struct(
            '{anomaly_type}' AS anomaly_type, {limit} AS threshold, {minutes} AS within_minutes,
            coalesce(sum(events_{index}), 0) AS event_count, count_if(events_{index} > 0) AS vessel_count,
            coalesce(sum(placeholders_{index}), 0) AS placeholder_events)""")
    return (
        turns.groupBy("mmsi")
        .agg(*vessel_aggs)
        .agg(F.expr(f"array({', '.join(total_exprs)}) AS settings"))
        .select(F.inline("settings"))
    )
