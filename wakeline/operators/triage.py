"""Anomaly triage: rank vessels by event count, sessionize events and join them to track positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.times import floor_time_bucket
from wakeline.operators.anomalies import COG_JUMP, HIGH_SPEED, count_by_type
from wakeline.operators.lookups import vessel_summary
from wakeline.operators.sequencing import Sequencer, apply_per_vessel
from wakeline.sources.scratch import materialize


def rank_vessels_by_events(
    events: DataFrame, cleaned: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` vessels by event count, with their names and events per report.

    Names and report counts are looked up only for the top-ranked vessels.
    """
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("event_count"), "mmsi"
    )
    top_vessels = materialize(
        events.groupBy("mmsi", F.expr("date(position_timestamp) AS event_date"))
        .agg(F.count("*").alias("event_count"), *count_by_type())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}"),
        "leaders",
    )
    reports = cleaned.join(top_vessels.select("mmsi"), "mmsi", "semi")
    report_counts = reports.groupBy(
        "mmsi", F.expr("date(base_datetime) AS event_date")
    ).count()
    return (
        top_vessels.join(report_counts, ["mmsi", "event_date"])
        .join(vessel_summary(reports), "mmsi")
        .selectExpr(
            "event_date",
            "place",
            "mmsi",
            "vessel_name",
            "event_count",
            "high_speed_events",
            "cog_jump_events",
            "duplicate_events",
            "event_count / count AS events_per_report",
        )
    )


def sessionize_events(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each vessel's events into sessions separated by more than ``gap_minutes`` of inactivity.

    Events in the same time bucket of that length always share a session, so the window processes one
    row per bucket regardless of event volume.
    """
    vessel_window = Window.partitionBy("mmsi").orderBy("slot")
    gap = F.col("started_at") - F.lag("ended_at").over(vessel_window)
    return (
        events.groupBy(
            "mmsi",
            floor_time_bucket("position_timestamp", 60 * gap_minutes).alias("slot"),
        )
        .agg(
            F.min("position_timestamp").alias("started_at"),
            F.max("position_timestamp").alias("ended_at"),
            F.count("*").alias("event_count"),
            F.collect_set("anomaly_type").alias("types"),
        )
        .withColumn("after_pause", gap > F.expr(f"INTERVAL {gap_minutes} MINUTES"))
        .withColumn("episode", F.count_if("after_pause").over(vessel_window))
        .groupBy("mmsi", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            F.expr(
                "array_join(array_sort(array_distinct(flatten(collect_set(types)))), ',') AS anomaly_types"
            ),
        )
        .drop("episode")
    )


def locate_events(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Join each event to its vessel's latest track position as of the event time, or nulls if there is none.

    The as-of join unions events with positions, sorts them by time and forward-fills the position.
    """
    position_expr = "struct(position_timestamp AS tracked_at, lat, lon, movement_classification) AS position"
    combined = tracks.selectExpr(
        "mmsi", "position_timestamp", "position_sequence", position_expr
    ).unionByName(
        events.select("mmsi", "position_timestamp", "anomaly_type"),
        allowMissingColumns=True,
    )

    def forward_fill(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        numbered = sequencer.number(
            df, ["position_timestamp", F.asc_nulls_last("position_sequence")], "place"
        )
        return sequencer.accumulate(numbered, "place", latest=["position"]).filter(
            "position_sequence IS NULL"
        )

    return apply_per_vessel(combined, forward_fill).select(
        "mmsi", "position_timestamp", "anomaly_type", "position.*"
    )


def rule_agreement(tracks: DataFrame, events: DataFrame) -> DataFrame:
    """Count each vessel's track rows flagged by ``has_potential_anomaly``, the speed and course rules, both or neither."""
    join_keys = ["mmsi", "position_timestamp"]
    rule_matches = (
        events.filter(F.col("anomaly_type").isin(HIGH_SPEED, COG_JUMP))
        .select(*join_keys)
        .distinct()
    )
    conditions = {
        "both_rows": "ruled AND has_potential_anomaly",
        "flag_only_rows": "NOT ruled AND has_potential_anomaly",
        "rule_only_rows": "ruled AND NOT has_potential_anomaly",
        "neither_rows": "NOT ruled AND NOT has_potential_anomaly",
    }
    return (
        tracks.join(rule_matches.withColumn("ruled", F.lit(True)), join_keys, "left")
        .fillna({"ruled": False})
        .groupBy("mmsi")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
