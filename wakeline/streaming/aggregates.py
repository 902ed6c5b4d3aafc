"""Streaming aggregations. Partial aggregation before the shuffle keeps hot keys cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wakeline.functions.geo import degree_cell
from wakeline.functions.times import from_epoch_micros
from wakeline.operators.anomalies import AnomalyRules
from wakeline.operators.lookups import newest_reports
from wakeline.sources.warehouse import Warehouse, partition_by_key
from wakeline.streaming.feed import arriving_reports, timely_reports, with_event_time
from wakeline.streaming.runner import append_to, upsert_into

DUPLICATE_ALERTS = "duplicate_alerts"
TRAFFIC_WINDOWS = "traffic_windows"
LIVE_SUMMARIES = "live_summaries"


def duplicate_alerts(feed: DataFrame, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Write an alert for each vessel and timestamp with duplicate reports, once the watermark has passed it."""
    alerts = (
        with_event_time(timely_reports(feed).select("mmsi", "base_datetime"), feed)
        .groupBy("event_time", "mmsi", "base_datetime")
        .count()
        .filter("count > 1")
        .selectExpr(
            "mmsi", "base_datetime AS position_timestamp", "count AS duplicate_count"
        )
    )
    return [append_to(alerts, warehouse[DUPLICATE_ALERTS])]


def traffic_windows(
    feed: DataFrame,
    warehouse: Warehouse,
    length: str = "1 hour",
    slide: str = "30 minutes",
    rules: AnomalyRules = AnomalyRules(),
) -> list[DataStreamWriter]:
    """Write counts of reports, vessels and high-speed reports per one-degree cell and sliding window.

    Aggregating per vessel first gives an exact distinct vessel count without keeping sets in the state store.
    """
    cell_columns = ("cell_lat", "cell_lon")
    reports = (
        timely_reports(feed)
        .withColumns(degree_cell())
        .select("mmsi", "base_datetime", "sog", *cell_columns)
    )
    counts = (
        with_event_time(reports, feed)
        .groupBy(F.window("event_time", length, slide), *cell_columns, "mmsi")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.expr(rules.too_fast())).alias("too_fast"),
        )
        .groupBy("window", *cell_columns)
        .agg(
            F.sum("reports").alias("report_count"),
            F.count("*").alias("vessel_count"),
            F.sum("too_fast").alias("high_speed_reports"),
        )
        .select(
            from_epoch_micros("unix_micros(window.start)").alias("window_start"), "*"
        )
        .drop("window")
    )
    return [append_to(counts, warehouse[TRAFFIC_WINDOWS])]


def vessel_summaries(feed: DataFrame, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Upsert each vessel's latest report and report count, including all late-arriving reports."""
    return [
        upsert_into(
            newest_reports(arriving_reports(feed)),
            warehouse[LIVE_SUMMARIES],
            ["mmsi"],
            partition_by_key("mmsi"),
        )
    ]
