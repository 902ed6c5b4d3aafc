"""Client-facing lookup queries, for the whole fleet or filtered to one vessel."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.ordering import report_order, report_rank
from wakeline.functions.times import parse_time, floor_time_bucket, time_literal
from wakeline.operators.anomalies import EVENT_COLUMNS, flatten_details
from wakeline.operators.sequencing import (
    Sequencer,
    BlockSequencer,
    apply_per_key,
    apply_per_vessel,
)
from wakeline.schemas import (
    MAX_MMSI,
    MIN_MMSI,
    MOTION_COLUMNS,
    POSITION_COLUMNS,
    REPORT_COLUMNS,
)
from wakeline.sources.scratch import materialize

Time = str | datetime

# Default and maximum values for the anomaly page size and the number of points per trajectory.
DEFAULT_PAGE_LIMIT = 50
MAX_PAGE_LIMIT = 500
DEFAULT_MAX_POINTS = 2000
MAX_POINTS = 10_000

SUMMARY_COLUMNS = (
    "mmsi",
    "vessel_name",
    "imo",
    "call_sign",
    "vessel_type",
    "length",
    "width",
    "draft",
    "cargo",
    "transceiver_class",
    "last_seen",
)

# Pages that end within this many events use a top-k query; deeper pages require numbering all matches.
_MAX_TOP_EVENTS = 10_000


def validate_range(
    name: str, value: int, min_value: int, max_value: int | None = None
) -> None:
    if value < min_value or (max_value is not None and value > max_value):
        expected_range = (
            f"at least {min_value}"
            if max_value is None
            else f"between {min_value} and {max_value}"
        )
        raise ValueError(f"{name} must be {expected_range}, not {value}")


def filter_by_vessel_and_time(
    df: DataFrame,
    mmsi: int | None = None,
    start: Time | None = None,
    end: Time | None = None,
    time_column: str = "base_datetime",
) -> DataFrame:
    """Apply optional filters for MMSI and an inclusive time range. Invalid arguments raise ValueError."""
    if mmsi is not None:
        validate_range("mmsi", mmsi, MIN_MMSI, MAX_MMSI)
        df = df.filter(F.col("mmsi") == mmsi)
    if start is not None:
        df = df.filter(F.col(time_column) >= time_literal(start))
    if end is not None:
        df = df.filter(F.col(time_column) <= time_literal(end))
    return df


def newest_reports(reports: DataFrame) -> DataFrame:
    """Return each vessel's last report in report order, with its ``report_count``. Supports streaming DataFrames."""
    return (
        reports.groupBy("mmsi")
        .agg(F.max(report_rank()).alias("newest"), F.count("*").alias("report_count"))
        .select(
            "mmsi", *(f"newest.{name}" for name in REPORT_COLUMNS[1:]), "report_count"
        )
    )


def vessel_summary(cleaned: DataFrame, mmsi: int | None = None) -> DataFrame:
    """Return identity and dimensions from each vessel's latest report. Nulls are not filled from older reports."""
    latest_reports = newest_reports(filter_by_vessel_and_time(cleaned, mmsi))
    return latest_reports.withColumnRenamed("base_datetime", "last_seen").select(
        *SUMMARY_COLUMNS
    )


def latest_position(tracks: DataFrame, mmsi: int | None = None) -> DataFrame:
    """Return each vessel's latest track position, which can be older than its latest report."""
    latest_exprs = (
        F.max_by(name, "position_sequence").alias(name) for name in POSITION_COLUMNS
    )
    return filter_by_vessel_and_time(tracks, mmsi).groupBy("mmsi").agg(*latest_exprs)


def _prune_to_earliest_hours(reports: DataFrame, limit: int) -> DataFrame:
    """Keep each vessel's reports through the hour of its ``limit``-th, using hourly counts to avoid a full sort."""
    hour = floor_time_bucket("base_datetime", 3600)
    cutoff_hours = (
        reports.groupBy("mmsi", hour.alias("hour"))
        .count()
        .withColumn(
            "so_far", F.sum("count").over(Window.partitionBy("mmsi").orderBy("hour"))
        )
        .filter(f"so_far - count < {limit}")
        .groupBy("mmsi")
        .agg(F.max("hour").alias("last_hour"))
    )
    pruned_df = reports.join(materialize(cutoff_hours, "last-hours"), "mmsi").filter(
        hour <= F.col("last_hour")
    )
    return materialize(pruned_df.drop("last_hour"), "earliest-reports")


def position_history(
    cleaned: DataFrame,
    mmsi: int | None = None,
    start: Time | None = None,
    end: Time | None = None,
    limit: int = 10_000,
) -> DataFrame:
    """Return each vessel's earliest ``limit`` reports in a time range, numbered as ``point_no``."""
    validate_range("limit", limit, 1)

    def select_earliest(reports: DataFrame, sequencer: Sequencer) -> DataFrame:
        if isinstance(sequencer, BlockSequencer):
            reports = _prune_to_earliest_hours(reports, limit)
        return sequencer.number(
            reports, report_order(reports.columns), "point_no"
        ).filter(f"point_no <= {limit}")

    reports = filter_by_vessel_and_time(cleaned, mmsi, start, end).select(
        "mmsi", "base_datetime", *MOTION_COLUMNS
    )
    history = apply_per_vessel(reports, select_earliest).withColumnRenamed(
        "base_datetime", "position_timestamp"
    )
    return history.select("mmsi", "point_no", *POSITION_COLUMNS)


def listing_order() -> list[Column]:
    """Return a newest-first sort order with tie-breakers, so pagination neither skips nor repeats events."""
    return [
        F.desc("position_timestamp"),
        *map(F.asc, ("mmsi", "anomaly_type", "sog", "prev_cog", "cur_cog")),
    ]


def count_anomalies(
    events: DataFrame, mmsi: int | None = None, since: Time | None = None
) -> DataFrame:
    """Return a single row with the number of matching events as ``total``."""
    return filter_by_vessel_and_time(
        events, mmsi, since, time_column="position_timestamp"
    ).agg(F.count("*").alias("total"))


def page_event_count() -> Column:
    """Compute the number of events on page ``page_no``, given ``total`` and the page size ``page_limit``."""
    return F.expr(
        "int(least(page_limit, greatest(0, total - (bigint(page_no) - 1) * page_limit)))"
    )


def validate_page_params(since: Time | None, limit: int, page: int) -> None:
    validate_range("limit", limit, 1, MAX_PAGE_LIMIT)
    validate_range("page", page, 1)
    if since is not None:
        parse_time(since)


def paginate_events(
    events: DataFrame, mmsi: int | None, since: Time | None, limit: int, page: int
) -> DataFrame:
    """Return one page of events, adding their overall row number as ``place`` and flattened ``details`` columns."""
    validate_page_params(since, limit, page)
    filtered_df = filter_by_vessel_and_time(
        events, mmsi, since, time_column="position_timestamp"
    ).withColumn("evidence", F.col("details"))
    filtered_df = flatten_details(filtered_df).withColumnRenamed("evidence", "details")
    page_end = page * limit
    if page_end <= _MAX_TOP_EVENTS:
        row_number = F.row_number().over(Window.orderBy(*listing_order())).cast("long")
        numbered_df = (
            filtered_df.orderBy(*listing_order())
            .limit(page_end)
            .withColumn("place", row_number)
        )
    else:
        numbered_df = apply_per_key(
            filtered_df.withColumn("listing", F.lit("all")),
            "listing",
            lambda df, sequencer: sequencer.number(df, listing_order(), "place"),
        )
    return numbered_df.filter(F.col("place").between(page_end - limit + 1, page_end))


def anomaly_page(
    events: DataFrame,
    mmsi: int | None = None,
    since: Time | None = None,
    limit: int = DEFAULT_PAGE_LIMIT,
    page: int = 1,
) -> DataFrame:
    """Return one page of anomalies, each with its overall row number (``place``) and pagination metadata."""
    total = count_anomalies(events, mmsi, since).scalar()
    return (
        paginate_events(events, mmsi, since, limit, page)
        .withColumns(
            {"page_limit": F.lit(limit), "page_no": F.lit(page), "total": total}
        )
        .select(
            "place",
            *EVENT_COLUMNS,
            page_event_count().alias("page_count"),
            "page_limit",
            "page_no",
            "total",
        )
    )
