"""Build vessel tracks by linking consecutive reports into legs with metrics, classes and running totals."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.geo import (
    KNOTS_PER_KPH,
    course_change,
    great_circle_km,
    mercator_km,
    point,
)
from wakeline.functions.ordering import report_order
from wakeline.functions.times import hours_between
from wakeline.operators.columns import with_non_inlined_columns
from wakeline.operators.sequencing import Sequencer, apply_per_vessel
from wakeline.operators.skew import ensure_skew_metadata
from wakeline.schemas import MOTION_COLUMNS

DistanceFn = Callable[[str, str, str, str], Column]

_GAP_HOURS_COLUMN = "hours_since_prev_position"
_IS_FIRST = "position_sequence = 1"

# Upper bounds for classifying legs: time gap in hours (inclusive) and speed in knots (exclusive).
GAP_CLASSES = {
    "high_frequency": 0.5,
    "normal_frequency": 2,
    "low_frequency": 6,
    "daily_report": 24,
}
SPEED_CLASSES = {
    "anchored": 0.5,
    "slow_movement": 5,
    "normal_transit": 15,
    "fast_transit": 25,
    "high_speed": 60,
}
CONTINUITY_VALUES = ("first_position", "data_gap", *GAP_CLASSES, "large_gap")
MOVEMENT_VALUES = ("initial", "stationary_or_gap", *SPEED_CLASSES, "anomalous_speed")
UNDER_WAY = ("slow_movement", "normal_transit", "fast_transit", "high_speed")

# The first matching condition determines a position's quality score.
QUALITY_SCORES = {
    _IS_FIRST: 0.8,
    f"{_GAP_HOURS_COLUMN} IS NULL": 0.3,
    f"{_GAP_HOURS_COLUMN} > 24": 0.4,
    "speed_difference_knots > 20": 0.5,
    f"{_GAP_HOURS_COLUMN} <= 2 AND distance_km_from_prev IS NOT NULL": 1.0,
    f"{_GAP_HOURS_COLUMN} <= 6": 0.9,
}
DEFAULT_QUALITY_SCORE = 0.7

# A leg matching any of these conditions is flagged as a potential anomaly.
SUSPECT_MOVEMENT = (
    "calculated_speed_knots > 60",
    "course_change_degrees > 90 AND position_timestamp - prev_position_timestamp <= INTERVAL 5 MINUTES",
    "speed_difference_knots > 30",
)

# Maximum time gaps for a leg to have a meaningful speed and to be included in the track table.
MAX_SPEED_GAP_HOURS = 24
MAX_TRACK_GAP_HOURS = 72
MIN_QUALITY_SCORE = 0.3
RECENT_POSITIONS = 5

IDENTITY_COLUMNS = ("vessel_name", "imo", "vessel_type")
LEG_COLUMNS = (
    "prev_position_timestamp",
    "hours_since_prev_position",
    "distance_km_from_prev",
    "calculated_speed_knots",
    "course_change_degrees",
    "speed_difference_knots",
)
RUNNING_COLUMNS = (
    "cumulative_distance_km",
    "total_positions_in_track",
    "avg_speed_last_5_positions",
    "running_track_quality_score",
)
CLASS_COLUMNS = (
    "track_continuity",
    "movement_classification",
    "position_quality_score",
    "has_potential_anomaly",
)
TRACK_COLUMNS = (
    "mmsi",
    "position_sequence",
    *IDENTITY_COLUMNS,
    "position_timestamp",
    *MOTION_COLUMNS,
    *LEG_COLUMNS,
    *RUNNING_COLUMNS,
    *CLASS_COLUMNS,
)

_TRACK_STATE_TYPE = (
    "struct<sequence: bigint, time: timestamp_ntz, lat: decimal(10,6), lon: decimal(10,6), cog: decimal(5,2), "
    "km: double, quality_tenths: bigint, speed_sums: array<double>>"
)


def is_under_way() -> Column:
    return F.expr(f"movement_classification IN {UNDER_WAY}")


def _case_when(cases: Mapping[str, str | float], otherwise: str | float) -> Column:
    branches = " ".join(
        f"WHEN {condition} THEN {value!r}" for condition, value in cases.items()
    )
    return F.expr(f"CASE {branches} ELSE {otherwise!r} END")


def leg_speed(distance_km: str) -> Column:
    """Return the leg's speed in knots, or null if its duration is zero or exceeds ``MAX_SPEED_GAP_HOURS``."""
    return F.expr(
        f"if({_GAP_HOURS_COLUMN} > 0 AND {_GAP_HOURS_COLUMN} <= {MAX_SPEED_GAP_HOURS}, {distance_km} / {_GAP_HOURS_COLUMN} * {KNOTS_PER_KPH}, NULL)"
    )


def continuity_class() -> Column:
    gap_cases = {
        f"{_GAP_HOURS_COLUMN} <= {limit}": name for name, limit in GAP_CLASSES.items()
    }
    return _case_when(
        {
            _IS_FIRST: "first_position",
            f"{_GAP_HOURS_COLUMN} IS NULL": "data_gap",
            **gap_cases,
        },
        "large_gap",
    )


def movement_class(speed_knots: str = "calculated_speed_knots") -> Column:
    speed_cases = {
        f"{speed_knots} < {limit}": name for name, limit in SPEED_CLASSES.items()
    }
    return _case_when(
        {
            _IS_FIRST: "initial",
            f"{speed_knots} IS NULL": "stationary_or_gap",
            **speed_cases,
        },
        "anomalous_speed",
    )


def classify_legs(legs: DataFrame) -> DataFrame:
    """Classify each leg by time gap and speed, assign a quality score, and flag potential anomalies."""
    return legs.withColumns(
        {
            "track_continuity": continuity_class(),
            "movement_classification": movement_class(),
            "position_quality_score": _case_when(
                QUALITY_SCORES, DEFAULT_QUALITY_SCORE
            ).cast("double"),
            "has_potential_anomaly": F.expr(
                f"({' OR '.join(SUSPECT_MOVEMENT)}) IS TRUE"
            ),
        }
    )


def _measure_legs(
    positions: DataFrame, window: WindowSpec, distance: DistanceFn
) -> DataFrame:
    """Compute leg metrics from the previous position, using the prior track state (``head``) for the first row."""
    lag_columns = {
        "prev_position_timestamp": F.coalesce(
            F.lag("position_timestamp").over(window), "head.time"
        ),
        **{
            f"prev_{name}": F.coalesce(F.lag(name).over(window), f"head.{name}")
            for name in ("lat", "lon")
        },
        "prev_cog": F.when(F.expr("place = 1"), F.col("head.cog")).otherwise(
            F.lag("cog").over(window)
        ),
    }
    rolling_speed_sum = F.sum(F.zeroifnull("calculated_speed_knots")).over(
        window.rowsBetween(1 - RECENT_POSITIONS, 0)
    )
    legs = with_non_inlined_columns(
        positions.withColumns(lag_columns),
        hours_since_prev_position=hours_between(
            "prev_position_timestamp", "position_timestamp"
        ),
        distance_km_from_prev=distance("prev_lat", "prev_lon", "lat", "lon"),
    ).withColumn("calculated_speed_knots", leg_speed("distance_km_from_prev"))
    return legs.withColumns(
        {
            "position_sequence": F.expr("place + coalesce(head.sequence, 0)"),
            "course_change_degrees": course_change("prev_cog", "cog"),
            "speed_difference_knots": F.expr(
                "abs(double(sog) - calculated_speed_knots)"
            ),
            "recent_knots": rolling_speed_sum
            + F.expr("coalesce(get(head.speed_sums, try_cast(place - 1 AS int)), 0)"),
        }
    )


def _add_running_metrics(legs: DataFrame, sequencer: Sequencer) -> DataFrame:
    # Sum scores as integer tenths to avoid floating-point drift in the running mean.
    increments = legs.withColumns(
        {
            "km": F.zeroifnull("distance_km_from_prev"),
            "tenths": F.expr("bigint(rint(position_quality_score * 10))"),
        }
    )
    return sequencer.accumulate(increments, "place", sums=["km", "tenths"]).selectExpr(
        "*",
        "coalesce(head.km, 0) + km AS cumulative_distance_km",
        "position_sequence AS total_positions_in_track",
        f"recent_knots / least(position_sequence, {RECENT_POSITIONS}) AS avg_speed_last_5_positions",
        "(coalesce(head.quality_tenths, 0) + tenths) / (10 * position_sequence) AS running_track_quality_score",
    )


def link_positions(
    cleaned: DataFrame,
    distance: DistanceFn = mercator_km,
    heads: DataFrame | None = None,
) -> DataFrame:
    """Return one row per unflagged report with the leg ending at that report, regardless of its duration.

    The identity columns are optional in ``cleaned``. Pass ``heads`` from :func:`get_track_end_states` to
    extend existing tracks incrementally; the new reports must be later than the end of those tracks.
    """
    input_columns = (
        "mmsi",
        "base_datetime",
        *MOTION_COLUMNS,
        "call_sign",
        *IDENTITY_COLUMNS,
    )
    available_columns = [name for name in input_columns if name in cleaned.columns]
    output_columns = [
        name
        for name in TRACK_COLUMNS
        if name in available_columns or name not in IDENTITY_COLUMNS
    ]

    def build_legs(reports: DataFrame, sequencer: Sequencer) -> DataFrame:
        positions = sequencer.number(reports, report_order(available_columns), "place")
        positions = positions.withColumnRenamed("base_datetime", "position_timestamp")
        if heads is None:
            positions = positions.withColumn(
                "head", F.expr(f"cast(NULL AS {_TRACK_STATE_TYPE})")
            )
        else:
            positions = positions.join(heads.select("mmsi", "head"), "mmsi", "left")
        legs = sequencer.look_back(
            positions,
            "place",
            RECENT_POSITIONS,
            lambda df, window: _measure_legs(df, window, distance),
        )
        return _add_running_metrics(classify_legs(legs), sequencer).select(
            *output_columns, "prev_lat", "prev_lon"
        )

    return apply_per_vessel(
        ensure_skew_metadata(cleaned)
        .filter("coalesce(flag_reason, '') = ''")
        .select(*available_columns),
        build_legs,
    )


def filter_track_rows(legs: DataFrame) -> DataFrame:
    """Drop low-quality positions and those after very long gaps. Sequence numbers and running metrics still include them."""
    return legs.filter(
        f"position_quality_score >= {MIN_QUALITY_SCORE}"
        f" AND coalesce(hours_since_prev_position, 0) <= {MAX_TRACK_GAP_HOURS}"
    )


def build_tracks(
    cleaned: DataFrame,
    distance: DistanceFn = mercator_km,
    heads: DataFrame | None = None,
) -> DataFrame:
    """Build the track table from :func:`link_positions`, dropping rows after long gaps and adding ``location_point``."""
    legs = filter_track_rows(link_positions(cleaned, distance, heads))
    return legs.drop("prev_lat", "prev_lon").withColumn(
        "location_point", point("lon", "lat")
    )


def build_true_distance_tracks(cleaned: DataFrame) -> DataFrame:
    """Build tracks with great-circle distances, setting ``class_changed`` where the Mercator movement class differs."""
    return (
        filter_track_rows(link_positions(cleaned, great_circle_km))
        .withColumn("map_km", mercator_km("prev_lat", "prev_lon", "lat", "lon"))
        .withColumn("map_knots", leg_speed("map_km"))
        .withColumn(
            "class_changed",
            F.col("movement_classification") != movement_class("map_knots"),
        )
        .drop("prev_lat", "prev_lon", "map_km", "map_knots")
    )


def track_tails(tracks: DataFrame) -> DataFrame:
    """Return the last few rows of each track, which are all that :func:`get_track_end_states` needs.

    The per-group limit is small enough that Spark also applies it before the shuffle.
    """
    reverse_rank = F.row_number().over(
        Window.partitionBy("mmsi").orderBy(F.desc("position_sequence"))
    )
    return (
        tracks.withColumn("from_end", reverse_rank)
        .filter(f"from_end < {RECENT_POSITIONS}")
        .drop("from_end")
    )


def get_track_end_states(tracks: DataFrame) -> DataFrame:
    """Return the end state of each vessel's track, from which :func:`link_positions` can resume.

    ``head.speed_sums[i]`` is the existing rows' contribution to the rolling speed sum of new row ``i + 1``.
    Rows dropped after a long gap have a null speed, so omitting them does not affect the sums.
    """
    offset_from_end = F.max("position_sequence").over(
        Window.partitionBy("mmsi")
    ) - F.col("position_sequence")
    speed_sums = ", ".join(
        f"coalesce(sum(calculated_speed_knots) FILTER (WHERE age < {lookback_rows}), 0)"
        for lookback_rows in range(RECENT_POSITIONS - 1, 0, -1)
    )
    state_exprs = {
        "sequence": "position_sequence",
        "time": "position_timestamp",
        "lat": "lat",
        "lon": "lon",
        "cog": "cog",
        "km": "cumulative_distance_km",
        "quality_tenths": "bigint(rint(running_track_quality_score * 10 * position_sequence))",
    }
    fields = ", ".join(
        f"min_by({expr}, age) AS {name}" for name, expr in state_exprs.items()
    )
    end_state = F.expr(f"struct({fields}, array({speed_sums}) AS speed_sums)")
    return (
        track_tails(tracks)
        .withColumn("age", offset_from_end)
        .groupBy("mmsi")
        .agg(end_state.alias("head"))
    )


def great_circle_legs(cleaned: DataFrame) -> DataFrame:
    """Compute great-circle distance and speed between consecutive reports, including flagged and duplicate ones."""

    def compute_leg_metrics(reports: DataFrame, sequencer: Sequencer) -> DataFrame:
        numbered = sequencer.number(reports, report_order(reports.columns), "report_no")
        lag_columns = {
            "prev_time": "base_datetime",
            "prev_lat": "lat",
            "prev_lon": "lon",
        }
        return (
            sequencer.previous(numbered, "report_no", lag_columns)
            .withColumn(
                "distance_km", great_circle_km("prev_lat", "prev_lon", "lat", "lon")
            )
            .withColumn(
                "speed_kph",
                F.try_divide(
                    "distance_km", hours_between("prev_time", "base_datetime")
                ),
            )
            .select("mmsi", "report_no", "base_datetime", "distance_km", "speed_kph")
        )

    return apply_per_vessel(
        cleaned.select("mmsi", "base_datetime", "lat", "lon"), compute_leg_metrics
    )
