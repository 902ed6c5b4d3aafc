from decimal import Decimal

import pytest

from tests.builders import (
    DEFAULT_MMSI,
    at,
    make_cleaned_df,
    make_df,
    report,
    make_tracks_df,
    values,
)
from tests.comparison import assert_same_rows
from wakeline.functions.geo import course_change, great_circle_km, mercator_km
from wakeline.operators.anomalies import AnomalyRules, detect_anomalies, flatten_details
from wakeline.operators.lookups import filter_by_vessel_and_time
from wakeline.operators.tracks import build_tracks, classify_legs, get_track_end_states

HOUR = 3600
DEGREES_PER_MILE = 1 / 0.539957 / 111.31949079327357


def collect_in_track_order(tracks, column: str) -> list:
    return values(tracks, column, by="position_sequence")


def test_mercator_and_great_circle_distances(spark):
    cases = {
        (0, 10, 0, 11): (111.319491, 111.194927),
        (60, 10, 60, 11): (111.319491, 55.596934),
        (10, 20, 11, 20): (113.216827, 111.194927),
        (0, 179.5, 0, -179.5): (39963.697195, 111.194927),
        (90, 0, -90, 0): (None, 20015.086796),
        (None, None, 1, 1): (None, None),
    }
    legs = make_df(spark, cases, "a double, b double, c double, d double")
    actual = legs.select(mercator_km(*"abcd"), great_circle_km(*"abcd")).collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx(distances) for distances in cases.values()
    ]


def test_course_change_uses_smaller_angle(spark):
    cases = {
        ("77.5", "337"): "100.5",
        ("360", "204.3"): "155.7",
        ("0", "360"): "0",
        ("-100", "300"): "-40",
    }
    courses = make_df(
        spark,
        [tuple(map(Decimal, pair)) for pair in cases],
        "a decimal(5,2), b decimal(5,2)",
    )
    assert [
        turn for (turn,) in courses.select(course_change("a", "b")).collect()
    ] == list(map(Decimal, cases.values()))


def test_gap_class_upper_bounds_are_inclusive(spark):
    hours = [0, 0.5, 2.5, 8.5, 32.5]
    tracks = make_tracks_df(
        spark, [*(report(hour * HOUR) for hour in hours), report(56.5 * HOUR + 1)]
    )
    columns = ("track_continuity", "movement_classification", "position_quality_score")
    assert values(tracks, *columns, by="position_sequence") == [
        ("first_position", "initial", 0.8),
        ("high_frequency", "anchored", 1.0),
        ("normal_frequency", "anchored", 1.0),
        ("low_frequency", "anchored", 0.9),
        ("daily_report", "anchored", 0.7),
        ("large_gap", "stationary_or_gap", 0.4),
    ]


def test_speed_class_upper_bounds_are_exclusive(spark):
    speeds = make_df(
        spark,
        [(knots,) for knots in (0.49, 0.5, 5, 15, 25, 60, 60.01)],
        "calculated_speed_knots double",
    )
    legs = speeds.selectExpr(
        "*",
        "2 AS position_sequence",
        *(
            f"1D AS {name}"
            for name in ("hours_since_prev_position", "distance_km_from_prev")
        ),
        *(
            f"0D AS {name}"
            for name in ("speed_difference_knots", "course_change_degrees")
        ),
        *(
            f"TIMESTAMP_NTZ '2024-01-01' AS {name}"
            for name in ("position_timestamp", "prev_position_timestamp")
        ),
    )
    classified = classify_legs(legs)
    assert values(
        classified,
        "movement_classification",
        "has_potential_anomaly",
        by="calculated_speed_knots",
    ) == [
        ("anchored", False),
        ("slow_movement", False),
        ("normal_transit", False),
        ("fast_transit", False),
        ("high_speed", False),
        ("anomalous_speed", False),
        ("anomalous_speed", True),
    ]


def test_rolling_average_treats_null_speed_as_zero(any_spark):
    reports = [
        report(hour * HOUR, lat=0.0, lon=1 + miles * DEGREES_PER_MILE)
        for hour, miles in enumerate([0, 10, 30])
    ]
    assert collect_in_track_order(
        make_tracks_df(any_spark, reports), "avg_speed_last_5_positions"
    ) == pytest.approx([0, 5, 10], abs=1e-3)


def test_position_after_long_gap_is_dropped_but_counts_toward_sequence_and_distance(
    any_spark,
):
    tracks = make_tracks_df(
        any_spark,
        [
            report(hour * HOUR, lat=0.0, lon=1.0 + (hour > 72))
            for hour in (0, 72, 145, 146)
        ],
    )
    assert collect_in_track_order(tracks, "position_sequence") == [1, 2, 4]
    assert collect_in_track_order(tracks, "cumulative_distance_km") == pytest.approx(
        [0, 0, 111.319491]
    )


@pytest.mark.parametrize("cut_hour", [0, 3, 101])
def test_incremental_track_build_matches_full_build(spark, cut_hour):
    hours = [0, 1, 2, 3, 100, 101, 102, 103, 104, 105, 106]
    reports = [
        report(h * HOUR, lon=20 + h % 7 / 10, cog=None if h == 102 else float(h))
        for h in hours
    ]
    cleaned = make_cleaned_df(
        spark, [*reports, report(200 * HOUR, mmsi=DEFAULT_MMSI + 1)]
    )
    before = build_tracks(filter_by_vessel_and_time(cleaned, end=at(cut_hour * HOUR)))
    after = build_tracks(
        filter_by_vessel_and_time(cleaned, start=at(cut_hour * HOUR + 1)),
        heads=get_track_end_states(before),
    )
    assert_same_rows(before.union(after), build_tracks(cleaned))


def test_speed_rule_uses_rounded_value(spark):
    cleaned = make_cleaned_df(
        spark,
        [
            report(i, sog=sog)
            for i, sog in enumerate([60.0, 60.004, 60.01, 102.3, None])
        ],
    )
    assert values(flatten_details(detect_anomalies(cleaned)), "sog") == [
        Decimal("60.01"),
        Decimal("102.3"),
    ]
    assert (
        detect_anomalies(cleaned, AnomalyRules(max_knots=100), ["high_speed"]).count()
        == 1
    )


def test_course_rule_and_track_flag_use_same_thresholds(any_spark):
    cases = [(90.0, 60, False), (90.01, 300, True), (90.01, 300.000001, False)]
    reports = [
        report(offset_seconds, mmsi=DEFAULT_MMSI + index, cog=cog)
        for index, (turn, seconds, _) in enumerate(cases)
        for offset_seconds, cog in ((0, 0.0), (seconds, turn))
    ]
    reports += [
        report(60 * minute, mmsi=DEFAULT_MMSI + 9, cog=cog)
        for minute, cog in enumerate([10.0, None, 200.0])
    ]
    cleaned = make_cleaned_df(any_spark, reports)
    expected = [DEFAULT_MMSI + i for i, case in enumerate(cases) if case[2]]
    assert values(detect_anomalies(cleaned), "mmsi") == expected
    assert (
        values(build_tracks(cleaned).filter("has_potential_anomaly"), "mmsi")
        == expected
    )


def test_one_timestamp_can_trigger_all_rules_and_duplicate_events_are_kept(any_spark):
    reports = [
        report(sog=70.0),
        report(sog=70.0),
        report(sog=70.0, cog=270.0, basedatetime=f"{at(0)}+00:00"),
    ]
    events = flatten_details(detect_anomalies(make_cleaned_df(any_spark, reports)))
    assert values(events, "anomaly_type", "diff", "duplicate_count") == [
        ("cog_jump", 180, None),
        ("duplicate_mmsi_timestamp", None, 3),
        *[("high_speed", None, None)] * 3,
    ]
