import json
import math
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    DEFAULT_MMSI,
    at,
    make_cleaned_df,
    make_df,
    report,
    reference_great_circle_km,
    make_tracks_df,
    values,
    write_data_folder,
)
from wakeline.operators import simplification
from wakeline.operators.cleaning import typed_reports
from wakeline.operators.lookups import position_history
from wakeline.operators.outliers import positions_of, reachable_positions
from wakeline.operators.simplification import simplify_tracks
from wakeline.operators.trajectories import display_positions, downsample, resample
from wakeline.queries import inputs, trajectories
from wakeline.queries.tracks import track_simplify

HOUR = 3600
LONGITUDES = st.sampled_from([-180, -179, 0, 1, 3, 180])


def make_positions_df(spark, reports):
    return positions_of(typed_reports(make_df(spark, reports)))


def make_hourly_reports(longitudes, **fields):
    return [
        report(hour * HOUR, lat=0.0, lon=float(lon), **fields)
        for hour, lon in enumerate(longitudes)
    ]


@pytest.mark.parametrize(
    ("longitudes", "kept"), [([10, 50, 11], [10, 11]), ([50, 10, 11], [50])]
)
def test_outlier_filter_compares_against_last_accepted_point(
    any_spark, longitudes, kept
):
    assert (
        values(
            reachable_positions(
                make_positions_df(any_spark, make_hourly_reports(longitudes))
            ),
            "lon",
        )
        == kept
    )


def reference_reachable_positions(points):
    accepted = []
    for point in sorted(points):
        last = accepted[-1] if accepted and accepted[-1][0] == point[0] else None
        hours = last and (point[1] - last[1]).total_seconds() / HOUR
        if last is None or (
            hours > 0
            and reference_great_circle_km(*last[2:], *point[2:]) / hours <= 200
        ):
            accepted.append(point)
    return accepted


def assert_filter_matches_reference(spark, reports):
    columns = ("mmsi", "position_timestamp", "lat", "lon")
    positions = make_positions_df(spark, reports)
    assert values(
        reachable_positions(positions), *columns
    ) == reference_reachable_positions(values(positions, *columns))


@pytest.mark.parametrize("ships", [1, 2, 30])
def test_outlier_filter_matches_reference_when_ships_share_an_mmsi(any_spark, ships):
    rng = Random(ships)
    locations = [(rng.uniform(-80, 80), rng.uniform(-170, 170)) for _ in range(ships)]
    reports = []
    for _ in range(900):
        lat, lon = (
            rng.choice(locations)
            if rng.random() < 0.95
            else (rng.uniform(-90, 90), rng.uniform(-170, 170))
        )
        seconds = 10 * rng.randrange(2000)
        mmsi = DEFAULT_MMSI + rng.randrange(2)
        reports.append(report(seconds, mmsi=mmsi, lat=lat, lon=lon + rng.random() / 50))
    assert_filter_matches_reference(any_spark, reports)


def test_outlier_filter_rejects_entire_blocks_after_bad_first_position(hostile_spark):
    assert_filter_matches_reference(
        hostile_spark,
        [report(0, lon=-160.0), *(report(i * 900) for i in range(1, 400))],
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), LONGITUDES), max_size=80)
)
def test_outlier_filter_matches_reference_on_arbitrary_points(spark, points):
    reports = [
        report(hour * HOUR, mmsi=DEFAULT_MMSI + ship, lon=float(lon))
        for ship, hour, lon in points
    ]
    assert_filter_matches_reference(spark, reports)


def test_downsample_keeps_last_point_only_if_within_limit(any_spark):
    cases = {11: [0, 3, 6, 9, 10], 10: [0, 2, 4, 6, 8], 5: [0, 1, 2, 3, 4], 1: [0]}
    reports = [
        report(second, mmsi=DEFAULT_MMSI + count)
        for count in cases
        for second in range(count)
    ]
    expected = sorted(
        (DEFAULT_MMSI + count, index)
        for count, indexes in cases.items()
        for index in indexes
    )
    assert (
        values(
            downsample(make_positions_df(any_spark, reports), 5), "mmsi", "source_index"
        )
        == expected
    )


def test_display_positions_limits_input_to_five_times_max_points(any_spark):
    cleaned = make_cleaned_df(any_spark, [report(1000 * step) for step in range(100)])
    positions = display_positions(cleaned, start=at(20_000), max_points=10)
    assert values(positions, "point_no", "position_timestamp") == [
        (n + 1, at(20_000 + 5000 * n)) for n in range(10)
    ]
    assert values(position_history(cleaned, limit=50), "position_timestamp") == [
        at(1000 * n) for n in range(50)
    ]
    for invalid_limit in (0, 10_001):
        with pytest.raises(ValueError, match="max_points"):
            display_positions(cleaned, max_points=invalid_limit)


def test_resample_interpolates_across_antimeridian_but_not_long_gaps(spark):
    reports = [
        report(300, lon=179.9),
        report(1500, lon=-179.9),
        report(9000, lon=-179.0),
    ]
    resampled = values(
        resample(make_positions_df(spark, reports)), "tick", "lon", "interpolated"
    )
    assert resampled == [
        (at(600), pytest.approx(179.95), True),
        (at(1200), pytest.approx(-179.95), True),
        (at(9000), -179, False),
    ]


def simplify_recursively(line: list[tuple[int, complex]]) -> set[int]:
    (first, a), (last, b) = line[0], line[-1]

    def distance_to_segment_km(point: complex) -> float:
        return abs(
            point
            - a
            - (b - a) * (0 if a == b else min(1, max(0, ((point - a) / (b - a)).real)))
        )

    distances = [distance_to_segment_km(point) for _, point in line[1:-1]]
    split_index = next(
        (i for i, d in enumerate(distances, 1) if d >= max(distances) - 1e-9), None
    )
    if split_index is None or distances[split_index - 1] <= 0.5:
        return {first, last}
    return simplify_recursively(line[: split_index + 1]) | simplify_recursively(
        line[split_index:]
    )


def assert_simplification_matches_reference(tracks, simplified):
    lines = {}
    for mmsi, sequence, lat, lon in values(
        tracks.filter("abs(lat) < 90"), "mmsi", "position_sequence", "lat", "lon"
    ):
        point = 6378.137 * complex(
            math.radians(lon), math.asinh(math.tan(math.radians(lat)))
        )
        lines.setdefault(mmsi, []).append((sequence, point))
    expected = sorted(
        (mmsi, sequence)
        for mmsi, line in lines.items()
        for sequence in simplify_recursively(line)
    )
    assert values(simplified, "mmsi", "position_sequence") == expected


def test_simplification_matches_recursive_reference(any_spark, awkward_dir):
    assert_simplification_matches_reference(
        inputs.load_tracks(any_spark, awkward_dir),
        track_simplify(any_spark, awkward_dir),
    )


@pytest.mark.parametrize("max_span_points", [18, 1_000_000])
def test_simplification_handles_straight_stationary_and_repeating_tracks(
    spark, max_span_points
):
    shapes = [range(1, 41), [5] * 40, [1, 2] * 12 + [1], [7]]
    tracks = make_tracks_df(
        spark,
        [
            row
            for i, shape in enumerate(shapes)
            for row in make_hourly_reports(shape, mmsi=DEFAULT_MMSI + i)
        ],
    )
    assert_simplification_matches_reference(
        tracks, simplify_tracks(tracks, max_span_points=max_span_points)
    )


@pytest.mark.parametrize("scatter", [0, 0.002])
def test_simplification_of_many_round_trips_takes_few_passes(
    spark, monkeypatch, scatter
):
    rng = Random(3)
    passes = []
    cut_long_spans = simplification._cut_long_spans
    round_trip = [
        (0.0, 1.0),
        (0.0, 1.1),
        (0.0, 1.2),
        (0.1, 1.3),
        (0.1, 1.2),
        (0.1, 1.1),
    ]
    positions = [
        (lat + rng.uniform(0, scatter), lon + rng.uniform(0, scatter))
        for lat, lon in round_trip * 300
    ]
    reports = [
        report(hour * HOUR, lat=lat, lon=lon)
        for hour, (lat, lon) in enumerate(positions)
    ]
    tracks = make_tracks_df(
        spark.newSession(),
        reports + make_hourly_reports(range(1, 9), mmsi=DEFAULT_MMSI + 1),
    )

    def cut_long_spans_spy(points, *args):
        if points.sparkSession is tracks.sparkSession:
            passes.append(values(points.select("mmsi").distinct(), "mmsi"))
        return cut_long_spans(points, *args)

    monkeypatch.setattr(simplification, "_cut_long_spans", cut_long_spans_spy)
    assert_simplification_matches_reference(
        tracks, simplify_tracks(tracks, max_span_points=600)
    )
    assert passes in ([[DEFAULT_MMSI]] * count for count in range(1, 6))


@pytest.fixture(scope="module")
def shown(spark, awkward_dir) -> dict[int, list]:
    by_vessel = {}
    for point in (
        trajectories.clean_positions(spark, awkward_dir).orderBy("point_no").collect()
    ):
        by_vessel.setdefault(point.mmsi, []).append(point)
    return by_vessel


def to_geojson_feature(point, time_property: str = "timestamp") -> dict:
    numeric_props = {
        name: None if point[name] is None else float(point[name])
        for name in ("sog", "cog", "heading")
    }
    return {
        "type": "Feature",
        "geometry": {
            "type": "Point",
            "coordinates": [float(point.lon), float(point.lat)],
        },
        "properties": {
            time_property: point.position_timestamp.isoformat(),
            **numeric_props,
        },
    }


def test_geojson_features_match_source_points(spark, awkward_dir, shown, tmp_path):
    rows = trajectories.geojson_features(
        spark, awkward_dir, str(tmp_path / "out")
    ).collect()
    assert len(rows) == sum(map(len, shown.values()))
    for row in rows:
        feature = json.loads(row.feature)
        assert feature == to_geojson_feature(shown[row.mmsi][row.point_no - 1])
        assert [row.x, row.y] == feature["geometry"]["coordinates"]
        assert [row.timestamp_text, row.sog, row.cog, row.heading] == list(
            feature["properties"].values()
        )
    lines = [
        line
        for path in tmp_path.glob("out/part-*")
        for line in path.read_text().splitlines()
    ]
    assert sorted(lines) == sorted(row.feature for row in rows)


def test_playback_layer_timestamps_are_strictly_increasing(spark, awkward_dir, shown):
    for mmsi, layer, frame_count, first, last, seconds in trajectories.playback_layer(
        spark, awkward_dir
    ).collect():
        times = [point.position_timestamp for point in shown[mmsi]]
        assert json.loads(layer)["features"] == [
            to_geojson_feature(point, "time") for point in shown[mmsi]
        ]
        assert (frame_count, first, last) == (
            len(times),
            times[0].isoformat(),
            times[-1].isoformat(),
        )
        assert seconds == (times[-1] - times[0]).total_seconds()
        assert all(earlier < later for earlier, later in pairwise(times))


def test_track_path_uses_lat_lon_order_and_centers_on_mean_position(
    spark, awkward_dir, shown
):
    for mmsi, path, *viewport in trajectories.track_path(spark, awkward_dir).collect():
        vertices = [[float(point.lat), float(point.lon)] for point in shown[mmsi]]
        assert json.loads(path) == vertices
        assert viewport == pytest.approx(
            [*(sum(axis) / len(axis) for axis in zip(*vertices)), 6]
        )


def test_track_path_covers_full_history_within_vertex_limit(spark, tmp_path):
    reports = [report(60 * minute, lon=20 + minute / 1000) for minute in range(12_001)]
    (path,) = values(
        trajectories.track_path(
            spark, write_data_folder(tmp_path, ais_reports=reports)
        ),
        "path",
    )
    vertices = json.loads(path)
    assert (vertices[0], vertices[-1]) == ([10, 20], [10, 32])
    assert len(vertices) <= 2000
