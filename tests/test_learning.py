"""Tests that the models beat simple baselines on held-out vessels and handle edge cases and missing data."""

import json
from itertools import pairwise
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.ml.pipeline import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import (
    DEFAULT_MMSI,
    make_cleaned_df,
    make_df,
    report,
    reference_great_circle_km,
    make_tracks_df,
    values,
)
from tests.comparison import assert_same_rows, connect_duckdb
from wakeline.learning import normality, routes
from wakeline.learning.arrivals import predict_arrivals
from wakeline.learning.next_position import predict_next_positions
from wakeline.learning.vessels import (
    KINDS,
    predict_drafts,
    predict_kinds,
    vessel_profiles,
)
from wakeline.operators.tracks import build_true_distance_tracks
from wakeline.queries import inputs, predictions
from wakeline.queries.catalog import QUERIES
from wakeline.queries.statements import build_statement
from wakeline.sources.dataset import TABLE_SCHEMAS
from wakeline.sources.scratch import materialize


def test_vessel_kind_model_beats_baseline_and_matches_after_reload(
    spark, sample_dir, tmp_path
):
    reports = inputs.reports(spark, sample_dir)
    model_path = str(tmp_path / "model")
    vessels = predict_kinds(reports, model_path).orderBy("mmsi").toPandas()
    train, test = (vessels[vessels.fold == fold] for fold in ("train", "test"))
    assert len(test) >= 25
    assert (test.predicted == test.label).mean() >= (
        test.label == train.label.mode()[0]
    ).mean() + 0.2
    assert set(vessels.predicted) <= set(train.label)
    reloaded_predictions = PipelineModel.load(model_path).transform(
        vessel_profiles(reports)
    )
    assert [
        KINDS[int(index)]
        for index in values(reloaded_predictions, "prediction", by="mmsi")
    ] == list(vessels.predicted)


def test_draft_model_beats_mean_baseline(spark, sample_dir):
    vessels = predictions.draft_model(spark, sample_dir).toPandas()
    train, test = (vessels[vessels.fold == fold] for fold in ("train", "test"))
    baseline_mae = (test.mean_draft - train.mean_draft.mean()).abs().mean()
    assert len(test) >= 25
    assert (test.mean_draft - test.predicted_draft).abs().mean() <= 0.7 * baseline_mae
    assert (vessels.predicted_draft >= 0).all()


def test_held_out_vessels_do_not_leak_into_training(spark, tmp_path):
    training = [
        report(0, vesseltype=70.0),
        report(1, vesseltype=30.0),
        report(2, vesseltype=0.0, draft=0.0),
    ]
    held_out = [
        report(mmsi=DEFAULT_MMSI + 4, vesseltype=80.0, draft=20.0, length=300.0)
    ]
    unlabelled = [
        report(
            mmsi=DEFAULT_MMSI + 9, vesseltype=None, draft=None, length=None, sog=None
        )
    ]
    cleaned = make_cleaned_df(spark, training + held_out + unlabelled)
    assert values(
        predict_kinds(cleaned, str(tmp_path / "kind")),
        "fold",
        "label",
        "predicted",
        by="mmsi",
    ) == [
        ("train", "fishing", "fishing"),
        ("test", "tanker", "fishing"),
        ("unlabelled", None, "fishing"),
    ]
    drafts = predict_drafts(cleaned, str(tmp_path / "draft"))
    assert values(drafts, "mean_draft", "predicted_draft", by="mmsi") == [
        (5, 5),
        (20, 5),
        (None, 5),
    ]
    assert values(
        predict_kinds(make_cleaned_df(spark, held_out), str(tmp_path / "none")),
        "predicted",
    ) == [None]


def test_labels_and_features_match_reference_sql(spark, awkward_dir):
    labels, shares = (
        connect_duckdb(awkward_dir).sql(build_statement(name))
        for name in ("vessel_labels", "daily_shares")
    )
    kinds = predictions.vessel_type_model(spark, awkward_dir)
    drafts = predictions.draft_model(spark, awkward_dir)
    assert_same_rows(
        kinds.join(drafts, "mmsi").select(*labels.columns), labels.to_arrow_table()
    )
    assert_same_rows(
        predictions.behaviour_clusters(spark, awkward_dir).drop("cluster_id"),
        shares.to_arrow_table(),
    )


def test_next_position_model_beats_stationary_baseline(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir)
        .sql(build_statement("next_positions"))
        .to_arrow_table()
    )
    predicted = predictions.next_position_model(spark, sample_dir).toArrow()
    assert_same_rows(predicted.select(range(6)), expected.select(range(6)))
    test = list(
        predicted.to_pandas()
        .merge(expected.to_pandas())
        .query("fold == 'test'")
        .itertuples()
    )
    median_error_km = median(
        reference_great_circle_km(
            row.next_lat, row.next_lon, row.predicted_lat, row.predicted_lon
        )
        for row in test
    )
    assert median_error_km <= 0.2 * median(
        reference_great_circle_km(row.next_lat, row.next_lon, row.lat, row.lon)
        for row in test
    )


def test_next_position_prediction_has_no_target_leakage(any_spark, tmp_path):
    def make_eastbound_reports(mmsi: int, last_lat: float) -> list[dict]:
        positions = [(0.0, 179.95), (0.0, 179.98), (last_lat, -179.99)]
        return [
            report(600 * i, mmsi=mmsi, lat=lat, lon=lon, sog=10.8)
            for i, (lat, lon) in enumerate(positions)
        ]

    tracks = make_tracks_df(
        any_spark,
        make_eastbound_reports(DEFAULT_MMSI, 0.0)
        + make_eastbound_reports(DEFAULT_MMSI + 4, 0.0)
        + make_eastbound_reports(DEFAULT_MMSI + 9, 0.02),
    )
    predicted = predict_next_positions(tracks, str(tmp_path / "model")).where(
        "fold = 'test' AND position_sequence = 2"
    )
    straight, turning = values(predicted, "predicted_lat", "predicted_lon")
    assert straight == turning == pytest.approx((0, -179.99), abs=1e-3)


def test_arrival_model_beats_nearest_harbour_and_median_time_baselines(
    spark, sample_dir
):
    port_calls = (
        connect_duckdb(sample_dir).sql(build_statement("next_calls")).to_arrow_table()
    )
    predicted = predictions.arrival_model(spark, sample_dir).toArrow()
    assert_same_rows(predicted.select(range(5)), port_calls.select(range(5)))
    joined = predicted.to_pandas().merge(
        port_calls.to_pandas(),
        on=["mmsi", "position_sequence"],
        suffixes=("", "_stated"),
    )
    test = joined[joined.fold == "test"]
    median_hours = joined[joined.fold == "train"].hours_to_arrival.median()
    accuracy, baseline_accuracy = (
        (test[f"{prefix}_harbour_id"] == test.harbour_id).mean()
        for prefix in ("predicted", "nearest")
    )
    mae, baseline_mae = (
        (test.hours_to_arrival - hours).abs().mean()
        for hours in (test.predicted_hours, median_hours)
    )
    assert accuracy >= baseline_accuracy + 0.08
    assert mae <= 0.9 * baseline_mae


def test_behaviour_clusters_are_compact_and_centroids_are_stored(
    spark, sample_dir, warehouse
):
    vessel_days = predictions.behaviour_clusters(
        spark, sample_dir, warehouse
    ).toPandas()
    shares = vessel_days.filter(like="_share").to_numpy()
    centroids = (
        warehouse["behaviour_centres"]
        .read()
        .orderBy("cluster_id")
        .toPandas()
        .filter(like="_share")
        .to_numpy()
    )
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(shares.sum(axis=1), 1)
    assert (squared_distances.argmin(axis=1) == vessel_days.cluster_id).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(vessel_days)), vessel_days.cluster_id].sum()
        <= 0.35 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


def make_voyage_reports(
    mmsi: int,
    waypoints: list[tuple[float, float]],
    steps: int = 10,
    seconds: int = 600,
    **overrides,
) -> list[dict]:
    """Create reports linearly interpolated between waypoints, with a stationary leg at each end."""
    positions = [
        position
        for a, b in zip(waypoints, waypoints[1:])
        for position in np.linspace(a, b, steps, endpoint=False).tolist()
    ]
    positions = [waypoints[0], *positions, waypoints[-1], waypoints[-1]]
    return [
        report(seconds * i, mmsi=mmsi, lat=lat, lon=lon, **overrides)
        for i, (lat, lon) in enumerate(positions)
    ]


def test_predicts_port_call_beyond_many_nearer_harbours(spark, tmp_path):
    nearer_harbours = [
        (harbour_id, "PASSED", 1.2, 10.0 + 0.02 * harbour_id)
        for harbour_id in range(25)
    ]
    harbours = make_df(
        spark, [*nearer_harbours, (99, "FAR", 1.0, 13.0)], TABLE_SCHEMAS["harbours"]
    )
    positions = [
        *((600 * step, 10.0 + 0.05 * step, 18.0) for step in range(10)),
        (36000, 13.0, 0.0),
        (36600, 13.0, 0.0),
    ]
    reports = [
        report(s, mmsi=DEFAULT_MMSI + vessel, lat=1.0, lon=lon, sog=sog)
        for vessel in range(10)
        for s, lon, sog in positions
    ]
    predicted = predict_arrivals(
        make_tracks_df(spark, reports), harbours, str(tmp_path / "model")
    )
    assert (
        values(predicted.where("fold = 'test'"), "harbour_id", "predicted_harbour_id")
        == [(99, 99)] * 20
    )


def test_atypical_course_and_speed_for_lane_get_highest_anomaly_scores(spark):
    eastbound = [(1.5, 1.2), (1.5, 1.5)]
    westbound = [(1.5, 1.5), (1.5, 1.2)]
    normal_speed = {"sog": 10.8}
    reports = [
        row
        for vessel in range(30)
        for row in make_voyage_reports(DEFAULT_MMSI + vessel, eastbound, **normal_speed)
    ]
    other_lane = [(9.5, 1.5), (9.5, 1.2)]
    reports += [
        row
        for vessel in range(30, 60)
        for row in make_voyage_reports(
            DEFAULT_MMSI + vessel, other_lane, cog=270.0, **normal_speed
        )
    ]
    reports += make_voyage_reports(
        DEFAULT_MMSI + 70, westbound, cog=270.0, **normal_speed
    ) + make_voyage_reports(DEFAULT_MMSI + 71, eastbound, seconds=200, sog=32.4)
    tracks = make_tracks_df(spark, reports).where(
        "movement_classification != 'anchored'"
    )
    assert tracks.where("has_potential_anomaly").isEmpty()

    legs = normality.bin_legs(tracks)
    top_legs = (
        normality.score_legs(legs, normality.fit_normal_movement(legs))
        .orderBy("anomaly_score")
        .tail(20)
    )
    assert {(leg.mmsi, leg.main_aspect) for leg in top_legs} == {
        (DEFAULT_MMSI + 70, "course"),
        (DEFAULT_MMSI + 71, "speed"),
    }


def test_every_leg_is_scored_and_injected_jumps_and_gaps_rank_near_top(
    spark, sample_dir
):
    reports = inputs.load_cleaned(spark, sample_dir).where("flag_reason IS NULL")
    step = F.row_number().over(Window.partitionBy("mmsi").orderBy("base_datetime"))
    # Inject anomalies at the 20th report: move it far south for some vessels, and add a 30-hour gap before it for others.
    anomaly_exprs = {
        "lat": F.expr(
            "cast(if(step = 20 AND mmsi % 8 = 0, greatest(lat - 9, -90), lat) AS decimal(10, 6))"
        ),
        "base_datetime": F.expr(
            "base_datetime + INTERVAL 30 HOURS * int(step >= 20 AND mmsi % 8 = 1)"
        ),
    }
    tracks = materialize(
        build_true_distance_tracks(
            reports.withColumn("step", step).withColumns(anomaly_exprs)
        ),
        "tracks",
    )
    legs = normality.bin_legs(tracks)
    scores = normality.score_legs(legs, normality.fit_normal_movement(legs)).toPandas()
    injected = scores.assign(rank=scores.anomaly_score.rank(pct=True)).query(
        "position_sequence == 20 and mmsi % 8 < 2"
    )
    assert len(scores) == tracks.where("position_sequence > 1").count()
    assert len(injected) >= 10
    assert injected["rank"].min() >= 0.97


def test_passages_are_assigned_to_routes_with_correct_lengths(any_spark):
    rng = Random(6)
    west = (1.0, 10.0)
    east = (1.0, 12.0)
    north = (2.0, 11.0)
    south = (0.0, 11.0)
    middle = (1.0, 11.0)
    lanes = {
        8: [west, (2.0, 10.5), middle, (0.0, 11.5), east],
        7: [west, (0.0, 10.5), middle, (2.0, 11.5), east],
        6: [west, north, east],
        4: [west, south, east],
        3: [east, north, west],
        2: [west, north, west],
        1: [west, (3.0, 7.5), (5.0, 5.0)],
    }
    reports = []
    for vessel_count, waypoints in lanes.items():
        for vessel in range(vessel_count):
            jittered = [
                (lat + rng.uniform(-0.02, 0.02), lon + rng.uniform(-0.02, 0.02))
                for lat, lon in waypoints
            ]
            reports += make_voyage_reports(
                DEFAULT_MMSI + 10 * vessel_count + vessel,
                jittered,
                steps=rng.choice([30, 40]),
                seconds=1200,
            )
    reports[20]["lat"] = 50.0
    passages = routes.find_passages(make_tracks_df(any_spark, reports))
    routes_by_count = {
        route.passage_count: route
        for route in routes.summarize_routes(routes.assign_routes(passages)).collect()
    }
    assert routes_by_count.keys() == lanes.keys()
    assert (
        routes_by_count[2].kind,
        routes_by_count[2].outcome,
        routes_by_count[1].outcome,
    ) == ("round_trip", "route", "lone_passage")
    for vessel_count, waypoints in lanes.items():
        path = json.loads(routes_by_count[vessel_count].path)["coordinates"]
        for (lon, lat), waypoint in zip(
            path[:: routes.PATH_SEGMENTS // (len(waypoints) - 1)],
            waypoints,
            strict=True,
        ):
            assert reference_great_circle_km(lat, lon, *waypoint) < 20
        assert routes_by_count[vessel_count].mean_km == pytest.approx(
            sum(reference_great_circle_km(*a, *b) for a, b in pairwise(waypoints)),
            rel=0.02,
        )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__ == predictions.__name__
    ],
)
def test_models_return_finite_values_on_edge_cases_and_no_rows_on_empty_input(
    spark, awkward_dir, empty_dir, name
):
    edge_case_df = QUERIES[name](spark, awkward_dir)
    empty_df = QUERIES[name](spark, empty_dir)
    numeric_values = edge_case_df.drop("mean_draft").toPandas().select_dtypes("number")
    assert len(numeric_values)
    assert np.isfinite(numeric_values).all(axis=None)
    assert empty_df.dtypes == edge_case_df.dtypes
    assert empty_df.isEmpty()
