"""Sketch estimates stay within their error bounds when compared with exact results."""

import math
from collections import Counter
from datetime import date

import pytest

from tests.builders import values
from tests.comparison import connect_duckdb
from wakeline.operators.sketches import (
    LEG_METRICS,
    daily_vessel_sketches,
    estimate_vessels,
    find_heavy_hitters,
)
from wakeline.queries import inputs
from wakeline.queries.places import approx_distinct_vessels
from wakeline.queries.reports import approx_heavy_reporters
from wakeline.queries.statements import build_statement
from wakeline.queries.tracks import approx_leg_quantiles


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_vessel_estimates_are_within_tolerance_and_report_counts_are_exact(
    spark, data_dir
):
    exact = connect_duckdb(data_dir).sql(build_statement("distinct_vessels"))
    estimates = approx_distinct_vessels(spark, data_dir)
    expected = [
        (*row[:4], pytest.approx(row[4], rel=0.05, abs=1))
        for row in sorted(exact.fetchall())
    ]
    assert values(estimates, *estimates.columns) == expected


def test_daily_sketches_merge_over_date_range(spark):
    reports = spark.range(150_000).selectExpr(
        "id % 50000 + id DIV 50000 * 25000 AS mmsi",
        "TIMESTAMP_NTZ '2024-03-01' + INTERVAL 1 DAY * (id DIV 50000) AS base_datetime",
        "1 AS lat",
        "2 AS lon",
    )
    estimates = estimate_vessels(
        daily_vessel_sketches(reports), date(2024, 3, 2), date(2024, 3, 3)
    )
    assert values(estimates, "report_count", "vessel_estimate") == [
        (100_000, pytest.approx(75_000, rel=0.03))
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    tracks = (
        connect_duckdb(data_dir)
        .sql(build_statement("vessel_tracks"))
        .df()
        .fillna({"vessel_type": 0})
    )
    sorted_values = {
        (vessel_type, metric): sorted(group[metric].dropna())
        for vessel_type, group in tracks.groupby("vessel_type")
        for metric in LEG_METRICS
    }
    estimates = approx_leg_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * sum(map(bool, sorted_values.values()))
    for vessel_type, metric, pct, count, estimate in estimates:
        exact = sorted_values[vessel_type, metric]
        min_rank = max(math.floor((pct - 0.5) * count / 100), 1)
        max_rank = min(math.ceil((pct + 0.5) * count / 100), count)
        assert count == len(exact)
        assert min(
            max(estimate, exact[min_rank - 1]), exact[max_rank - 1]
        ) == pytest.approx(estimate)


def assert_heavy_reporters_within_bounds(raw, heavy_hitters):
    exact = Counter(raw.select("mmsi").dropna().toArrow()["mmsi"].to_pylist())
    total = exact.total()
    estimates = {row.mmsi: row for row in heavy_hitters.collect()}
    assert {
        mmsi for mmsi, count in exact.items() if count > 0.002 * total
    } <= estimates.keys()
    for mmsi, estimate, total_rows in estimates.values():
        assert total_rows == total
        assert exact[mmsi] >= 0.001 * total >= abs(estimate - exact[mmsi])


def test_finds_all_heavy_reporters(spark, data_dir):
    assert_heavy_reporters_within_bounds(
        inputs.load_raw(spark, data_dir), approx_heavy_reporters(spark, data_dir)
    )


def test_finds_heavy_reporters_when_cardinality_exceeds_sketch_capacity(spark):
    raw = spark.range(600_000, numPartitions=3).selectExpr(
        "if(id % 10 = 0, bigint(sqrt(id / 50)), 1000 + id) AS mmsi"
    )
    assert_heavy_reporters_within_bounds(raw, find_heavy_hitters(raw))
