"""Test query boundary conditions on small synthetic datasets against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest
from pytest import approx

from tests.builders import DEFAULT_MMSI, at, report, values, write_data_folder
from wakeline.queries.catalog import QUERIES
from wakeline.sources.csv_files import HEADER

MINUTE, HOUR, DAY = 60, 3600, 86_400
A, B, C, D = range(DEFAULT_MMSI, DEFAULT_MMSI + 4)
FIRST_DAY = date(2024, 3, 10)

# Mercator and great-circle distances for 0.1 degrees of longitude at the equator.
MAP_KM, TRUE_KM = 11.131949, 11.119493


def make_position_report(minutes: float, lon: float, mmsi: int = A, **fields) -> dict:
    return report(minutes * MINUTE, mmsi=mmsi, lat=0.0, lon=lon, **fields)


def make_request(request_id: int, endpoint: str, **fields) -> dict:
    return {
        "request_id": request_id,
        "requested_at": at(0),
        "endpoint": endpoint,
        **fields,
    }


def make_rectangle(west: float, east: float) -> list[dict]:
    return [
        {"lon": lon, "lat": lat}
        for lon, lat in ((west, -1), (east, -1), (east, 1), (west, 1), (west, -1))
    ]


# A stops for exactly 30 minutes, sails two legs, stops for one second less than the minimum stop duration,
# and resumes reporting after a four-day gap.
VOYAGE_INPUTS = {
    "ais_reports": [
        *(
            make_position_report(0, 10.0),
            make_position_report(30, 10.0),
            make_position_report(60, 10.1),
            make_position_report(90, 10.2),
            make_position_report(120 - 1 / 60, 10.2),
        ),
        *(make_position_report(6000, 10.2), make_position_report(6030, 10.3)),
        *(
            make_position_report(0, 180.0, B, vesseltype=30.0),
            make_position_report(24 * 60, 180.0, B, vesseltype=30.0),
            make_position_report(25 * 60, 0.0, B),
        ),
        make_position_report(0, 20.0, C, draft=None),
    ],
    "sea_areas": [
        (1, "Outer", "district", make_rectangle(10.05, 11)),
        (2, "Inner", "slow_zone", make_rectangle(10.05, 10.15)),
    ],
}
VOYAGE_RESULTS = {
    "vessel_stops: mmsi started_at stop_hours leg_count": [
        (A, at(0), 0.5, 1),
        (B, at(0), 24, 1),
    ],
    "voyage_segments: first_sequence leg_count started_at distance_km": [
        (3, 2, at(30 * MINUTE), approx(2 * MAP_KM)),
        (7, 1, at(100 * HOUR), approx(MAP_KM)),
    ],
    "reporting_gaps: mmsi gap_start gap_end distance_km": [
        (A, at(2 * HOUR - 1), at(100 * HOUR), 0)
    ],
    "nearest_vessels: mmsi place neighbour_mmsi distance_km": [
        (A, 1, B, approx(1698 * TRUE_KM))
    ],
    "latest_position: mmsi position_timestamp": [(A, at(100.5 * HOUR)), (B, at(DAY))],
    "fleet_snapshots: mmsi snapshot_time position_timestamp": [
        *(
            (A, at(hour * HOUR), at(min(hour * HOUR, 2 * HOUR - 1)))
            for hour in range(26)
        ),
        *((A, at(hour * HOUR), at(100.5 * HOUR)) for hour in range(101, 125)),
        *((B, at(hour * HOUR), at(DAY if hour >= 24 else 0)) for hour in range(49)),
    ],
    "vessel_daily_activity: mmsi activity_date position_count anchored_hours moving_hours": [
        (A, FIRST_DAY, 5, approx(1 - 1 / HOUR), 1),
        (A, date(2024, 3, 14), 1, 0, 0.5),
        (B, FIRST_DAY, 1, 0, 0),
        (B, date(2024, 3, 11), 1, 24, 0),
    ],
    "fleet_movement_totals: vessel_type movement_classification position_count vessel_count": [
        *(("30", "all", 2, 1), ("30", "anchored", 1, 1), ("30", "initial", 1, 1)),
        *(
            ("70", "all", 6, 1),
            ("70", "anchored", 2, 1),
            ("70", "initial", 1, 1),
            ("70", "normal_transit", 3, 1),
        ),
        *(
            ("all", "all", 8, 2),
            ("all", "anchored", 3, 2),
            ("all", "initial", 2, 2),
            ("all", "normal_transit", 3, 1),
        ),
    ],
    "track_coverage: mmsi flagged_rows gap_dropped_rows track_rows position_state": [
        (A, 0, 1, 6, "current"),
        (B, 1, 0, 2, "stale"),
        (C, 1, 0, 0, "missing"),
    ],
    "area_visits: area_id first_sequence position_count": [
        (1, 3, 3),
        (1, 7, 1),
        (2, 3, 1),
    ],
    "traffic_density_tiles: zoom tile_x tile_y position_count": [
        *((2, 2, 2, 6), (2, 3, 2, 2), (6, 33, 32, 6), (6, 63, 32, 2)),
        *((10, 540, 512, 3), (10, 541, 512, 3), (10, 1023, 512, 2)),
    ],
}

DATE_LINE_INPUTS = {
    "ais_reports": [
        make_position_report(0, 179.95),
        make_position_report(60, -179.95, sog=None),
    ]
}
DATE_LINE_RESULTS = {
    "great_circle_legs: report_no speed_kph": [(1, None), (2, approx(TRUE_KM))],
    "vessel_tracks_great_circle: position_sequence movement_classification class_changed": [
        (1, "initial", False),
        (2, "normal_transit", True),
    ],
    "map_preview_layers: point_no center_lon popup": [
        (
            1,
            0,
            "<b>time</b>: 2024-03-10T00:00:00<br><b>sog</b>: 0.00<br><b>cog</b>: 90.00",
        ),
        (
            2,
            0,
            "<b>time</b>: 2024-03-10T01:00:00<br><b>sog</b>: None<br><b>cog</b>: 90.00",
        ),
    ],
}

# Harbours 1 and 2 have the same coordinates. A reaches harbour 3 in one hour; B takes two and arrives as A departs.
PORT_INPUTS = {
    "harbours": [
        (2, "Twin", 0.0, 10.0),
        (1, "West", 0.0, 10.0),
        (3, "East", 0.0, 10.5),
    ],
    "ais_reports": [
        *(
            make_position_report(0, 10.0),
            make_position_report(60, 10.0),
            make_position_report(120, 10.5),
            make_position_report(180, 10.5),
        ),
        *(
            make_position_report(30, 10.044, B),
            make_position_report(60, 10.044, B),
            make_position_report(180, 10.5, B),
            make_position_report(240, 10.5, B),
        ),
        *(
            make_position_report(0, 10.046, C),
            make_position_report(60, 10.046, C),
            make_position_report(120, 10.5, C),
        ),
    ],
}
PORT_RESULTS = {
    "harbour_calls: mmsi call_no harbour_id": [
        (A, 1, 1),
        (A, 2, 3),
        (B, 1, 1),
        (B, 2, 3),
    ],
    "harbour_flows: from_harbour_id to_harbour_id passage_count median_hours": [
        (1, 3, 2, 1.5)
    ],
    "harbour_occupancy: harbour_id vessel_count vessel_hours peak_calls": [
        (1, 2, 1.5, 2),
        (3, 2, 2, 2),
    ],
}

# A and B have a closing speed of 20 knots, and A's report is six minutes older than B's.
# C follows B, and D is stationary between A and B.
HEAD_ON_INPUTS = {
    "ais_reports": [
        *(
            make_position_report(0, 179.95, sog=10.0),
            make_position_report(6, -179.95, B, sog=10.0, cog=270.0),
        ),
        *(
            make_position_report(6, -179.8, C, sog=10.0, cog=270.0),
            make_position_report(6, 180.0, D),
        ),
    ]
}
HEAD_ON_RESULTS = {
    "collision_risks: mmsi_a mmsi_b relative_kph closest_km minutes_to_closest": [
        (
            A,
            B,
            approx(37.04),
            approx(0, abs=1e-9),
            approx(60 * (TRUE_KM - 1.852) / 37.04),
        )
    ]
}

# A's events: two at minute 5, one exactly 30 minutes later, and one just over 30 minutes after that.
ALERT_INPUTS = {
    "ais_reports": [
        *(
            make_position_report(0, 10.0, cog=360.0),
            make_position_report(5, 10.0, cog=91.0, sog=102.3),
            *[make_position_report(35, 10.0)] * 2,
            make_position_report(65.5, 10.0, sog=61.0),
        ),
        *(
            make_position_report(0, 20.0, B, sog=61.0, draft=None),
            make_position_report(9, 20.0, B, sog=60.0, ingested_at=at(69 * MINUTE + 1)),
        ),
        make_position_report(0, 20.0, 7),
    ],
    "api_requests": [
        make_request(1, "anomalies", since_text="soon", page_limit=0),
        make_request(2, "anomalies", since_text=""),
        make_request(3, "Anomalies", page_limit=0),
        make_request(
            4,
            "anomalies",
            since_text="2024-03-10T01:05:00+01:00",
            page_limit=3,
            page_no=2,
            max_points=0,
        ),
        make_request(5, "anomalies", mmsi=B, page_no=2),
        make_request(6, "summary", mmsi=B, since_text="soon"),
        make_request(7, "position", mmsi=C),
        make_request(8, "position"),
    ],
}
ALERT_RESULTS = {
    "anomaly_episodes: mmsi started_at event_count anomaly_types": [
        (A, at(5 * MINUTE), 3, "cog_jump,duplicate_mmsi_timestamp,high_speed"),
        (A, at(65.5 * MINUTE), 1, "high_speed"),
        (B, at(0), 1, "high_speed"),
    ],
    "vessel_anomaly_ranking: place mmsi event_count events_per_report": [
        (1, A, 4, 0.8),
        (2, B, 1, 0.5),
    ],
    "anomaly_positions: mmsi tracked_at": [
        *[(A, at(5 * MINUTE))] * 3,
        (A, at(65.5 * MINUTE)),
        (B, None),
    ],
    "anomaly_rule_agreement: mmsi both_rows flag_only_rows rule_only_rows neither_rows": [
        (A, 2, 0, 0, 1),
        (B, 0, 0, 0, 1),
    ],
    "anomaly_threshold_sweep: within_minutes threshold event_count placeholder_events": [
        *((0, 30, 4, 1), (0, 40, 4, 1), (0, 50, 4, 1), (0, 60, 3, 1), (0, 80, 1, 1)),
        *(
            (1, 45, 0, 0),
            (1, 90, 0, 0),
            (1, 135, 0, 0),
            (5, 45, 1, 1),
            (5, 90, 1, 1),
            (5, 135, 0, 0),
        ),
        *((15, 45, 1, 1), (15, 90, 1, 1), (15, 135, 0, 0)),
    ],
    "duplicate_patterns: mmsi record_count unique_positions": [(A, 2, 1)],
    "feed_quality_daily: raw_rows rejected_rows missing_field_rows duplicate_rows unflagged_rows late_rows": [
        (8, 1, 1, 2, 4, 1)
    ],
    "validate_requests: request_id status": list(
        enumerate([422, 400, 404, 200, 200, 200, 200, 422], 1)
    ),
    "anomaly_count: request_id total page_count": [(4, 4, 1), (5, 1, 0)],
    "answer_anomaly_requests: request_id place anomaly_type": [(4, 4, "high_speed")],
    "answer_vessel_lookups: request_id status last_seen": [
        (6, 200, at(9 * MINUTE)),
        (7, 404, None),
        (8, 422, None),
    ],
}

# Reports cover: out of order, a position jump, exactly one hour late, one hour and one second late, and early.
STREAMING_INPUTS = {
    "ais_reports": [
        make_position_report(4, 10.0, cog=181.0),
        make_position_report(0, 10.0, ingested_at=at(HOUR)),
        make_position_report(30, 11.5, cog=181.0),
        make_position_report(2, 10.0, cog=135.0, ingested_at=at(62 * MINUTE + 1)),
        make_position_report(40, 10.1, vesselname="RENAMED", ingested_at=at(0)),
    ],
    "ais_delivery": [
        make_position_report(39, 10.0, vesselname="OLDER"),
        make_position_report(0, 10.0, B),
    ],
    "ais_csv_lines": [
        ("a.csv", n, text)
        for n, text in enumerate([HEADER, f"{A},NA", "  ", "\t", HEADER], 1)
    ],
}
STREAMING_RESULTS = {
    "stream_clean_reports: base_datetime arrival": [
        (at(minute * MINUTE), arrival)
        for minute, arrival in (
            (0, "timely"),
            (2, "late"),
            (4, "timely"),
            (30, "timely"),
            (40, "early"),
        )
    ],
    "stream_cog_jumps: position_timestamp diff": [(at(4 * MINUTE), 91)],
    "stream_outlier_filter: position_timestamp": [at(0), at(4 * MINUTE)],
    "stream_vessel_summary: vessel_name report_count": [("renamed", 5)],
    "stream_traffic_windows: cell_lon window_start report_count": [
        *(
            (10, at(-30 * MINUTE), 2),
            (10, at(0), 2),
            (11, at(0), 1),
            (11, at(30 * MINUTE), 1),
        ),
    ],
    "stream_csv_ingest: file_name mmsi basedatetime": [("a.csv", A, None)],
    "quarantined_lines: line_text": ["\t", HEADER],
    "upsert_vessel_summary: mmsi vessel_name outcome": [
        (A, "renamed", "unchanged"),
        (B, "test ship", "inserted"),
    ],
    "vessel_identity_history: version_no valid_to report_count": [
        (1, at(40 * MINUTE), 4),
        (2, None, 1),
    ],
}

SCENARIOS = (
    (STREAMING_INPUTS, STREAMING_RESULTS),
    (VOYAGE_INPUTS, VOYAGE_RESULTS),
    (DATE_LINE_INPUTS, DATE_LINE_RESULTS),
    (PORT_INPUTS, PORT_RESULTS),
    (HEAD_ON_INPUTS, HEAD_ON_RESULTS),
    (ALERT_INPUTS, ALERT_RESULTS),
)
EXPECTED = {case: rows for _, results in SCENARIOS for case, rows in results.items()}
TABLES = {case: tables for tables, results in SCENARIOS for case in results}


def run_case(fixture, case: str):
    (query_name, columns), spark = case.split(": "), fixture("spark")
    data_dir = write_data_folder(
        fixture("tmp_path_factory").mktemp(query_name), **TABLES[case]
    )
    return lambda: values(QUERIES[query_name](spark, data_dir), *columns.split())


@pytest.mark.runs_ahead(job=run_case)
@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.partition(":")[0])
def test_query_matches_hand_computed_result(outcome, case):
    assert outcome == EXPECTED[case]
