"""Generate a small dataset full of edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import math
from pathlib import Path
from random import Random

from tests.builders import DEFAULT_MMSI, at, report, write_data_folder
from wakeline.schemas import RAW_COLUMNS
from wakeline.sources.csv_files import HEADER

NAN, INF = math.nan, math.inf

# Pairs of harbours: on the equator, across the antimeridian, and near the pole.
SHIPPING_LANES = [
    ((0.01, 9.95), (-0.02, 10.1)),
    ((52.0, 179.9995), (52.05, -179.85)),
    ((89.9, 0.0), (89.93, 120.0)),
]
GAP_SECONDS = [
    0,
    0.000001,
    1,
    60,
    300,
    301,
    600,
    1800,
    7200,
    7201,
    21600,
    86400,
    86401,
    259200,
    259201,
]
EDGE_CASE_VALUES = {
    "mmsi": [None, 0, 99_999_999, 100_000_000, 999_999_999, 1_000_000_000],
    "basedatetime": [
        None,
        "",
        "2024-02-30",
        "2024-03-10T24:00:00",
        "2024-03-10",
        "1969-12-31T23:59:59.5",
        "2024-3-10",
    ],
    "lat": [
        None,
        NAN,
        INF,
        90.0,
        -90.0,
        90.0000001,
        85.05,
        0.0,
        -0.0,
        0.0000004,
        1.0000005,
    ],
    "lon": [None, NAN, -INF, 180.0, -180.0, 180.0000001, 0.0, -0.0, -1.0000005],
    "sog": [None, NAN, INF, 60.0, 60.004, 60.005, 102.3, 999.995, 1023.0, -1.005],
    "cog": [None, NAN, 0.0, 360.0, -203.8, 180.01, 999.0],
    "heading": [None, NAN, 511.0, 2.5, 3.5, 1e12],
    "vesselname": [
        None,
        "",
        "  ",
        ' Éa, "B" \\ ',
        "\tTAB ",
        "\U0001f6a2",
        "￮",
        "X" * 3000,
    ],
    "imo": [None, "IMO0000000", " IMO7654321 ", "imo7654321", "IMO123", "IMO7654321\n"],
    "callsign": [None, " ", " shared ", "IMO7654321"],
    "vesseltype": [None, NAN, 0.0, 30.5, -1.0],
    "status": [None, 16.0, -1.0],
    "draft": [None, NAN, 0.0, 99.994, 99.995],
    "cargo": [None, 0.0, 0.5],
    "transceiverclass": [None, " B ", "a", " "],
}
EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    "\t",
    " \t ",
    HEADER,
    "211000001",
    'NA,N/A,null,NaN,<NA>,#N/A N/A,-1.#IND,None,"NULL", NA ,,,,,,,""',
    ' 211000001 , 2024-03-10 , 1e1 ,.5,5.,+3,-0.0,"a, ""b"" \\",c"d, "e"',
    "211000001,t,1,2,3,4,5,n,i,c,6,7,8,9,10,11,A,",
    '211000001,t,1,2,3,4,5,"never closed,i,c,6,7,8,9,10,11,A',
    '211000001,t,1,2,3,4,5,n,i,c,6,7,8,9,10,11,"A',
    *(
        f"{mmsi},t,1,2"
        for mmsi in (
            "9223372036854775807",
            "9223372036854775808",
            "1.5",
            "-7",
            "#1",
            " ",
        )
    ),
    *(
        f"211000001,t,{lat}"
        for lat in ("Infinity", "1d", "0x10", "1.2.3", " ", "1 2", '"1.5"')
    ),
]
ENDPOINTS = [
    "summary",
    "position",
    "positions",
    "map_preview",
    "anomalies",
    "anomalies",
    "Summary",
]
FILE_NAMES = ["plain.csv", "PLAIN.csv", "_hidden.csv", "a b+c%20*[1]~:é/=.csv.gz", ""]


def _format_random_timestamp(rng: Random, seconds: float) -> str:
    naive_iso = at(seconds).isoformat()
    variants = [
        naive_iso + "Z",
        f" {naive_iso.replace('T', ' ')} ",
        at(seconds + 19800).isoformat() + "+05:30",
    ]
    return (
        rng.choice([*variants, at(seconds - 1800).isoformat() + "-00:30"])
        if rng.random() < 0.15
        else naive_iso
    )


def _generate_round_trip_reports(
    rng: Random, vessel_index: int, count: int
) -> list[dict]:
    """Generate reports for a vessel making round trips along a shipping lane, stopping at each end."""
    (lat0, lon0), (lat1, lon1) = SHIPPING_LANES[vessel_index % len(SHIPPING_LANES)]
    seconds, rows = 0.0, []
    for _ in range(count):
        seconds += (
            rng.choice(GAP_SECONDS)
            if rng.random() < 0.06
            else rng.choice([120, 300, 600])
        )
        lane_fraction = min(1.0, max(0.0, 0.5 + math.sin(seconds / 4000)))
        lon = (
            lon0
            + lane_fraction * ((lon1 - lon0 + 180) % 360 - 180)
            + rng.uniform(-3e-4, 3e-4)
        )
        valid_report = report(
            seconds,
            mmsi=DEFAULT_MMSI + vessel_index,
            basedatetime=_format_random_timestamp(rng, seconds),
            lat=round(lat0 + lane_fraction * (lat1 - lat0), 7),
            lon=round((lon + 180) % 360 - 180, 7),
            sog=rng.choice([0.0, 4.5, 12.0, 35.0]),
            cog=rng.choice([10.0, 10.0, 10.0, 100.0, 200.0]),
            imo=f"IMO{1000000 + vessel_index // 2}",
            callsign=f"TEST{vessel_index}",
            ingested_at=at(
                seconds + rng.choice([0, 60, 60, 900, 900, 3599, 3600, 3601, -1, 90000])
            ),
        )
        for _ in range(rng.choices([1, 2, 3], [30, 2, 1])[0]):
            edge_case_fields = rng.sample(
                sorted(EDGE_CASE_VALUES), rng.choices([0, 1, 2], [12, 3, 1])[0]
            )
            rows.append(
                valid_report
                | {
                    name: rng.choice(EDGE_CASE_VALUES[name])
                    for name in edge_case_fields
                }
            )
    return rows


def _to_csv_line(row: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row[name] for name in RAW_COLUMNS)
    return buffer.getvalue().replace("\n", "")


def _generate_request(rng: Random, request_id: int, reports: list[dict]) -> dict:
    def sample_time_bound() -> str | None:
        return rng.choice(
            [
                None,
                None,
                rng.choice(reports)["basedatetime"],
                _format_random_timestamp(rng, rng.randrange(900_000)),
            ]
        )

    return {
        "request_id": request_id,
        "requested_at": at(0),
        "endpoint": rng.choice(ENDPOINTS),
        "mmsi": rng.choice(
            [
                None,
                DEFAULT_MMSI,
                DEFAULT_MMSI,
                DEFAULT_MMSI + 99,
                *(rng.choice(reports)["mmsi"] for _ in range(2)),
            ]
        ),
        "start_text": sample_time_bound(),
        "end_text": sample_time_bound(),
        "since_text": sample_time_bound(),
        "max_points": rng.choice([None, 0, 1, 2, 7, 50, 10_000, 10_001]),
        "page_limit": rng.choice([None, None, 0, 1, 7, 500, 501]),
        "page_no": rng.choice([None, None, 0, 1, 2, 3, 2**31 - 1]),
    }


def _make_polygon_ring(*vertices: tuple) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in (*vertices, *vertices[:1])]


def write_edge_case_folder(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    reports = [
        row
        for vessel_index, count in enumerate([700, 300, *[90] * 9, 2, 1])
        for row in _generate_round_trip_reports(rng, vessel_index, count)
    ]
    reports += [report(9000, sog=70.0)] * 150
    reports += [
        report(9100 + second, lat=zero, lon=0.0)
        for second in (0, 1)
        for zero in (0.0, -0.0)
    ]
    reports += [
        report(600 * step, mmsi=DEFAULT_MMSI + 50, draft=None) for step in range(3)
    ]
    rng.shuffle(reports)
    existing_reports = reports[150:]
    incoming_reports = reports[:200] + _generate_round_trip_reports(rng, 20, 30)
    lines = [*EDGE_CASE_CSV_LINES, *map(_to_csv_line, reports[:600])]
    files = {
        name: [HEADER, *lines[index :: len(FILE_NAMES)]]
        for index, name in enumerate(FILE_NAMES)
    }
    files["header_only.csv"] = [HEADER]
    harbour_coords = [end for lane in SHIPPING_LANES for end in lane] + [
        SHIPPING_LANES[0][0],
        (5.0, 5.0),
    ]
    return write_data_folder(
        folder,
        ais_reports=existing_reports,
        ais_delivery=incoming_reports,
        ais_csv_lines=[
            (name, line_no, line)
            for name, file_lines in files.items()
            for line_no, line in enumerate(file_lines, 1)
        ],
        api_requests=[
            _generate_request(rng, request_id, reports) for request_id in range(400)
        ],
        harbours=[
            (index, rng.choice(["Twin", None]), *coords)
            for index, coords in enumerate(harbour_coords)
        ],
        sea_areas=[
            (
                1,
                "Notch",
                "district",
                _make_polygon_ring(
                    (9.9, -0.1), (10.2, -0.1), (10.2, 0.1), (10.03, -0.053), (9.9, 0.1)
                ),
            ),
            (
                2,
                "Bow tie",
                None,
                _make_polygon_ring(
                    (9.91, -0.031), (10.13, 0.021), (10.13, -0.031), (9.91, 0.021)
                ),
            ),
            (
                3,
                "North",
                "district",
                _make_polygon_ring(
                    (-179.9, 51.3), (179.95, 51.3), (179.95, 89.921), (-179.9, 89.921)
                ),
            ),
            (
                4,
                "Holed",
                "slow_zone",
                _make_polygon_ring((9.0, -1.0), (11.0, -1.0), (None, 1.0), (9.0, 1.0)),
            ),
            (5, "Line", "slow_zone", _make_polygon_ring((9.0, -1.1), (11.0, 1.3))),
            (6, "Nothing", "slow_zone", []),
        ],
    )
