import math
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import DEFAULT_MMSI, at, make_cleaned_df, make_df, report, values
from wakeline.functions.times import (
    is_valid_timestamp,
    format_iso_timestamp,
    ceil_time_bucket,
    parse_time,
    floor_time_bucket,
    to_utc,
)
from wakeline.operators.checks import (
    AcceptedValues,
    NotNull,
    count_violations,
    find_invalid_values,
)
from wakeline.operators.cleaning import (
    clean_reports,
    deduplicate_reports,
    rejection_reason,
)

VALID_TIMESTAMPS = {
    "2020-01-01T05:30:00+05:30": datetime(2020, 1, 1),
    "2020-01-01 00:00:00-00:30": datetime(2020, 1, 1, 0, 30),
    " 2024-03-10T02:30:00.25Z ": datetime(2024, 3, 10, 2, 30, 0, 250_000),
    "2024-03-01T00:00:00+18:00": datetime(2024, 2, 29, 6),
    "2024-02-29": datetime(2024, 2, 29),
    "1582-10-10": datetime(1582, 10, 10),
}
INVALID_TIMESTAMPS = [
    "",
    "2023-02-29",
    "0000-01-01",
    "2024-03-01T24:00:00",
    "2024-03-01T10:00",
    "2024-03-01t10:00:00",
    "2024-03-01T10:00:00.1234567",
    "2024-03-01T10:00:00+18:01",
    "2024-03-01Z",
    "2024-03-01\n",
    "\t2024-03-01",
]


def test_spark_and_python_timestamp_parsing_are_consistent(any_spark):
    timestamps_df = make_df(
        any_spark,
        [(text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]],
        "text string",
    )
    assert (
        dict(
            timestamps_df.filter(is_valid_timestamp("text"))
            .select("text", to_utc("text"))
            .collect()
        )
        == VALID_TIMESTAMPS
    )
    assert {text: parse_time(text) for text in VALID_TIMESTAMPS} == VALID_TIMESTAMPS
    assert parse_time(
        datetime(2020, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2020, 1, 1)
    for text in INVALID_TIMESTAMPS:
        with pytest.raises(ValueError):
            parse_time(text)


def test_time_formatting_and_bucketing_handle_pre_epoch_and_dst_gap(any_spark):
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59, 500_000),),
        (datetime(2024, 3, 10, 2),),
    ]
    result_df = make_df(any_spark, timestamps, "t timestamp_ntz").select(
        format_iso_timestamp("t"),
        floor_time_bucket("t", 3600),
        ceil_time_bucket("t", 3600),
    )
    assert result_df.collect() == [
        ("1969-12-31T23:59:59.500000", -1, 0),
        ("2024-03-10T02:00:00", 475010, 475010),
    ]


def test_validation_accepts_boundary_values_and_reports_first_failure(spark):
    cases = [
        ({"mmsi": 99_999_999}, "bad_mmsi"),
        ({"mmsi": 100_000_000}, None),
        ({"mmsi": 999_999_999}, None),
        ({"mmsi": 1_000_000_000, "lat": None}, "bad_mmsi"),
        ({"mmsi": None, "basedatetime": None}, "missing_mmsi"),
        ({"basedatetime": None}, "missing_time"),
        ({"basedatetime": "soon", "lat": 91.0}, "bad_time"),
        ({"lat": math.nan, "lon": 181.0}, "missing_position"),
        ({"lat": 90.0, "lon": -180.0}, None),
        ({"lat": 90.0000001}, "bad_position"),
    ]
    raw_df = make_df(
        spark, [report(index, **fields) for index, (fields, _) in enumerate(cases)]
    )
    assert values(
        raw_df.withColumn("reason", rejection_reason()), "reason", by="ingested_at"
    ) == [reason for _, reason in cases]
    assert clean_reports(raw_df).count() == 3


def test_flags_are_combined_and_computed_from_raw_values(any_spark):
    reports = [
        report(0, lat=0.0, lon=0.0, draft=None),
        report(0, lat=-0.0, lon=0.0, draft=math.nan),
        *[report(1), report(1), report(1, lon=20.0000001)],
        report(2, vesselname="  ", imo="IMO123", cargo=0.0, sog=None),
        *[report(3), report(3, basedatetime=at(3).isoformat() + "Z")],
    ]
    assert values(
        make_cleaned_df(any_spark, reports),
        "flag_reason",
        "duplicate_count",
        by="base_datetime",
    ) == [
        *[("zero_position,missing_non_critical,exact_duplicate", 2)] * 2,
        *[("same_time_diff_position", 3)] * 3,
        *[(None, 1)] * 3,
    ]


@pytest.mark.parametrize(
    ("raw_name", "name", "cases"),
    [
        ("heading", "heading", {2.5: 2, 3.5: 4, 511.0: 511, 1e12: None}),
        (
            "sog",
            "sog",
            {
                1.005: Decimal("1.01"),
                -1.005: Decimal("-1.01"),
                1023.0: None,
                math.inf: None,
            },
        ),
        ("cargo", "cargo", {0.0: None, 0.5: None, 1.5: 2}),
        ("vesselname", "vessel_name", {" ÉLAN ": "élan", "\tA ": "\ta ", "  ": None}),
        ("callsign", "call_sign", {" ab1 ": "AB1", "": None}),
        (
            "imo",
            "imo",
            {
                " IMO1234567": "IMO1234567",
                "imo1234567": None,
                "IMO1234567\n": None,
                "IMO١234567": None,
            },
        ),
    ],
)
def test_fields_are_cast_and_normalised(spark, raw_name, name, cases):
    cleaned_df = make_cleaned_df(
        spark, [report(index, **{raw_name: value}) for index, value in enumerate(cases)]
    )
    assert values(cleaned_df, name, by="base_datetime") == list(cases.values())


@pytest.mark.parametrize(
    ("fields", "message"),
    [({"draft": 100.0}, "does not fit"), ({"basedatetime": "?"}, "Unread")],
)
def test_strict_mode_raises_on_overflow_or_unparseable_timestamp(
    spark, fields, message
):
    with pytest.raises(SparkRuntimeException, match=message):
        clean_reports(make_df(spark, [report(**fields)]), strict=True).collect()


def test_strict_mode_does_not_raise_on_missing_values_or_already_rejected_reports(
    spark,
):
    raw_df = make_df(
        spark,
        [
            report(draft=math.nan),
            report(mmsi=0, basedatetime="?"),
            report(lat=91.0, draft=100.0),
        ],
    )
    assert values(clean_reports(raw_df, strict=True), "mmsi", "draft") == [
        (DEFAULT_MMSI, None)
    ]


def test_deduplication_prefers_nonzero_positions_and_sorts_nulls_last(spark):
    reports = [
        report(0, lat=0.0, lon=0.0),
        report(0, sog=None),
        report(0, sog=9.0),
        report(1, lat=0.0, lon=0.0),
    ]
    deduplicated_df = deduplicate_reports(make_cleaned_df(spark, reports))
    assert values(deduplicated_df, "lat", "sog", "copy_count", by="base_datetime") == [
        (10, 9, 3),
        (0, 0, 1),
    ]


def test_data_quality_checks_detect_violations(spark):
    df = make_df(
        spark,
        [(1.0, "A"), (math.nan, "a"), (None, None), (2.0, "a"), (3.0, "")],
        "x double, code string",
    )
    counts_df = count_violations(
        df, [NotNull("x"), NotNull("code"), AcceptedValues("code", ["A"])]
    )
    assert [(row.total_rows, row.offending_rows) for row in counts_df.collect()] == [
        (5, 2),
        (5, 1),
        (5, 3),
    ]
    assert values(
        find_invalid_values(df, {"code": ["A"]}), "bad_value", "row_count"
    ) == [("", 1), ("a", 2)]
