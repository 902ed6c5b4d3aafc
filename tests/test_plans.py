"""Tests for builds, merges and lookups on warehouse tables, including recovery from mid-run failures."""

import json
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import DEFAULT_MMSI, at, make_df, report, values
from tests.comparison import assert_same_rows, connect_duckdb
from wakeline.cli import main
from wakeline.operators import lookups
from wakeline.operators.anomalies import EVENT_COLUMNS, AnomalyRules, flatten_details
from wakeline.operators.requests import answer_anomaly_requests
from wakeline.plans import serving, upkeep
from wakeline.plans.build import build_models
from wakeline.plans.ingest import RAW
from wakeline.plans.lookup_tables import POSITIONS, SUMMARIES
from wakeline.plans.merge import (
    Delivery,
    anomaly_changes,
    apply_delivery,
    merge_anomalies,
    merge_cleaned,
    merge_tracks,
)
from wakeline.plans.models import ANOMALIES, CLEANED, MART, MODELS, TRACKS, Settings
from wakeline.plans.runs import Outcome, Run, run_history, all_succeeded
from wakeline.queries import inputs
from wakeline.queries.anomalies import anomaly_mart
from wakeline.queries.builds import compact_warehouse
from wakeline.queries.reports import track_order
from wakeline.queries.statements import build_statement
from wakeline.schemas import REQUESTS_SCHEMA
from wakeline.sources.csv_files import HEADER
from wakeline.sources.scratch import materialize
from wakeline.sources.warehouse import Table, Warehouse

DAY = 86_400
FIRST_RUN = Run("2024-03-15T10:30:00+05:30")
SECOND_RUN = Run("2024-03-16T05:00:00Z")
FAILING_TRACKS_SETTINGS = Settings(
    distance=lambda *_: F.expr("if(lat IS NULL, 0D, raise_error('stopped midway'))")
)
HISTORICAL_REPORTS = [
    report(0),
    report(DAY - 100, cog=0.0),
    report(DAY + 100, cog=170.0, sog=70.0),
    report(2 * DAY, lon=21.0),
    *(report(second, mmsi=DEFAULT_MMSI + 1) for second in (0, DAY)),
    report(0, mmsi=DEFAULT_MMSI + 2, draft=None),
]


def build_test_warehouse(spark, reports) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse[RAW].replace(make_df(spark, reports))
    assert all_succeeded(build_models(warehouse, FIRST_RUN))
    return warehouse


def get_mart_anomaly_types(warehouse: Warehouse) -> list[str]:
    return values(warehouse.spark.table(warehouse[MART].qualified_name), "anomaly_type")


@pytest.fixture(scope="module")
def built(spark) -> Warehouse:
    return build_test_warehouse(spark, HISTORICAL_REPORTS)


def test_stored_rows_include_location_point_and_run_timestamp(built):
    started_at = datetime(2024, 3, 15, 5)
    assert set(values(built[CLEANED].read(), "processed_at")) == {started_at}
    assert set(values(built[MART].read(), "created_at")) == {started_at}
    track_rows = values(
        built[TRACKS].read(), "location_point", "track_processed_at", "run_timestamp"
    )
    assert track_rows[0] == ((20, 10), started_at, "2024-03-15 05:00:00 UTC")


def test_tracks_table_has_statistics_and_comment(spark, built):
    details = dict(
        spark.sql(f"DESC EXTENDED {built[TRACKS].catalog_table()}")
        .drop("comment")
        .collect()
    )
    assert details["Comment"] == MODELS[TRACKS].comment
    assert details["Statistics"].endswith(" 6 rows")


def test_vessel_can_have_summary_without_position(built):
    assert serving.summary(built, DEFAULT_MMSI + 2).count() == 1
    assert serving.position(built, DEFAULT_MMSI + 2).isEmpty()


@pytest.mark.parametrize(
    ("lookup", "table"),
    [(serving.summary, "summaries"), (serving.position, "positions")],
)
def test_single_vessel_lookup_does_not_scan_history(built, lookup, table):
    result_df = lookup(built, DEFAULT_MMSI)
    assert at(2 * DAY) in tuple(result_df.first())
    assert all(f"/{table}/" in path for path in result_df.inputFiles())


def test_anomaly_listing_includes_details_and_keeps_pagination_metadata_on_empty_page(
    built,
):
    (event,), *pagination = serving.anomalies(built, limit=1).first()
    assert (event.anomaly_type, event.details.diff, event.created_at) == (
        "cog_jump",
        170,
        FIRST_RUN.utc,
    )
    assert pagination == [1, 1, 1, 2]
    assert tuple(serving.anomalies(built, page=9).first()) == ([], 0, 50, 9, 2)


def test_many_first_page_requests_do_not_skew_partitions(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    requests = make_df(
        session,
        [
            {"request_id": request_id, "endpoint": "anomalies"}
            for request_id in range(4000)
        ],
        REQUESTS_SCHEMA,
    )
    responses = answer_anomaly_requests(
        requests, inputs.load_events(session, awkward_dir)
    )
    partition_sizes = values(responses.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 4000 * 50 > 3 * max(partition_sizes)


def test_trajectory_has_inclusive_bounds_and_may_be_empty(built):
    single_point_df = serving.trajectory(
        built, DEFAULT_MMSI, "2024-03-12T01:00:00.000+01:00", at(2 * DAY)
    )
    assert len(single_point_df.inputFiles()) == 1
    assert values(single_point_df, "center_lat", "center_lon", "zoom") == [(10, 21, 6)]
    geojson, *viewport = serving.trajectory(built, DEFAULT_MMSI + 9).first()
    assert (json.loads(geojson), viewport) == (
        {"type": "FeatureCollection", "features": []},
        [0, 0, 2],
    )


def test_pagination_returns_each_event_once_at_any_depth(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(lookups, "_MAX_TOP_EVENTS", 200)
    events = materialize(inputs.load_events(spark, awkward_dir), "events")
    expected = (
        flatten_details(events)
        .orderBy(*lookups.listing_order())
        .select(*EVENT_COLUMNS)
        .collect()
    )
    pages = [
        lookups.anomaly_page(events, limit=200, page=page + 1)
        for page in range(len(expected) // 200 + 2)
    ]
    assert len(pages) > 2
    assert [
        row for page in pages for row in values(page, *EVENT_COLUMNS, by="place")
    ] == expected


def test_mart_json_matches_non_null_event_details(spark, awkward_dir):
    def normalize_details(details: dict) -> list:
        return sorted((key, float(value)) for key, value in details.items())

    published = [
        (*row[:3], normalize_details(json.loads(row.details)))
        for row in anomaly_mart(spark, awkward_dir).collect()
    ]
    detected = [
        (
            *row[:3],
            normalize_details(
                {
                    key: value
                    for key, value in row.details.asDict().items()
                    if value is not None
                }
            ),
        )
        for row in inputs.load_events(spark, awkward_dir).collect()
    ]
    assert sorted(published) == sorted(detected)


def test_mart_refreshes_after_anomaly_rebuild_unless_check_fails(spark):
    warehouse = build_test_warehouse(spark, HISTORICAL_REPORTS)
    lenient_settings = Settings(rules=AnomalyRules(max_knots=80))
    failing_settings = replace(lenient_settings, accepted_values={"anomaly_type": []})
    step_results = build_models(
        warehouse, settings=failing_settings, models=[ANOMALIES]
    )
    assert not all_succeeded(step_results)
    assert step_results[-1] == Outcome(MART, "skipped")
    assert get_mart_anomaly_types(warehouse) == ["cog_jump", "high_speed"]
    build_models(warehouse, settings=lenient_settings, models=[ANOMALIES])
    assert get_mart_anomaly_types(warehouse) == ["cog_jump"]


def test_build_resumes_unfinished_steps_after_write_failure(spark):
    warehouse = build_test_warehouse(spark, HISTORICAL_REPORTS)
    warehouse[RAW].append(make_df(spark, [report(3 * DAY, sog=99.0)]), "more")
    with pytest.raises(PySparkException, match="stopped midway"):
        build_models(warehouse, SECOND_RUN, FAILING_TRACKS_SETTINGS)
    assert [warehouse[name].read().count() for name in (CLEANED, TRACKS, MART)] == [
        8,
        6,
        2,
    ]

    cleaned_version = warehouse[CLEANED].version()
    assert len(build_models(warehouse, SECOND_RUN)) == 12
    assert [warehouse[name].read().count() for name in (CLEANED, TRACKS, MART)] == [
        8,
        7,
        3,
    ]
    assert warehouse[CLEANED].version() == cleaned_version
    assert values(run_history(warehouse), "succeeded", by="ended_at") == [
        True,
        False,
        True,
    ]


def test_retried_delivery_matches_full_rebuild_and_is_idempotent(spark):
    mid_turn_report = report(DAY - 50, cog=85.0)
    duplicate_report = HISTORICAL_REPORTS[3]
    new_vessel_report = report(DAY, mmsi=DEFAULT_MMSI + 3)
    incoming_reports = [
        mid_turn_report,
        duplicate_report,
        new_vessel_report,
        report(mmsi=0),
    ]
    warehouse = build_test_warehouse(spark, HISTORICAL_REPORTS)
    delivery = Delivery("next", make_df(spark, incoming_reports))
    with pytest.raises(LookupError, match="cleaned table first"):
        merge_tracks(warehouse, delivery, SECOND_RUN)
    with pytest.raises(PySparkException, match="stopped midway"):
        apply_delivery(warehouse, delivery, SECOND_RUN, FAILING_TRACKS_SETTINGS)
    assert all_succeeded(apply_delivery(warehouse, delivery, SECOND_RUN))

    rebuilt = build_test_warehouse(spark, HISTORICAL_REPORTS + incoming_reports)
    audit_columns = (
        "processed_at",
        "track_processed_at",
        "run_timestamp",
        "created_at",
    )
    for name in (RAW, CLEANED, TRACKS, MART, POSITIONS):
        assert_same_rows(
            warehouse[name].read().drop(*audit_columns),
            rebuilt[name].read().drop(*audit_columns),
        )
    assert values(
        anomaly_changes(warehouse, "next"), "change_type", "anomaly_type"
    ) == [
        ("added", "duplicate_mmsi_timestamp"),
        ("retracted", "cog_jump"),
    ]
    unchanged_tracks = (
        warehouse[TRACKS]
        .read()
        .filter(F.col("track_processed_at") == FIRST_RUN.stamp())
    )
    assert values(unchanged_tracks, "mmsi", "position_sequence") == [
        (DEFAULT_MMSI + v, n) for v in (0, 1) for n in (1, 2)
    ]

    versions = [
        warehouse[name].version() for name in (RAW, *MODELS, SUMMARIES, POSITIONS)
    ]
    apply_delivery(warehouse, delivery)
    assert [
        warehouse[name].version() for name in (RAW, *MODELS, SUMMARIES, POSITIONS)
    ] == versions


def test_one_late_report_per_day_writes_only_changed_rows(spark, monkeypatch):
    history = [
        report(n * DAY / 4, mmsi=DEFAULT_MMSI + vessel, sog=70.0)
        for vessel in range(6)
        for n in range(20)
    ]
    late_reports = [report(day * DAY + 60, mmsi=DEFAULT_MMSI + day) for day in range(5)]
    warehouse = build_test_warehouse(spark, history)
    delivery = Delivery("late", make_df(spark, late_reports))
    original_folders = {name: warehouse[name].version().folders for name in MODELS}

    def fail_positions_patch(table, *args, original_patch=Table.patch, **kwargs):
        if table.warehouse is warehouse and table.name == POSITIONS:
            raise OSError("stopped midway")
        original_patch(table, *args, **kwargs)

    with monkeypatch.context() as patcher, pytest.raises(
        OSError, match="stopped midway"
    ):
        patcher.setattr(Table, "patch", fail_positions_patch)
        apply_delivery(warehouse, delivery, SECOND_RUN)
    apply_delivery(warehouse, delivery, SECOND_RUN)

    versions = {name: warehouse[name].version() for name in MODELS}
    assert {
        name: version.folders for name, version in versions.items()
    } == original_folders
    patches = (
        spark.read.schema(v.struct()).parquet(*v.patches[0].folders.values())
        for v in versions.values()
    )
    assert [patch.count() for patch in patches] == [5, 20 + 16 + 12 + 8 + 4, 0]
    latest_positions = (
        warehouse[POSITIONS]
        .read()
        .selectExpr("mmsi", "tail[0].position_sequence AS last")
    )
    assert values(latest_positions, "last", by="mmsi") == [*[21] * 5, 20]


def test_compaction_retains_only_live_rows(spark, awkward_dir, warehouse):
    expected = (
        connect_duckdb(awkward_dir)
        .sql(build_statement("compacted_tables"))
        .to_arrow_table()
    )
    assert_same_rows(
        compact_warehouse(spark, awkward_dir, warehouse).drop("file_count"), expected
    )
    versions = [table.version() for table in warehouse.tables()]
    assert upkeep.compact_tables(warehouse) == []
    assert [table.version() for table in warehouse.tables()] == versions
    assert len(get_mart_anomaly_types(warehouse)) == warehouse[ANOMALIES].read().count()
    assert spark.sql(f"SHOW TABLES IN {warehouse.namespace}").filter(
        "NOT isTemporary"
    ).count() == 2 * len(versions)


def test_compaction_does_not_publish_mart_blocked_by_failed_check(spark, warehouse):
    warehouse[RAW].replace(make_df(spark, HISTORICAL_REPORTS))
    build_models(
        warehouse,
        settings=Settings(accepted_values={"anomaly_type": []}),
        models=[CLEANED, ANOMALIES, MART],
    )
    upkeep.compact_tables(warehouse)
    assert [
        spark.catalog.tableExists(warehouse[name].qualified_name)
        for name in (RAW, MART)
    ] == [True, False]


def test_anomaly_changes_list_every_copy_of_heavily_duplicated_report(
    spark, monkeypatch
):
    monkeypatch.setattr("wakeline.plans.merge._COPIES_AT_ONCE", 7)
    warehouse = build_test_warehouse(spark, HISTORICAL_REPORTS)
    delivery = Delivery("flood", make_df(spark, [HISTORICAL_REPORTS[2]] * 30))
    merge_cleaned(warehouse, delivery, SECOND_RUN)
    merge_anomalies(warehouse, delivery, SECOND_RUN)
    changes = values(anomaly_changes(warehouse, "flood"), "change_type", "anomaly_type")
    assert changes == [
        ("added", "duplicate_mmsi_timestamp"),
        *[("added", "high_speed")] * 30,
    ]


def test_delivery_included_in_rebuild_is_not_merged_again(spark, warehouse):
    delivery = Delivery("only", make_df(spark, HISTORICAL_REPORTS))
    warehouse[RAW].append(delivery.reports, delivery.delivery_id)
    build_models(warehouse)
    apply_delivery(warehouse, delivery)
    assert warehouse[CLEANED].read().count() == len(HISTORICAL_REPORTS)


def test_exported_rows_are_globally_sorted_in_filename_order(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    track_order(session, awkward_dir, str(tmp_path / "sorted"))
    files = sorted(tmp_path.glob("sorted/*.parquet"))
    rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    keys = [(row["mmsi"], row["report_no"], row["base_datetime"]) for row in rows]
    assert len(files) > 1
    assert keys == sorted(keys) == sorted(keys, key=lambda key: (key[0], key[2]))


def test_cli_builds_exports_and_queries_warehouse(spark, tmp_path, capsys):
    record = f"{DEFAULT_MMSI},2024-03-10T00:00:00Z,10,20,70,90,90,Test Ship,IMO1234567,T1,70,0,100,20,5,70,A"
    (tmp_path / "in.csv").write_text(f"{HEADER}\n{record}\n")
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--namespace",
        "from_command_line",
    ]

    assert main(["daily", *warehouse_args, str(tmp_path / "in.csv")]) == 0
    assert (
        main(
            [
                "daily",
                *warehouse_args,
                str(tmp_path / "missing.csv"),
                "--accept",
                "anomaly_type",
                "cog_jump",
            ]
        )
        == 1
    )
    assert (
        main(["export-maps", *warehouse_args, "--features", str(tmp_path / "features")])
        == 0
    )
    assert "skipped  raw" in capsys.readouterr().out

    main(["summary", *warehouse_args, "--mmsi", str(DEFAULT_MMSI)])
    main(["anomalies", *warehouse_args, "--since", "2024-03-10"])
    summary, page = map(json.loads, capsys.readouterr().out.splitlines())
    assert (
        summary["vessel_name"],
        page["data"][0]["details"]["sog"],
        page["total"],
    ) == ("test ship", 70, 1)
    with pytest.raises(SystemExit, match="2"):
        main(["position", *warehouse_args, "--mmsi", "123"])

    for command in ("publish", "compact"):
        assert main([command, *warehouse_args[:-1], command]) == 0
        assert (
            spark.table(f"{command}.mart").count()
            == spark.table(f"{command}.raw").count()
            == 1
        )
