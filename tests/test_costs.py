"""Tests for the shuffle, sort and storage costs that determine how well jobs scale."""

from collections.abc import Callable
from contextlib import suppress
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.builders import DEFAULT_MMSI, at, make_df, report, values
from tests.comparison import assert_same_rows, connect_duckdb
from wakeline.learning import vessels
from wakeline.operators import matching, proximity
from wakeline.operators.cleaning import clean_reports, typed_reports
from wakeline.operators.identity import identity_history
from wakeline.operators.lookups import newest_reports
from wakeline.operators.skew import (
    MAX_SHARE_SETTING,
    MIN_ROWS_SETTING,
    SORT_ROWS_SETTING,
    measure_skew,
)
from wakeline.operators.tracks import build_tracks
from wakeline.plans import lookup_tables, merge
from wakeline.plans.build import build_models
from wakeline.plans.ingest import RAW
from wakeline.plans.lookup_tables import POSITIONS, SUMMARIES
from wakeline.plans.models import ANOMALIES, CLEANED, TRACKS
from wakeline.plans.runs import Run
from wakeline.queries import inputs
from wakeline.queries.catalog import QUERIES
from wakeline.queries.statements import build_statement
from wakeline.session import clone_session
from wakeline.sources.scratch import materialize
from wakeline.sources.warehouse import Warehouse


def find_plan_operators(df: DataFrame, operator_name: str) -> list[str]:
    """Return the physical plan lines matching an operator, in reverse execution order."""
    return [
        line
        for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
        if f"- {operator_name}" in line
    ]


def test_small_nearest_point_search_is_exact_without_materializing_or_shuffling_pairs(
    spark, monkeypatch
):
    schema = "id long, lat double, lon double"
    origins = make_df(
        spark,
        [
            *((n, n * 7.0 % 180 - 90, n * 37.0 % 360 - 180) for n in range(60)),
            (60, None, 0),
        ],
        schema,
    )
    colocated_points = make_df(
        spark,
        [(n, n // 2 * 9.0 - 90, n // 2 * 45.0 % 360 - 180) for n in range(40)],
        schema,
    )
    direct_df = proximity.nearest_points(
        origins, colocated_points, ["id"], 3, "near.id"
    )
    assert direct_df.inputFiles() == []
    assert [
        "REPARTITION" in exchange
        for exchange in find_plan_operators(direct_df, "Exchange")
    ] == [True]
    monkeypatch.setattr(proximity, "_MAX_SHARED_POINTS", 39)
    grid_df = proximity.nearest_points(origins, colocated_points, ["id"], 3, "near.id")
    assert grid_df.inputFiles()
    assert_same_rows(direct_df, grid_df)


@pytest.fixture
def written(warehouse, monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame written to each warehouse table."""
    captured = {}
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, *args, **kwargs):
        if path.startswith(warehouse.location.path):
            captured[path.split("/")[-3]] = writer._df
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return captured


def test_small_loads_are_compacted_without_shuffle(spark, warehouse, written):
    table = warehouse["numbers"]
    for load in range(3):
        table.append(spark.range(4 * load, 4 * load + 4), f"load {load}")
    table.compact()
    assert find_plan_operators(written["numbers"], "Exchange") == []
    assert (values(table.read(), "id"), len(table.read().inputFiles())) == (
        list(range(12)),
        1,
    )


def test_writing_anomalies_does_not_recompute_detection(spark, warehouse, written):
    warehouse[RAW].replace(make_df(spark, [report(0), report(60, sog=70.0)]))
    build_models(warehouse, models=[CLEANED, ANOMALIES])
    assert find_plan_operators(written[ANOMALIES], "Window") == []
    assert values(warehouse[ANOMALIES].read(), "anomaly_type") == ["high_speed"]


def make_materialize_spy(session: SparkSession, materialized: dict[str, DataFrame]):
    """Wrap ``materialize`` to record the given session's DataFrames, keyed by purpose."""

    def materialize_spy(df: DataFrame, purpose: str) -> DataFrame:
        if df.sparkSession is session:
            materialized[purpose] = df
        return materialize(df, purpose)

    return materialize_spy


def test_delivery_too_large_to_broadcast_does_not_shuffle_existing_rows(
    spark, monkeypatch
):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"})
    materialized = {}
    warehouse = Warehouse.temporary(session)
    warehouse[RAW].replace(make_df(session, [report(second) for second in range(3000)]))
    build_models(warehouse, models=[CLEANED])
    monkeypatch.setattr(
        merge, "materialize", make_materialize_spy(session, materialized)
    )
    delivery = merge.Delivery(
        "next", make_df(session, [report(second) for second in range(2999, 9000)])
    )
    merge.merge_cleaned(warehouse, delivery, Run())
    assert find_plan_operators(materialized["repeated"], "Exchange") == []
    counts = warehouse[CLEANED].read().groupBy("duplicate_count").count()
    assert values(counts, "duplicate_count", "count") == [(1, 8999), (2, 2)]
    assert all(
        path.endswith(".zstd.parquet")
        for path in warehouse[CLEANED].read().inputFiles()
    )


def test_lookup_tables_sort_history_in_small_input_splits(spark, warehouse, written):
    warehouse[RAW].replace(make_df(spark, [report(0), report(60)]))
    build_models(warehouse, models=[CLEANED, TRACKS])
    for name, timestamp_column in (
        (SUMMARIES, "base_datetime"),
        (POSITIONS, "position_timestamp"),
    ):
        assert written[name].sparkSession.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ) == str(8 << 20)
        assert values(warehouse[name].read(), timestamp_column) == [at(60)]


@pytest.mark.parametrize("name", ["area_visits", "vessel_identity_history"])
def test_sort_partitions_scale_with_row_count_using_single_shuffle(
    spark, awkward_dir, name
):
    row_count = inputs.load_raw(spark, awkward_dir).count()
    session = clone_session(
        spark,
        {MIN_ROWS_SETTING: 2, MAX_SHARE_SETTING: 1, SORT_ROWS_SETTING: row_count // 11},
    )
    result_df = QUERIES[name](session, awkward_dir)
    assert len(find_plan_operators(result_df, "Exchange")) == 1
    assert result_df.rdd.getNumPartitions() == 12
    assert_same_rows(
        result_df,
        connect_duckdb(awkward_dir).sql(build_statement(name)).to_arrow_table(),
    )


def test_profiles_find_latest_vessel_type_without_sorting_all_reports(
    spark, monkeypatch
):
    session, materialized = spark.newSession(), {}
    monkeypatch.setattr(
        vessels, "materialize", make_materialize_spy(session, materialized)
    )
    type_changes = [
        report(0, vesseltype=80.0),
        report(9, vesseltype=52.0, lat=11.0),
        report(9),
        report(20, vesseltype=0.0),
    ]
    other_reports = [
        report(mmsi=DEFAULT_MMSI + 1),
        report(mmsi=DEFAULT_MMSI + 2, vesseltype=None),
    ]
    profiles = vessels.vessel_profiles(
        typed_reports(make_df(session, [*type_changes, *other_reports]))
    )
    assert find_plan_operators(materialized["vessel-figures"], "Sort") == []
    assert values(profiles, "vessel_type", by="mmsi") == [52, 70, None]


def test_build_computes_and_writes_each_large_table_with_single_shuffle(
    spark, awkward_dir, warehouse, written
):
    raw = inputs.load_raw(spark, awkward_dir)
    warehouse[RAW].replace(raw)
    build_models(warehouse, models=[CLEANED, TRACKS])
    assert len(find_plan_operators(written[CLEANED], "Sort")) == 1
    for name, expected in (
        (CLEANED, clean_reports(raw)),
        (TRACKS, build_tracks(clean_reports(raw))),
    ):
        assert len(find_plan_operators(written[name], "Exchange")) == 1
        assert_same_rows(warehouse[name].read().select(expected.columns), expected)


def test_long_history_does_not_write_one_file_per_task_per_day(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    warehouse = Warehouse.temporary(session)
    daily_reports = [
        report(day * 86_400, mmsi=DEFAULT_MMSI + vessel)
        for day in range(63)
        for vessel in range(8)
    ]
    warehouse[RAW].replace(make_df(session, daily_reports))
    build_models(warehouse, models=[CLEANED, TRACKS])
    assert warehouse[TRACKS].read().count() == len(daily_reports)
    assert len(warehouse[TRACKS].read().inputFiles()) < 63 + 8


def test_summaries_rank_only_reports_at_latest_timestamp_per_vessel(
    spark, warehouse, monkeypatch
):
    ranked_row_counts = []

    def newest_reports_spy(reports: DataFrame) -> DataFrame:
        if not reports.isStreaming and set(reports.inputFiles()) & cleaned_files:
            ranked_row_counts.append(reports.count())
        return newest_reports(reports)

    warehouse[RAW].replace(
        make_df(
            spark,
            [
                *map(report, range(50)),
                report(49, lat=11.0),
                report(3, mmsi=DEFAULT_MMSI + 1),
            ],
        )
    )
    build_models(warehouse, models=[CLEANED])
    cleaned_files = set(warehouse[CLEANED].read().inputFiles())
    monkeypatch.setattr(lookup_tables, "newest_reports", newest_reports_spy)
    lookup_tables.rebuild_lookups(warehouse, CLEANED)
    assert ranked_row_counts == [3]
    assert values(warehouse[SUMMARIES].read(), "base_datetime", "lat", by="mmsi") == [
        (at(49), 11),
        (at(3), 10),
    ]


@pytest.mark.parametrize("words", [1, 1024])
def test_semi_join_matches_native_join_regardless_of_prefilter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(matching, "_SIEVE_WORDS", words)
    duplicated_rows = [(n % 400 - 200, "ab"[n % 2]) for n in range(800)]
    df = make_df(spark, [*duplicated_rows, (None, "a"), (3, None)], "n long, s string")
    keys = make_df(
        spark,
        [*((n, "a") for n in range(-150, 150, 3)), (0, "a"), (None, "a"), (3, None)],
        "n int, s string",
    )
    assert_same_rows(matching.semi_join(df, keys), df.join(keys, keys.columns, "semi"))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its Spark jobs write."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(120_000)
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    shuffle_records = 0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # A busy session can evict skipped stages from the status store at any time. They write no shuffle records.
        with suppress(Py4JJavaError):
            shuffle_records += (
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )
    return shuffle_records


@pytest.fixture
def long_history(spark) -> tuple[Warehouse, merge.Delivery]:
    """Return a warehouse built from 3,000 reports and a delivery that duplicates one, with auto-broadcast disabled."""
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    warehouse = Warehouse.temporary(session)
    warehouse[RAW].replace(
        make_df(session, [report(20 * step) for step in range(3000)])
    )
    build_models(warehouse, models=[CLEANED, ANOMALIES])
    return warehouse, merge.Delivery(
        "next", make_df(session, [report(2000), report(60_000, sog=70.0)])
    )


def test_merge_anomalies_shuffles_only_reports_near_delivery(spark, long_history):
    warehouse, delivery = long_history
    merge.merge_cleaned(warehouse, delivery, Run())
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: merge.merge_anomalies(warehouse, delivery, Run())
        )
        < 500
    )
    assert values(merge.anomaly_changes(warehouse, "next"), "position_timestamp") == [
        at(2000),
        at(60_000),
    ]


def max_rows_per_file(df: DataFrame) -> int:
    return max(values(df.groupBy("_metadata.file_path").count(), "count"))


def make_speeding_reports(spark: SparkSession, start_second: int = 0) -> DataFrame:
    """Create 1,200 same-day reports that each produce a track row and an anomaly event."""
    return make_df(
        spark,
        [
            report(start_second + n, mmsi=DEFAULT_MMSI + n % 120, sog=70.0)
            for n in range(1200)
        ],
    )


def test_build_scales_sort_and_write_tasks_with_row_count(spark):
    warehouse = Warehouse.temporary(
        clone_session(spark, {MIN_ROWS_SETTING: 2, SORT_ROWS_SETTING: 100})
    )
    warehouse[RAW].replace(make_speeding_reports(warehouse.spark))
    build_models(warehouse)
    for name in (CLEANED, TRACKS, ANOMALIES):
        assert warehouse[name].read().count() == 1200
        assert max_rows_per_file(warehouse[name].read()) <= 130


def test_patches_and_compaction_scale_tasks_with_row_count(spark):
    warehouse = Warehouse.temporary(clone_session(spark, {SORT_ROWS_SETTING: 100}))
    warehouse[RAW].replace(make_speeding_reports(warehouse.spark))
    build_models(warehouse, models=[CLEANED])
    merge.merge_cleaned(
        warehouse,
        merge.Delivery("next", make_speeding_reports(warehouse.spark, 1200)),
        Run(),
    )
    (patch,) = warehouse[CLEANED].version().patches
    assert max_rows_per_file(spark.read.parquet(*patch.folders.values())) <= 130
    warehouse[CLEANED].compact()
    assert warehouse[CLEANED].read().count() == 2400
    assert max_rows_per_file(warehouse[CLEANED].read()) <= 130


def test_growing_hot_key_gets_more_blocks_and_tasks_instead_of_larger_ones(spark):
    session = clone_session(spark, {MIN_ROWS_SETTING: 2, SORT_ROWS_SETTING: 25})
    for size in (200, 400):
        other_reports = [
            report(mmsi=DEFAULT_MMSI + 1 + vessel) for vessel in range(9 * size)
        ]
        hot_key_reports = [
            report(n, vesselname={0: "OLD", 130: "NEW"}.get(n)) for n in range(size)
        ]
        reports = typed_reports(make_df(session, hot_key_reports + other_reports))
        skew = measure_skew(reports, "mmsi")
        assert (skew.heavy_keys, skew.task_rows, skew.heavy_tasks >= size / 25) == (
            [DEFAULT_MMSI],
            100,
            True,
        )
    history = identity_history(reports).filter(f"mmsi = {DEFAULT_MMSI}")
    assert values(history, "version_no", "vessel_name", "report_count") == [
        (1, "old", 130),
        (2, "new", 270),
    ]


def test_duplicate_keys_above_broadcast_threshold_do_not_shuffle_history(
    spark, long_history
):
    warehouse, delivery = long_history
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: merge.merge_cleaned(warehouse, delivery, Run())
        )
        < 500
    )
    counts = warehouse[CLEANED].read().groupBy("duplicate_count").count()
    assert values(counts, "duplicate_count", "count") == [(1, 3000), (2, 2)]


def test_vessel_type_changes_above_broadcast_threshold_do_not_sort_all_reports(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    profiles = []
    reports = typed_reports(
        make_df(session, [*map(report, range(3000)), report(3000, vesseltype=52.0)])
    )
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: profiles.extend(vessels.vessel_profiles(reports).collect())
        )
        < 500
    )
    assert [profile.vessel_type for profile in profiles] == [52]
