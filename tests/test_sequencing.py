"""Skewed keys are split across tasks without changing results, and non-skewed keys need only one shuffle."""

import io
import re
from contextlib import redirect_stdout
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import DEFAULT_MMSI, make_df, report, values
from tests.comparison import assert_same_rows
from wakeline.operators.cleaning import clean_reports, number_reports, typed_reports
from wakeline.operators.outliers import positions_of, reachable_positions
from wakeline.operators.sequencing import (
    BLOCK,
    TASK,
    Sequencer,
    BlockSequencer,
    WindowSequencer,
    chain_per_vessel,
)
from wakeline.operators.skew import (
    MAX_SHARE_SETTING,
    MIN_ROWS_SETTING,
    measure_skew,
    ensure_skew_metadata,
)
from wakeline.operators.tracks import build_tracks
from wakeline.queries.catalog import QUERIES


def apply_sequencer_operations(df: DataFrame, sequencer: Sequencer) -> DataFrame:
    numbered = sequencer.number(df, ["time", F.asc_nulls_last("label")], "place")
    counted = sequencer.count_peers(numbered, ["time"], "peers")
    lagged = sequencer.look_back(
        counted,
        "place",
        3,
        lambda part, w: part.withColumn("lag", F.lag("time", 3).over(w)),
    )
    return sequencer.accumulate(lagged, "place", sums=["time"], latest=["label"]).drop(
        BLOCK, TASK
    )


@pytest.mark.parametrize("task_rows", [1, 40, 10_000])
def test_block_sequencer_matches_window_sequencer(spark, task_rows):
    rng = Random(task_rows)
    rows = [
        (
            rng.choice([1, 1, 1, 2]),
            rng.randrange(200),
            rng.choice([None] * 20 + ["a", "b"]),
        )
        for _ in range(500)
    ]
    df = make_df(
        spark,
        [*rows, *[(1, 77, None)] * 200, (3, 0, None)],
        "key long, time long, label string",
    )
    expected = apply_sequencer_operations(df, WindowSequencer("key"))
    assert_same_rows(
        apply_sequencer_operations(df, BlockSequencer("key", task_rows, 7)).select(
            expected.columns
        ),
        expected,
    )


@pytest.fixture(scope="module")
def eager_spark(spark):
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, "100")
    session.conf.set(MAX_SHARE_SETTING, "0.125")
    return session


def make_skewed_reports(spark, seconds_expr: str) -> DataFrame:
    """Build reports, a third from one vessel, with time offsets given by a SQL expression over ``id``."""
    template = {name: F.lit(value) for name, value in report().items()}
    return spark.range(24_000, numPartitions=8).withColumns(
        template
        | {
            "mmsi": F.expr(f"{DEFAULT_MMSI} + if(id % 3 = 0, 0, 1 + id % 500)"),
            "basedatetime": F.expr(
                f"string(TIMESTAMP_NTZ '2024-03-01' + INTERVAL 1 SECOND * ({seconds_expr}))"
            ),
        }
    )


def test_only_keys_above_skew_thresholds_are_heavy(spark, eager_spark):
    assert measure_skew(make_skewed_reports(eager_spark, "id"), "mmsi").heavy_keys == [
        DEFAULT_MMSI
    ]
    assert measure_skew(make_skewed_reports(spark, "id"), "mmsi").heavy_keys == []


def test_skew_metadata_is_not_persisted(eager_spark, warehouse):
    warehouse["reports"].replace(
        ensure_skew_metadata(make_skewed_reports(eager_spark, "id"))
    )
    assert not warehouse["reports"].read().schema["mmsi"].metadata


@pytest.mark.parametrize(
    ("time", "operators"),
    [
        ("id", [clean_reports, build_tracks]),
        ("id", [typed_reports, positions_of, reachable_positions]),
        ("0", [typed_reports, number_reports]),
    ],
)
def test_skewed_key_is_split_across_partitions(eager_spark, time, operators):
    result = chain_per_vessel(
        make_skewed_reports(eager_spark, time), *operators
    ).withColumn("task", F.spark_partition_id())
    rows_per_task = values(
        result.filter(f"mmsi = {DEFAULT_MMSI}").groupBy("task").count(), "count"
    )
    assert sum(rows_per_task) == 8000
    assert max(rows_per_task) <= 24_000 / 8


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "track_running_metrics",
        "voyage_segments",
        "vessel_identity_history",
        "fleet_snapshots",
    ],
)
def test_non_skewed_input_uses_one_pruned_scan_and_one_shuffle(spark, sample_dir, name):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert nodes.count("Scan") == nodes.count("Exchange") == 1
    assert not [node for node in nodes if "Python" in node or "Arrow" in node]
    assert "GreaterThanOrEqual(mmsi,100000000)" in plan
    assert "transceiverclass" not in plan
