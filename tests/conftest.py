from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_folder
from tests.builders import write_data_folder
from wakeline.operators.skew import MAX_SHARE_SETTING, MIN_ROWS_SETTING
from wakeline.session import build_session
from wakeline.sources.warehouse import Warehouse

# Settings that must not affect results: nearly every vessel is treated as a skewed key, Arrow batches
# are tiny, and the session time zone observes daylight saving time.
STRESS_TEST_CONFIG = {
    MIN_ROWS_SETTING: "2",
    MAX_SHARE_SETTING: "0.1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        # Hundreds of tiny queries run faster without the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # File creation dominates the runtime on tiny inputs, so keep the file count low.
        "spark.default.parallelism": "3",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def hostile_spark(spark) -> SparkSession:
    session = spark.newSession()
    for name, value in STRESS_TEST_CONFIG.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "hostile_spark"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture(scope="session", autouse=True)
def jobs_ahead(request) -> Iterator[dict[str, Future]]:
    """Run the jobs of tests marked ``runs_ahead`` in background threads, since one small query leaves most cores idle.

    The marker's ``job`` takes a fixture lookup function and the test's parameters, and returns the callable to submit.
    """
    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        for mark in item.iter_markers("runs_ahead"):
            try:
                futures[item.nodeid] = pool.submit(
                    mark.kwargs["job"](request.getfixturevalue, **item.callspec.params)
                )
            except pytest.skip.Exception as exc:
                futures[item.nodeid] = pool.submit(pytest.skip, exc.msg)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, jobs_ahead):
    """Wait for this test's ``runs_ahead`` job and return its result."""
    return jobs_ahead[request.node.nodeid].result()


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=lambda item: item.get_closest_marker("runs_ahead") is not None)
