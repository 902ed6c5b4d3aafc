"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from wakeline.sources.files import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to the system temp folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local_mode(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def _get_scratch_folder(spark: SparkSession) -> str:
    if scoped_folder := _scope_folder.get():
        return scoped_folder
    shared_folder = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        _application_folders[key] = (
            StoragePath(spark, shared_folder)
            .absolute()
            .folder_until_exit("wakeline")
            .path
        )
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when the application or the enclosing :func:`scratch_scope` ends."""
    return f"{_get_scratch_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Use for steps that persist their output."""
    with StoragePath(spark, _get_scratch_folder(spark)).temporary_folder(
        "step"
    ) as folder:
        token = _scope_folder.set(folder.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back, so it is computed only once.

    This truncates the lineage without tying the result to an executor. It also gives Spark the actual
    size, so a join broadcasts the table only if it is under ``autoBroadcastJoinThreshold`` and
    otherwise uses a shuffle whose skewed partitions adaptive query execution can split.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_aggregate(
    df: DataFrame, prefix: str, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Return the result of :func:`materialize` and one aggregate over it, such as a count used to stop a loop."""
    materialized = materialize(df, prefix)
    return materialized, materialized.agg(aggregate).first()[0]
