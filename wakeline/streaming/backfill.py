"""Backfill the streaming jobs' tables by replaying historical data as a stream."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.skew import get_shuffle_partitions
from wakeline.session import clone_session
from wakeline.sources.csv_files import restore_files
from wakeline.sources.warehouse import Warehouse
from wakeline.streaming.feed import Feed
from wakeline.streaming.intake import ingest_csv
from wakeline.streaming.runner import Job, run

_BATCH_ROWS_PER_TASK = 500_000
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def _split_into_batches(
    df: DataFrame, sort_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split stored rows into up to ``num_batches`` consecutive ``sort_key`` ranges with similar distinct key counts."""
    fractions = [index / num_batches for index in range(1, num_batches + 1)]
    bounds = (
        df.select(sort_key.alias("value"))
        .distinct()
        .agg(F.percentile_approx("value", fractions).alias("ends"))
    )
    key_type = bounds.schema["ends"].dataType.elementType
    bound_strings = (
        bounds.selectExpr("cast(array_distinct(ends) AS array<string>)").first()[0]
        or []
    )
    predicates = [
        sort_key <= F.lit(bound).cast(key_type) for bound in bound_strings[:-1]
    ]
    return [
        df.filter(~previous & current)
        for previous, current in pairwise([F.lit(False), *predicates, F.lit(True)])
    ]


def _build_replay_session(spark: SparkSession, max_partitions: int) -> SparkSession:
    """Clone the caller's session for a replay, capping shuffle partitions at ``max_partitions`` for small inputs.

    Streaming queries cannot coalesce small partitions at runtime, and commit every partition's state on each batch.
    """
    return clone_session(
        spark,
        {
            _PARTITIONS_SETTING: min(
                int(spark.conf.get(_PARTITIONS_SETTING)), max_partitions
            )
        },
    )


def _create_landing_folder(warehouse: Warehouse, name: str) -> str:
    folder = warehouse.location / name
    if folder.exists():
        raise FileExistsError(
            f"{folder.path} holds an earlier replay, whose rows would be counted again"
        )
    return folder.path


def replay_reports(
    reports: DataFrame, warehouse: Warehouse, jobs: Sequence[Job], min_batches: int = 2
) -> None:
    """Replay raw reports through the jobs in ingestion order, then close the feed.

    The jobs stop after each batch. An entire batch may be held in state, so larger inputs use more batches.
    """
    spark = warehouse.spark
    landing_path = _create_landing_folder(warehouse, "replayed_reports")
    num_tasks = math.ceil(reports.count() / _BATCH_ROWS_PER_TASK)
    feed = Feed(
        _build_replay_session(
            spark, max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        landing_path,
    )
    batches = _split_into_batches(
        reports,
        F.col("ingested_at"),
        max(min_batches, math.ceil(num_tasks / get_shuffle_partitions(spark))),
    )
    for batch in batches:
        feed.land(batch)
        if batch is batches[-1]:
            feed.close()
        run([writer for job in jobs for writer in job(feed.stream(), warehouse)])


def replay_files(
    archive: DataFrame, warehouse: Warehouse, num_batches: int = 3
) -> None:
    """Restore archived CSV files to a landing folder in batches, running ingestion to completion after each."""
    landing_path = _create_landing_folder(warehouse, "replayed_files")
    for batch in _split_into_batches(archive, F.hash("file_name"), num_batches):
        restore_files(batch, landing_path)
        run(ingest_csv(landing_path, warehouse))
