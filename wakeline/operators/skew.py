"""Data skew detection: find heavy keys, which have more rows than a single task should process.

Skew statistics are cached in the key column's metadata, so a chain of operators computes them only
once. They affect load balancing, never results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A key is heavy if it exceeds both this fraction of all rows and this row count. The fraction defaults to
# one shuffle partition's share, capped so that a block stays within the per-task sort limit.
MAX_SHARE_SETTING = "spark.wakeline.skew.maxShare"
MIN_ROWS_SETTING = "spark.wakeline.skew.minRows"
DEFAULT_MIN_ROWS = 30_000

# Approximate maximum number of rows to sort per task.
SORT_ROWS_SETTING = "spark.wakeline.sortRows"
DEFAULT_SORT_ROWS = 250_000

# Heavy keys are split into blocks of about task_rows / BLOCKS_PER_TASK rows.
BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class SkewStats:
    """The keys with more than ``task_rows`` rows, and the number of tasks to distribute them across.

    ``light_tasks`` is the result of :func:`estimate_sort_partitions` for the remaining keys. ``in_ranges``
    is true once they have been range-partitioned by :func:`repartition_light_keys_by_range`.
    """

    heavy_keys: list
    task_rows: int
    heavy_tasks: int
    has_light_keys: bool = True
    light_tasks: int | None = None
    in_ranges: bool = False


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _get_max_sort_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Estimate the partitions needed to sort ``row_count`` rows in bounded memory; None if one per core suffices.

    Adaptive query execution sizes partitions by compressed bytes, far below the memory used by chained sorts.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions_per_core = math.ceil(row_count / cores / _get_max_sort_rows(spark))
    return partitions_per_core * cores if partitions_per_core > 1 else None


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Hash-partition by ``keys``, using ``num_partitions`` from :func:`estimate_sort_partitions` if set."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def repartition_by_range(
    df: DataFrame, num_partitions: int | None, *order_by: str
) -> DataFrame:
    """Range-partition by ``order_by``, with ``num_partitions`` as in :func:`repartition_by_keys`."""
    return (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )


def measure_skew(df: DataFrame, key: str) -> SkewStats:
    """Compute skew statistics from per-key row counts, collecting only the keys large enough to fill a task."""
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    max_share = float(spark.conf.get(MAX_SHARE_SETTING, str(1 / num_partitions)))
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    max_rows = (
        math.inf
        if spark.conf.get(MAX_SHARE_SETTING, None)
        else BLOCKS_PER_TASK * _get_max_sort_rows(spark)
    )
    rollup_counts = (
        df.filter(F.isnotnull(key)).rollup(key).count().filter(f"count > {min_rows}")
    )
    total = rollup_counts.agg(F.max("count")).scalar()
    top_counts = dict(
        rollup_counts.filter(
            F.col("count") >= F.least(max_share * total, F.lit(max_rows))
        ).collect()
    )
    row_count = top_counts.pop(None, 0)
    task_rows = max(min_rows, min(math.ceil(row_count * max_share), max_rows))
    heavy_counts = {
        value: count for value, count in top_counts.items() if count > task_rows
    }
    heavy_rows = sum(heavy_counts.values())
    num_blocks = math.ceil(BLOCKS_PER_TASK * heavy_rows / task_rows)
    heavy_tasks = min(
        num_blocks,
        max(num_partitions, estimate_sort_partitions(spark, heavy_rows) or 0),
    )
    return SkewStats(
        list(heavy_counts),
        task_rows,
        heavy_tasks,
        light_tasks=estimate_sort_partitions(spark, row_count - heavy_rows),
    )


def _skew_metadata_key(df: DataFrame) -> str:
    """Return a metadata key scoped to this application, because column metadata persists in Parquet files."""
    return f"wakeline.skew.{df.sparkSession.sparkContext.applicationId}"


def set_skew_metadata(df: DataFrame, key: str, skew: SkewStats) -> DataFrame:
    return df.withMetadata(key, {_skew_metadata_key(df): asdict(skew)})


def ensure_skew_metadata(df: DataFrame, key: str = "mmsi") -> DataFrame:
    """Compute and attach skew statistics unless the key column's metadata already has them."""
    return (
        df
        if _skew_metadata_key(df) in df.schema[key].metadata
        else set_skew_metadata(df, key, measure_skew(df, key))
    )


def get_skew_stats(df: DataFrame, key: str = "mmsi") -> SkewStats:
    return SkewStats(
        **ensure_skew_metadata(df, key).schema[key].metadata[_skew_metadata_key(df)]
    )


def repartition_light_keys(
    df: DataFrame, key: str = "mmsi", *extra_keys: str
) -> DataFrame:
    """Call :func:`repartition_by_keys` with the cached ``light_tasks``; no shuffle if the partitioning already matches."""
    return repartition_by_keys(
        df,
        df.schema[key].metadata.get(_skew_metadata_key(df), {}).get("light_tasks"),
        key,
        *extra_keys,
    )


def repartition_light_keys_by_range(
    df: DataFrame, order_by: Sequence[str], key: str = "mmsi"
) -> DataFrame:
    """Range-partition light keys by ``order_by``. Downstream operators reuse this partitioning where possible."""
    skew = get_skew_stats(df, key)
    return set_skew_metadata(
        repartition_by_range(df, skew.light_tasks, *order_by),
        key,
        replace(skew, in_ranges=True),
    )


def clear_skew_metadata(df: DataFrame, key: str = "mmsi") -> DataFrame:
    """Invalidate cached skew statistics. Use after a union, which keeps only its first input's metadata."""
    return df.withMetadata(key, {})
