"""Skew-aware ordered operations per vessel that stay balanced when one MMSI dominates the feed.

A window partitioned by vessel is the cheapest way to compute row numbers, lagged values and
running totals, but it sends all of a vessel's rows to one task. :func:`apply_per_key` therefore
counts the rows per key first and runs the transform in up to two branches:

* light keys, which fit within one task's share of the rows, use plain windows (:class:`WindowSequencer`);
* heavy keys are split into ordered blocks that run in parallel, and only a few values per block
  cross block boundaries (:class:`BlockSequencer`).

A transform is written once, against :class:`Sequencer`. Both branches give the same results.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.operators.skew import (
    BLOCKS_PER_TASK,
    repartition_by_keys,
    set_skew_metadata,
    get_skew_stats,
    ensure_skew_metadata,
)
from wakeline.sources.scratch import materialize

# Temporary columns added by :class:`BlockSequencer`, which :func:`apply_per_key` drops at the end.
BLOCK, TASK = "_block", "_task"


@dataclass(frozen=True)
class Sequencer(ABC):
    """Interface for the ordered operations that a transform can apply within each ``key``."""

    key: str

    @abstractmethod
    def count_peers(
        self, df: DataFrame, by: Sequence[str], name: str, **aggregates: Column
    ) -> DataFrame:
        """Add column ``name`` with the number of rows that share the key and the ``by`` columns.

        Extra ``aggregates`` over the same groups are added too; they may be null for single-row groups.
        """

    @abstractmethod
    def number(
        self, df: DataFrame, order_by: Sequence[Column | str], name: str
    ) -> DataFrame:
        """Add column ``name`` with consecutive row numbers within each key, starting at 1."""

    @abstractmethod
    def look_back(
        self,
        df: DataFrame,
        seq_col: str,
        max_lag: int,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> DataFrame:
        """Apply ``transform`` to add columns over a window ordered by ``seq_col``, up to ``max_lag`` rows back."""

    @abstractmethod
    def accumulate(
        self,
        df: DataFrame,
        seq_col: str,
        sums: Sequence[str] = (),
        latest: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the ``sums`` columns, which must be non-null, with running totals, and forward-fill ``latest``."""

    def previous(
        self, df: DataFrame, seq_col: str, columns: Mapping[str, str]
    ) -> DataFrame:
        """Add values from the previous row; ``columns`` maps each new column name to its source column."""
        return self.look_back(
            df,
            seq_col,
            1,
            lambda input_df, window: input_df.withColumns(
                {alias: F.lag(source).over(window) for alias, source in columns.items()}
            ),
        )

    def _peer_columns(self, by: Sequence[str]) -> list[str]:
        return list(by) if self.key in by else [self.key, *by]


def _accumulate_within(
    df: DataFrame,
    group_cols: Sequence[str],
    seq_col: str,
    sums: Sequence[str],
    latest: Sequence[str],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(seq_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(name).over(running_window) for name in sums}
        | {name: F.last(name, ignorenulls=True).over(running_window) for name in latest}
    )


@dataclass(frozen=True)
class WindowSequencer(Sequencer):
    """Window-based sequencer for keys known to be of bounded size. Chained operations share one shuffle.

    Set ``tasks`` for large tables, so that the number of rows sorted per task does not grow with the table.
    Input that is already range-partitioned (``in_ranges``) is shuffled only if a window requires it.
    """

    tasks: int | None = None
    in_ranges: bool = False

    def count_peers(self, df, by, name, **aggregates):
        window = Window.partitionBy(*self._peer_columns(by))
        aggregates = {name: F.count("*"), **aggregates}
        df = df if self.in_ranges else repartition_by_keys(df, self.tasks, self.key)
        return df.withColumns(
            {alias: expr.over(window) for alias, expr in aggregates.items()}
        )

    def number(self, df, order_by, name):
        row_number = F.row_number().over(
            Window.partitionBy(self.key).orderBy(*order_by)
        )
        return self._in_tasks(df).withColumn(name, row_number.cast("long"))

    def look_back(self, df, seq_col, max_lag, transform):
        return transform(
            self._in_tasks(df), Window.partitionBy(self.key).orderBy(seq_col)
        )

    def accumulate(self, df, seq_col, sums=(), latest=()):
        return _accumulate_within(self._in_tasks(df), [self.key], seq_col, sums, latest)

    def _in_tasks(self, df: DataFrame) -> DataFrame:
        # Spark eliminates this shuffle if an earlier operation has already performed it.
        return (
            repartition_by_keys(df, self.tasks, self.key)
            if self.tasks and not self.in_ranges
            else df
        )


@dataclass(frozen=True)
class BlockSequencer(Sequencer):
    """Block-based sequencer for a few keys of any size, limiting each task to about ``task_rows`` rows.

    The broadcast tables hold one row per block. The heavy key threshold and block size both derive from
    the rows per task, so the block count is a small multiple of the task count at any scale.
    Blocks go to a fixed number of ``tasks``; adaptive query execution (AQE) would otherwise coalesce
    them when they compress well, as the rows of one vessel do.
    """

    task_rows: int
    tasks: int

    def count_peers(self, df, by, name, **aggregates):
        group_cols = self._peer_columns(by)
        duplicate_groups = (
            df.groupBy(*group_cols)
            .agg(
                F.count("*").alias(name),
                *(expr.alias(alias) for alias, expr in aggregates.items()),
            )
            .filter(F.col(name) > 1)
        )
        return df.join(
            materialize(duplicate_groups, "peers"), group_cols, "left"
        ).fillna({name: 1})

    def number(self, df, order_by, name):
        # The source partition ID breaks ties, so even a large run of identical rows is spread across
        # blocks. Unlike a random salt, it is stable across task retries.
        sort_keys = [self.key, *order_by, "_origin"]
        blocks = materialize(
            df.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(self.tasks, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumns(
                {
                    BLOCK: F.spark_partition_id(),
                    "_place": F.monotonically_increasing_id(),
                }
            )
            .drop("_origin", TASK),
            "blocks",
        )
        offsets = (
            blocks.groupBy(self.key, BLOCK)
            .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first_place"))
            .withColumn(
                "_rows_before",
                F.coalesce(F.sum("_rows").over(self._earlier_blocks()), F.lit(0)),
            )
        )
        return (
            blocks.join(F.broadcast(offsets), [self.key, BLOCK])
            .withColumn(name, F.expr("_rows_before + _place - _first_place + 1"))
            .drop("_place", "_rows", "_first_place", "_rows_before")
        )

    def look_back(self, df, seq_col, max_lag, transform):
        # Copy the last rows of each block into the next as overlap, and drop the copies afterwards.
        block_size = max(self._block_rows(), max_lag)
        block_id = f"{seq_col} DIV {block_size}"
        overlapping = df.withColumn(
            BLOCK,
            F.expr(
                f"explode(sequence({block_id}, ({seq_col} + {max_lag}) DIV {block_size}))"
            ),
        )
        window = Window.partitionBy(self.key, BLOCK, TASK).orderBy(seq_col)
        return transform(self.spread(overlapping), window).filter(
            f"{BLOCK} = {block_id}"
        )

    def accumulate(self, df, seq_col, sums=(), latest=()):
        if BLOCK not in df.columns:
            df = df.withColumn(BLOCK, F.expr(f"{seq_col} DIV {self._block_rows()}"))
        partitioned = df if TASK in df.columns else self.spread(df)
        preceding_window = self._earlier_blocks()
        # max_by on strings uses a sort-based aggregate, so repartition first to avoid sorting a whole input split.
        blocks = partitioned if latest else df
        carryover = (
            blocks.groupBy(self.key, BLOCK)
            .agg(
                *(F.sum(name).alias(name) for name in sums),
                *(
                    F.expr(
                        f"max_by({name}, if({name} IS NULL, NULL, {seq_col}))"
                    ).alias(name)
                    for name in latest
                ),
            )
            .select(
                self.key,
                BLOCK,
                F.struct(
                    *(
                        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                            name
                        )
                        for name in sums
                    ),
                    *(
                        F.last(name, ignorenulls=True)
                        .over(preceding_window)
                        .alias(name)
                        for name in latest
                    ),
                ).alias("_carried"),
            )
        )
        return (
            _accumulate_within(
                partitioned, [self.key, BLOCK, TASK], seq_col, sums, latest
            )
            .join(F.broadcast(carryover), [self.key, BLOCK])
            .withColumns(
                {name: F.expr(f"_carried.{name} + {name}") for name in sums}
                | {name: F.coalesce(name, f"_carried.{name}") for name in latest}
            )
            .drop("_carried")
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Distribute each key's blocks round-robin across partitions, avoiding the imbalance of hash partitioning."""
        partition_id = F.expr(
            f"int(pmod(bigint(hash({self.key})) + {BLOCK}, {self.tasks}))"
        )
        return df.withColumn(TASK, partition_id).repartitionById(
            self.tasks, F.col(TASK)
        )

    def _block_rows(self) -> int:
        return math.ceil(self.task_rows / BLOCKS_PER_TASK)

    def _earlier_blocks(self) -> WindowSpec:
        return (
            Window.partitionBy(self.key)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def apply_per_key(
    df: DataFrame, key: str, transform: Callable[[DataFrame, Sequencer], DataFrame]
) -> DataFrame:
    """Apply a transform that processes each non-null key independently, choosing the sequencer by key size."""
    df = ensure_skew_metadata(df, key)
    skew = get_skew_stats(df, key)
    if not skew.heavy_keys:
        result = transform(df, WindowSequencer(key, skew.light_tasks, skew.in_ranges))
    elif not skew.has_light_keys:
        result = transform(
            df, BlockSequencer(key, skew.task_rows, skew.heavy_tasks)
        ).drop(BLOCK, TASK)
    else:
        is_heavy = F.col(key).isin(skew.heavy_keys)
        light_df = set_skew_metadata(
            df.filter(~is_heavy), key, replace(skew, heavy_keys=[])
        )
        heavy_df = set_skew_metadata(
            df.filter(is_heavy), key, replace(skew, has_light_keys=False)
        )
        result = apply_per_key(light_df, key, transform).unionByName(
            apply_per_key(heavy_df, key, transform)
        )
    return set_skew_metadata(result, key, skew) if key in result.columns else result


def apply_per_vessel(
    df: DataFrame, transform: Callable[[DataFrame, Sequencer], DataFrame]
) -> DataFrame:
    return apply_per_key(df, "mmsi", transform)


def chain_per_vessel(
    df: DataFrame, *operators: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply per-vessel operators in order, splitting light and heavy vessels once for the whole chain."""
    return apply_per_vessel(
        df,
        lambda branch_df, _: reduce(
            lambda acc, operator: operator(acc), operators, branch_df
        ),
    )
