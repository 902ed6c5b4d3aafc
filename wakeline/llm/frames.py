"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.sources.scratch import materialize

MAX_BROADCAST_BYTES = 16 << 20


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def materialize_lookup(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a lookup table with a flat schema, adding a broadcast hint if its estimated size is small enough.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    lookup_df = materialize(df, purpose)
    byte_lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    estimated_bytes = (
        lookup_df.agg(F.sum(sum(byte_lengths, F.lit(8 + 8 * len(df.columns))))).first()[
            0
        ]
        or 0
    )
    return (
        F.broadcast(lookup_df) if estimated_bytes <= MAX_BROADCAST_BYTES else lookup_df
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1), so retried tasks produce the same values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    key_col: str,
    sort_value: Column,
    weight: Column,
    ties: Sequence[Column | str] = (),
    narrow_copy: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of the non-null ``weight`` over preceding rows with the same key, ordered by ``sort_value``.

    ``sort_value`` comes from :func:`deterministic_uniform`. Its range is split into as many buckets as there are
    shuffle partitions, so a skewed key is still summed in parallel, and only one subtotal per bucket is
    combined in a single task. The result does not depend on the bucket count. ``df`` is read twice,
    unless a ``narrow_copy`` of it is provided for the subtotals.

    Each bucket's starting offset is unioned in as a leading row instead of joined, so ``df`` is shuffled and sorted once.
    """
    bucket_col = unique_column_name(df, "stretch")
    subtotal_col = unique_column_name(df, "subtotal")
    bucket_exprs = {
        bucket_col: F.floor(
            sort_value * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    }
    df, narrow_copy = (
        table.withColumns(bucket_exprs)
        for table in (df, df if narrow_copy is None else narrow_copy)
    )
    key_window = Window.partitionBy(key_col).orderBy(bucket_col)
    bucket_offsets = (
        narrow_copy.groupBy(key_col, bucket_col)
        .agg(F.sum(weight).alias(subtotal_col))
        .withColumn(
            subtotal_col, F.sum(subtotal_col).over(key_window) - F.col(subtotal_col)
        )
    )
    sort_order = (F.desc_nulls_last(subtotal_col), sort_value, *ties)
    bucket_window = (
        Window.partitionBy(key_col, bucket_col)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumn(
            output_col,
            F.sum(F.coalesce(subtotal_col, weight)).over(bucket_window) - weight,
        )
        .filter(F.col(subtotal_col).isNull())
        .drop(bucket_col, subtotal_col)
    )
