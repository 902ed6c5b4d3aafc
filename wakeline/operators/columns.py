"""Add expensive columns without re-evaluating them in downstream filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_non_inlined_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions the optimizer will not inline.

    Predicate pushdown inlines a projected column's expression once per reference. For a multi-branch
    classification of a distance, that is several times slower. Generator output is not inlined.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )
