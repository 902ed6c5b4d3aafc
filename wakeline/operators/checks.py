"""Data quality checks for not-null and accepted-values constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls or NaNs. Empty strings are allowed."""

    column: str
    kind = "not_null"

    def offends(self, df: DataFrame) -> Column:
        is_float = df.schema[self.column].dataType.typeName() in ("double", "float")
        return (
            F.isnull(self.column) | F.isnan(self.column)
            if is_float
            else F.isnull(self.column)
        )


@dataclass(frozen=True)
class AcceptedValues:
    """Check that a column contains only the listed values. Nulls are allowed."""

    column: str
    values: Sequence
    kind = "accepted_values"

    def offends(self, df: DataFrame) -> Column:
        return df[self.column].isNotNull() & ~df[self.column].isin(list(self.values))


Check = NotNull | AcceptedValues


def count_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``total_rows`` and ``offending_rows``, computed in a single pass."""
    results = (
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.kind).alias("kind"),
            F.count("*").alias("total_rows"),
            F.count_if(check.offends(df)).alias("offending_rows"),
        )
        for check in checks
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def find_invalid_values(
    df: DataFrame, accepted_values: Mapping[str, Sequence]
) -> DataFrame:
    """Return each value outside its column's accepted set as a ``bad_value`` string with its ``row_count``."""
    invalid_value_exprs = (
        F.when(
            AcceptedValues(column, values).offends(df), F.col(column).cast("string")
        ).alias(column)
        for column, values in accepted_values.items()
    )
    return (
        df.select(*invalid_value_exprs)
        .unpivot([], list(accepted_values), "column_name", "bad_value")
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )
