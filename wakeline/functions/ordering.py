"""Report order: the deterministic sort order of a vessel's cleaned reports.

Reports sort by timestamp with every other field as a tie-breaker, nulls last, so results do not
depend on the arrival order of reports with the same timestamp.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import takewhile

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.schemas import REPORT_COLUMNS

_SORT_COLUMNS = REPORT_COLUMNS[1:]
_NEVER_NULL = ("base_datetime", "lat", "lon")


def report_order(columns: Collection[str]) -> list[Column]:
    """Return the longest prefix of the report sort keys available in ``columns``.

    Reports that tie on a prefix of the keys are interchangeable to a job that reads only
    that prefix, so such a job need not shuffle the other fields.
    """
    return [
        F.asc_nulls_last(name)
        for name in takewhile(lambda name: name in columns, _SORT_COLUMNS)
    ]


def report_rank(*leading_exprs: str) -> Column:
    """Build a struct of the report's fields that sorts in report order, for use with ``min`` and ``max``.

    ``leading_exprs`` must each have an alias and take precedence over report order.
    """
    fields = list(leading_exprs)
    for name in _SORT_COLUMNS:
        fields += (
            [name] if name in _NEVER_NULL else [f"{name} IS NULL AS no_{name}", name]
        )
    return F.expr(f"struct({', '.join(fields)})")
