"""Approximate aggregations using mergeable sketches, for queries that do not need exact counts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import degree_cell

LEG_METRICS = (
    "sog",
    "calculated_speed_knots",
    "hours_since_prev_position",
    "course_change_degrees",
)

_MERGE_PARTITIONS = 64


def daily_vessel_sketches(cleaned: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute an exact ``report_count`` and a HyperLogLog sketch of vessels per one-degree cell and day.

    The standard error is about ``1.04 / sqrt(2 ** precision_bits)``, 0.8% by default.
    """
    return (
        cleaned.withColumns(degree_cell())
        .groupBy("cell_lat", "cell_lon", F.expr("date(base_datetime) AS day"))
        .agg(
            F.count("*").alias("report_count"),
            F.hll_sketch_agg("mmsi", precision_bits).alias("vessels"),
        )
    )


def estimate_vessels(
    sketches: DataFrame,
    first_day: date = date.min,
    last_day: date = date.max,
    by: Sequence[str] = (),
) -> DataFrame:
    """Merge daily sketches over a date range into report totals and approximate distinct vessel counts per cell."""
    return (
        sketches.filter(f"day BETWEEN DATE '{first_day}' AND DATE '{last_day}'")
        .groupBy("cell_lat", "cell_lon", *by)
        .agg(
            F.sum("report_count").alias("report_count"),
            F.hll_sketch_estimate(F.hll_union_agg("vessels")).alias("vessel_estimate"),
        )
    )


def leg_quantiles(
    tracks: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate leg metric percentiles per vessel type (0 if unknown), with relative error up to ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("value_count"),
            F.percentile_approx(
                F.col(metric).cast("double"), probabilities, math.ceil(1 / rank_error)
            ).alias("estimate"),
        )
        for metric in LEG_METRICS
    )
    return (
        tracks.groupBy(F.zeroifnull("vessel_type").alias("vessel_type"))
        .agg(F.array(*summaries).alias("summaries"))
        .select(
            "vessel_type", F.inline("summaries"), F.lit(list(percentiles)).alias("pct")
        )
        .filter("value_count > 0")
        .select(
            "vessel_type",
            "metric",
            "value_count",
            F.inline(F.arrays_zip("pct", "estimate")),
        )
        .select("vessel_type", "metric", "pct", "value_count", "estimate")
    )


def find_heavy_hitters(raw: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return every MMSI whose fraction of the raw rows exceeds ``min_support``, and none below half of it.

    Each task keeps one frequent-items sketch, whose error is under a tenth of ``min_support`` for any
    input order. Sketches are merged in two stages, so no task has to read them all.
    """
    max_tracked = math.ceil(35 / min_support)
    top_k = math.ceil(2 / min_support)
    # The final merge groups by a constant because a global aggregation fails on tasks that have no sketch.
    return (
        raw.filter("mmsi IS NOT NULL")
        .select("mmsi", (F.spark_partition_id() % _MERGE_PARTITIONS).alias("merger"))
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(mmsi, {max_tracked}) AS sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows")
        .filter(f"count > {0.75 * min_support} * total_rows")
        .toDF("mmsi", "row_estimate", "total_rows")
    )
