"""Harbour calls, the passages between them, and the resulting harbour network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import great_circle_km
from wakeline.functions.times import hours_between, floor_time_bucket, time_bucket_start
from wakeline.operators.graphs import page_rank
from wakeline.operators.proximity import CUBE_KEYS, with_cube_keys, with_nearby_cubes
from wakeline.operators.sequencing import Sequencer, apply_per_key, apply_per_vessel
from wakeline.operators.skew import ensure_skew_metadata
from wakeline.operators.voyages import group_consecutive_runs
from wakeline.sources.scratch import materialize

_DAY = 86_400


def filter_located_harbours(harbours: DataFrame) -> DataFrame:
    return harbours.filter("abs(lat) + abs(lon) < double('inf')")


def positions_at_harbours(
    tracks: DataFrame, harbours: DataFrame, radius_km: float = 5.0
) -> DataFrame:
    """Return positions within ``radius_km`` of a harbour, joined to the nearest one. Ties go to the lowest ID."""
    harbour_cubes = materialize(
        with_nearby_cubes(filter_located_harbours(harbours), radius_km).selectExpr(
            *CUBE_KEYS,
            "harbour_id",
            "harbour_name",
            "lat AS harbour_lat",
            "lon AS harbour_lon",
        ),
        "harbour-cubes",
    )
    return (
        with_cube_keys(ensure_skew_metadata(tracks), radius_km)
        .join(harbour_cubes, list(CUBE_KEYS))
        .withColumn("km", great_circle_km("lat", "lon", "harbour_lat", "harbour_lon"))
        .filter(f"km <= {radius_km}")
        .groupBy(
            "mmsi",
            "position_sequence",
            "position_timestamp",
            "lat",
            "lon",
            "movement_classification",
        )
        .agg(F.expr("min(struct(km, harbour_id, harbour_name)) AS nearest"))
        .selectExpr("* EXCEPT (nearest)", "nearest.harbour_id", "nearest.harbour_name")
    )


def harbour_stays(positions: DataFrame) -> DataFrame:
    """Group consecutive :func:`positions_at_harbours` rows by harbour, keeping runs with an anchored position."""
    return (
        group_consecutive_runs(
            positions,
            ("position_timestamp", "movement_classification"),
            ["harbour_id", "harbour_name"],
        )
        .agg(
            F.min("position_sequence").alias("first_sequence"),
            F.min("position_timestamp").alias("arrived_at"),
            F.max("position_timestamp").alias("departed_at"),
            F.count("*").alias("position_count"),
            F.expr("any(movement_classification = 'anchored') AS lay_still"),
        )
        .filter("lay_still")
    )


def harbour_calls(
    tracks: DataFrame, harbours: DataFrame, radius_km: float = 5.0
) -> DataFrame:
    """Return each continuous stay near one harbour that includes an anchored position, numbered per vessel."""

    def detect_calls(positions: DataFrame, sequencer: Sequencer) -> DataFrame:
        stays = harbour_stays(positions_at_harbours(positions, harbours, radius_km))
        return sequencer.number(stays, ["first_sequence"], "call_no").select(
            "mmsi",
            "call_no",
            "harbour_id",
            "harbour_name",
            "arrived_at",
            "departed_at",
            "position_count",
        )

    return apply_per_vessel(tracks, detect_calls)


def harbour_occupancy(calls: DataFrame) -> DataFrame:
    """Compute the distinct vessel count, vessel hours and peak concurrent calls per harbour and day.

    The peak is the maximum of a running count over arrivals and departures. Call intervals include both endpoints.
    """
    start = "greatest(arrived_at, midnight)"
    end = "least(departed_at, midnight + INTERVAL 1 DAY)"
    movements = materialize(
        calls.withColumn(
            "day",
            F.explode(
                F.sequence(
                    floor_time_bucket("arrived_at", _DAY),
                    floor_time_bucket("departed_at", _DAY),
                )
            ),
        )
        .withColumn("midnight", time_bucket_start("day", _DAY))
        .withColumn("hours", hours_between(start, end))
        .selectExpr(
            "harbour_id",
            "mmsi",
            "midnight",
            "hours",
            f"stack(2, {start}, 1, {end}, -1) AS (time, change)",
        ),
        "harbour-movements",
    )

    def count_open_calls(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        numbered_df = sequencer.number(
            df, ["midnight", "time", F.desc("change"), "mmsi"], "turn"
        )
        return sequencer.accumulate(
            numbered_df.withColumn("open_calls", F.col("change")),
            "turn",
            sums=["open_calls"],
        )

    return (
        apply_per_key(movements, "harbour_id", count_open_calls)
        .filter("change = 1")
        .groupBy("harbour_id", F.expr("date(midnight) AS occupancy_date"))
        .agg(
            F.count_distinct("mmsi").alias("vessel_count"),
            F.sum("hours").alias("vessel_hours"),
            F.max("open_calls").alias("peak_calls"),
        )
    )


def harbour_passages(calls: DataFrame) -> DataFrame:
    """Return each passage between a vessel's consecutive calls at different harbours, with its ``hours``."""
    lag_columns = {"from_harbour_id": "harbour_id", "left_at": "departed_at"}
    return (
        apply_per_vessel(
            calls, lambda df, sequencer: sequencer.previous(df, "call_no", lag_columns)
        )
        .filter("from_harbour_id != harbour_id")
        .select(
            "mmsi",
            "from_harbour_id",
            F.col("harbour_id").alias("to_harbour_id"),
            hours_between("left_at", "arrived_at").alias("hours"),
        )
    )


def harbour_flows(calls: DataFrame) -> DataFrame:
    """Compute the passage count, vessel count and exact median duration for each directed pair of harbours.

    The median is computed from ranked rows to avoid collecting the busiest lane in a single task.
    """
    lane_keys = ("from_harbour_id", "to_harbour_id")
    passages = materialize(
        harbour_passages(calls).withColumn("lane", F.concat_ws(">", *lane_keys)),
        "passages",
    )

    def rank_by_duration(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        return sequencer.count_peers(
            sequencer.number(df, ["hours", "mmsi"], "rank"), [], "passages"
        )

    return (
        apply_per_key(passages, "lane", rank_by_duration)
        .groupBy("lane", *lane_keys)
        .agg(
            F.count("*").alias("passage_count"),
            F.count_distinct("mmsi").alias("vessel_count"),
            F.expr(
                "avg(if(2 * rank - passages BETWEEN 0 AND 2, hours, NULL)) AS median_hours"
            ),
        )
        .drop("lane")
    )


def rank_harbours(
    calls: DataFrame, harbours: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each harbour's PageRank ``score`` and arrival count from the observed passages."""
    passage_counts = (
        harbour_passages(calls).groupBy("from_harbour_id", "to_harbour_id").count()
    )
    lanes = materialize(passage_counts.toDF("src", "dst", "weight"), "lanes")
    arrivals = lanes.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("arrival_count")
    )
    return (
        page_rank(harbours.selectExpr("harbour_id AS node"), lanes, damping)
        .join(arrivals, "node", "left")
        .fillna({"arrival_count": 0})
        .withColumnRenamed("node", "harbour_id")
    )
