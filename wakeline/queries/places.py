"""Geospatial queries for grid cells, sea areas, harbours and vessel proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import areas, harbours, proximity, sketches
from wakeline.operators.activity import density_tiles
from wakeline.operators.trajectories import hourly_snapshots
from wakeline.operators.voyages import reporting_gaps
from wakeline.queries import inputs
from wakeline.sources.dataset import read_table
from wakeline.sources.warehouse import Warehouse, partition_by_day


def traffic_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count track positions and vessels per heat map tile at zoom levels 2, 6 and 10."""
    return density_tiles(inputs.load_tracks(spark, data_dir))


def approx_distinct_vessels(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct vessels per one-degree cell, daily and overall."""
    sketch_table = (warehouse or Warehouse.temporary(spark))["vessel_sketches"]
    daily_sketches = sketches.daily_vessel_sketches(inputs.reports(spark, data_dir))
    sketch_table.replace(
        daily_sketches, partition_by_day("day", ["cell_lat", "cell_lon"])
    )
    period_sketches = sketch_table.read().withColumn(
        "period", F.expr("explode(array(string(day), 'all'))")
    )
    return sketches.estimate_vessels(period_sketches, by=["period"])


def area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's entry and exit times for each sea area polygon."""
    return areas.area_visits(
        inputs.load_tracks(spark, data_dir), read_table(spark, data_dir, "sea_areas")
    )


def harbour_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's harbour calls with arrival and departure times."""
    return harbours.harbour_calls(
        inputs.load_tracks(spark, data_dir), read_table(spark, data_dir, "harbours")
    )


def harbour_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vessel count, vessel-hours and peak occupancy per harbour and day."""
    return harbours.harbour_occupancy(harbour_calls(spark, data_dir))


def harbour_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passage count and median duration for each pair of harbours."""
    return harbours.harbour_flows(harbour_calls(spark, data_dir))


def harbour_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank harbours by centrality in the graph of observed passages."""
    return harbours.rank_harbours(
        harbour_calls(spark, data_dir), read_table(spark, data_dir, "harbours")
    )


def anchorage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anchorages and berths as connected areas where several vessels were stationary."""
    return proximity.anchorage_clusters(inputs.load_tracks(spark, data_dir))


def vessel_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vessels within 500 metres of each other in the same ten-minute window."""
    return proximity.find_encounters(inputs.load_tracks(spark, data_dir))


def encounter_hops(
    spark: SparkSession, data_dir: str, dark_hours: int = 72
) -> DataFrame:
    """Count hops in the encounter graph from each vessel to one with a reporting gap over ``dark_hours``."""
    gaps = reporting_gaps(inputs.reports(spark, data_dir), dark_hours)
    return proximity.hops_to_dark_vessels(vessel_encounters(spark, data_dir), gaps)


def collision_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of moving vessels projected to pass within 500 metres in the next 30 minutes."""
    return proximity.collision_risks(inputs.load_tracks(spark, data_dir))


def nearest_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five vessels nearest to the start of each reporting gap, as possible witnesses or responders."""
    gaps = reporting_gaps(inputs.reports(spark, data_dir))
    return proximity.nearest_vessels(
        gaps, hourly_snapshots(inputs.load_tracks(spark, data_dir))
    )
