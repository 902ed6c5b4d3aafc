"""Lookup tables with one row per vessel, used to serve queries without scanning history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.lookups import SUMMARY_COLUMNS, newest_reports
from wakeline.operators.matching import semi_join
from wakeline.operators.tracks import track_tails
from wakeline.plans.models import CLEANED, TRACKS
from wakeline.schemas import POSITION_COLUMNS, REPORT_COLUMNS
from wakeline.sources.scratch import materialize, scratch_scope
from wakeline.sources.warehouse import Warehouse, partition_by_key

SUMMARIES, POSITIONS = "summaries", "positions"

# Columns needed from a track's last rows to extend it incrementally.
TAIL_COLUMNS = (
    "position_sequence",
    *POSITION_COLUMNS,
    "calculated_speed_knots",
    "cumulative_distance_km",
    "running_track_quality_score",
)

_VESSEL_LAYOUT = partition_by_key("mmsi", shards=1)


def overwrite_summaries(
    warehouse: Warehouse, cleaned: DataFrame, delivery_ids: Sequence[str] = ()
) -> None:
    """Overwrite the summary table. Each vessel's latest report is stored in full to break ties in later upserts."""
    latest = newest_reports(cleaned).selectExpr(
        *REPORT_COLUMNS, "'inserted' AS outcome", "string(NULL) AS delivery_id"
    )
    warehouse[SUMMARIES].replace(latest, _VESSEL_LAYOUT, delivery_ids)


def upsert_summaries(
    warehouse: Warehouse, reports: DataFrame, delivery_id: str
) -> None:
    """Upsert typed reports into the summary table, keeping each vessel's latest record in report order."""
    table = warehouse[SUMMARIES]
    if table.includes(delivery_id):
        return
    incoming = materialize(newest_reports(reports).select(*REPORT_COLUMNS), "summaries")
    existing = (
        table.read()
        .join(incoming.select("mmsi"), "mmsi", "semi")
        .select(*REPORT_COLUMNS)
    )
    summary = F.struct(
        *(name for name in SUMMARY_COLUMNS if name in REPORT_COLUMNS), "base_datetime"
    )
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") != summary, "updated")
        .otherwise("unchanged")
    )
    updates = (
        newest_reports(existing.union(incoming))
        .join(existing.select("mmsi", summary.alias("before")), "mmsi", "left")
        .select(
            *REPORT_COLUMNS,
            outcome.alias("outcome"),
            F.lit(delivery_id).alias("delivery_id"),
        )
    )
    table.upsert(
        materialize(updates, "summaries"), ["mmsi"], _VESSEL_LAYOUT, delivery_id
    )


def read_summaries(warehouse: Warehouse) -> DataFrame:
    return warehouse[SUMMARIES].read().withColumnRenamed("base_datetime", "last_seen")


def read_summaries_with_outcome(warehouse: Warehouse, delivery_id: str) -> DataFrame:
    """Return all summaries with their upsert ``outcome`` for the latest delivery."""
    outcome = F.when(F.col("delivery_id") == delivery_id, F.col("outcome")).otherwise(
        "unchanged"
    )
    return read_summaries(warehouse).select(*SUMMARY_COLUMNS, outcome.alias("outcome"))


def _derive_latest_positions(tracks: DataFrame) -> DataFrame:
    """Return each vessel's latest position, with its last few track rows in ``tail``."""
    tail = F.sort_array(F.collect_list(F.struct(*TAIL_COLUMNS)), asc=False)
    tails = (
        track_tails(tracks.select("mmsi", *TAIL_COLUMNS))
        .groupBy("mmsi")
        .agg(tail.alias("tail"))
    )
    return tails.select(
        "mmsi",
        *(F.col("tail")[0][name].alias(name) for name in POSITION_COLUMNS),
        "tail",
    )


def refresh_positions(warehouse: Warehouse) -> None:
    """Rebuild the position table unless it already reflects the current version of the track table."""
    version_id = warehouse[TRACKS].version().version_id
    if not warehouse[POSITIONS].includes(version_id):
        warehouse[POSITIONS].replace(
            _derive_latest_positions(warehouse[TRACKS].read_in_small_splits()),
            _VESSEL_LAYOUT,
            [version_id],
        )


def replace_positions(
    warehouse: Warehouse, vessels: DataFrame, tails: DataFrame
) -> None:
    """Update the latest positions of ``vessels`` after a track merge, deleting those that no longer have a track."""
    warehouse[POSITIONS].patch(
        _derive_latest_positions(tails), vessels, warehouse[TRACKS].version().version_id
    )


def _filter_to_latest_timestamp(cleaned: DataFrame) -> DataFrame:
    """Return the reports at each vessel's maximum timestamp, the only candidates for its latest report."""
    last_seen = cleaned.groupBy("mmsi").agg(
        F.max("base_datetime").alias("base_datetime")
    )
    return semi_join(cleaned, materialize(last_seen, "last-seen"))


def rebuild_lookups(warehouse: Warehouse, model: str) -> None:
    """Rebuild the lookup table that is derived from a model, if it has one."""
    if model == CLEANED:
        with scratch_scope(warehouse.spark):
            candidates = _filter_to_latest_timestamp(
                warehouse[CLEANED].read_in_small_splits()
            )
            overwrite_summaries(
                warehouse, candidates, warehouse[CLEANED].version().labels
            )
    elif model == TRACKS:
        refresh_positions(warehouse)
