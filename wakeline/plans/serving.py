"""Serving queries against a built warehouse that read only the requested row or date partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import parse_time
from wakeline.operators import lookups
from wakeline.operators.lookups import DEFAULT_MAX_POINTS, DEFAULT_PAGE_LIMIT, Time
from wakeline.operators.map_layers import single_map
from wakeline.operators.trajectories import display_positions
from wakeline.plans.lookup_tables import POSITIONS, read_summaries
from wakeline.plans.models import CLEANED, MART
from wakeline.schemas import POSITION_COLUMNS
from wakeline.sources.warehouse import Table, Warehouse


def _read_date_range(
    table: Table, start: Time | None, end: Time | None = None
) -> DataFrame:
    return table.read_days(
        *(None if bound is None else parse_time(bound) for bound in (start, end))
    )


def summary(warehouse: Warehouse, mmsi: int) -> DataFrame:
    """Return the vessel's identity and dimensions, or an empty DataFrame if it is unknown."""
    return lookups.filter_by_vessel_and_time(read_summaries(warehouse), mmsi).select(
        *lookups.SUMMARY_COLUMNS
    )


def position(warehouse: Warehouse, mmsi: int) -> DataFrame:
    """Return the vessel's latest track position, or an empty DataFrame if it has none."""
    return lookups.filter_by_vessel_and_time(warehouse[POSITIONS].read(), mmsi).select(
        "mmsi", *POSITION_COLUMNS
    )


def trajectory(
    warehouse: Warehouse,
    mmsi: int,
    start: Time | None = None,
    end: Time | None = None,
    max_points: int = DEFAULT_MAX_POINTS,
) -> DataFrame:
    """Return one row with the vessel's display trajectory as ``geojson``, plus the map centre and zoom."""
    return single_map(
        display_positions(
            _read_date_range(warehouse[CLEANED], start, end),
            mmsi,
            start,
            end,
            max_points,
        )
    )


def anomalies(
    warehouse: Warehouse,
    mmsi: int | None = None,
    since: Time | None = None,
    limit: int = DEFAULT_PAGE_LIMIT,
    page: int = 1,
) -> DataFrame:
    """Return one row with a possibly empty page of published anomalies in ``data``, newest first, and pagination metadata."""
    events = _read_date_range(warehouse[MART], since)
    event_columns = (
        "mmsi",
        "position_timestamp",
        "anomaly_type",
        "details",
        "created_at",
    )
    page_events = lookups.paginate_events(events, mmsi, since, limit, page)
    data = F.sort_array(
        F.collect_list(F.struct("place", F.struct(*event_columns).alias("event")))
    )["event"]
    total = lookups.count_anomalies(events, mmsi, since)
    pagination_columns = {
        "limit": F.lit(limit),
        "page": F.lit(page),
        "total": total.scalar(),
    }
    return page_events.agg(data.alias("data"), F.count("*").alias("count")).withColumns(
        pagination_columns
    )


def anomaly_total(
    warehouse: Warehouse, mmsi: int | None = None, since: Time | None = None
) -> DataFrame:
    """Count the published anomalies that match the filters."""
    return lookups.count_anomalies(
        _read_date_range(warehouse[MART], since), mmsi, since
    )
