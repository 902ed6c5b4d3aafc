"""Builders for small test inputs. All vessels, names and places in the tests are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.operators.cleaning import clean_reports
from wakeline.operators.tracks import build_tracks
from wakeline.schemas import RAW_REPORTS_SCHEMA
from wakeline.sources.dataset import TABLE_SCHEMAS, table_path

DEFAULT_MMSI = 211_000_001

# DST starts in New York on this day (02:00 jumps to 03:00), which exposes any dependence on the session time zone.
START_TIME = datetime(2024, 3, 10)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def report(seconds: float = 0, **fields) -> dict:
    """Build a valid raw report ``seconds`` after ``START_TIME``, ingested a minute later, with ``fields`` as overrides."""
    return {
        "mmsi": DEFAULT_MMSI,
        "basedatetime": at(seconds).isoformat(),
        "lat": 10.0,
        "lon": 20.0,
        "sog": 0.0,
        "cog": 90.0,
        "heading": 90.0,
        "vesselname": "TEST SHIP",
        "imo": "IMO1234567",
        "callsign": "TEST1",
        "vesseltype": 70.0,
        "status": 0.0,
        "length": 100.0,
        "width": 20.0,
        "draft": 5.0,
        "cargo": 70.0,
        "transceiverclass": "A",
        "ingested_at": at(seconds + 60),
    } | fields


def _make_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping | Sequence],
    schema: str = RAW_REPORTS_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(
        _make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_cleaned_df(spark: SparkSession, reports: Iterable[Mapping]) -> DataFrame:
    return clean_reports(make_df(spark, reports))


def make_tracks_df(spark: SparkSession, reports: Iterable[Mapping]) -> DataFrame:
    return build_tracks(make_cleaned_df(spark, reports))


def write_data_folder(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every input table as Parquet, empty by default. Requires an active SparkSession to parse the schemas."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(tables.get(name, ()), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect one column as scalars or several as tuples, sorted by ``by`` (default: the selected columns)."""
    rows = df.orderBy(by or list(columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def reference_great_circle_km(
    lat1: float, lon1: float, lat2: float, lon2: float
) -> float:
    """Compute great-circle distance from chord length, as an independent check on the library's formula."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(
                1.0,
                math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2)) / 2,
            )
        )
    )
