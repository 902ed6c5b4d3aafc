"""Input tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline import schemas

TABLE_SCHEMAS = {
    "ais_reports": schemas.RAW_REPORTS_SCHEMA,
    "ais_delivery": schemas.RAW_REPORTS_SCHEMA,
    "ais_csv_lines": schemas.CSV_LINES_SCHEMA,
    "api_requests": schemas.REQUESTS_SCHEMA,
    "harbours": schemas.HARBOURS_SCHEMA,
    "sea_areas": schemas.SEA_AREAS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
