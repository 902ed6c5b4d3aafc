"""Warehouse maintenance outside of builds and merges. These operations do not change query results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.plans.ingest import RAW, RAW_COMMENT
from wakeline.plans.models import ANOMALIES, MART, MART_COLUMNS, MART_COMMENT, MODELS
from wakeline.sources.warehouse import Table, Warehouse


def publish_tables(warehouse: Warehouse) -> list[str]:
    """Publish every stored table under its stable name without rewriting data, and return the names.

    The mart is the last version of the anomalies that passed validation, and stays unpublished if there is none.
    """
    tables = warehouse.tables()
    for table in tables:
        if table.name in MODELS:
            MODELS[table.name].publish(warehouse)
        elif table.name == MART:
            table.publish(MART_COMMENT, MART_COLUMNS)
        else:
            table.publish(RAW_COMMENT if table.name == RAW else "")
    return [table.qualified_name for table in tables]


def compact_tables(warehouse: Warehouse) -> list[str]:
    """Compact all patches and small loads, republish the tables, and drop older catalog entries.

    Each table is committed independently, so an interrupted run can be retried. Returns the unused folders
    that :meth:`Warehouse.dispose` leaves for the storage system to expire.
    """
    mart = warehouse[MART]
    anomalies = warehouse[ANOMALIES]
    for table in warehouse.tables():
        if table.name != MART:
            table.compact()
    if mart.exists() and mart.version().patches:
        if mart.version().version_id == anomalies.version().version_id:
            mart.mirror(anomalies)
        else:
            mart.compact()
    publish_tables(warehouse)
    for table in warehouse.tables():
        table.drop_catalog_tables(keep_versions=1)
    return warehouse.dispose()


def measure_storage(table: Table) -> DataFrame:
    """Return one row with ``stored_rows`` and ``file_count`` for a table's data files, including unreferenced ones."""
    folders = [
        *table.version().row_folders(),
        *(folder for folder in table.unused_folders() if "/rows-" in folder),
    ]
    df = table.spark.read.schema(table.version().struct()).parquet(*folders)
    return df.agg(
        F.count("*").alias("stored_rows"),
        F.lit(len(df.inputFiles())).cast("long").alias("file_count"),
    )
