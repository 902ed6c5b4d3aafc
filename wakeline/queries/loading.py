"""Queries that ingest reports into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.plans import ingest
from wakeline.queries import inputs
from wakeline.schemas import RAW_COLUMNS
from wakeline.sources.dataset import read_table
from wakeline.sources.warehouse import Warehouse


def csv_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the CSV files into the raw table and return it. Malformed lines are quarantined."""
    warehouse = warehouse or Warehouse.temporary(spark)
    ingest.load_csv(warehouse, [inputs.materialize_csv_files(spark, data_dir)])
    return warehouse[ingest.RAW].read().select(*RAW_COLUMNS)


def ingest_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    also_expected: str = "absent.csv",
) -> DataFrame:
    """Load the CSV files and return per-file ingestion statistics. Missing files are reported as skipped."""
    csv_dir = inputs.materialize_csv_files(spark, data_dir)
    report = ingest.load_csv(
        warehouse or Warehouse.temporary(spark), [csv_dir, f"{csv_dir}/{also_expected}"]
    )
    return report.select(
        "file_name", "status", "rows_ingested", "rows_quarantined", "chunks_processed"
    )


def quarantined_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the CSV files and return the quarantined lines with their source file and rejection reason."""
    warehouse = warehouse or Warehouse.temporary(spark)
    ingest.load_csv(warehouse, [inputs.materialize_csv_files(spark, data_dir)])
    return warehouse[ingest.QUARANTINE].read().drop("ingested_at")


def append_delivery(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Submit the next delivery twice to show that appends are idempotent, then summarize the raw table by load date."""
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse[ingest.RAW].replace(
        inputs.load_raw(spark, data_dir), labels=["ais_reports"]
    )
    for _ in range(2):
        ingest.append_delivery(
            warehouse, read_table(spark, data_dir, "ais_delivery"), "ais_delivery"
        )
    return (
        warehouse[ingest.RAW]
        .read()
        .groupBy(F.expr("date(ingested_at) AS load_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("mmsi").alias("vessel_count"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
