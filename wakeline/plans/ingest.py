"""Ingestion into the raw table: full loads from CSV files and incremental deliveries."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.plans.runs import Run
from wakeline.schemas import RAW_REPORTS_SCHEMA
from wakeline.sources.csv_files import (
    MISSING_COLUMNS_PREFIX,
    find_common_folder,
    list_files,
    parse_files,
    read_lines,
)
from wakeline.sources.files import StoragePath
from wakeline.sources.warehouse import Warehouse

RAW = "raw"
QUARANTINE = "quarantine"
LOAD_LOG = "load_log"
LOAD_SCHEMAS = {
    QUARANTINE: "file_name string, line_text string, problem string, ingested_at timestamp_ntz",
    RAW: f"{RAW_REPORTS_SCHEMA}, file_name string",
}

# Load reports count progress in chunks of this many rows.
CHUNK_ROWS = 5000

RAW_COMMENT = "Position reports as they were delivered"


def create_load_tables(warehouse: Warehouse) -> None:
    """Create empty raw and quarantine tables if missing, so other jobs can run before the first file arrives."""
    for name, schema in LOAD_SCHEMAS.items():
        if not warehouse[name].exists():
            warehouse[name].create(StructType.fromDDL(schema))


def _write_parsed_lines(warehouse: Warehouse, lines: DataFrame, run: Run) -> None:
    """Write the parsed lines in one pass and register the two partitions as the raw and quarantine tables."""
    parsed = lines.withColumns(
        {
            "line_text": F.expr("nvl2(problem, line_text, NULL)"),
            "ingested_at": run.stamp(),
            "target": F.expr(f"nvl2(problem, '{QUARANTINE}', '{RAW}')"),
        }
    )
    folder = StoragePath(warehouse.spark, warehouse[RAW].new_folder())
    parsed.write.partitionBy("target").parquet(folder.path)
    for name, schema in LOAD_SCHEMAS.items():
        warehouse[name].adopt(
            (folder / f"target={name}").make_folder().path, StructType.fromDDL(schema)
        )
    warehouse[RAW].publish(RAW_COMMENT)


def _file_counts(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    missing_columns = F.when(
        F.col("problem").startswith(MISSING_COLUMNS_PREFIX),
        F.substring_index("problem", ":", -1),
    )
    tagged = (
        files.selectExpr("file_name", "'' AS target", "string(NULL) AS lacking")
        .union(warehouse[RAW].read().selectExpr("file_name", f"'{RAW}'", "NULL"))
        .union(
            warehouse[QUARANTINE]
            .read()
            .select("file_name", F.lit(QUARANTINE), missing_columns)
        )
    )
    return tagged.groupBy("file_name").agg(
        F.expr("nvl2(max(lacking), 'refused', 'loaded') AS status"),
        F.expr("max(lacking) AS missing_columns"),
        F.expr(f"count_if(target = '{RAW}') AS rows_ingested"),
        F.expr(f"count_if(target = '{QUARANTINE}') AS rows_quarantined"),
    )


def load_csv(
    warehouse: Warehouse, paths: Sequence[str], run: Run | None = None
) -> DataFrame:
    """Overwrite the raw table with records from CSV files or folders, and quarantine malformed lines.

    Missing paths are skipped, and existing tables are left unchanged if there are no files. A file with
    a missing column is rejected entirely. The returned report, which is also appended to the load log,
    has one row per file, identified by its path relative to the common folder of all input paths.
    """
    spark, run = warehouse.spark, run or Run()
    paths = list(map(str, paths))
    root = find_common_folder(spark, paths)
    locations = [StoragePath(spark, path) for path in paths]
    available_paths = [
        location.path for location in locations if location.has_content()
    ]
    missing_paths = [
        posixpath.relpath(location.bare_path(), root)
        for location in locations
        if not location.exists()
    ]
    report = (
        spark.range(1, numPartitions=1)
        .select(
            F.explode(F.lit(missing_paths).cast("array<string>")).alias("file_name")
        )
        .selectExpr(
            "*",
            "'skipped' AS status",
            "bigint(NULL) AS rows_ingested",
            "bigint(NULL) AS rows_quarantined",
        )
        .withColumn("missing_columns", F.expr("string(NULL)"))
    )
    if available_paths:
        _write_parsed_lines(
            warehouse, parse_files(read_lines(spark, available_paths), root), run
        )
        report = report.unionByName(
            _file_counts(warehouse, list_files(spark, available_paths, root))
        )
    else:
        create_load_tables(warehouse)
    audit_columns = {
        "chunks_processed": F.expr(f"ceil(rows_ingested / {CHUNK_ROWS})"),
        "run_id": F.lit(run.run_id),
        "source": F.lit(paths).cast("array<string>"),
        "target_table": F.lit(warehouse[RAW].qualified_name),
    }
    warehouse[LOAD_LOG].append(report.withColumns(audit_columns), run.run_id)
    return warehouse[LOAD_LOG].read_load(run.run_id, "run_id")


def append_delivery(warehouse: Warehouse, reports: DataFrame, delivery_id: str) -> bool:
    """Append a delivery to the raw table unless it is already loaded. Return True if it was appended."""
    appended = warehouse[RAW].append(reports, delivery_id)
    warehouse[RAW].publish(RAW_COMMENT)
    return appended
