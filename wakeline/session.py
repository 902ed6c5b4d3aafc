"""SparkSession helpers and default configuration tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reports compress well but are CPU-intensive to process, so even a small shuffle partition is worth its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("wakeline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the configuration of ``spark`` overridden by ``settings``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - session.conf.getAll.items()),
        *settings.items(),
    ]:
        session.conf.set(key, value)
    return session


def with_settings(df: DataFrame, settings: Mapping[str, str | int]) -> DataFrame:
    """Rebind ``df`` to a session from :func:`clone_session` so downstream operations run with ``settings``."""
    spark = df.sparkSession
    view_name = f"wakeline_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return clone_session(spark, settings).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
