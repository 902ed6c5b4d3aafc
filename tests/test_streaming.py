"""Tests for the output streaming jobs persist while running and after a crash."""

import pytest

from tests.builders import DEFAULT_MMSI, at, make_df, report, values
from tests.comparison import connect_duckdb
from wakeline.operators.tracks import TRACK_COLUMNS
from wakeline.plans.ingest import QUARANTINE, RAW
from wakeline.sources.warehouse import Table, Warehouse
from wakeline.streaming.backfill import replay_reports

HOUR, DAY = 3600, 86_400


def make_watermark_report(seconds: float) -> dict:
    """Build a report from another vessel to advance the watermark."""
    return report(seconds, mmsi=DEFAULT_MMSI + 1)


def test_replay_does_not_change_shared_session_config(hostile_spark):
    config_keys = ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")
    observed = set()

    def record_settings(feed, _):
        observed.add(
            tuple(
                session.conf.get(key)
                for session in (hostile_spark, feed.sparkSession)
                for key in config_keys
            )
        )
        return []

    replay_reports(
        make_df(hostile_spark, [report()]),
        Warehouse.temporary(hostile_spark),
        [record_settings],
    )
    assert observed == {("8", "America/New_York", "3", "America/New_York")}
