"""Run IDs and timestamps, and the journal of step results."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import parse_time, time_literal
from wakeline.sources.warehouse import Warehouse

BUILT = "built"
PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

_VERDICTS_PATH = "_runs/verdicts"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A job run. Its start time is the audit timestamp for all writes; reusing that time resumes the run."""

    started_at: str | datetime = field(
        default_factory=lambda: datetime.now(timezone.utc)
    )

    @property
    def utc(self) -> datetime:
        return parse_time(self.started_at)

    @property
    def run_id(self) -> str:
        return f"{self.utc:%Y%m%dT%H%M%S.%f}"

    def stamp(self) -> Column:
        return time_literal(self.started_at)

    def stamp_text(self) -> Column:
        return F.lit(f"{self.utc:%Y-%m-%d %H:%M:%S} UTC")


@dataclass(frozen=True)
class Outcome:
    """The result of a step. ``row_count`` is a table's row count or a check's violation count."""

    step: str
    status: str
    row_count: int | None = None


def all_succeeded(results: Iterable[Outcome]) -> bool:
    return all(result.status != FAILED for result in results)


class RunJournal:
    """The step results of one run, persisted in the warehouse so that an interrupted run can resume."""

    def __init__(self, warehouse: Warehouse, run: Run):
        self.spark = warehouse.spark
        self.run = run
        self.location = warehouse.location / "_runs" / run.run_id
        self.verdicts = warehouse.location / _VERDICTS_PATH

    def recall(self, task: str) -> list[Outcome] | None:
        """Return a task's recorded results, or None if it has not completed in this run."""
        entry = self.location / f"{task}.json"
        return (
            [Outcome(**json.loads(line)) for line in entry.read_text().splitlines()]
            if entry.exists()
            else None
        )

    def record(self, task: str, results: list[Outcome]) -> list[Outcome]:
        (self.location / f"{task}.json").create_text(
            "\n".join(json.dumps(asdict(result)) for result in results)
        )
        for result in results:
            log.info("Run %s: %s", self.run.run_id, result)
        return results

    def see_through(self, steps: Iterable[Outcome]) -> list[Outcome]:
        """Execute all steps, then log the run's final status and record it for :func:`run_history`."""
        try:
            results = list(steps)
        except Exception as error:
            self._conclude([f"{type(error).__name__}: {error}"])
            raise
        self._conclude([result.step for result in results if result.status == FAILED])
        return results

    def read(self) -> DataFrame:
        return self.spark.read.schema(
            "step string, status string, row_count bigint"
        ).json(self.location.path)

    def _conclude(self, failures: list[str]) -> None:
        run_id, end_time = self.run.run_id, Run()
        run_status = {
            "run_id": run_id,
            "ended_at": end_time.utc.isoformat(),
            "succeeded": not failures,
            "failures": failures,
        }
        (self.verdicts / f"{run_id}-{end_time.run_id}.json").create_text(
            json.dumps(run_status)
        )
        if failures:
            log.error("Run %s failed: %s", run_id, "; ".join(failures))
        else:
            log.info("Run %s succeeded", run_id)


def run_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per run attempt, with any failed checks or the error that ended it."""
    schema = "run_id string, ended_at timestamp_ntz, succeeded boolean, failures array<string>"
    return warehouse.spark.read.schema(schema).json(
        (warehouse.location / _VERDICTS_PATH).make_folder().path
    )
