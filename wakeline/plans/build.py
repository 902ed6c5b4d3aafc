"""Full rebuild of the validated, published mart from the raw table or CSV files."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

from wakeline.operators.skew import measure_skew
from wakeline.plans.ingest import RAW, load_csv
from wakeline.plans.lookup_tables import rebuild_lookups
from wakeline.plans.models import ANOMALIES, MART, MODELS, Settings, publish_mart
from wakeline.plans.runs import BUILT, SKIPPED, RunJournal, Outcome, Run, all_succeeded
from wakeline.sources.warehouse import Warehouse

ALL_MODELS = (*MODELS, MART)


def publish_if_checks_pass(
    warehouse: Warehouse, anomaly_checks: Sequence[Outcome]
) -> Outcome:
    """Publish the mart unless a data quality check on the stored anomalies failed."""
    if not all_succeeded(anomaly_checks):
        return Outcome(MART, SKIPPED)
    return Outcome(MART, BUILT, publish_mart(warehouse).count())


def run_build_steps(
    warehouse: Warehouse,
    run: Run,
    settings: Settings = Settings(),
    models: Collection[str] = ALL_MODELS,
) -> Iterator[Outcome]:
    """Build and validate the selected models in dependency order, yielding each result once it is journalled.

    Steps already completed in this run return their recorded results without running again. A published
    mart is refreshed when the anomalies are rebuilt, but only if their checks pass.
    """
    if unknown := set(models) - set(ALL_MODELS):
        raise ValueError(f"Unknown models {sorted(unknown)}; choose from {ALL_MODELS}")
    journal, skew = RunJournal(warehouse, run), None

    def build_model(name: str) -> list[Outcome]:
        # Every table is skewed on the same vessels, so measure skew only for the first model.
        nonlocal skew
        skew = skew or measure_skew(warehouse[MODELS[name].source].read(), "mmsi")
        stored = MODELS[name].rebuild(warehouse, run, settings, skew)
        rebuild_lookups(warehouse, name)
        return [Outcome(name, BUILT, stored.count())]

    def check_model(name: str) -> list[Outcome]:
        task = f"{name}-checks"
        return journal.recall(task) or journal.record(
            task, MODELS[name].check(warehouse, settings)
        )

    for name, model in MODELS.items():
        if name in models:
            yield from journal.recall(name) or journal.record(name, build_model(name))
        if model.checks() and (
            name in models or (name == ANOMALIES and MART in models)
        ):
            yield from check_model(name)
    if MART in models or (ANOMALIES in models and warehouse[MART].exists()):
        yield from journal.recall(MART) or journal.record(
            MART, [publish_if_checks_pass(warehouse, check_model(ANOMALIES))]
        )


def build_models(
    warehouse: Warehouse,
    run: Run | None = None,
    settings: Settings = Settings(),
    models: Collection[str] = ALL_MODELS,
) -> list[Outcome]:
    """Run the transformations without ingestion. Pass the ``run`` of an interrupted build to resume it."""
    run = run or Run()
    return RunJournal(warehouse, run).see_through(
        run_build_steps(warehouse, run, settings, models)
    )


def daily_rebuild(
    warehouse: Warehouse,
    csv_paths: Sequence[str],
    run: Run | None = None,
    settings: Settings = Settings(),
) -> list[Outcome]:
    """Ingest CSV files and rebuild all models. With no input files, rebuild from the existing raw table."""
    run = run or Run()
    journal = RunJournal(warehouse, run)

    def load_raw() -> list[Outcome]:
        row_count = (
            load_csv(warehouse, csv_paths, run)
            .groupBy()
            .sum("rows_ingested")
            .first()[0]
        )
        return [Outcome(RAW, SKIPPED if row_count is None else BUILT, row_count)]

    def run_steps() -> Iterator[Outcome]:
        yield from journal.recall(RAW) or journal.record(RAW, load_raw())
        yield from run_build_steps(warehouse, run, settings)

    return journal.see_through(run_steps())
