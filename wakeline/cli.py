"""Run the jobs from a shell or a scheduler. The exit status is 1 if a job or data check failed, 2 for bad arguments."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wakeline.functions.geo import great_circle_km, mercator_km
from wakeline.functions.times import parse_time
from wakeline.operators.lookups import DEFAULT_MAX_POINTS
from wakeline.operators.trajectories import display_positions
from wakeline.plans import build, exports, ingest, merge, serving, upkeep
from wakeline.plans.models import CLEANED, MART, TRACKS, Settings
from wakeline.plans.runs import Outcome, Run, all_succeeded
from wakeline.queries.catalog import QUERIES
from wakeline.schemas import RAW_REPORTS_SCHEMA
from wakeline.session import build_session
from wakeline.sources.database import Database
from wakeline.sources.scratch import materialize
from wakeline.sources.warehouse import Warehouse
from wakeline.streaming import aggregates, intake, runner, silence, tracking
from wakeline.streaming.feed import Feed

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], Sequence[Outcome] | None]

STREAMING_JOBS = {
    job.__name__: job
    for job in (
        intake.clean_reports,
        intake.set_aside_untimely,
        intake.speed_alerts,
        aggregates.duplicate_alerts,
        aggregates.traffic_windows,
        aggregates.vessel_summaries,
        tracking.course_alerts,
        tracking.accepted_positions,
        tracking.vessel_tracks,
        silence.silence_alerts,
    )
}
LOOKUP_OPTIONS = {
    serving.summary: {},
    serving.position: {},
    serving.trajectory: {"start": parse_time, "end": parse_time, "max_points": int},
    serving.anomalies: {"since": parse_time, "limit": int, "page": int},
    serving.anomaly_total: {"since": parse_time},
}

# An hour of reports waits in state, which is more than belongs on the JVM heap.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _create_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _create_run(args: Arguments) -> Run:
    run = Run(args.run_time) if args.run_time else Run()
    print(f"run time {run.utc.isoformat()}")
    return run


def _create_settings(args: Arguments) -> Settings:
    accepted = {column: values for column, *values in args.accept}
    return Settings(
        args.strict,
        great_circle_km if args.great_circle else mercator_km,
        accepted_values=accepted,
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Replace the raw table from CSV files or folders."""
    ingest.load_csv(_create_warehouse(spark, args), args.paths, _create_run(args)).drop(
        "run_id", "source"
    ).show(100, truncate=False)


def _transform(spark: SparkSession, args: Arguments) -> list[Outcome]:
    """Rebuild and check the models from the stored raw table."""
    return build.build_models(
        _create_warehouse(spark, args),
        _create_run(args),
        _create_settings(args),
        args.model or build.ALL_MODELS,
    )


def _daily(spark: SparkSession, args: Arguments) -> list[Outcome]:
    """Ingest CSV files, then rebuild, check and publish everything."""
    return build.daily_rebuild(
        _create_warehouse(spark, args),
        args.paths,
        _create_run(args),
        _create_settings(args),
    )


def _deliver(spark: SparkSession, args: Arguments) -> list[Outcome]:
    """Merge a Parquet delivery of raw reports into a built warehouse."""
    delivery = merge.Delivery(
        args.delivery_id, spark.read.schema(RAW_REPORTS_SCHEMA).parquet(args.path)
    )
    return merge.apply_delivery(
        _create_warehouse(spark, args),
        delivery,
        _create_run(args),
        _create_settings(args),
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the stored tables of an existing warehouse in this session's catalog, and print their names."""
    print(*upkeep.publish_tables(_create_warehouse(spark, args)), sep="\n")


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact and publish all tables, and print the folders that are no longer read and may be expired."""
    print(*upkeep.compact_tables(_create_warehouse(spark, args)), sep="\n")


def _export_maps(spark: SparkSession, args: Arguments) -> None:
    """Store every vessel's GeoJSON collection, playback layer, path and markers."""
    warehouse = _create_warehouse(spark, args)
    points = materialize(
        display_positions(warehouse[CLEANED].read(), max_points=args.max_points),
        "display-points",
    )
    for store in (
        exports.store_collections,
        exports.store_playback_layers,
        exports.store_paths,
        exports.store_markers,
    ):
        store(warehouse, points)
    if args.features:
        exports.write_feature_lines(points, args.features)


def _export_sorted(spark: SparkSession, args: Arguments) -> None:
    """Write the cleaned reports to files sorted by vessel and time."""
    exports.write_sorted_reports(
        _create_warehouse(spark, args)[CLEANED].read(), args.folder
    )


def _export_database(spark: SparkSession, args: Arguments) -> None:
    """Load summaries, positions and published anomalies into the database named by WAKELINE_DB_URL."""
    tables = (
        _create_warehouse(spark, args)[name].read() for name in (CLEANED, TRACKS, MART)
    )
    exports.load_serving_database(Database.from_environment(spark), *tables)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run streaming jobs over a folder in which raw reports land as Parquet files."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is None:
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE_PROVIDER)
    feed = Feed(spark, args.folder).stream()
    warehouse = _create_warehouse(spark, args)
    runner.run(
        [
            writer
            for name in args.job or STREAMING_JOBS
            for writer in STREAMING_JOBS[name](feed, warehouse)
        ],
        args.interval,
    )


def _stream_csv(spark: SparkSession, args: Arguments) -> None:
    """Append CSV files to the raw table as they land in a folder."""
    runner.run(
        intake.ingest_csv(args.folder, _create_warehouse(spark, args)), args.interval
    )


def _lookup(spark: SparkSession, args: Arguments) -> None:
    """Print a lookup's answer, which is at most a page, as JSON lines."""
    options = {
        name: value
        for name, value in vars(args).items()
        if name in LOOKUP_OPTIONS[args.lookup]
    }
    answer = args.lookup(_create_warehouse(spark, args), args.mmsi, **options)
    for (line,) in answer.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).collect():
        print(line)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a data folder."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    stored, timed, ruled, live = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    stored.add_argument(
        "--namespace",
        default="wakeline",
        help="catalog namespace in which they are published",
    )
    timed.add_argument(
        "--run-time",
        type=parse_time,
        help="the run's start; repeat a stopped run's to resume it",
    )
    ruled.add_argument(
        "--strict",
        action="store_true",
        help="fail on unreadable times and numbers that do not fit",
    )
    ruled.add_argument(
        "--great-circle",
        action="store_true",
        help="measure legs on the sphere instead of the map",
    )
    ruled.add_argument(
        "--accept",
        nargs="+",
        action="append",
        default=[],
        help="a checked column and its values",
    )
    live.add_argument("folder")
    live.add_argument(
        "--interval", help="keep running at this interval, such as '5 minutes'"
    )

    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, command: Command, *parents: argparse.ArgumentParser, text: str = ""
    ) -> argparse.ArgumentParser:
        text = text or command.__doc__
        subparser = commands.add_parser(
            name, help=text, description=text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add("ingest", _ingest, stored, timed).add_argument("paths", nargs="+")
    transform = add("transform", _transform, stored, timed, ruled)
    transform.add_argument("--model", action="append", choices=build.ALL_MODELS)
    add("daily", _daily, stored, timed, ruled).add_argument("paths", nargs="+")
    deliver = add("deliver", _deliver, stored, timed, ruled)
    deliver.add_argument("delivery_id")
    deliver.add_argument("path")
    add("publish", _publish, stored)
    add("compact", _compact, stored)
    maps = add("export-maps", _export_maps, stored)
    maps.add_argument("--max-points", type=int, default=DEFAULT_MAX_POINTS)
    maps.add_argument(
        "--features",
        help="a new folder for text files with one GeoJSON feature per line",
    )
    add("export-sorted", _export_sorted, stored).add_argument("folder")
    add("export-database", _export_database, stored)
    stream = add("stream", _stream, stored, live)
    stream.add_argument(
        "--job", action="append", choices=STREAMING_JOBS, help="run only these jobs"
    )
    add("stream-csv", _stream_csv, stored, live)
    for lookup, options in LOOKUP_OPTIONS.items():
        subparser = add(
            lookup.__name__.replace("_", "-"), _lookup, stored, text=lookup.__doc__
        )
        subparser.set_defaults(lookup=lookup)
        subparser.add_argument("--mmsi", type=int, required="since" not in options)
        for name, kind in options.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", type=kind, default=argparse.SUPPRESS
            )
    query = add("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of %(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="a new Parquet folder for the result, instead of showing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        outcomes = args.command(build_session(), args) or []
    except ValueError as refusal:
        parser.error(str(refusal))
    for outcome in outcomes:
        print(
            f"{outcome.status:8} {outcome.step:50} {'' if outcome.row_count is None else outcome.row_count}"
        )
    return 0 if all_succeeded(outcomes) else 1
