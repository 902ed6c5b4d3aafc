import csv
import gzip
import io
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import DEFAULT_MMSI, at, make_df, values
from wakeline.plans.ingest import LOAD_LOG, QUARANTINE, RAW, load_csv
from wakeline.schemas import CSV_LINES_SCHEMA
from wakeline.session import with_settings
from wakeline.sources.csv_files import (
    HEADER,
    MISSING_VALUE_TOKENS,
    parse_files,
    parse_lines,
    read_lines,
    restore_files,
)
from wakeline.sources.files import StoragePath
from wakeline.sources.scratch import materialize, scratch_scope
from wakeline.sources.warehouse import Warehouse, batch_label, partition_by_day

DAY = 86_400
READINGS_SCHEMA = "mmsi long, time timestamp_ntz, value long"


def test_parsing_preserves_quoted_text(spark):
    rng = Random(5)
    # Synthetic strings built from characters that commonly break CSV parsers.
    samples = [
        "".join(rng.choices("a ,\"\\'#\té\x1f", k=rng.randrange(7))) for _ in range(900)
    ]
    samples += MISSING_VALUE_TOKENS
    records = [
        [mmsi, "t", *range(5), *rng.choices(samples, k=3), *range(6), last]
        for mmsi, last in enumerate(samples)
    ]
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer,
            lineterminator="\n",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(record)
    parsed = parse_lines(
        make_df(
            spark,
            [(line,) for line in buffer.getvalue().split("\n")[:-1]],
            "line_text string",
        )
    )
    expected = [
        (None, *(None if r[i] in MISSING_VALUE_TOKENS else r[i] for i in (7, 8, 9, 16)))
        for r in records
    ]
    assert (
        values(
            parsed,
            "problem",
            "vesselname",
            "imo",
            "callsign",
            "transceiverclass",
            by="mmsi",
        )
        == expected
    )


def test_oversized_lines_are_quarantined_without_failing_load(spark):
    # Synthetic corrupt lines, far too long for a CSV parser or a backtracking regex to handle.
    lines = {
        "," * 50_000: "too_many_fields",
        '"' + 'a""' * 50_000: "unclosed_quote",
        "9" * 50_000: "bad_number",
    }
    parsed = parse_lines(
        make_df(spark, [(line,) for line in lines], "line_text string")
    )
    assert {row.line_text: row.problem for row in parsed.collect()} == lines


def test_long_archived_file_is_restored_in_chunks_with_original_name(spark, tmp_path):
    lines = [
        ("_a b/é%+.csv", number, HEADER if number == 1 else f"line\x1f{number}")
        for number in range(1, 12)
    ]
    restore_files(
        make_df(spark, lines, CSV_LINES_SCHEMA), str(tmp_path), lines_per_piece=4
    )
    restored = read_lines(spark, [str(tmp_path)])
    assert len(restored.inputFiles()) == 3
    records = parse_files(restored, str(tmp_path))
    assert values(records, "file_name", "line_text") == sorted(
        (name, text) for name, _, text in lines[1:]
    )


def test_load_overwrites_table_unless_input_is_missing(spark, warehouse, tmp_path):
    (tmp_path / "day 1+.csv").write_bytes(
        f"﻿{HEADER}\r\n{DEFAULT_MMSI},t,1,2\r\n\r\nfast,t\r\n".encode()
    )
    (tmp_path / "day2.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{DEFAULT_MMSI},t,3,NA\n".encode())
    )
    for _ in range(2):
        load_log = load_csv(warehouse, [tmp_path])
    counts = values(load_log, "file_name", "rows_ingested", "rows_quarantined")
    assert counts == [("day 1+.csv", 1, 1), ("day2.csv.gz", 1, 0)]

    assert values(
        load_csv(warehouse, [tmp_path / "gone.csv"]), "file_name", "status"
    ) == [("gone.csv", "skipped")]
    assert values(spark.table(warehouse[RAW].qualified_name), "lat", "lon") == [
        (1, 2),
        (3, None),
    ]
    assert values(warehouse[QUARANTINE].read(), "line_text", "problem") == [
        ("fast,t", "bad_number")
    ]
    assert warehouse[LOAD_LOG].read().select("run_id").distinct().count() == 3


def test_load_resolves_columns_by_name_and_accounts_for_every_line(spark, tmp_path):
    session = spark.newSession()
    reversed_header = ",".join(
        f'"{name}"' for name in ["Note", *reversed(HEADER.split(","))]
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    files = {
        "a/ais.csv": [
            HEADER.replace("LAT,LON", "LON,LAT"),
            *["1,t,20,10"] * 40,
            "\t",
            " \t",
            "  ",
        ],
        "b/ais.csv": [
            reversed_header,
            '"x,""y"' + "," * 14 + "21,11,t,2",
            reversed_header,
            "," * 18,
            '"open',
        ],
        "no lat.csv": [
            HEADER.replace("LAT,", "lat,").replace(",TransceiverClass", ""),
            "3,t,12,22",
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    warehouse = Warehouse.temporary(session)
    load_log = load_csv(warehouse, [tmp_path / name for name in (*files, "c/ais.csv")])
    assert values(
        load_log,
        "file_name",
        "status",
        "rows_ingested",
        "rows_quarantined",
        "missing_columns",
    ) == [
        ("a/ais.csv", "loaded", 40, 2, None),
        ("b/ais.csv", "loaded", 1, 3, None),
        ("c/ais.csv", "skipped", None, None, None),
        ("no lat.csv", "refused", 0, 2, "LAT,TransceiverClass"),
    ]
    assert set(values(warehouse[RAW].read(), "mmsi", "lat", "lon")) == {
        (1, 10, 20),
        (2, 11, 21),
    }
    problems = values(
        warehouse[QUARANTINE].read().filter("file_name = 'b/ais.csv'"), "problem"
    )
    assert problems == ["bad_number", "too_many_fields", "unclosed_quote"]


def test_failed_write_leaves_table_unchanged_and_retry_is_idempotent(spark, warehouse):
    table = warehouse["numbers"]
    df = spark.range(100, numPartitions=4)
    failing_df = df.select(
        F.expr("if(id = 99, raise_error('stopped midway'), id) AS id")
    )
    table.replace(df)
    for write in (
        lambda: table.replace(failing_df),
        lambda: table.append(failing_df, "second"),
    ):
        with pytest.raises(PySparkException, match="stopped midway"):
            write()
        assert table.read().count() == 100
    assert [table.append(df, "second"), table.append(df, "second")] == [True, False]
    assert table.read().count() == 200


def test_reads_latest_table_version(spark, warehouse):
    warehouse["numbers"].create(spark.range(0).schema)
    for version in range(1, 20):
        assert warehouse["numbers"].version().number == version
        warehouse["numbers"].mirror(warehouse["numbers"])


def test_patches_rewrite_no_files_and_compaction_rewrites_only_patched_partitions(
    spark, warehouse
):
    table = warehouse["readings"]
    layout = partition_by_day("time")
    keys = ["mmsi", "time"]
    readings = [(1, at(0), 1), (1, at(DAY), 2), (2, at(DAY), 3), (5, at(5 * DAY), 5)]
    table.replace(make_df(spark, readings, READINGS_SCHEMA), layout)
    first_day_files = table.read_days(end=at(0)).inputFiles()
    original_files = table.read().inputFiles()
    table.upsert(
        make_df(spark, [(1, at(DAY), 20), (3, at(2 * DAY), 40)], READINGS_SCHEMA),
        keys,
        layout,
    )
    changes = make_df(
        spark, [(3, at(2 * DAY), 4), (5, at(5 * DAY), None)], READINGS_SCHEMA
    )
    table.patch(changes.dropna(), changes.select(*keys), "again")
    assert set(original_files) < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="same keys"):
        table.patch(changes, changes.select("mmsi"))

    for _ in range(2):
        table.publish()
        assert (
            values(table.read(), "value")
            == values(spark.table(table.qualified_name), "value")
            == [1, 3, 4, 20]
        )
        assert values(table.read_days(at(DAY + 5), at(DAY + 6)), "value") == [3, 20]
        table.compact()
    assert table.read_days(end=at(0)).inputFiles() == first_day_files
    assert table.includes("again")


def test_files_in_daily_partition_have_disjoint_mmsi_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Warehouse.temporary(session)["readings"]
    table.replace(
        make_df(
            session, [(n * 37 % 1000, at(n), 0) for n in range(1000)], READINGS_SCHEMA
        ),
        partition_by_day("time"),
    )
    by_file = table.read().groupBy("_metadata.file_name")
    ranges = values(
        by_file.agg(F.min("mmsi").alias("lowest"), F.max("mmsi").alias("highest")),
        "lowest",
        "highest",
    )
    assert len(ranges) == 8
    assert all(previous[1] < current[0] for previous, current in pairwise(ranges))


def test_appends_stay_idempotent_after_compaction_and_dispose_removes_only_current_run_folders(
    spark, warehouse
):
    warehouse["numbers"].append(spark.range(1), "earlier")
    reopened = Warehouse(spark, warehouse.location.path)
    table, (previous_run_folder,) = (
        reopened["numbers"],
        warehouse["numbers"].version().folders.values(),
    )
    for batch_id in range(3):
        table.append(spark.range(2), batch_label(batch_id))
    table.compact()
    assert (len(table.version().folders), table.version().labels) == (
        1,
        ["earlier", batch_label(2)],
    )
    assert [
        table.append(spark.range(9), label) for label in ("earlier", batch_label(1))
    ] == [False, False]
    assert reopened.dispose() == table.unused_folders() == [previous_run_folder]
    assert table.read().count() == 7


def test_superseded_folders_are_listed_once_unreferenced(spark, warehouse):
    table = warehouse["numbers"]
    copy = warehouse["copy"]
    table.replace(spark.range(1))
    (original_folder,) = table.version().folders.values()
    copy.mirror(table)
    table.replace(spark.range(2))
    assert table.unused_folders() == []
    copy.mirror(table)
    assert table.unused_folders() == [original_folder]


def test_tables_are_readable_from_another_session(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "it's here"))["numbers"].replace(spark.range(3))
    reopened = Warehouse(spark.newSession(), str(tmp_path / "it's here"), "reopened")[
        "numbers"
    ]
    reopened.publish("It's three numbers")
    assert reopened.read().count() == spark.table("reopened.numbers").count() == 3


def test_materialized_results_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (path,) = materialize(spark.range(1, numPartitions=1), "numbers").inputFiles()
        assert Path(path.removeprefix("file://")).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not StoragePath(spark, path).exists()


def test_with_settings_overrides_config_without_changing_original_session(
    hostile_spark,
):
    config_keys = ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")
    configured_df = with_settings(hostile_spark.range(3), {config_keys[0]: 2})
    assert [configured_df.sparkSession.conf.get(key) for key in config_keys] == [
        "2",
        "America/New_York",
    ]
    assert (configured_df.count(), hostile_spark.conf.get(config_keys[0])) == (3, "8")
