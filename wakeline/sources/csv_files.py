"""Batch and streaming readers for CSV files of position reports.

Files are read as raw text so that lines that fail to parse are preserved verbatim. Column positions are
resolved from each file's header.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.schemas import RAW_COLUMNS, RAW_TYPES, REPORT_FIELDS
from wakeline.sources.files import StoragePath
from wakeline.sources.scratch import materialize

# Null markers that spreadsheets and DataFrame libraries write to CSV fields.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

HEADER = ",".join(REPORT_FIELDS)
LINES_PER_CHUNK = 50_000

# Prefix of the ``problem`` value on every line of a rejected file. The missing column names follow it.
MISSING_COLUMNS_PREFIX = "missing_columns:"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'
_VALID_QUOTING_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_WELL_FORMED_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(RAW_COLUMNS) - 1}}}+\z"
)

# Header detection retains only the text of matching lines. A typical record fails fast on its first field.
_HEADER_FIELD_PATTERN = f"(?s)^(?![0-9]{{9}},).*?({'|'.join(REPORT_FIELDS)})"

# A cast alone would also accept "Infinity", "1d" and hexadecimal as numbers.
_NON_NUMERIC_PATTERN = "[^0-9.eE+ -]"


def find_common_folder(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the deepest folder that contains all the given files and equals or contains all the given folders."""
    locations = (StoragePath(spark, path) for path in paths)
    folders = [
        loc.bare_path() if loc.is_folder() else posixpath.dirname(loc.bare_path())
        for loc in locations
    ]
    return posixpath.commonpath(folders or ["/"])


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the ``file_path`` and ``line_text`` of each line in the given files or folders, for :func:`parse_files`."""
    return _with_line_positions(spark.read.text(list(paths), recursiveFileLookup=True))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from a landing folder, like :func:`read_lines`. A micro-batch always contains whole files."""
    return _with_line_positions(spark.readStream.text(folder, recursiveFileLookup=True))


def list_files(spark: SparkSession, paths: Sequence[str], root: str) -> DataFrame:
    """Return the ``file_name``, relative to ``root``, of each file under the paths, including header-only files."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return (
        files.select("_metadata.file_path").select(_relative_file_name(root)).distinct()
    )


def _with_line_positions(lines: DataFrame) -> DataFrame:
    with_metadata = lines.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "value AS line_text"
    )
    return with_metadata.filter("trim(line_text) != ''")


def _relative_file_name(root: str) -> Column:
    """Return ``file_path`` relative to ``root``, or the original file name for a chunk from :func:`restore_files`."""
    folder = "substring_index(substring_index(file_path, '/', -2), '/', 1)"
    original_name = f"replace(substring({folder}, instr({folder}, '-') + 1), '~', '%')"
    root_pattern = f"^[^/]*(//[^/]*)?(/[^/]+){{{root.rstrip('/').count('/')}}}/"
    relative_path = (
        f"replace(regexp_replace(file_path, '{root_pattern}', ''), '+', '%2B')"
    )
    return F.expr(
        f"url_decode(if(startswith({folder}, 'piece='), {original_name}, {relative_path})) AS file_name"
    )


def _split_raw_fields(line_column: str) -> Column:
    """Split a correctly quoted line into its raw fields, preserving quotes and escapes."""
    return F.regexp_extract_all(
        F.concat(line_column, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )


def _detect_file_layouts(lines: DataFrame, root: str) -> DataFrame:
    """Return each file's ``header``, duplicate header count (``repeats``) and report field indexes (``places``).

    ``places`` is null for the standard column order. ``refusal`` is the rejection reason if a field is missing.
    """
    header_candidate = F.when(
        F.col("line_text").rlike(_HEADER_FIELD_PATTERN), F.col("line_text")
    )
    line_order = F.when(
        F.col("file_block_start") == 0, F.monotonically_increasing_id()
    ).otherwise(2**63 - 1)
    column_names = F.transform(
        _split_raw_fields("header"), lambda name: F.btrim(name, F.lit('"'))
    )
    missing_columns = F.array_join(
        F.array_except(F.lit(list(REPORT_FIELDS)), "names"), ","
    )
    field_indexes = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in REPORT_FIELDS)
    )
    return (
        lines.withColumn("place", line_order)
        .groupBy("file_path", header_candidate.alias("text"))
        .agg(F.min("place").alias("place"), F.count("*").alias("copies"))
        .groupBy("file_path")
        .agg(
            F.expr("min_by(coalesce(text, ''), place) AS header"),
            F.expr("min_by(copies, place) - 1 AS repeats"),
        )
        .withColumn("names", column_names)
        .select(
            "file_path",
            _relative_file_name(root),
            "header",
            "repeats",
            F.when(F.col("names") != F.lit(list(REPORT_FIELDS)), field_indexes).alias(
                "places"
            ),
            F.size("names").alias("width"),
            F.when(
                missing_columns != "",
                F.concat(F.lit(MISSING_COLUMNS_PREFIX), missing_columns),
            ).alias("refusal"),
        )
    )


def parse_files(lines: DataFrame, root: str) -> DataFrame:
    """Parse whole files with :func:`parse_lines`, adding their ``file_name`` relative to ``root``.

    Columns are matched by exact name against each file's first line, and unknown columns are ignored. If a
    file is missing a report field, all its lines are flagged in ``problem``. Only headers and space-only
    lines are dropped. The input is scanned twice, and is not shuffled unless there are very many files.
    """
    layouts = materialize(_detect_file_layouts(lines, root), "csv-layouts")
    repeat_index = F.expr("explode(sequence(1, repeats))")
    repeated_headers = layouts.filter("repeats > 0 AND refusal IS NULL").withColumn(
        "repeats", repeat_index
    )
    records = (
        lines.join(layouts, "file_path")
        .filter("line_text != header OR refusal IS NOT NULL")
        .select(*layouts.columns, "line_text")
        .union(repeated_headers.withColumn("line_text", F.col("header")))
    )
    needs_reorder = F.expr("places IS NOT NULL AND refusal IS NULL") & F.col(
        "line_text"
    ).rlike(_VALID_QUOTING_PATTERN)
    reordered_line = (
        "array_join(transform(places, place -> get(spelled, place)), ',', '')"
    )
    records = records.withColumn(
        "spelled", F.when(needs_reorder, _split_raw_fields("line_text"))
    ).selectExpr(
        "file_name",
        "line_text",
        f"nvl2(spelled, {reordered_line}, line_text) AS record",
        "coalesce(refusal, if(size(spelled) > width, 'too_many_fields', NULL)) AS misfit",
    )
    parsed = parse_lines(records, "record")
    return parsed.withColumn("problem", F.coalesce("misfit", "problem")).drop(
        "record", "misfit"
    )


def null_if_missing(field: str) -> Column:
    """Return null if the field exactly matches a missing-value token, otherwise its value unchanged."""
    return F.expr(f"if({field} IN {MISSING_VALUE_TOKENS}, NULL, {field})")


def _parse_number(name: str) -> Column:
    """Cast a numeric field to its declared type, or null if invalid. Integers may have a decimal point or exponent."""
    value = f"try_cast({name} AS {RAW_TYPES[name]})"
    if RAW_TYPES[name] == "bigint":
        as_decimal = f"try_cast(trim({name}) AS decimal(38, 19))"
        value = f"coalesce({value}, if({as_decimal} % 1 = 0, try_cast({as_decimal} AS bigint), NULL))"
    return F.expr(value).alias(name)


def parse_lines(lines: DataFrame, line_column: str = "line_text") -> DataFrame:
    """Parse ``line_column`` into the raw report fields, setting ``problem`` for lines that fail to parse.

    Fields must be in the standard order. Short lines are padded with nulls. Values are not range-checked here.
    """
    line = F.col(line_column)
    schema = ", ".join(f"{name} string" for name in RAW_COLUMNS)
    numeric_columns = [
        name for name, data_type in RAW_TYPES.items() if data_type != "string"
    ]
    cast_failed = F.expr(
        " OR ".join(
            f"{name} IS NOT NULL AND numbers.{name} IS NULL" for name in numeric_columns
        )
    )
    malformed_reason = F.when(
        line.rlike(_VALID_QUOTING_PATTERN), "too_many_fields"
    ).otherwise("unclosed_quote")
    has_invalid_number = cast_failed | F.concat_ws("", *numeric_columns).rlike(
        _NON_NUMERIC_PATTERN
    )
    parse_error = F.when(F.isnull("fields"), malformed_reason).when(
        has_invalid_number, "bad_number"
    )
    return (
        lines.withColumn(
            "fields",
            F.from_csv(
                F.when(line.rlike(_WELL_FORMED_PATTERN), line), schema, {"escape": '"'}
            ),
        )
        .withColumns({name: null_if_missing(f"fields.{name}") for name in RAW_COLUMNS})
        .withColumn("numbers", F.struct(*map(_parse_number, numeric_columns)))
        .withColumns(
            {"problem": parse_error}
            | {name: F.col(f"numbers.{name}") for name in numeric_columns}
        )
        .drop("fields", "numbers")
    )


def restore_files(
    archive: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write an archive of (``file_name``, ``line_no``, ``line_text``) to a folder as CSV files.

    Large files are split into chunks, each with a header, to bound the size of each write. The original
    file name, including any special characters, is encoded in each chunk's folder name and decoded on read.
    """
    encoded_name = "replace(replace(url_encode(file_name), '*', '%2A'), '%', '~')"
    chunk_id = F.expr(
        f"concat(abs(line_no DIV {lines_per_piece}), '-', {encoded_name})"
    )
    lines = archive.select(
        chunk_id.alias("piece"), F.lit(True).alias("is_record"), "line_no", "line_text"
    )
    headers = (
        lines.select("piece")
        .distinct()
        .select("piece", F.lit(False), F.lit(1), F.lit(HEADER))
    )
    (
        lines.filter("line_no != 1")
        .union(headers)
        .repartition("piece")
        .sortWithinPartitions("piece", "is_record", "line_no")
        .select("piece", "line_text")
        .write.mode("append")
        .partitionBy("piece")
        .text(folder)
    )
