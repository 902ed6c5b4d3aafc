"""Clean raw reports: validate, flag, cast and normalize."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import point
from wakeline.functions.ordering import report_order, report_rank
from wakeline.functions.times import is_valid_timestamp, to_utc
from wakeline.operators.sequencing import Sequencer, apply_per_vessel
from wakeline.operators.skew import (
    repartition_light_keys_by_range,
    ensure_skew_metadata,
)
from wakeline.schemas import MAX_MMSI, MIN_MMSI, RAW_TYPES, REPORT_COLUMNS

ZERO_POSITION = "zero_position"
MISSING_FIELD = "missing_non_critical"
EXACT_DUPLICATE = "exact_duplicate"
CONFLICTING_DUPLICATE = "same_time_diff_position"

# Non-critical raw fields: a report missing any of them is flagged but remains valid.
EXPECTED_FIELDS = (
    "vesselname",
    "imo",
    "callsign",
    "vesseltype",
    "length",
    "width",
    "draft",
    "cargo",
)

# Raw-to-cleaned column name mapping, and target types for the numeric columns.
CLEANED_NAMES = {
    "vesselname": "vessel_name",
    "callsign": "call_sign",
    "vesseltype": "vessel_type",
    "transceiverclass": "transceiver_class",
}
NUMERIC_TYPES = {
    "lat": "decimal(10,6)",
    "lon": "decimal(10,6)",
    "sog": "decimal(5,2)",
    "cog": "decimal(5,2)",
    "heading": "int",
    "vessel_type": "int",
    "status": "int",
    "length": "decimal(6,2)",
    "width": "decimal(5,2)",
    "draft": "decimal(4,2)",
    "cargo": "int",
}
IMO_PATTERN = r"^IMO[0-9]{7}\z"

# Cleaned rows retain the raw timestamp string and the unrounded point, which are needed
# to detect late-arriving duplicates.
CLEANED_COLUMNS = (
    *REPORT_COLUMNS,
    "flag_reason",
    "duplicate_count",
    "location_point",
    "basedatetime",
    "ingested_at",
)


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid report must satisfy, keyed by rejection reason."""
    return {
        "missing_mmsi": F.isnotnull("mmsi"),
        "bad_mmsi": F.expr(f"mmsi BETWEEN {MIN_MMSI} AND {MAX_MMSI}"),
        "missing_time": F.isnotnull("basedatetime"),
        "bad_time": is_valid_timestamp("basedatetime"),
        "missing_position": F.expr(
            "lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)"
        ),
        "bad_position": F.expr("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"),
    }


def rejection_reason() -> Column:
    """Return the name of the first validation rule a raw report fails, or null if it is valid."""
    return F.coalesce(
        *(
            F.when(~condition, reason)
            for reason, condition in _validation_rules().items()
        )
    )


def rejected_reports(raw: DataFrame) -> DataFrame:
    """Return full raw rows with a missing or invalid MMSI, timestamp or position, adding a ``reason``."""
    return raw.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def valid_reports(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return raw rows that pass validation, adding ``location_point`` and ``lacks_field`` for flagging.

    With ``strict``, an unparseable timestamp on an otherwise valid report fails the job.
    """
    rules = _validation_rules()
    is_parseable = rules.pop("bad_time")
    is_valid = F.lit(True)
    for condition in rules.values():
        is_valid &= condition
    if strict:
        error_expr = F.expr(
            "raise_error(concat('Unreadable report time: ', basedatetime))"
        )
        is_parseable = F.when(is_valid & ~is_parseable, error_expr).otherwise(True)
    missing_field_expr = " OR ".join(
        (
            f"{name} IS NULL OR isnan({name})"
            if RAW_TYPES[name] == "double"
            else f"{name} IS NULL"
        )
        for name in EXPECTED_FIELDS
    )
    return raw.filter(is_valid & is_parseable).withColumns(
        {
            "location_point": point("lon", "lat"),
            "lacks_field": F.expr(missing_field_expr),
        }
    )


def summarize_duplicates(valid_df: DataFrame) -> DataFrame:
    """Count the rows and distinct positions for each duplicated MMSI and raw timestamp pair."""
    return (
        valid_df.groupBy("mmsi", "basedatetime")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("lat", "lon").alias("unique_positions"),
        )
        .filter("record_count > 1")
    )


def is_zero_position() -> Column:
    """Check whether the unrounded position is (0, 0), which a receiver sends when it has no fix."""
    return F.expr("location_point.lat = 0 AND location_point.lon = 0")


def flag_reports(
    valid_df: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``duplicate_count`` and a comma-separated ``flag_reason``, which is null if no flag applies.

    Duplicates are reports with the same MMSI and raw timestamp string. All of them are kept.
    ``partition_columns`` lists columns the input is already partitioned by; duplicates must share their values.
    """
    flags = {
        ZERO_POSITION: is_zero_position(),
        MISSING_FIELD: F.col("lacks_field"),
        EXACT_DUPLICATE: F.expr(
            "duplicate_count > 1 AND south = north AND west = east"
        ),
        CONFLICTING_DUPLICATE: F.expr("south < north OR west < east"),
    }
    reasons = F.nullif(
        F.concat_ws(
            ",", *(F.when(condition, flag) for flag, condition in flags.items())
        ),
        F.lit(""),
    )
    bounds = {
        "south": F.min("location_point.lat"),
        "north": F.max("location_point.lat"),
        "west": F.min("location_point.lon"),
        "east": F.max("location_point.lon"),
    }

    def add_flags(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        counted_df = sequencer.count_peers(
            df, [*partition_columns, "basedatetime"], "duplicate_count", **bounds
        )
        return counted_df.withColumn("flag_reason", reasons).drop(*bounds)

    return apply_per_vessel(valid_df, add_flags)


def has_flag(flag: str) -> Column:
    return F.expr(f"coalesce(contains(flag_reason, '{flag}'), false)")


def _numeric_cast_expr(name: str, data_type: str, strict: bool) -> str:
    source_expr = f"rint({name})" if data_type == "int" else name
    cast_expr = f"try_cast({source_expr} AS {data_type})"
    if not strict:
        return cast_expr
    error_expr = f"raise_error(concat('{name} does not fit {data_type}: ', {name}))"
    return f"if({cast_expr} IS NULL AND {name} IS NOT NULL AND NOT isnan({name}), {error_expr}, {cast_expr})"


def normalize_reports(valid_df: DataFrame, strict: bool = False) -> DataFrame:
    """Rename, cast and normalize the report fields; other columns pass through.

    Decimals round half away from zero and integer codes half to even. A value that overflows its
    type becomes null, or fails the job with ``strict``. An existing ``base_datetime`` column is
    preserved. Supports streaming DataFrames.
    """
    cast_exprs = {
        name: _numeric_cast_expr(name, data_type, strict)
        for name, data_type in NUMERIC_TYPES.items()
    }
    field_exprs = cast_exprs | {
        "cargo": f"nullif({cast_exprs['cargo']}, 0)",
        "vessel_name": "lower(nullif(trim(vessel_name), ''))",
        "call_sign": "upper(nullif(trim(call_sign), ''))",
        "transceiver_class": "nullif(trim(transceiver_class), '')",
    }
    imo = F.trim("imo")
    timestamp = (
        F.col("base_datetime")
        if "base_datetime" in valid_df.columns
        else to_utc("basedatetime")
    )
    return valid_df.withColumnsRenamed(CLEANED_NAMES).withColumns(
        {name: F.expr(expr) for name, expr in field_exprs.items()}
        | {"imo": F.when(imo.rlike(IMO_PATTERN), imo), "base_datetime": timestamp}
    )


def typed_reports(raw: DataFrame) -> DataFrame:
    """Clean reports without flagging them, which avoids a shuffle. Supports streaming DataFrames."""
    return normalize_reports(valid_reports(raw)).select(
        *REPORT_COLUMNS, "location_point"
    )


def clean_reports(
    raw: DataFrame, strict: bool = False, day_column: str | None = None
) -> DataFrame:
    """Build the cleaned table: one typed row per valid report, with quality flags and duplicates retained.

    If ``day_column`` is given, it is added with the UTC date, and duplicates are colocated by range partitioning
    on day, vessel and timestamp. The result can then be written by day without another shuffle or sort.
    """
    valid_df = valid_reports(ensure_skew_metadata(raw), strict)
    range_keys = ()
    columns = CLEANED_COLUMNS
    if day_column:
        range_keys = (day_column, "mmsi", "base_datetime")
        columns = (*CLEANED_COLUMNS, day_column)
        parsed_df = valid_df.withColumn("base_datetime", to_utc("basedatetime"))
        valid_df = repartition_light_keys_by_range(
            parsed_df.withColumn(day_column, F.expr("date(base_datetime)")), range_keys
        )
    return normalize_reports(flag_reports(valid_df, range_keys), strict).select(
        *columns
    )


def recompute_duplicate_flags(cleaned: DataFrame) -> DataFrame:
    """Recompute duplicate flags and counts across reports that were cleaned separately."""
    unflagged_df = cleaned.withColumn("lacks_field", has_flag(MISSING_FIELD)).drop(
        "flag_reason", "duplicate_count"
    )
    return flag_reports(unflagged_df).select(*cleaned.columns)


def number_reports(cleaned: DataFrame, name: str = "report_no") -> DataFrame:
    """Number each vessel's reports from 1 in report order."""
    return apply_per_vessel(
        cleaned,
        lambda df, sequencer: sequencer.number(df, report_order(df.columns), name),
    )


def deduplicate_reports(cleaned: DataFrame) -> DataFrame:
    """Keep the first report in report order per vessel and timestamp, preferring positions other than (0, 0)."""
    return (
        cleaned.groupBy("mmsi", "base_datetime")
        .agg(
            F.min(report_rank("lat = 0 AND lon = 0 AS at_zero")).alias("kept"),
            F.count("*").alias("copy_count"),
        )
        .select("mmsi", *(f"kept.{name}" for name in REPORT_COLUMNS[1:]), "copy_count")
    )
