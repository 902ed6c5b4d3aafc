"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff`` convert these values through the
session time zone and return incorrect results in DST gaps. These helpers do not depend on that zone.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO 8601 formats: a date, optionally followed by a time, fractional seconds and a UTC offset.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
ISO_8601_PATTERN = f" *{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}{_OFFSET_PATTERN}?)? *"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_valid_timestamp(text: str) -> Column:
    """Check whether a string is a valid date or timestamp in an accepted format. Null input returns null."""
    matches_format = F.regexp_like(text, F.lit(rf"^{ISO_8601_PATTERN}\z"))
    return matches_format & F.expr(
        f"try_cast(left(trim({text}), 10) AS date) IS NOT NULL OR {text} IS NULL"
    )


def to_utc(text: str) -> Column:
    """Parse a string that passes :func:`is_valid_timestamp` to a UTC timestamp, assuming UTC if it has no offset."""
    trimmed = f"trim({text})"
    local_timestamp = f"try_cast({trimmed} AS timestamp_ntz)"
    return F.expr(f"""
        CASE WHEN octet_length({trimmed}) > 24 AND substring({trimmed}, -6, 1) IN ('+', '-')
             THEN {local_timestamp} - try_cast(right({trimmed}, 6) AS INTERVAL HOUR TO MINUTE)
             ELSE {local_timestamp} END
    """)


def parse_time(value: str | datetime) -> datetime:
    """Parse a job argument to a naive UTC datetime, accepting the same formats as report timestamps."""
    if isinstance(value, str):
        if not re.fullmatch(ISO_8601_PATTERN, value):
            raise ValueError(f"{value!r} is not an ISO 8601 date or time")
        value = datetime.fromisoformat(value.strip(" "))
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def time_literal(value: str | datetime) -> Column:
    """Convert a job argument to a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{parse_time(value).isoformat()}'")


def _seconds_between_sql(start: str, end: str) -> str:
    return f"cast(({end}) - ({start}) AS decimal(18, 6))"


def seconds_between(start: str, end: str) -> Column:
    return F.expr(f"double({_seconds_between_sql(start, end)})")


def hours_between(start: str, end: str) -> Column:
    return F.expr(f"double({_seconds_between_sql(start, end)}) / 3600")


def epoch_micros(timestamp: str) -> Column:
    return F.expr(f"bigint({_seconds_between_sql(_EPOCH, timestamp)} * 1000000)")


def from_epoch_micros(micros: str) -> Column:
    return F.expr(f"{_EPOCH} + INTERVAL '0.000001' SECOND * ({micros})")


def floor_time_bucket(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``bucket_seconds`` that contains the timestamp."""
    return F.expr(
        f"floor(bigint(floor({_seconds_between_sql(_EPOCH, timestamp)})) / {bucket_seconds})"
    )


def ceil_time_bucket(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the first bucket that starts at or after the timestamp."""
    return F.expr(
        f"ceil(bigint(ceil({_seconds_between_sql(_EPOCH, timestamp)})) / {bucket_seconds})"
    )


def time_bucket_start(bucket_index: str, bucket_seconds: int) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return F.expr(f"{_EPOCH} + INTERVAL {bucket_seconds} SECONDS * ({bucket_index})")


def format_iso_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``, appending six fractional digits unless they are all zero."""
    text = f"replace(string({timestamp}), ' ', 'T')"
    return F.expr(f"if(contains({text}, '.'), rpad({text}, 26, '0'), {text})")
