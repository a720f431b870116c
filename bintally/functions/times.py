"""Timestamp and local date helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    from_utc_timestamp,
    greatest,
    lit,
    pmod,
    raise_error,
    regexp_replace,
    substring,
    timestamp_add,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from bintally.functions.text import strip_whitespace

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)
_DATE_PATTERN = (
    r"\A(?:(\d{4})([-/])(\d\d?)\2(\d\d?)|(\d\d?)/(\d\d?)/(\d{4}))"
    r"(?: (?:[01]?\d|2[0-3])(?::[0-5]\d){1,2})?\z"
)
_MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def parse_instant(
    text: Column, strict: bool = False, pattern: str | None = None
) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset.

    Invalid input returns null, or fails the query if ``strict`` is set. For feeds in another
    format, pass a Spark datetime ``pattern``; those values are interpreted as UTC.
    """
    if pattern:
        parsed = try_to_timestamp(concat(text, lit("Z")), lit(f"{pattern}X"))
        timestamp = when(year(to_local_date(parsed, "UTC")).between(1, 9999), parsed)
    else:
        has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
        with_offset = when(has_offset, text).otherwise(concat(text, lit("Z")))
        timestamp = when(
            text.rlike(_TIMESTAMP_PATTERN), with_offset.try_cast("timestamp")
        )
    if not strict:
        return timestamp
    parse_error = raise_error(concat(lit("unreadable time: "), text))
    return when(text.isNotNull(), coalesce(timestamp, parse_error))


def parse_date(text: Column | str) -> Column:
    """Parse a spreadsheet date from 1900 to 2099 in yyyy-M-d, yyyy/M/d or M/d/yyyy format.

    Surrounding whitespace and a trailing time of day are ignored. Any other input returns null,
    including serial numbers, bare years and dates followed by text.
    """
    stripped = strip_whitespace(text)
    year_first = regexp_replace(stripped, _DATE_PATTERN, "$1$7-$3$5-$4$6")
    parsed = when(stripped.rlike(_DATE_PATTERN), year_first.try_cast("date"))
    return when(year(parsed).between(1900, 2099), parsed)


def to_local_time(timestamp: Column | str, zone: str) -> Column:
    """Convert a timestamp to wall-clock time (``timestamp_ntz``) in the given time zone."""
    local_micros = unix_micros(from_utc_timestamp(timestamp, zone))
    return timestamp_add(
        "MICROSECOND", local_micros, lit("1970-01-01").cast("timestamp_ntz")
    )


def to_local_date(timestamp: Column | str, zone: str) -> Column:
    """Convert a timestamp to a date in the given time zone."""
    return to_local_time(timestamp, zone).cast("date")


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + duration // _MICROSECOND)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned period containing the timestamp."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(duration // _MICROSECOND)))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the epoch."""
    start_micros = unix_micros(period_start(timestamp, duration))
    return call_function("div", start_micros, lit(duration // _MICROSECOND))


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of units."""
    return (unix_micros(end) - unix_micros(start)) / (unit // _MICROSECOND)


def last_activity_time(movement_time: Column | str, stow_time: Column | str) -> Column:
    """Return the later of a bin's last movement and last stow times, or null if both are null."""
    return greatest(movement_time, stow_time)


def collect_timestamp_aggregate(df: DataFrame, agg_expr: Column) -> datetime | None:
    """Collect a timestamp aggregate to the driver so that filters on it can be pushed down."""
    (micros,) = df.agg(unix_micros(agg_expr)).first()
    return None if micros is None else _EPOCH + micros * _MICROSECOND
