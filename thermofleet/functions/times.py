"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermofleet.schema import TRAILING_DAYS

MICROS_PER_SECOND = 1_000_000

# Durations in seconds.
QUARTER_HOUR = 900
HALF_HOUR = 1_800
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Z")
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"
)


def parse_timestamp_utc(text: Column | str) -> Column:
    """Parse an ISO-8601 date or timestamp, assuming UTC if it has no offset.

    Any other input returns null, including the lenient formats that a plain cast accepts.
    """
    has_offset = F.endswith(text, F.lit("Z")) | F.substring(text, -6, 1).isin("+", "-")
    suffix = (
        F.when(F.octet_length(text) == 10, "T00:00:00Z")
        .when(has_offset, "")
        .otherwise("Z")
    )
    # Spark resolves this branch at planning time. Parsing is twice as fast without a suffix.
    normalized_text = F.when(
        F.current_timezone().isin(*_UTC_NAMES), F.concat(text)
    ).otherwise(F.concat(text, suffix))
    return F.when(
        F.rlike(text, F.lit(_ISO_TIMESTAMP_PATTERN)),
        normalized_text.try_cast("timestamp"),
    )


def day_prefix(text: Column | str) -> Column:
    """Extract the date part of an ISO-8601 string without validating it."""
    return F.substring(text, 1, 10)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY))


def start_of_day(day: date | str) -> Column:
    """Return the timestamp for 00:00 UTC on the given day."""
    return F.lit(f"{day}T00:00:00Z").cast("timestamp")


def in_date_range(time_column: str, start: date | str, end: date | str) -> Column:
    """Check whether a timestamp falls within the date range ``[start, end)``."""
    return (F.col(time_column) >= start_of_day(start)) & (
        F.col(time_column) < start_of_day(end)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def storage_time(record_id: Column | str) -> Column:
    """Decode a record's storage time from the Unix seconds in its ID's first eight hex digits."""
    epoch_seconds = F.conv(F.substring(record_id, 1, 8), 16, 10).cast("long")
    return F.when(
        F.rlike(record_id, F.lit(r"\A\p{XDigit}{8}")),
        F.timestamp_seconds(epoch_seconds),
    )


def trailing_range(as_of: date | str, days: int = TRAILING_DAYS) -> tuple[str, str]:
    """Return the half-open date range ``[as_of - days, as_of + 1 day)`` as ISO date strings."""
    as_of_date = date.fromisoformat(str(as_of)[:10])
    return str(as_of_date - timedelta(days=days)), str(as_of_date + timedelta(days=1))
