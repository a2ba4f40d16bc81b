"""Time arithmetic on epoch milliseconds, independent of the session time zone.

An epoch value in the wrong unit can be millions of years off and overflow a timestamp. Such
values are shifted into range by whole 400-year Gregorian cycles and shifted back afterwards, so
no 64-bit value raises an error.
"""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewick.functions.columns import to_column, floor_div, floor_to, truncating_div

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

CALENDAR_UNITS = ("minute", "hour", "day", "week", "month", "quarter", "year")

# Gregorian dates and weekdays repeat every 400 years.
_CYCLE_YEARS, _CYCLE = 400, 146_097 * DAY

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Timestamp formats used in messages (ISO 8601 with an offset or Z) and in index documents.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_DOCUMENT_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}\z"
_SIGNED_YEAR_PATTERN = r"\A[+-]\d+"


def parse_epoch_ms(text: str, zone: str = "UTC") -> int:
    """Parse an ISO date or datetime to epoch milliseconds, using ``zone`` if it has no offset."""
    dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=ZoneInfo(zone))
    return (dt - _EPOCH) // timedelta(milliseconds=1)


def format_date(time_ms: int) -> str:
    """Format epoch milliseconds as a UTC date, e.g. ``2023-11-04``."""
    return (_EPOCH + timedelta(milliseconds=time_ms)).date().isoformat()


def zoneless_to_ms(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch milliseconds, treating it as UTC."""
    return floor_div(
        F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ_SQL), timestamp), 1_000
    )


def is_in_calendar_range(time_ms: Column | str) -> Column:
    """Return whether ``time_ms`` falls in years 1 to 9999. Values in the wrong unit do not."""
    return to_column(time_ms).between(
        parse_epoch_ms("0001-01-01"), parse_epoch_ms("9999-12-31") + DAY - 1
    )


def calendar_timestamp(time_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp; null unless ``is_in_calendar_range``."""
    return F.timestamp_millis(F.when(is_in_calendar_range(time_ms), to_column(time_ms)))


def calendar_date(time_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date; null unless ``is_in_calendar_range``."""
    return F.when(is_in_calendar_range(time_ms), _to_date(time_ms))


def utc_date(time_ms: Column | str) -> Column:
    """Format as a UTC date, e.g. ``2023-11-02``; years outside 1 to 9999 are signed (ISO 8601)."""
    return _format_with_extended_year(time_ms, lambda ms: _to_date(ms).cast("string"))


def local_date(time_ms: Column | str, zone: str) -> Column:
    return _format_with_extended_year(
        time_ms, lambda ms: _to_date(_wall_clock_ms(ms, zone)).cast("string")
    )


def format_message_time(time_ms: Column | str) -> Column:
    """Format as a UTC timestamp truncated to seconds, e.g. ``2023-11-02T08:15:07.000Z``."""
    return F.concat(
        _format_with_extended_year(time_ms, _format_iso_seconds), F.lit(".000Z")
    )


def document_time(time_ms: Column | str) -> Column:
    """Format as a UTC timestamp truncated to seconds, e.g. ``2023-11-02T08:15:07.000+0000``."""
    return F.concat(
        _format_with_extended_year(time_ms, _format_iso_seconds), F.lit(".000+0000")
    )


def message_time_to_ms(text: Column) -> Column:
    """Parse ``format_message_time`` output to epoch milliseconds, including extended years."""
    year = F.regexp_extract(text, _SIGNED_YEAR_PATTERN, 0).try_cast("long")
    cycles = truncating_div(year - _EPOCH.year, F.lit(_CYCLE_YEARS))
    shifted_text = F.regexp_replace(
        text, _SIGNED_YEAR_PATTERN, (year - cycles * _CYCLE_YEARS).cast("string")
    )
    shifted_ms = F.unix_millis(shifted_text.try_cast("timestamp"))
    extended_ms = F.try_add(shifted_ms, F.try_multiply(cycles, F.lit(_CYCLE)))
    # Both "+" and "-" sort before "0", so this comparison detects a signed year.
    return F.when(text < "0", extended_ms).otherwise(
        F.unix_millis(text.try_cast("timestamp"))
    )


def parse_message_time(text: Column) -> Column:
    """Parse an ISO timestamp with an offset or Z; return null for any other format."""
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def parse_document_time(text: Column) -> Column:
    """Parse a timestamp like ``2023-10-29T02:30:05.000+0200``; return null for any other format."""
    return F.when(text.rlike(_DOCUMENT_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def calendar_floor(time_ms: Column | str, unit: str, zone: str) -> Column:
    """Truncate ``time_ms`` to the start of its calendar ``unit`` in ``zone``.

    Weeks start on Monday. Minutes and hours are truncated by subtracting the elapsed time, so
    both occurrences of the hour that repeats at the end of DST stay in separate buckets.
    """
    if unit not in CALENDAR_UNITS:
        raise ValueError(f"Unknown calendar unit {unit!r}; use one of {CALENDAR_UNITS}")
    in_range_ms = F.when(is_in_calendar_range(time_ms), to_column(time_ms)).otherwise(
        to_column(time_ms) % _CYCLE
    )
    local_ms = _wall_clock_ms(in_range_ms, zone)
    if unit in ("minute", "hour"):
        elapsed_ms = F.pmod(local_ms, F.lit(MINUTE if unit == "minute" else HOUR))
    else:
        start_date = (
            _to_date(local_ms) if unit == "day" else F.trunc(_to_date(local_ms), unit)
        )
        midnight = F.timestamp_millis(F.unix_date(start_date).cast("long") * DAY)
        elapsed_ms = in_range_ms - F.unix_millis(F.to_utc_timestamp(midnight, zone))
    return F.coalesce(F.try_subtract(time_ms, elapsed_ms), floor_to(time_ms, MINUTE))


def _format_with_extended_year(
    time_ms: Column | str, formatter: Callable[[Column], Column]
) -> Column:
    """Apply ``formatter`` to a time in any year. Its output must start with a four-digit year."""
    time_ms = to_column(time_ms)
    floored_ms = floor_to(time_ms, SECOND)
    shifted_ms = floored_ms % _CYCLE
    year = (
        F.year(_to_date(shifted_ms))
        + truncating_div(floored_ms, F.lit(_CYCLE)) * _CYCLE_YEARS
    )
    extended_text = F.overlay(
        formatter(shifted_ms), F.format_string("%+05d", year), 1, 4
    )
    return F.when(is_in_calendar_range(time_ms), formatter(time_ms)).otherwise(
        extended_text
    )


def _format_iso_seconds(time_ms: Column) -> Column:
    timestamp = F.timestamp_add(
        "SECOND", floor_div(time_ms, SECOND), F.expr(_EPOCH_NTZ_SQL)
    )
    return F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))


def _to_date(time_ms: Column | str) -> Column:
    return F.date_from_unix_date(floor_div(time_ms, DAY).cast("int"))


def _wall_clock_ms(time_ms: Column | str, zone: str) -> Column:
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(time_ms), zone))
