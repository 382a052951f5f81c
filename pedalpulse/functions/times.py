"""Strict date and timestamp parsing, and date part extraction.

All functions use UTC regardless of the session time zone. Malformed strings and nonexistent dates
parse to null.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# M/D/YYYY and H:MM, where M, D and H have one or two digits.
_DAY_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
_CLOCK_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"

# ISO 8601 with a time zone: the common format, which Spark can cast directly, and the general
# format, in which separators and seconds are optional.
_COMMON_ISO_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_ANY_ISO_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"

# Just within the range of a 64-bit microsecond timestamp.
_MAX_EPOCH_SECONDS = 9 * 10**12


def parse_day(text: Column) -> Column:
    """Strictly parse ``M/D/YYYY`` as a date."""
    return F.when(text.rlike(rf"\A{_DAY_PATTERN}\z"), _parse_date_prefix(text))


def parse_minute(text: Column) -> Column:
    """Strictly parse ``M/D/YYYY H:MM`` (24-hour clock) as a timestamp."""
    time_part = F.substring_index(text, " ", -1)
    epoch_seconds = (
        F.unix_date(_parse_date_prefix(text)).cast("long") * DAY
        + F.substring_index(time_part, ":", 1).try_cast("int") * HOUR
        + F.substring_index(text, ":", -1).try_cast("int") * MINUTE
    )
    is_well_formed = text.rlike(rf"\A{_DAY_PATTERN} {_CLOCK_PATTERN}\z")
    return F.when(is_well_formed, F.timestamp_seconds(epoch_seconds))


def _parse_date_prefix(text: Column) -> Column:
    month = F.substring_index(text, "/", 1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring(F.substring_index(text, "/", -1), 1, 4)
    return F.concat_ws("-", year, month, day).try_cast("date")


def list_date_strings(day: dt.date) -> list[str]:
    """Return every string that :func:`parse_day` parses as ``day``."""
    months = {f"{day.month}", f"{day.month:02}"}
    days = {f"{day.day}", f"{day.day:02}"}
    return sorted(f"{m}/{d}/{day.year:04}" for m in months for d in days)


def parse_epoch_micros(text: Column) -> Column:
    """Parse 1 to 17 digits of epoch microseconds as a timestamp, truncated to milliseconds."""
    millis = F.call_function("div", text.try_cast("long"), F.lit(1000))
    return F.when(text.rlike(r"\A[0-9]{1,17}\z"), F.timestamp_millis(millis))


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 datetime ending in ``Z`` or a UTC offset as a timestamp."""
    normalized = F.regexp_replace(text, _ANY_ISO_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8")
    with_seconds = F.replace(normalized, F.lit(":."), F.lit(":00."))
    return (
        F.when(text.rlike(_COMMON_ISO_PATTERN), text)
        .when(text.rlike(_ANY_ISO_PATTERN), with_seconds)
        .try_cast("timestamp")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null if out of range."""
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def midnight(day: dt.date) -> Column:
    """Return the timestamp at the start of ``day``."""
    return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * DAY))


def is_clock_reset(timestamp: Column) -> Column:
    """Check whether a timestamp is before 2000, which indicates a clock reset in these feeds."""
    return timestamp < midnight(dt.date(2000, 1, 1))


def utc_day(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(DAY)) / HOUR).cast("int")


def is_weekend(timestamp: Column) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return F.weekday(utc_day(timestamp)) >= 5


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def hours_between(start: Column, end: Column) -> Column:
    """Return the start of each hour overlapping ``[start, end)``; requires ``start < end``."""
    first_hour = F.unix_seconds(floor_time(start, HOUR))
    last_second = F.unix_seconds(end) - 1
    return F.transform(
        F.sequence(first_hour, last_second, F.lit(HOUR)), F.timestamp_seconds
    )
