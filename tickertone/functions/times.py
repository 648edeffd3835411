"""Date and time expressions. Dates are always in UTC, regardless of the session time zone."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Minimum and maximum epoch seconds for the years 1 to 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# Capture groups: year, month, day, hour, minute, second, fraction, offset.
ISO_TIME = (
    r"^(?!0000)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
RFC_2822_TIME = (
    r"^(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?"
    r"(\d\d? [A-Za-z]{3} \d{4} \d\d:\d\d:\d\d (?:[+-]\d{4}|GMT|UTC))\z"
)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def is_weekend(day: Column) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def date_array(days: Iterable[date]) -> Column:
    """Build a single constant array column from ``days``."""
    return F.from_json(
        F.lit(json.dumps([day.isoformat() for day in days])), "array<date>"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, clamped to the years 1 to 9999.

    Feeds sometimes send milliseconds or nanoseconds instead, which could overflow a plain conversion
    and fail the job. Those values are clamped to the maximum timestamp, outside any date range.
    """
    min_seconds, max_seconds = EPOCH_RANGE
    clamped = (
        F.when(seconds < min_seconds, min_seconds)
        .when(seconds > max_seconds, max_seconds)
        .otherwise(seconds)
    )
    return F.timestamp_seconds(clamped.cast("bigint"))


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 or RFC 2822 timestamp, or return null. ISO values without an offset are UTC."""
    return F.when(text.rlike(ISO_TIME), _parse_iso_time(text)).otherwise(
        _parse_rfc_2822_time(text)
    )


def _parse_iso_time(text: Column) -> Column:
    extended_format = F.regexp_replace(text, ISO_TIME, "$1-$2-$3T$4:$5:$6.$7$8")
    zero_filled = F.regexp_replace(extended_format, r"([T:.])(?!\d)", r"$1\0")
    return F.regexp_replace(zero_filled, r"(\.\d+)$", "$1Z").try_cast("timestamp_ltz")


def _parse_rfc_2822_time(text: Column) -> Column:
    without_weekday = F.regexp_extract(text, RFC_2822_TIME, 1)
    with_numeric_offset = F.regexp_replace(without_weekday, "GMT|UTC", "+0000")
    return F.try_to_timestamp(with_numeric_offset, F.lit("d MMM yyyy HH:mm:ss Z"))
