"""Date and time helpers. Timestamps are UTC ``timestamp_ntz``, regardless of session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    dayofyear,
    expr,
    hour,
    last_day,
    month,
    quarter,
    regexp_extract,
    timestamp_seconds,
    to_unix_timestamp,
    trunc,
    try_to_date,
    weekday,
    weekofyear,
    when,
    year,
)

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.functions.numbers import floor_divide

# ISO format regexes: a date with an optional time to the second, and a minute-precision timestamp.
DATE_OR_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?"
ISO_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Epoch seconds at the start of year 1 and at the end of year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def parse_timestamp(
    column: ColumnOrName, pattern: str = DATE_OR_DATETIME_PATTERN, padded: bool = False
) -> Column:
    """Parse an ISO timestamp that fully matches ``pattern``; null on a mismatch or invalid date.

    If ``padded`` is true, leading and trailing Unicode whitespace is ignored.
    """
    whitespace = r"(?U:\s*+)" if padded else ""
    anchored_pattern = rf"^{whitespace}(?!0000)({pattern}){whitespace}\z"
    return regexp_extract(column, anchored_pattern, 1).try_cast("timestamp_ntz")


def parse_date(column: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse a date using the first matching format, such as ``d.MM.yyyy``; null if none match."""
    return coalesce(*[try_to_date(column, date_format) for date_format in formats])


def epoch_seconds(column: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return to_unix_timestamp(as_column(column).cast("timestamp_ntz"))


def from_epoch_seconds(column: ColumnOrName) -> Column:
    """Convert whole epoch seconds to a timestamp; null outside the years 1 to 9999."""
    seconds = as_column(column)
    timestamp = expr(_EPOCH) + seconds * expr("INTERVAL 1 SECOND")
    return when(seconds.between(_FIRST_SECOND, _LAST_SECOND), timestamp)


def from_epoch_nanos(column: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounded down to the microsecond."""
    return expr(_EPOCH) + floor_divide(column, 1000) * expr("INTERVAL 1 MICROSECOND")


def to_zoned_timestamp(column: ColumnOrName) -> Column:
    """Convert a UTC timestamp to the zoned type that watermarks require, at second precision."""
    return timestamp_seconds(epoch_seconds(column))


def calendar_parts(column: ColumnOrName) -> dict[str, Column]:
    """Return a timestamp's calendar attributes, keyed by name. Monday is day 0 of the week."""
    date = as_column(column).cast("date")
    return {
        "hour_of_day": hour(column),
        "day_of_week": weekday(date),
        "month_no": month(date),
        "quarter_no": quarter(date),
        "calendar_year": year(date),
        "day_of_year": dayofyear(date),
        "iso_week": weekofyear(date),
    }


def period_start(column: ColumnOrName, grain: str) -> Column:
    """Truncate to the start date of the day, week (from Monday), month, quarter or year."""
    if grain not in ("day", "week", *MONTHS_PER_PERIOD):
        raise ValueError(f"Unknown grain {grain!r}.")
    date = as_column(column).cast("date")
    return date if grain == "day" else trunc(date, grain)


def period_end(column: ColumnOrName, grain: str) -> Column:
    """Return the last day of the period that begins at :func:`period_start`."""
    start = period_start(column, grain)
    if grain in MONTHS_PER_PERIOD:
        return last_day(add_months(start, MONTHS_PER_PERIOD[grain] - 1))
    return date_add(start, 6) if grain == "week" else start


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count month boundaries between two dates: January 31 to February 1 is one month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def format_date(column: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return as_column(column).cast("date").cast("string")
