"""Column expressions for wall-clock timestamps and day labels.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the session
time zone, which shifts readings that fall in a daylight saving gap. These functions avoid that shift.
"""

import string
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    find_in_set,
    floor,
    lit,
    substring,
    substring_index,
    translate,
    when,
)

# Date format used by the service and the data stores.
DAY_LABEL_FORMAT = "dd-MMM-yyyy"
_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"

MINUTES_PER_QUARTER_HOUR = 15
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DAY_LABEL_PATTERN = r"\d\d-[A-Za-z]{3}-(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _day_label_to_iso(text: Column, any_case: bool) -> Column:
    """Convert a leading day label to year-month-day order. An unknown month becomes 0, which fails any later cast."""
    month = substring(text, 4, 3)
    month_names = _MONTHS
    if any_case:
        month = translate(month, string.ascii_lowercase, string.ascii_uppercase)
        month_names = month_names.upper()
    day = substring(text, 1, 2)
    year = substring(text, 8, 4)
    time_suffix = substring(text, 12, 9)
    return concat(
        year, lit("-"), find_in_set(month, lit(month_names)), lit("-"), day, time_suffix
    )


def parse_feed_time(text: Column) -> Column:
    """Parse ``09-Apr-2025 13:45:00`` (case-insensitive month) or ``2025-04-09 13:45:00`` (space or ``T``).

    Return null for any other format or an invalid timestamp.
    """
    return (
        when(
            _matches(text, f"{_DAY_LABEL_PATTERN} {_TIME_PATTERN}"),
            _day_label_to_iso(text, any_case=True),
        )
        .when(_matches(text, f"{_ISO_DATE_PATTERN}[ T]{_TIME_PATTERN}"), text)
        .try_cast("timestamp_ntz")
    )


def parse_csv_time(text: Column) -> Column:
    """Parse a timestamp formatted exactly like ``2025-04-09 13:45:00``, or return null."""
    return when(_matches(text, f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}"), text).try_cast(
        "timestamp_ntz"
    )


def parse_day_label(text: Column) -> Column:
    """Parse a date formatted exactly like ``09-Apr-2025``, or return null."""
    return when(
        _matches(text, _DAY_LABEL_PATTERN), _day_label_to_iso(text, any_case=False)
    ).try_cast("date")


def parse_iso_day(text: Column) -> Column:
    """Parse a date formatted exactly like ``2025-04-09``, or return null."""
    return when(_matches(text, _ISO_DATE_PATTERN), text).try_cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret ``timestamp`` in the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_label(date: Column) -> Column:
    """Format a date like ``09-Apr-2025``."""
    return date_format(date, DAY_LABEL_FORMAT)


def clock_label(time: Column) -> Column:
    """Format a timestamp as 24-hour ``HH:mm``."""
    return substring(substring_index(time.cast("string"), " ", -1), 1, 5)


def to_calendar_date(time: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return time.cast("date")


def time_bucket_index(time: Column, bucket_minutes: int) -> Column:
    """Return the index of the bucket containing ``time``. Bucket sizes that evenly divide a day align to midnight."""
    seconds = (time - timestamp_ntz_literal(datetime.min)).cast("long")
    return floor(seconds / (bucket_minutes * 60))


def floor_time(time: Column, bucket_minutes: int) -> Column:
    """Truncate ``time`` to the start of its bucket."""
    return timestamp_ntz_literal(datetime.min) + lit(
        timedelta(minutes=bucket_minutes)
    ) * time_bucket_index(time, bucket_minutes)


def on_quarter_hour(time: Column) -> Column:
    """Check that ``time`` falls exactly on minute 0, 15, 30 or 45."""
    return time == floor_time(time, MINUTES_PER_QUARTER_HOUR)


def quarter_hours_between(start: Column, end: Column) -> Column:
    """Count the quarter-hour boundaries strictly between two timestamps."""
    bucket_diff = time_bucket_index(end, MINUTES_PER_QUARTER_HOUR) - time_bucket_index(
        start, MINUTES_PER_QUARTER_HOUR
    )
    return bucket_diff - on_quarter_hour(end).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed wall-clock seconds, including the fractional part."""
    return (end - start).cast("decimal(18, 6)").cast("double")
