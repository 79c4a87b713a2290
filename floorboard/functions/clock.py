"""Arithmetic on dates and timezone-naive local timestamps.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone,
which shifts times around DST transitions. These helpers do not depend on the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def start_of_day(day: Column | date) -> Column:
    """Return the timestamp of midnight at the start of a date."""
    return F.lit(day).cast("timestamp_ntz")


def instant(text: str | None) -> Column:
    """Parse a timestamp string, the format jobs use to record their progress."""
    return F.lit(text).cast("timestamp_ntz")


def start_of_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(F.to_date(timestamp), "week")


def start_of_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def add_days(timestamp: Column | str, days: int = 1) -> Column:
    """Return the date ``days`` calendar days after a date or timestamp."""
    return F.date_add(F.to_date(timestamp), days)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def seconds_to_interval(seconds: int) -> Column:
    """Convert seconds to an interval that can be added to a timestamp."""
    return F.expr(f"INTERVAL {seconds} SECONDS")


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds elapsed from one timestamp column to a later one."""
    return F.expr(f"CAST({end} - {start} AS BIGINT)")


def exact_seconds_between(start: str, end: str) -> Column:
    """Return fractional elapsed seconds, so durations can be summed before truncation."""
    return F.expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the minute, hour or day bucket that contains a timestamp."""
    return F.expr(f"CAST({timestamp_col} - {_EPOCH} AS BIGINT) DIV {bucket_seconds}")


def day_and_minute_buckets(timestamp_col: str) -> list[Column]:
    """Return a timestamp's day and minute buckets, for partitioning a long timeline."""
    return [time_bucket(timestamp_col, DAY), time_bucket(timestamp_col, MINUTE)]


def slot_start(bucket: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return F.expr(_EPOCH) + seconds_to_interval(bucket_seconds) * bucket


def parse_day(text: str) -> date:
    """Parse YYYY-MM-DD or ``today`` as a date. This is the only place the system clock is read."""
    return date.today() if text == "today" else date.fromisoformat(text)


def monday_on_or_before(day: date) -> date:
    """Return the Monday on or before a Python date, as ``start_of_week`` does for a column."""
    return day - timedelta(days=day.weekday())


def date_range(start: date, end: date, step: int = 1) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive, ``step`` days apart."""
    return [start + timedelta(days=n) for n in range(0, (end - start).days + 1, step)]
