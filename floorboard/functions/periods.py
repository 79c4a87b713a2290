"""Reporting windows and target proration factors derived from a report date.

The date is a column, so the same rules apply to single-day runs and backfills. For a literal date,
Spark constant-folds the expressions and pushes the resulting bounds down to the scans.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorboard.functions.clock import start_of_week, start_of_month

# Pull-through covers loans that reached PreIP within this lookback window.
WINDOW_START_DAYS_AGO = 60
WINDOW_END_DAYS_AGO = 30


def week_end(report_date: Column) -> Column:
    """Return the last day of the report week, which is the day before the report date."""
    return F.date_sub(report_date, 1)


def week_start(report_date: Column) -> Column:
    """Return the Monday of the report week. A Monday report covers the entire previous week."""
    return start_of_week(week_end(report_date))


def in_report_week(date_col: str, report_date: date) -> Column:
    """Return whether a date column falls within the report week for ``report_date``."""
    return F.col(date_col).between(
        week_start(F.lit(report_date)), week_end(F.lit(report_date))
    )


def month_start(report_date: Column) -> Column:
    """Return the first day of the report month."""
    return start_of_month(report_date)


def window_start(report_date: Column) -> Column:
    """Return the pull-through window's start date. The window opens at the start of that day."""
    return F.date_sub(report_date, WINDOW_START_DAYS_AGO)


def window_end(report_date: Column) -> Column:
    """Return the pull-through window's end date. The window closes at the start of that day."""
    return F.date_sub(report_date, WINDOW_END_DAYS_AGO)


def month_factor(report_date: Column) -> Column:
    """Return the fraction of the month's days that have elapsed, rounded to two decimal places."""
    elapsed_days = F.dayofmonth(report_date) - 1
    return (elapsed_days / F.dayofmonth(F.last_day(report_date))).cast("decimal(3,2)")


def week_factor(report_date: Column) -> Column:
    """Return the weekly target proration factor: 2/7 on Tuesday, up to 1 on Sunday and Monday.

    Truncated to six decimal places, because rounding up would make 4/7 of a target of 7 exceed 4.
    """
    prorated_days = F.least(F.weekday(week_end(report_date)) + 2, F.lit(7))
    return F.floor(prorated_days.cast("decimal(12,10)") / 7, 6).cast("decimal(18,6)")
