"""Aging and daily history of the open refi applications in the report's ``current_pipe``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import LOAN_TABLE_START, REPORT_DATE
from floorboard.functions.clock import days_between
from floorboard.functions.loans import earliest_end_date, is_open_refi, is_refi
from floorboard.operators.day_ranges import (
    DayRange,
    sum_overlapping_ranges,
    build_day_ranges,
    explode_days,
)
from floorboard.sources.tables import Sources

APPLICATION_KEYS = ["employee_code", "application_dtm"]


def open_loan_aging(loans: DataFrame, report_date: date) -> DataFrame:
    """Count each AE's open applications in 30-day age buckets."""
    applications = (
        loans.filter(is_open_refi()).select(*APPLICATION_KEYS).dropna().distinct()
    )
    return (
        applications.withColumn(
            "age", days_between("application_dtm", F.lit(report_date))
        )
        .groupBy("employee_code")
        .agg(
            F.expr("count_if(age <= 30) AS up_to_30"),
            F.expr("count_if(age BETWEEN 31 AND 60) AS days_31_60"),
            F.expr("count_if(age BETWEEN 61 AND 90) AS days_61_90"),
            F.expr("count_if(age > 90) AS over_90"),
            F.expr("max(age) AS oldest_days"),
        )
    )


def open_loans_daily(loans: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count each AE's open applications at the end of each day.

    The date ranges in which any row of an application is open are computed first. This turns the
    daily distinct count into a running sum and avoids exploding each loan into one row per day.
    """
    open_range = DayRange(
        F.to_date("in_process_date"), F.to_date(earliest_end_date()), {"open_rows": 1}
    )
    refi_loans = loans.filter(is_refi()).dropna(subset=APPLICATION_KEYS)
    applications = (
        sum_overlapping_ranges(
            build_day_ranges(
                refi_loans, APPLICATION_KEYS, [open_range], first_day, last_day
            ),
            APPLICATION_KEYS,
        )
        .filter("open_rows > 0")
        .selectExpr("employee_code", "from_day", "until_day", "1 AS current_pipe")
    )
    counts = sum_overlapping_ranges(applications, ["employee_code"]).filter(
        "current_pipe > 0"
    )
    return explode_days(counts, "open_date").select(
        "employee_code", "open_date", "current_pipe"
    )


def run_open_loan_aging(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report the age of each AE's open refi applications to find stale ones inflating the count."""
    return open_loan_aging(Sources(spark, data_dir).loans, report_date)


def run_open_loans_daily(
    spark: SparkSession,
    data_dir: str,
    since: date = LOAN_TABLE_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Report each AE's historical end-of-day counts of open refi applications."""
    return open_loans_daily(
        Sources(spark, data_dir).loans, since, report_date - timedelta(days=1)
    )
