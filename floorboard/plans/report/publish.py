"""Publish reports to the dashboard table, partitioned by report date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import EXCLUDED_CODES, REPORT_DATE
from floorboard.functions.clock import monday_on_or_before
from floorboard.functions.periods import week_start
from floorboard.plans.report.scorecard import DATED_REPORT_SCHEMA, build_report_for_date
from floorboard.sources.scratch import new_work_dir
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources

# A typical week: Monday's run for the previous week, a midweek run, and a rerun of that date.
DEFAULT_REPORT_DATES = (monday_on_or_before(REPORT_DATE), REPORT_DATE, REPORT_DATE)


def get_report_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the report table, partitioned by report date.

    An AE's rows are similar within a week, so they are shuffled together on write.
    """
    week = week_start(F.col("report_date"))
    return StoredTable(
        spark, path, DATED_REPORT_SCHEMA, partition_by="report_date", gather_by=week
    )


def publish(
    sources: Sources,
    table: StoredTable,
    report_date: date,
    excluded_codes: Sequence[str],
) -> None:
    """Build the report for one date and atomically overwrite that date's partition."""
    table.replace(
        build_report_for_date(sources, report_date, excluded_codes), [str(report_date)]
    )


def run_scorecard_publish(
    spark: SparkSession,
    data_dir: str,
    report_dates: Sequence[date] = DEFAULT_REPORT_DATES,
    excluded_codes: Sequence[str] = EXCLUDED_CODES,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish the report for each date in order. Reruns are idempotent."""
    sources = Sources(spark, data_dir)
    table = get_report_table(spark, work_dir or new_work_dir(spark, "scorecards"))
    for report_date in report_dates:
        publish(sources, table, report_date, excluded_codes)
    return table.read()
