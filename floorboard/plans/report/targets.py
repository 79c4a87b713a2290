"""The managers' targets, prorated by the elapsed fraction of the month and week."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import REPORT_DATE
from floorboard.functions import periods
from floorboard.operators.day_ranges import expand_to_dates
from floorboard.sources.tables import Sources


def prorated_targets(targets: DataFrame, report_dates: Sequence[date]) -> DataFrame:
    """Prorate each target row to each report date, using exact decimal arithmetic."""
    report_date = F.col("report_date")
    month_factor = periods.month_factor(report_date)
    return expand_to_dates(targets, report_dates, "report_date").select(
        "report_date",
        "division",
        "expectation",
        (month_factor * F.col("close_month")).alias("fund_target"),
        (month_factor * F.col("ao_month")).alias("ao_month_target"),
        (periods.week_factor(report_date) * F.col("ao_week")).alias("ao_week_target"),
    )


def build_report_calendar(events: DataFrame) -> DataFrame:
    """Build the reporting windows and proration factors for each date with activity."""
    report_date = F.col("report_date")
    dates = events.selectExpr("activity_date AS report_date").dropna().distinct()
    return dates.withColumns(
        {
            "week_start": periods.week_start(report_date),
            "week_end": periods.week_end(report_date),
            "month_start": periods.month_start(report_date),
            "window_start": periods.window_start(report_date),
            "window_end": periods.window_end(report_date),
            "month_factor": periods.month_factor(report_date),
            "week_factor": periods.week_factor(report_date),
        }
    )


def run_prorated_targets(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the targets for each division and level, prorated to the report date."""
    return prorated_targets(Sources(spark, data_dir).targets, [report_date]).drop(
        "report_date"
    )


def run_report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting windows and proration factors for every business day in the event log."""
    return build_report_calendar(Sources(spark, data_dir).events)
