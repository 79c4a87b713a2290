"""The daily scheduled job: check that the feeds have arrived, publish the report, log the run."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorboard.defaults import EXCLUDED_CODES, REPORT_DATE
from floorboard.functions.clock import parse_day
from floorboard.functions.periods import in_report_week
from floorboard.operators.day_ranges import explode_days
from floorboard.operators.joins import union_by_name
from floorboard.plans.report.scorecard import DATED_REPORT_SCHEMA, build_report_for_date
from floorboard.sources.scratch import cached, new_work_dir
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources

# Maps each monitored feed to the date column used for its daily row counts.
FEED_DATE_COLUMNS = {
    "ae_events": "activity_date",
    "phone_snapshots": "midnight_start_date",
    "talk_time": "talk_date",
    "loans": "application_dtm",
}


def check_feed_volumes(sources: Sources, report_date: date) -> DataFrame:
    """Return each feed's daily ``row_count``, from its first day to the day before the report date.

    A day's ``status`` is ``short`` if its count is under half of ``usual_rows``, the mean for prior
    days on the same weekday. The window functions run on only one row per feed and day.
    """
    feed_dates = [
        sources.raw(feed).select(
            F.lit(feed).alias("table_name"), F.to_date(date_column).alias("day")
        )
        for feed, date_column in FEED_DATE_COLUMNS.items()
    ]
    next_day = F.lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    daily_counts = (
        union_by_name(*feed_dates)
        .filter(F.col("day") < report_date)
        .groupBy("table_name", "day")
        .count()
        .withColumns(
            {"from_day": F.col("day"), "until_day": F.nvl(next_day, F.lit(report_date))}
        )
    )
    baseline_window = (
        Window.partitionBy("table_name", F.weekday("log_date"))
        .orderBy("log_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        explode_days(daily_counts, "log_date")
        .selectExpr(
            "table_name", "log_date", "if(log_date = day, count, 0) AS row_count"
        )
        .withColumn("usual_rows", F.avg("row_count").over(baseline_window))
        .withColumn("status", F.expr("if(2 * row_count < usual_rows, 'short', 'ok')"))
    )


class MorningRun:
    """Daily job that writes ``reports`` with a status and a ``log``, partitioned by report date."""

    def __init__(self, spark: SparkSession, path: str):
        self.reports = StoredTable(
            spark,
            f"{path}/reports",
            f"{DATED_REPORT_SCHEMA}, status string",
            "report_date",
        )
        self.log = StoredTable(
            spark,
            f"{path}/log",
            "table_name string, log_date date, row_count bigint, usual_rows double, "
            "status string, report_date date",
            "report_date",
        )

    def run(
        self,
        sources: Sources,
        day: date | str,
        excluded_codes: Sequence[str] = EXCLUDED_CODES,
    ) -> DataFrame:
        """Publish the report for ``day`` (a date or ``"today"``) and return the run log.

        The report is ``complete`` if every feed is ``ok`` on every day of the report week, and
        ``provisional`` otherwise. A rerun overwrites only that date's report and log partitions.
        """
        report_date = parse_day(str(day))
        partitions = [str(report_date)]
        days_in_report_week = (report_date - timedelta(days=1)).isoweekday()
        with cached(check_feed_volumes(sources, report_date)) as feed_checks:
            passed_checks = feed_checks.filter(
                in_report_week("log_date", report_date)
            ).filter("status = 'ok'")
            is_complete = passed_checks.count() == days_in_report_week * len(
                FEED_DATE_COLUMNS
            )
            status = F.lit("complete" if is_complete else "provisional").alias("status")
            report = build_report_for_date(sources, report_date, excluded_codes)
            self.reports.replace(report.select("*", status), partitions)
            report_log_entry = self.reports.read(partitions).select(
                F.lit("scorecard").alias("table_name"),
                F.lit(report_date).alias("log_date"),
                F.expr("count(*) AS row_count"),
                status,
            )
            log = union_by_name(feed_checks, report_log_entry).withColumn(
                "report_date", F.lit(report_date)
            )
            self.log.replace(log, partitions)
        return self.log.read(partitions).drop("report_date")


def run_morning_run(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    excluded_codes: Sequence[str] = EXCLUDED_CODES,
    work_dir: str | None = None,
) -> DataFrame:
    """Check the feeds, publish the day's report as complete or provisional, and log the run."""
    job = MorningRun(spark, work_dir or new_work_dir(spark, "morning-run"))
    return job.run(Sources(spark, data_dir), report_date, excluded_codes)
