"""Weekly lead and appraisal order trends per AE."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorboard.defaults import EVENT_LOG_START, REPORT_DATE
from floorboard.functions.clock import date_range, start_of_week, monday_on_or_before
from floorboard.functions.events import NEW_LEAD_EVENTS, ORDER_EVENTS, has_event_name
from floorboard.functions.roster import is_active_refi_plus
from floorboard.operators.day_ranges import expand_to_dates
from floorboard.plans.people.levels import get_min_weekly_target
from floorboard.sources.tables import Sources


def count_weekly_activity(
    aes: DataFrame, events: DataFrame, since: date, report_date: date
) -> DataFrame:
    """Count each AE's leads and orders per complete week before the report date, zero-filled."""
    first_day = monday_on_or_before(since)
    last_day = monday_on_or_before(report_date) - timedelta(days=1)
    counts = (
        events.filter(F.col("activity_date").between(first_day, last_day))
        .filter(has_event_name(*NEW_LEAD_EVENTS, *ORDER_EVENTS))
        .groupBy("employee_code", start_of_week("activity_date").alias("week_start"))
        .agg(
            F.count_if(has_event_name(*NEW_LEAD_EVENTS)).alias("leads"),
            F.count_if(has_event_name(*ORDER_EVENTS)).alias("aos"),
        )
    )
    return (
        expand_to_dates(aes, date_range(first_day, last_day, step=7), "week_start")
        .join(counts, ["employee_code", "week_start"], "left")
        .fillna(0, ["leads", "aos"])
    )


def weekly_activity_trend(
    roster: DataFrame, events: DataFrame, since: date, report_date: date
) -> DataFrame:
    """Return weekly counts with the week-over-week change and 4-week moving average of orders."""
    aes = (
        roster.filter(is_active_refi_plus()).select("employee_code").dropna().distinct()
    )
    employee_window = Window.partitionBy("employee_code").orderBy("week_start")
    return count_weekly_activity(aes, events, since, report_date).withColumns(
        {
            "aos_change": F.col("aos") - F.lag("aos").over(employee_window),
            "aos_4w_mean": F.avg("aos").over(employee_window.rowsBetween(-3, 0)),
        }
    )


def below_minimum_streaks(weekly_counts: DataFrame, min_weeks: int) -> DataFrame:
    """Find streaks of at least ``min_weeks`` weeks in which an AE's ``aos`` is below ``ao_week``.

    Uses gaps and islands: all weeks in a streak have the same number of preceding on-target weeks.
    """
    running_window = Window.partitionBy("employee_code").orderBy("week_start")
    return (
        weekly_counts.withColumn(
            "good_weeks", F.expr("count_if(aos >= ao_week)").over(running_window)
        )
        .filter("aos < ao_week")
        .groupBy("employee_code", "good_weeks")
        .agg(
            F.expr("min(week_start) AS first_week"),
            F.expr("max(week_start) AS last_week"),
            F.expr("CAST(count(*) AS INT) AS weeks"),
            F.expr("sum(aos) AS aos"),
        )
        .filter(F.col("weeks") >= min_weeks)
        .drop("good_weeks")
    )


def run_weekly_activity_trend(
    spark: SparkSession,
    data_dir: str,
    since: date = EVENT_LOG_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Report weekly lead and order trends for each active Refi Plus AE."""
    sources = Sources(spark, data_dir)
    return weekly_activity_trend(sources.roster, sources.events, since, report_date)


def run_below_minimum_streaks(
    spark: SparkSession,
    data_dir: str,
    since: date = EVENT_LOG_START,
    report_date: date = REPORT_DATE,
    min_weeks: int = 3,
) -> DataFrame:
    """Find AEs who need coaching after missing the weekly order minimum in consecutive weeks."""
    sources = Sources(spark, data_dir)
    active_aes = sources.roster.filter(is_active_refi_plus())
    min_targets = get_min_weekly_target(active_aes, sources.targets, "minimum")
    weekly_counts = count_weekly_activity(
        min_targets, sources.events, since, report_date
    )
    return below_minimum_streaks(weekly_counts, min_weeks)
