"""Report stages derived from the event log: weekly activity and team headcount."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import REPORT_DATE
from floorboard.functions.clock import start_of_day
from floorboard.functions.events import (
    ACTIVITY_METRICS,
    NEW_LEAD_EVENTS,
    activity_sums,
    has_event_name,
)
from floorboard.functions.periods import in_report_week, week_start
from floorboard.functions.roster import (
    AE_DATE_KEYS,
    ae_name,
    in_plus_division,
    is_active,
    is_active_refi_plus,
)
from floorboard.operators.day_ranges import expand_to_dates
from floorboard.operators.joins import lookup_join
from floorboard.sources.tables import Sources


def compute_activity_metrics(events: DataFrame, report_date: date) -> DataFrame:
    """Aggregate the five activity metrics by employee code for the report week."""
    return (
        events.filter(in_report_week("activity_date", report_date))
        .groupBy("employee_code")
        .agg(*activity_sums())
        .withColumn("report_date", F.lit(report_date))
    )


def weekly_activity(
    metrics: DataFrame, roster: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Return activity per active Refi Plus AE, division and team, zero-filling AEs without events.

    Duplicate roster rows multiply an AE's event counts, as with the report's other counts. Metrics
    are scaled by the roster row count to avoid joining individual events.
    """
    roster_counts = (
        roster.filter(is_active_refi_plus())
        .groupBy(ae_name(), "employee_code", "division", "team_desc")
        .agg(F.expr("count(*) AS roster_rows"))
    )
    roster_by_date = expand_to_dates(
        roster_counts, report_dates, "report_date", by="employee_code"
    )
    return roster_by_date.join(metrics, AE_DATE_KEYS, "left").selectExpr(
        "report_date",
        "ae_name",
        "employee_code",
        "division",
        "team_desc",
        *[f"coalesce({name}, 0) * roster_rows AS {name}" for name in ACTIVITY_METRICS],
    )


def filter_lead_events(events: DataFrame, report_date: date) -> DataFrame:
    """Filter to new-lead events since the start of the report week, including today's."""
    week_start_ts = start_of_day(week_start(F.lit(report_date)))
    return events.filter(
        has_event_name(*NEW_LEAD_EVENTS) & (F.col("event_dtm") >= week_start_ts)
    )


def lead_takers(events: DataFrame, report_date: date) -> DataFrame:
    """Return the distinct user IDs that have taken a lead since the start of the report week."""
    user_ids = filter_lead_events(events, report_date).select("user_id").distinct()
    return user_ids.withColumn("report_date", F.lit(report_date))


def team_headcount(users_with_leads: DataFrame, roster: DataFrame) -> DataFrame:
    """Count each team's active Plus-division AEs who took a lead, as a proxy for attendance."""
    members = roster.filter(is_active() & in_plus_division()).select(
        "team_desc", "user_id"
    )
    return (
        lookup_join(members.distinct(), users_with_leads, ["user_id"])
        .groupBy("report_date", "team_desc")
        .agg(F.expr("count(*) AS headcount"))
    )


def map_headcount_to_aes(headcount: DataFrame, roster: DataFrame) -> DataFrame:
    """Map team headcount to each active Refi Plus AE to avoid shuffling report rows by team."""
    ae_teams = (
        roster.filter(is_active_refi_plus())
        .select("employee_code", "team_desc")
        .dropna()
    )
    return lookup_join(ae_teams.distinct(), headcount, ["team_desc"])


def run_weekly_activity(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute report-week net leads, credit pulls, pitches and orders per active Refi Plus AE."""
    sources = Sources(spark, data_dir)
    metrics = compute_activity_metrics(sources.events, report_date)
    return weekly_activity(metrics, sources.roster, [report_date]).drop("report_date")


def run_team_headcount(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count the AEs on each team who have taken a lead since the start of the report week."""
    sources = Sources(spark, data_dir)
    users_with_leads = lead_takers(sources.events, report_date)
    return team_headcount(users_with_leads, sources.roster).drop("report_date")
