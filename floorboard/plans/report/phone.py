"""Report stages for phone metrics.

The phone system appends snapshots of each daily counter instead of updating it in place, so the
daily value is the maximum across snapshots. Snapshots are aggregated before any join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import REPORT_DATE
from floorboard.functions.periods import in_report_week
from floorboard.functions.phones import EXTENSION_DAY_KEYS
from floorboard.functions.roster import is_active_refi_plus
from floorboard.operators.day_ranges import expand_to_dates
from floorboard.operators.groups import sum_columns
from floorboard.operators.joins import lookup_join
from floorboard.plans.phones.daily import daily_calls, aggregate_daily_talk_time
from floorboard.sources.tables import Sources


def with_talk_time(calls: DataFrame, talk_time: DataFrame) -> DataFrame:
    """Add ``talk_sec`` to daily calls. Talk time on a day without a snapshot is not reported."""
    return calls.join(aggregate_daily_talk_time(talk_time), EXTENSION_DAY_KEYS, "left")


def compute_phone_metrics(
    snapshots: DataFrame, talk_time: DataFrame, report_date: date
) -> DataFrame:
    """Compute outbound calls and talk seconds per extension and day of the report week."""
    in_week = in_report_week("call_date", report_date)
    metrics = with_talk_time(
        daily_calls(snapshots.filter(in_week)), talk_time.filter(in_week)
    )
    return metrics.withColumn("report_date", F.lit(report_date))


def phone_daily(
    metrics: DataFrame, roster: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Return one row per active Refi Plus agent name, extension and day.

    The phone report is keyed by agent name. When agents with the same name share a row, it takes
    the lowest employee code. An agent without snapshots gets one zero-filled row with a null
    extension and call date.

    Every extension in ``metrics`` must be present for every report date, with a null ``call_date``
    where it has no snapshot. This lets agents be looked up once instead of once per date.
    """
    min_employee_code = F.expr(
        "min(struct(employee_code)).employee_code AS employee_code"
    )
    agent_extensions = (
        roster.filter(is_active_refi_plus())
        .groupBy("agent_name", "extension")
        .agg(min_employee_code)
    )
    filtered_metrics = metrics.filter(F.col("report_date").isin(*report_dates))
    group_keys = ["agent_name", *EXTENSION_DAY_KEYS]
    # Co-locate all days for an agent and extension. Zero-filled rows have no extension, so they are
    # also partitioned by report date to avoid skew on agent name.
    return (
        expand_to_dates(
            lookup_join(agent_extensions, filtered_metrics, ["extension"], "left"),
            report_dates,
            "report_date",
        )
        .withColumn("extension", F.expr("nvl2(call_date, extension, NULL)"))
        .withColumn("idle_on", F.expr("nvl2(call_date, NULL, report_date)"))
        .repartition("agent_name", "extension", "idle_on")
        .groupBy(*group_keys, "report_date", "idle_on")
        .agg(
            min_employee_code,
            F.expr("coalesce(max(outbounds), 0) AS outbounds"),
            F.expr("coalesce(max(talk_sec), 0) AS talk_sec"),
        )
        .select("report_date", *group_keys, "employee_code", "outbounds", "talk_sec")
    )


def phone_totals(daily_metrics: DataFrame) -> DataFrame:
    """Sum the week's calls and talk time by agent name and employee code."""
    return (
        daily_metrics.groupBy("report_date", "agent_name", "employee_code")
        .agg(*sum_columns("outbounds", "talk_sec"))
        .withColumn("talk_hours", F.expr("CAST(talk_sec / 3600BD AS DECIMAL(10, 1))"))
    )


def _get_phone_daily_for_date(sources: Sources, report_date: date) -> DataFrame:
    metrics = compute_phone_metrics(sources.snapshots, sources.talk_time, report_date)
    return phone_daily(metrics, sources.roster, [report_date])


def run_phone_daily(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate the report week's phone snapshots to one row per AE and day."""
    return _get_phone_daily_for_date(Sources(spark, data_dir), report_date).drop(
        "report_date"
    )


def run_phone_totals(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute report-week outbound calls and talk hours for each active Refi Plus AE."""
    return phone_totals(
        _get_phone_daily_for_date(Sources(spark, data_dir), report_date)
    ).drop("report_date")
