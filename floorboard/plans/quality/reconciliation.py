"""Reconciliation checks between different records of the same activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import EVENT_LOG_START
from floorboard.functions.clock import add_days, start_of_day, start_of_week
from floorboard.functions.events import ORDER_EVENTS, has_event_name
from floorboard.functions.phones import EXTENSION_DAY_KEYS
from floorboard.operators.joins import union_by_name
from floorboard.sources.tables import Sources


def phone_reconciliation(snapshots: DataFrame, talk_time: DataFrame) -> DataFrame:
    """Return extension-days that appear in only one phone table or have conflicting talk times."""
    phone_records = union_by_name(
        snapshots.selectExpr(*EXTENSION_DAY_KEYS, "true AS is_snapshot"),
        talk_time.selectExpr(
            *EXTENSION_DAY_KEYS, "false AS is_snapshot", "total_talk_sec"
        ),
    )
    problem_sql = """
        CASE WHEN snapshot_rows = 0 THEN 'no_snapshot'
             WHEN talk_rows = 0 THEN 'no_talk_row'
             WHEN talk_differs THEN 'conflicting_talk' END AS problem"""
    return (
        phone_records.dropna(subset=EXTENSION_DAY_KEYS)
        .groupBy(*EXTENSION_DAY_KEYS)
        .agg(
            F.expr("count_if(is_snapshot) AS snapshot_rows"),
            F.expr("count_if(NOT is_snapshot) AS talk_rows"),
            F.expr("min(total_talk_sec) < max(total_talk_sec) AS talk_differs"),
        )
        .selectExpr(*EXTENSION_DAY_KEYS, problem_sql, "snapshot_rows", "talk_rows")
        .filter("problem IS NOT NULL")
    )


def ao_reconciliation(events: DataFrame, loans: DataFrame, since: date) -> DataFrame:
    """Count each AE's appraisal orders that match or differ between the event log and loan table."""
    order_keys = ["employee_code", "lead_id"]
    event_orders = events.filter(
        has_event_name(*ORDER_EVENTS) & (F.col("activity_date") >= since)
    )
    loan_orders = loans.filter(F.col("appr_ord_date") >= start_of_day(since))
    return (
        union_by_name(
            event_orders.select(*order_keys, "activity_date"),
            loan_orders.select(*order_keys, "appr_ord_date"),
        )
        .dropna(subset=order_keys)
        .groupBy(*order_keys)
        .agg(
            F.expr("min(activity_date) AS event_day"),
            F.expr("to_date(min(appr_ord_date)) AS loan_day"),
        )
        .groupBy("employee_code")
        .agg(
            F.expr("count_if(event_day = loan_day) AS same_day"),
            F.expr("count_if(event_day != loan_day) AS other_day"),
            F.expr("count_if(loan_day IS NULL) AS events_only"),
            F.expr("count_if(event_day IS NULL) AS loans_only"),
        )
    )


def late_event_restatement(events: DataFrame) -> DataFrame:
    """Return AE-weeks with late-arriving order events, loaded after the week closed."""
    week_cutoff = start_of_day(add_days("week_start", 7))
    return (
        events.filter(has_event_name(*ORDER_EVENTS))
        .dropna(subset=["employee_code", "activity_date"])
        .withColumn("week_start", start_of_week("activity_date"))
        .groupBy("employee_code", "week_start")
        .agg(
            F.count_if(F.col("loaded_at") < week_cutoff).alias("aos_reported"),
            F.expr("count(*) AS aos_final"),
            F.expr("max(loaded_at) AS settled_at"),
        )
        .filter("aos_final > aos_reported")
    )


def run_phone_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile call counter snapshots with the talk time table by extension and day."""
    sources = Sources(spark, data_dir)
    return phone_reconciliation(sources.snapshots, sources.talk_time)


def run_ao_reconciliation(
    spark: SparkSession, data_dir: str, since: date = EVENT_LOG_START
) -> DataFrame:
    """Reconcile each AE's weekly orders (from the event log) with monthly orders (from loans)."""
    sources = Sources(spark, data_dir)
    return ao_reconciliation(sources.events, sources.loans, since)


def run_late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly order counts that increased after Monday's report due to late-arriving events."""
    return late_event_restatement(Sources(spark, data_dir).events)
