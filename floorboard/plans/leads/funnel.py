"""Lead funnel conversion and response time metrics per AE.

A lead's events are never sorted. Its first and last events of each type are computed as aggregates
and attached to its rows, which also works when those rows are spread across many tasks.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import HOUR, seconds_between
from floorboard.functions.events import (
    CREDIT_PULL,
    LEAD_WORK_EVENTS,
    NEW_LEAD_EVENTS,
    ORDER_EVENTS,
    PITCH,
    WEB_LEAD,
    earliest_event,
    has_event_name,
)
from floorboard.operators.distribution import cumulative_histogram, quantile
from floorboard.operators.groups import transform_by_group_size, with_group_totals
from floorboard.sources.tables import Sources


def _event_time(*event_names: str) -> Column:
    return F.when(has_event_name(*event_names), F.col("event_dtm"))


def _select_lead_events(events: DataFrame, *event_names: str) -> DataFrame:
    valid_events = events.filter(has_event_name(*event_names)).dropna(
        subset=["lead_id", "event_dtm"]
    )
    return valid_events.select(
        "lead_id", "event_id", "event_dtm", "event_name", "employee_code"
    )


def _group_by_arrived_lead(
    steps: DataFrame, split: bool, arrival_events: tuple[str, ...], **aggregates: Column
) -> GroupedData:
    """Group events by lead, ``arrived_at`` and receiving AE, dropping leads with no arrival."""
    arrival = earliest_event(arrival_events, "employee_code")
    # Duplicates don't affect the result, but salting cannot spread them across partitions.
    steps = steps.distinct() if split else steps
    return (
        with_group_totals(
            steps, ["lead_id"], "event_id", split, arrival=arrival, **aggregates
        )
        .filter("arrival IS NOT NULL")
        .withColumn("arrived_at", F.col("arrival.event_dtm"))
        .groupBy("lead_id", "arrived_at", "arrival.employee_code")
    )


def _get_funnel_milestones(steps: DataFrame, split: bool) -> DataFrame:
    """Return each lead's first credit pull since arrival, last pitch, and last pitch up to its last
    order. Working from both ends takes one extra pass over the events instead of one per stage.
    """
    pull_time = _event_time(CREDIT_PULL)
    pitch_time = _event_time(PITCH)
    return _group_by_arrived_lead(
        steps, split, NEW_LEAD_EVENTS, last_order=F.max(_event_time(*ORDER_EVENTS))
    ).agg(
        F.min(F.when(pull_time >= F.col("arrived_at"), pull_time)).alias("opened_at"),
        F.max(pitch_time).alias("last_pitch"),
        F.max(F.when(pitch_time <= F.col("last_order"), pitch_time)).alias(
            "last_pitch_before_order"
        ),
    )


def _get_first_responses(steps: DataFrame, split: bool) -> DataFrame:
    action_time = _event_time(*LEAD_WORK_EVENTS)
    return _group_by_arrived_lead(steps, split, (WEB_LEAD,)).agg(
        F.min(F.when(action_time >= F.col("arrived_at"), action_time)).alias(
            "answered_at"
        )
    )


def lead_funnel(events: DataFrame) -> DataFrame:
    """Count leads per receiving AE that reached credit pull, pitch and order, in sequence."""
    steps = _select_lead_events(
        events, *NEW_LEAD_EVENTS, CREDIT_PULL, PITCH, *ORDER_EVENTS
    )
    leads = transform_by_group_size(steps, ["lead_id"], _get_funnel_milestones)
    return leads.groupBy("employee_code").agg(
        F.expr("count(*) AS leads"),
        F.expr("count(opened_at) AS opened"),
        F.expr("count_if(last_pitch >= opened_at) AS pitched"),
        F.expr("count_if(last_pitch_before_order >= opened_at) AS ordered"),
    )


def lead_response_time(events: DataFrame) -> DataFrame:
    """Return answered web lead counts and exact response time quantiles per receiving AE."""
    leads = transform_by_group_size(
        _select_lead_events(events, WEB_LEAD, *LEAD_WORK_EVENTS),
        ["lead_id"],
        _get_first_responses,
    )
    response_times = leads.withColumn(
        "wait_sec", seconds_between("arrived_at", "answered_at")
    )
    return (
        cumulative_histogram(
            response_times, ["employee_code"], "wait_sec", chunk_width=HOUR
        )
        .groupBy("employee_code")
        .agg(
            F.expr("sum(occurrences) AS web_leads"),
            F.expr("max(group_size) AS answered"),
            F.expr(f"sum(if(wait_sec <= {HOUR}, occurrences, 0)) AS within_hour"),
            quantile("wait_sec", 50).alias("p50_sec"),
            quantile("wait_sec", 90).alias("p90_sec"),
        )
    )


def run_lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each AE's new lead drop-off across credit pull, pitch and appraisal order."""
    return lead_funnel(Sources(spark, data_dir).events)


def run_lead_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time to first action on the web leads assigned to each AE."""
    return lead_response_time(Sources(spark, data_dir).events)
