"""Streaming alerts for leads that are not worked within 24 hours of arrival."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorboard.functions.clock import DAY, seconds_to_interval, instant
from floorboard.functions.events import (
    LEAD_WORK_EVENTS,
    NEW_LEAD_EVENTS,
    earliest_event,
    has_event_name,
)
from floorboard.operators.joins import union_by_name
from floorboard.sources.arrivals import BATCH_BYTES
from floorboard.sources.scratch import cached
from floorboard.sources.shards import serial_shard
from floorboard.sources.tables import Sources
from floorboard.streaming.job import StreamingJob, append_idempotent

_LEAD_KEYS = ["shard", "lead_id"]


def lead_days(events: DataFrame) -> DataFrame:
    """Return the first arrival and the first and last work timestamps per lead and day.

    Alerts depend only on these values. The 24 hours after an arrival span two calendar days, so it
    is enough to check the arrival day's last work event and the next day's first.
    """
    worked_at = F.when(has_event_name(*LEAD_WORK_EVENTS), F.col("event_dtm"))
    return (
        events.filter(has_event_name(*NEW_LEAD_EVENTS, *LEAD_WORK_EVENTS))
        .groupBy(*_LEAD_KEYS, F.to_date("event_dtm").alias("day"))
        .agg(
            earliest_event(NEW_LEAD_EVENTS, "employee_code").alias("arrival"),
            F.min(worked_at).alias("first_work"),
            F.max(worked_at).alias("last_work"),
        )
    )


def find_unworked_leads(daily_summaries: DataFrame) -> DataFrame:
    """Return leads whose daily summaries show no work in the 24 hours after their first arrival."""
    arrived_at = F.col("arrival.event_dtm")
    worked_in_time = [
        F.col(work_col).between(arrived_at, arrived_at + seconds_to_interval(DAY))
        for work_col in ("first_work", "last_work")
    ]
    return (
        daily_summaries.withColumn(
            "arrival", F.min("arrival").over(Window.partitionBy("lead_id"))
        )
        .filter("arrival IS NOT NULL")
        .groupBy(
            *_LEAD_KEYS, F.col("arrival.employee_code"), arrived_at.alias("arrived_at")
        )
        .agg(F.count_if(worked_in_time[0] | worked_in_time[1]).alias("worked"))
        .filter("worked = 0")
    )


class UnworkedLeads(StreamingJob):
    """Re-evaluates a lead whenever it receives an event or its deadline passes.

    Unworked leads stay in a separate table until the maximum event time seen passes their deadline.
    A late work event can retract an alert, and a late event with an earlier arrival time can update
    it. All tables are sharded by lead, so a batch reads only the shards of its leads.
    """

    def __init__(self, sources: Sources, work_dir: str | None = None):
        super().__init__(sources, work_dir)
        self.days = self.table(
            "lead_days",
            "lead_id bigint, shard int, first_work timestamp_ntz, last_work timestamp_ntz, "
            "arrival struct<event_dtm: timestamp_ntz, event_id: bigint, employee_code: string>",
            "shard",
        )
        alert_schema = (
            "lead_id bigint, employee_code string, arrived_at timestamp_ntz, shard int"
        )
        self.waiting = self.table("waiting", alert_schema, "shard")
        self.alerts = self.table("alerts", alert_schema, "shard")

    def changes(self, events: DataFrame) -> DataFrame:
        return (
            events.dropna(subset=["lead_id", "event_dtm"])
            .withColumn("shard", serial_shard("lead_id"))
            .select(*_LEAD_KEYS, "event_id", "event_dtm", "event_name", "employee_code")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        prior_max_time = instant(self.waiting.progress().get("clock"))
        max_event_time = batch.select(
            F.greatest(F.max("event_dtm"), prior_max_time).cast("string")
        ).first()[0]
        if max_event_time is None:
            return
        append_idempotent(self.days, lead_days(batch), batch_id)

        # Write the waiting table last, so a retried batch finds the same overdue leads.
        is_overdue = F.col("arrived_at") < instant(
            max_event_time
        ) - seconds_to_interval(DAY)
        affected_keys = union_by_name(
            self.waiting.read().filter(is_overdue), batch
        ).select(*_LEAD_KEYS)
        with cached(
            find_unworked_leads(self.days.read_for(affected_keys, _LEAD_KEYS))
        ) as leads:
            self.alerts.upsert(leads.filter(is_overdue), _LEAD_KEYS, affected_keys)
            self.waiting.upsert(
                leads.filter(~is_overdue),
                _LEAD_KEYS,
                affected_keys,
                {"clock": max_event_time},
            )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("shard")


def run_stream_unworked_leads(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the active alerts for leads that were not worked within 24 hours of arrival."""
    return UnworkedLeads(Sources(spark, data_dir), work_dir).catch_up(batch_bytes)
