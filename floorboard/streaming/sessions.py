"""Gap-based sessionization of each AE's events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorboard.functions.clock import (
    HOUR,
    seconds_to_interval,
    start_of_week,
    time_bucket,
)
from floorboard.functions.events import PITCH, has_event_name
from floorboard.operators.groups import sum_columns
from floorboard.operators.joins import union_by_name
from floorboard.sources.arrivals import BATCH_BYTES
from floorboard.sources.scratch import cached
from floorboard.sources.tables import Sources
from floorboard.streaming.job import (
    StreamingJob,
    append_idempotent,
    is_batch_committed,
    deduplicate_new_events,
)

SESSION_GAP_SECONDS = HOUR

_AE_DAY_KEYS = ["employee_code", "day"]


def _aggregate_intervals(intervals: DataFrame, *keys: Column | str) -> DataFrame:
    return intervals.groupBy(*keys).agg(
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
        *sum_columns("event_count", "pitches"),
    )


def build_hourly_intervals(events: DataFrame) -> DataFrame:
    """Build one interval per AE and clock hour. Events within an hour always share a session."""
    event_intervals = events.withColumns(
        {
            "started_at": F.col("event_dtm"),
            "ended_at": F.col("event_dtm"),
            "event_count": F.lit(1),
        }
    )
    hour = time_bucket("event_dtm", SESSION_GAP_SECONDS).alias("hour")
    return _aggregate_intervals(event_intervals, *_AE_DAY_KEYS, hour).drop("hour")


def merge_session_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's intervals that overlap or are at most the session gap apart."""
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("started_at") > max_prior_end + seconds_to_interval(
        SESSION_GAP_SECONDS
    )
    sessionized = intervals.withColumn("after_break", is_new_session).withColumn(
        "breaks", F.count_if("after_break").over(window)
    )
    return _aggregate_intervals(sessionized, *keys, "breaks").drop("breaks")


class WorkSessions(StreamingJob):
    """Merges each batch's new events into the stored sessions for the same AEs and days.

    Sessions are split at midnight on write and merged on read, so an event only affects its own
    day, however late it arrives. Events are pre-aggregated by hour, so even a continuously active
    shared account adds only a few rows per hour to the window partition.
    """

    def __init__(self, sources: Sources, work_dir: str | None = None):
        super().__init__(sources, work_dir)
        self.seen = self.table("seen", "event_id bigint, week_start date", "week_start")
        self.sessions = self.table(
            "sessions",
            "employee_code string, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "event_count bigint, pitches bigint, day date",
            "day",
        )

    def changes(self, events: DataFrame) -> DataFrame:
        return events.dropna(subset=["employee_code", "event_dtm"]).select(
            "event_id",
            "employee_code",
            "event_dtm",
            F.when(has_event_name(PITCH), 1).otherwise(0).alias("pitches"),
            F.to_date("event_dtm").alias("day"),
            start_of_week("event_dtm").alias("week_start"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Write the event IDs last, so a retried batch deduplicates to the same new events.
        with cached(deduplicate_new_events(self.seen, batch)) as events:
            if not is_batch_committed(self.sessions, batch_id):
                existing = self.sessions.read_for(events, _AE_DAY_KEYS)
                merged = merge_session_intervals(
                    union_by_name(existing, build_hourly_intervals(events)),
                    *_AE_DAY_KEYS,
                )
                self.sessions.upsert(
                    merged, _AE_DAY_KEYS, events, {"batch_id": batch_id}
                )
            append_idempotent(self.seen, events, batch_id)

    def result(self) -> DataFrame:
        gap = seconds_to_interval(SESSION_GAP_SECONDS)
        daily_sessions = self.sessions.read().drop("day")
        is_within_day = F.to_date(F.col("started_at") - gap) == F.to_date(
            F.col("ended_at") + gap
        )
        merged = merge_session_intervals(
            daily_sessions.filter(~is_within_day), "employee_code"
        )
        return daily_sessions.filter(is_within_day).unionByName(merged)


def run_stream_work_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize each AE's events, starting a new session after a gap of more than an hour."""
    return WorkSessions(Sources(spark, data_dir), work_dir).catch_up(batch_bytes)
