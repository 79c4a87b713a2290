"""Ingest the event stream into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import DAY, seconds_to_interval
from floorboard.sources.arrivals import BATCH_BYTES
from floorboard.sources.schemas import get_schema_ddl
from floorboard.sources.tables import Sources
from floorboard.streaming.job import (
    StreamingJob,
    append_idempotent,
    deduplicate_new_events,
)

REQUIRED_COLUMNS = ("employee_code", "event_name", "activity_date")
LATE_AFTER_SECONDS = DAY


class EventIntake(StreamingJob):
    """Stores deduplicated events partitioned by business date and quarantines invalid ones."""

    def __init__(self, sources: Sources, work_dir: str | None = None):
        super().__init__(sources, work_dir)
        self.events = self.table(
            "events", f"{get_schema_ddl('ae_events')}, is_late boolean", "activity_date"
        )
        self.quarantine = self.table(
            "quarantine", f"{get_schema_ddl('ae_events')}, reason string"
        )

    def changes(self, events: DataFrame) -> DataFrame:
        reasons = [
            F.when(F.isnull(name), f"missing_{name}") for name in REQUIRED_COLUMNS
        ]
        is_late = F.col("loaded_at") > F.col("event_dtm") + seconds_to_interval(
            LATE_AFTER_SECONDS
        )
        return events.withColumns({"reason": F.coalesce(*reasons), "is_late": is_late})

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        append_idempotent(self.quarantine, batch.filter("reason IS NOT NULL"), batch_id)
        new_events = deduplicate_new_events(self.events, batch.filter("reason IS NULL"))
        append_idempotent(self.events, new_events, batch_id)

    def result(self) -> DataFrame:
        return self.events.read().select(
            "event_id", *REQUIRED_COLUMNS, "event_dtm", "is_late"
        )


def run_stream_event_intake(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest deduplicated events into a date-partitioned table, flagging late arrivals."""
    return EventIntake(Sources(spark, data_dir), work_dir).catch_up(batch_bytes)
