"""Streaming job that matches transfer-out events to transfer-in events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import (
    MINUTE,
    seconds_to_interval,
    seconds_between,
    time_bucket,
)
from floorboard.functions.events import TRANSFER_IN, TRANSFER_OUT, has_event_name
from floorboard.sources.arrivals import BATCH_BYTES
from floorboard.sources.scratch import cached
from floorboard.sources.shards import serial_shard
from floorboard.sources.tables import Sources
from floorboard.streaming.job import StreamingJob, append_idempotent

MATCH_WITHIN_SECONDS = 15 * MINUTE

_LEAD_KEYS = ["shard", "lead_id"]


def match_transfers(transfer_events: DataFrame) -> DataFrame:
    """Left join each transfer-out to every transfer-in that follows within the match window.

    The join keys are lead and time bucket, so each event is only compared with events close in
    time, however many transfers its lead has.
    """
    bucket = time_bucket("event_dtm", MATCH_WITHIN_SECONDS)
    transfers_out = transfer_events.filter(has_event_name(TRANSFER_OUT)).withColumn(
        "slot", bucket
    )
    transfers_in = transfer_events.filter(has_event_name(TRANSFER_IN)).withColumn(
        "slot", F.explode(F.array(bucket - 1, bucket))
    )
    sent_at = F.col("sent.event_dtm")
    join_condition = F.expr(
        "sent.lead_id = taken.lead_id AND sent.slot = taken.slot"
    ) & F.col("taken.event_dtm").between(
        sent_at, sent_at + seconds_to_interval(MATCH_WITHIN_SECONDS)
    )
    return (
        transfers_out.alias("sent")
        .join(transfers_in.alias("taken"), join_condition, "left")
        .withColumn("wait_sec", seconds_between("sent.event_dtm", "taken.event_dtm"))
        .selectExpr(
            "sent.event_id AS out_event_id",
            "taken.event_id AS in_event_id",
            "sent.lead_id",
            "sent.employee_code AS from_code",
            "taken.employee_code AS to_code",
            "wait_sec",
            "sent.shard",
        )
    )


class TransferMatch(StreamingJob):
    """Appends transfer events to a log and recomputes matches for the leads in each batch.

    Spark's stream-stream outer join requires a watermark, and cannot retract an unmatched transfer
    when its matching event arrives days later.
    """

    def __init__(self, sources: Sources, work_dir: str | None = None):
        super().__init__(sources, work_dir)
        self.halves = self.table(
            "halves",
            "lead_id bigint, event_id bigint, event_dtm timestamp_ntz, event_name string, "
            "employee_code string, shard int",
            "shard",
        )
        self.matches = self.table(
            "matches",
            "out_event_id bigint, in_event_id bigint, lead_id bigint, from_code string, "
            "to_code string, wait_sec bigint, shard int",
            "shard",
        )

    def changes(self, events: DataFrame) -> DataFrame:
        return (
            events.filter(has_event_name(TRANSFER_OUT, TRANSFER_IN))
            .dropna(subset=["lead_id", "event_dtm"])
            .withColumn("shard", serial_shard("lead_id"))
            .select(*self.halves.schema.names)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        append_idempotent(self.halves, batch, batch_id)
        with cached(
            self.halves.read_for(batch, _LEAD_KEYS).distinct()
        ) as transfer_events:
            self.matches.upsert(
                match_transfers(transfer_events), _LEAD_KEYS, scope=batch
            )

    def result(self) -> DataFrame:
        return self.matches.read().drop("shard")


def run_stream_transfer_match(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each transfer-out with its matching transfer-ins, or with nulls if it is unmatched."""
    return TransferMatch(Sources(spark, data_dir), work_dir).catch_up(batch_bytes)
