"""Base class and helpers for streaming jobs: work directory, checkpointing and query startup."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorboard.sources.arrivals import BATCH_BYTES, read_feed
from floorboard.sources.scratch import cached, new_work_dir, scratch_scope
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources, conform


class StreamingJob(ABC):
    """A Structured Streaming query that maintains stored tables under ``work_dir``.

    A job restarted with the same directory resumes from its checkpoint. Spark replays the
    in-flight batch, so ``apply`` must be idempotent even after a partial run. Sources other than
    the feeds, such as the roster, are assumed to be static while the job runs.
    """

    feeds: ClassVar[tuple[str, ...]] = ("ae_events",)
    output_mode: ClassVar[str] = "append"

    def __init__(self, sources: Sources, work_dir: str | None = None):
        self.sources = sources
        self.work_dir = work_dir or new_work_dir(
            sources.spark, type(self).__name__.lower()
        )

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the plan from one conformed stream per feed."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``changes`` to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def prepare(self) -> None:
        """Store the data the job needs from static tables, if not already stored."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, else ``availableNow``."""
        self.prepare()
        conformed_streams = [
            conform(stream, feed)
            for stream, feed in zip(streams, self.feeds, strict=True)
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes(*conformed_streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.work_dir}/checkpoint")
            .foreachBatch(self._apply_cached)
            .trigger(**trigger)
            .start()
        )

    def follow(
        self, every: str | None = None, batch_bytes: int = BATCH_BYTES
    ) -> StreamingQuery:
        """Call ``start`` on the job's source feeds with a bounded micro-batch size."""
        streams = [read_feed(self.sources, feed, batch_bytes) for feed in self.feeds]
        return self.start(*streams, every=every)

    def catch_up(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Process all rows added to the feeds since the last run and return the result."""
        self.follow(batch_bytes=batch_bytes).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> StoredTable:
        """Return a stored table under the job's work directory."""
        path = f"{self.work_dir}/{name}"
        return StoredTable(self.sources.spark, path, schema, partition_by, rebalance)

    def _apply_cached(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), cached(batch):
            self.apply(batch, batch_id)


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is committed to a table that tracks ``batch_id`` as its progress."""
    return table.progress().get("batch_id", -1) >= batch_id


def append_idempotent(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    """Append a batch's rows unless a previous attempt already committed them."""
    if not is_batch_committed(table, batch_id):
        table.append(df, {"batch_id": batch_id})


def deduplicate_new_events(table: StoredTable, events: DataFrame) -> DataFrame:
    """Deduplicate events by id and drop those already in the table.

    Duplicates are identical, so they share a partition however far apart they arrive. The lookup
    therefore reads only the batch's partitions, and only ids within its min/max range. When ids
    increase with arrival order, this lets the scan skip files from earlier batches.
    """
    partitions = table.partitions_of(events, F.min("event_id"), F.max("event_id"))
    ids = [
        event_id
        for bounds in partitions.values()
        for event_id in bounds
        if event_id is not None
    ]
    in_range = F.col("event_id").between(min(ids, default=None), max(ids, default=None))
    existing_events = table.read(partitions).filter(in_range)
    return events.dropDuplicates(["event_id"]).join(
        existing_events, "event_id", "left_anti"
    )
