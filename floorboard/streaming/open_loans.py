"""Streaming count of open refi applications per AE, maintained from the loan change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import start_of_month
from floorboard.functions.loans import change_sequence, is_open_refi
from floorboard.operators.groups import sum_columns
from floorboard.operators.joins import (
    null_safe_join,
    semi_join,
    anti_join,
    get_newer_changes,
    union_by_name,
)
from floorboard.sources.arrivals import BATCH_BYTES
from floorboard.sources.scratch import cached
from floorboard.sources.shards import serial_shard, staff_shard
from floorboard.sources.tables import Sources
from floorboard.streaming.job import StreamingJob, append_idempotent, is_batch_committed

_LOAN_KEYS = ["loan_num"]
_APPLICATION_KEYS = ["employee_code", "application_dtm"]


def _compute_open_row_deltas(states: DataFrame, delta: Column) -> DataFrame:
    """Sum ``delta`` over open loan states to get the net ``open_rows`` change per AE and application."""
    return (
        states.filter("is_open")
        .dropna(subset=_APPLICATION_KEYS)
        .groupBy(*_APPLICATION_KEYS)
        .agg(F.sum(delta).alias("open_rows"))
        .filter("open_rows != 0")
        .withColumn("vintage", start_of_month("application_dtm"))
    )


class OpenLoans(StreamingJob):
    """Updates an AE's count when an application gains its first open row or loses its last.

    Loan states and per-application open row deltas are stored in append-only logs. Each batch looks
    up only its own loans and applications, appends the changes, and rewrites the affected counts.
    """

    feeds = ("loan_updates",)

    def __init__(self, sources: Sources, work_dir: str | None = None):
        super().__init__(sources, work_dir)
        application_schema = "employee_code string, application_dtm timestamp_ntz"
        self.states = self.table(
            "loan_states",
            f"loan_num string, {application_schema}, is_open boolean, changed_at timestamp_ntz, "
            "update_id bigint, shard int",
            "shard",
        )
        self.ledger = self.table(
            "ledger", f"{application_schema}, open_rows bigint, vintage date", "vintage"
        )
        self.counts = self.table(
            "counts", "employee_code string, current_pipe bigint, shard int", "shard"
        )

    def prepare(self) -> None:
        if self.counts.version():
            return
        open_loans = (
            self.sources.loans.filter(is_open_refi())
            .select(*_LOAN_KEYS, *_APPLICATION_KEYS)
            .distinct()
        )
        states = open_loans.withColumns(
            {"is_open": F.lit(True), "shard": serial_shard("loan_num")}
        )
        self.states.replace(
            union_by_name(self.states.read([]), states.dropna(subset=_LOAN_KEYS))
        )
        self.ledger.replace(_compute_open_row_deltas(states, F.lit(1)))
        counts = (
            self.ledger.read()
            .groupBy("employee_code")
            .agg(F.expr("count(*) AS current_pipe"))
        )
        self.counts.replace(counts.withColumn("shard", staff_shard("employee_code")))

    def changes(self, updates: DataFrame) -> DataFrame:
        is_open = is_open_refi() & F.expr("change_kind != 'delete'")
        states = updates.withColumns(
            {"is_open": is_open, "shard": serial_shard("loan_num")}
        )
        return states.dropna(subset=_LOAN_KEYS).select(*self.states.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Write each table after everything derived from it, so a batch can be retried safely.
        history = self.states.read_for(batch, _LOAN_KEYS)
        prior_changes = history.filter("update_id IS NOT NULL")
        latest = prior_changes.groupBy(*_LOAN_KEYS).agg(
            F.max_by(F.struct("*"), change_sequence()).alias("state")
        )
        current_states = union_by_name(
            latest.select("state.*"), anti_join(history, prior_changes, _LOAN_KEYS)
        )
        with cached(
            get_newer_changes(batch, prior_changes, _LOAN_KEYS, change_sequence())
        ) as new_states:
            retractions = semi_join(current_states, new_states, _LOAN_KEYS).withColumn(
                "sign", F.lit(-1)
            )
            signed_states = union_by_name(
                retractions, new_states.withColumn("sign", F.lit(1))
            )
            with cached(
                _compute_open_row_deltas(signed_states, F.col("sign"))
            ) as deltas:
                if not is_batch_committed(self.counts, batch_id):
                    self._move_counts(deltas, batch_id)
                append_idempotent(self.ledger, deltas, batch_id)
            append_idempotent(self.states, new_states, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().filter("current_pipe > 0").drop("shard")

    def _move_counts(self, deltas: DataFrame, batch_id: int) -> None:
        prior_deltas = self.ledger.read_for(deltas, _APPLICATION_KEYS)
        prior_totals = prior_deltas.groupBy(*_APPLICATION_KEYS).agg(
            F.expr("sum(open_rows) AS before")
        )
        delta_expr = F.expr(
            "bigint(before + open_rows > 0) - bigint(before > 0) AS current_pipe"
        )
        sharded = deltas.withColumn("shard", staff_shard("employee_code"))
        count_deltas = (
            null_safe_join(sharded, prior_totals, _APPLICATION_KEYS, "left")
            .fillna(0, "before")
            .select("*", delta_expr)
        )
        shards = self.counts.partitions_of(sharded)
        counts = union_by_name(self.counts.read(shards), count_deltas).groupBy(
            "employee_code", "shard"
        )
        self.counts.replace(
            counts.agg(*sum_columns("current_pipe")), shards, {"batch_id": batch_id}
        )


def run_stream_open_loans(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Process loan updates, closures and reassignments and return each AE's open refi application count."""
    return OpenLoans(Sources(spark, data_dir), work_dir).catch_up(batch_bytes)
