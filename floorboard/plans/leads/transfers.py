"""Lead transfers between AEs. Each is logged as unlinked transfer-out and transfer-in events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import day_and_minute_buckets, seconds_between
from floorboard.functions.events import TRANSFER_IN, TRANSFER_OUT, has_event_name
from floorboard.operators.graph import page_rank
from floorboard.operators.groups import (
    transform_by_group_size,
    with_preceding_aggregates,
)
from floorboard.sources.tables import Sources


def _with_last_transfer_out(halves: DataFrame, split: bool) -> DataFrame:
    """Add the latest transfer-out, collapsing events that differ only by id into a counted row."""
    event_counts = (
        halves.distinct()
        .groupBy("lead_id", "event_dtm", "event_name", "employee_code")
        .agg(F.expr("count(*) AS halves"), F.expr("max(event_id) AS event_id"))
    )
    transfer_out = F.when(
        has_event_name(TRANSFER_OUT), F.struct("event_dtm", "event_id", "employee_code")
    )
    order_by = ["event_dtm", has_event_name(TRANSFER_IN)]
    buckets = day_and_minute_buckets("event_dtm")
    return with_preceding_aggregates(
        event_counts, ["lead_id"], order_by, buckets, split, sent=(F.max, transfer_out)
    )


def transfer_flows(events: DataFrame) -> DataFrame:
    """Aggregate transfers by sender and receiver. A missing transfer-out gives a null sender.

    Each transfer-in is matched to its lead's latest transfer-out at or before it. The transfer-out
    is forward-filled along the lead's timeline, which avoids a pairwise join of the events.
    """
    transfer_events = (
        events.filter(has_event_name(TRANSFER_OUT, TRANSFER_IN))
        .select("lead_id", "event_id", "event_dtm", "event_name", "employee_code")
        .dropna()
    )
    return (
        transform_by_group_size(transfer_events, ["lead_id"], _with_last_transfer_out)
        .filter(has_event_name(TRANSFER_IN))
        .groupBy(
            F.expr("sent.employee_code AS from_code"),
            F.expr("employee_code AS to_code"),
        )
        .agg(
            F.expr("sum(halves) AS transfers"),
            F.max(seconds_between("sent.event_dtm", "event_dtm")).alias(
                "longest_wait_sec"
            ),
        )
    )


def transfer_rank(events: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over the graph of transfers between different AEs."""
    edges = (
        transfer_flows(events)
        .filter("from_code != to_code")
        .selectExpr("from_code AS source", "to_code AS target", "transfers AS weight")
    )
    return page_rank(edges, iterations, damping).withColumnRenamed(
        "node", "employee_code"
    )


def run_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transfer count and longest transfer delay per sending and receiving AE."""
    return transfer_flows(Sources(spark, data_dir).events)


def run_transfer_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank AEs by the lead transfers they receive, directly or indirectly."""
    return transfer_rank(Sources(spark, data_dir).events, iterations, damping)
