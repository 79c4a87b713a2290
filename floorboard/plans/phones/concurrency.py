"""Measure call concurrency across phone extensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import HOUR, exact_seconds_between, time_bucket
from floorboard.operators.groups import sum_columns, with_preceding_aggregates
from floorboard.operators.intervals import split_by_time_bucket, remove_overlaps
from floorboard.sources.tables import Sources


def peak_concurrent_calls(phone_states: DataFrame) -> DataFrame:
    """Return each hour's peak call concurrency, when it was first reached, and total talk time.

    Uses a sweep line: each call contributes +1 at its start and -1 at its end. Calls are split at
    hour boundaries so each hour's running sum starts at zero. The running sum is further
    partitioned into one-second buckets.
    """
    calls = phone_states.filter("agent_state = 'talk' AND ended_at > started_at")
    deltas = (
        split_by_time_bucket(remove_overlaps(calls, ["extension"]), HOUR)
        .withColumn("seconds", exact_seconds_between("started_at", "ended_at"))
        .selectExpr(
            "slot_start AS hour_start",
            "stack(2, started_at, 1, seconds, ended_at, -1, NULL) AS (instant, change, seconds)",
        )
        .groupBy("hour_start", "instant")
        .agg(*sum_columns("change", "seconds"))
    )
    running_totals = with_preceding_aggregates(
        deltas,
        ["hour_start"],
        ["instant"],
        [time_bucket("instant", 1)],
        talking=(F.sum, F.col("change")),
    )
    return (
        running_totals.groupBy("hour_start")
        .agg(
            F.expr(
                "min(struct(-zeroifnull(talking) - change AS minus_calls, instant)) AS peak"
            ),
            F.expr("CAST(sum(seconds) AS BIGINT) AS talk_sec"),
        )
        .selectExpr(
            "hour_start",
            "-peak.minus_calls AS peak_calls",
            "peak.instant AS peak_at",
            "talk_sec",
        )
    )


def run_peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly peak call concurrency and talk time to support staffing decisions."""
    return peak_concurrent_calls(Sources(spark, data_dir).phone_states)
