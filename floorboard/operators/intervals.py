"""Operators for half-open time intervals ``[started_at, ended_at)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorboard.functions.clock import day_and_minute_buckets, time_bucket, slot_start
from floorboard.operators.groups import (
    transform_by_group_size,
    with_preceding_aggregates,
)


def remove_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping intervals that cover the same time for each key.

    Each interval is trimmed to the part not covered by an earlier interval with the same key.
    """

    def trim_overlaps(df: DataFrame, split_groups: bool) -> DataFrame:
        longest_per_start = df.groupBy(*keys, "started_at").agg(
            F.max("ended_at").alias("ended_at")
        )
        chunk_exprs = day_and_minute_buckets("started_at")
        max_end = (F.max, F.col("ended_at"))
        return (
            with_preceding_aggregates(
                longest_per_start,
                keys,
                ["started_at"],
                chunk_exprs,
                split_groups,
                covered_until=max_end,
            )
            .selectExpr(
                *keys, "greatest(started_at, covered_until) AS started_at", "ended_at"
            )
            .filter("started_at < ended_at")
        )

    return transform_by_group_size(intervals, keys, trim_overlaps)


def split_by_time_bucket(intervals: DataFrame, bucket_seconds: int) -> DataFrame:
    """Split intervals at hour or day boundaries, adding each bucket's start as ``slot_start``."""
    buckets = F.sequence(
        time_bucket("started_at", bucket_seconds),
        time_bucket("ended_at", bucket_seconds),
    )
    bucket = F.col("_slot")
    return (
        intervals.withColumn("_slot", F.explode(buckets))
        .withColumns(
            {
                "slot_start": slot_start(bucket, bucket_seconds),
                "started_at": F.greatest(
                    "started_at", slot_start(bucket, bucket_seconds)
                ),
                "ended_at": F.least("ended_at", slot_start(bucket + 1, bucket_seconds)),
            }
        )
        .filter("started_at < ended_at")
        .drop("_slot")
    )
