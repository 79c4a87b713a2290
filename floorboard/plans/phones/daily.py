"""Aggregate the phone tables, which can have many rows per day, to one row per extension-day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorboard.functions.phones import (
    EXTENSION_DAY_KEYS,
    outbound_call_count,
    talk_time_seconds,
)


def daily_calls(snapshots: DataFrame) -> DataFrame:
    """Return the maximum counter reading per extension and day as ``outbounds``."""
    grouped = snapshots.dropna(subset=EXTENSION_DAY_KEYS).groupBy(*EXTENSION_DAY_KEYS)
    return grouped.agg(F.max(outbound_call_count()).alias("outbounds"))


def aggregate_daily_talk_time(talk_time: DataFrame) -> DataFrame:
    """Return the maximum recorded talk time per extension and day as ``talk_sec``."""
    grouped = talk_time.dropna(subset=EXTENSION_DAY_KEYS).groupBy(*EXTENSION_DAY_KEYS)
    return grouped.agg(F.max(talk_time_seconds()).alias("talk_sec"))
