"""Detect resets and outliers in each extension's daily call counter."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorboard.functions.clock import day_and_minute_buckets
from floorboard.functions.phones import EXTENSION_DAY_KEYS
from floorboard.operators.groups import (
    transform_by_group_size,
    with_preceding_aggregates,
)
from floorboard.plans.phones.daily import daily_calls
from floorboard.sources.tables import Sources


def _with_previous_reading(readings: DataFrame, split: bool) -> DataFrame:
    """Aggregate readings per extension, day and timestamp, and add the previous reading.

    Readings with the same timestamp are treated as ascending, so only their min and max are needed.
    """
    reading_bounds = readings.groupBy(*EXTENSION_DAY_KEYS, "captured_at").agg(
        F.expr("min(outbound_count) AS low"), F.expr("max(outbound_count) AS high")
    )
    buckets = day_and_minute_buckets("captured_at")
    reading = F.struct("captured_at", "high")
    return with_preceding_aggregates(
        reading_bounds,
        EXTENSION_DAY_KEYS,
        ["captured_at"],
        buckets,
        split,
        previous=(F.max, reading),
    )


def outbound_counter_resets(snapshots: DataFrame) -> DataFrame:
    """Return the extension-days on which the counter decreased, with the corrected call count.

    The corrected count is the last reading plus the reading immediately before each reset.
    """
    readings = snapshots.filter("outbound_count >= 0").dropna(subset=EXTENSION_DAY_KEYS)
    return (
        transform_by_group_size(readings, EXTENSION_DAY_KEYS, _with_previous_reading)
        .withColumn("fell_from", F.expr("if(low < previous.high, previous.high, NULL)"))
        .groupBy(*EXTENSION_DAY_KEYS)
        .agg(
            F.expr("count(fell_from) AS resets"),
            F.expr("max(high) AS highest_count"),
            F.expr("max_by(high, captured_at) AS last_count"),
            F.expr("max_by(high, captured_at) + sum(fell_from) AS recovered_calls"),
        )
        .filter("resets > 0")
    )


def phone_outliers(
    snapshots: DataFrame, mad_threshold: float, min_days: int
) -> DataFrame:
    """Return days whose call count is more than ``mad_threshold`` MADs from the extension's median.

    The median and median absolute deviation (MAD) are robust to the outliers being detected. Both
    are exact and computed over one row per day.
    """
    window = Window.partitionBy("extension")
    return (
        daily_calls(snapshots)
        .withColumns(
            {
                "days": F.count("*").over(window),
                "usual": F.median("outbounds").over(window),
            }
        )
        .withColumn("deviation", F.expr("abs(outbounds - usual)"))
        .withColumn("spread", F.median("deviation").over(window))
        .filter(F.col("days") >= min_days)
        .filter(F.col("deviation") > F.expr("greatest(spread, 1)") * mad_threshold)
        .drop("days", "deviation")
    )


def run_outbound_counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with a call counter reset and recover the calls the report misses as a result."""
    return outbound_counter_resets(Sources(spark, data_dir).snapshots)


def run_phone_outliers(
    spark: SparkSession, data_dir: str, mad_threshold: float = 6.0, min_days: int = 10
) -> DataFrame:
    """Flag outliers in daily outbound call counts for review before they reach a scorecard."""
    return phone_outliers(Sources(spark, data_dir).snapshots, mad_threshold, min_days)
