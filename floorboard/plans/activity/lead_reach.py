"""Approximate distinct lead counts per channel, computed from stored daily sketches.

Daily distinct counts are not additive, but HyperLogLog sketches can be merged. Once a day has been
sketched, date range queries no longer need to rescan its events.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorboard.sources.scratch import new_work_dir
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources

# 2^14 registers take 16 KB at most and give a standard error of 0.8 percent.
SKETCH_BITS = 14


def get_sketch_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that stores one sketch per channel and day."""
    return StoredTable(
        spark, path, "marketing_channel string, activity_date date, leads binary"
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of lead IDs for each channel and day."""
    return (
        events.dropna(subset=["lead_id", "activity_date"])
        .groupBy("marketing_channel", "activity_date")
        .agg(F.hll_sketch_agg("lead_id", SKETCH_BITS).alias("leads"))
    )


def estimate_distinct_leads(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate the number of distinct leads per channel over an inclusive date range."""
    return (
        sketches.filter(F.col("activity_date").between(first_day, last_day))
        .groupBy("marketing_channel")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("leads")).alias("leads"))
    )


def estimate_trailing_leads(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct leads per channel for each day and its trailing window of ``days`` days."""
    trailing_window = (
        Window.partitionBy("marketing_channel")
        .orderBy(F.unix_date("activity_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "marketing_channel",
        "activity_date",
        F.hll_sketch_estimate("leads").alias("leads_day"),
        F.hll_sketch_estimate(F.hll_union_agg("leads").over(trailing_window)).alias(
            f"leads_{days}d"
        ),
    )


def run_approx_distinct_leads(
    spark: SparkSession, data_dir: str, days: int = 28, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the sketches and estimate daily and trailing-window distinct leads per channel."""
    table = get_sketch_table(spark, work_dir or new_work_dir(spark, "lead-sketches"))
    table.replace(build_daily_sketches(Sources(spark, data_dir).events))
    return estimate_trailing_leads(table.read(), days)
