"""Summarize the distribution of daily talk time per division."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import DAY, start_of_month
from floorboard.operators.distribution import cumulative_histogram, quantile
from floorboard.sources.tables import Sources

PERCENTILES = (10, 50, 90, 99)


def compute_talk_quantiles(talk_time: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute quantiles of daily talk time, in seconds, per division and month.

    A daily total has only 86,401 possible values, so the histogram is bounded in size and mergeable
    like a quantile sketch, while still giving exact results.
    """
    talk_time_counts = (
        talk_time.filter(F.col("total_talk_sec").between(0, DAY))
        .dropna(subset=["extension", "call_date"])
        .groupBy(
            "extension",
            start_of_month("call_date").alias("month_start"),
            "total_talk_sec",
        )
        .count()
    )
    divisions = roster.select("extension", "division").dropna().distinct()
    group_keys = ["division", "month_start"]
    return (
        cumulative_histogram(
            talk_time_counts.join(divisions, "extension"),
            group_keys,
            "total_talk_sec",
            "count",
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(occurrences) AS row_count"),
            *[
                quantile("total_talk_sec", percent).alias(f"p{percent}_sec")
                for percent in PERCENTILES
            ],
        )
    )


def run_approx_talk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily talk time percentiles per division and month as a benchmark for AEs."""
    sources = Sources(spark, data_dir)
    return compute_talk_quantiles(sources.talk_time, sources.roster)
