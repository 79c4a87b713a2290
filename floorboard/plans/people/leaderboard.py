"""Rank the top AEs per division and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.operators.distribution import cumulative_histogram
from floorboard.plans.people.tiers import count_monthly_fundings
from floorboard.sources.tables import Sources


def ae_leaderboard(loans: DataFrame, roster: DataFrame, max_rank: int) -> DataFrame:
    """Return the AEs ranked ``max_rank`` or better by funded loan count, including ties.

    The number of divisions stays fixed as headcount grows, so a ranking window would sort a large
    share of all AEs in one task. Ranks are derived from a histogram of funded counts instead.
    """
    ae_divisions = roster.select("employee_code", "division").dropna().distinct()
    fundings = count_monthly_fundings(loans).join(ae_divisions, "employee_code")
    group_keys = ["division", "month_start"]
    total_funded = F.expr(
        f"sum(funded * occurrences) OVER (PARTITION BY {', '.join(group_keys)})"
    )
    ranks = (
        cumulative_histogram(fundings, group_keys, "funded")
        .withColumn("ae_rank", F.expr("group_size - at_or_below + 1"))
        .withColumn("division_share", F.col("funded") / total_funded)
        .filter(F.col("ae_rank") <= max_rank)
    )
    return fundings.join(ranks, [*group_keys, "funded"]).select(
        *group_keys, "employee_code", "funded", "ae_rank", "division_share"
    )


def run_ae_leaderboard(
    spark: SparkSession, data_dir: str, max_rank: int = 10
) -> DataFrame:
    """Return the top AEs by funded loans per division and month, with their share of the total."""
    sources = Sources(spark, data_dir)
    return ae_leaderboard(sources.loans, sources.roster, max_rank)
