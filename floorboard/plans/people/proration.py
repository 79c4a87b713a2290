"""Backtest how well the report's linearly prorated targets predict month-end tiers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import LOAN_TABLE_START, REPORT_DATE
from floorboard.functions.periods import month_factor
from floorboard.functions.scoring import BELOW_MINIMUM_POINTS
from floorboard.operators.day_ranges import explode_days
from floorboard.plans.people.tiers import (
    AE_MONTH_KEYS,
    get_credited_loans,
    get_closed_month_fundings,
    with_points,
)
from floorboard.sources.tables import Sources


def proration_backtest(
    monthly_fundings: DataFrame, loans: DataFrame, targets: DataFrame
) -> DataFrame:
    """Count AEs per division, date and start-of-day score, and how many finished lower or higher.

    Each AE-month stores its fundings as an array of at most 31 daily counts. After exploding to one
    row per day, AEs with the same funded count and final score are partially aggregated before the
    shuffle and scored once.
    """
    daily_fundings = (
        get_credited_loans(loans)
        .groupBy(*AE_MONTH_KEYS, "funded_on")
        .count()
        .groupBy(*AE_MONTH_KEYS)
        .agg(F.collect_list(F.struct("funded_on", "count")).alias("days"))
    )
    prior_days_sql = "filter(days, day -> day.funded_on < report_date)"
    month_to_date_sql = (
        f"aggregate({prior_days_sql}, 0L, (total, day) -> total + day.count)"
    )
    scored_months = (
        with_points(monthly_fundings, targets)
        .join(daily_fundings, AE_MONTH_KEYS, "left")
        .selectExpr(
            "*", "month_start AS from_day", "add_months(month_start, 1) AS until_day"
        )
    )
    daily_ae_counts = (
        explode_days(scored_months, "report_date")
        .withColumn("funded", F.zeroifnull(F.expr(month_to_date_sql)))
        .groupBy("division", "report_date", "funded", F.col("points").alias("settled"))
        .count()
    )

    def fill_null_points(column: str) -> Column:
        return F.coalesce(column, F.lit(BELOW_MINIMUM_POINTS - 1))

    def count_aes_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    final_points = fill_null_points("settled")
    prorated_points = fill_null_points("points")
    return (
        with_points(daily_ae_counts, targets, month_factor(F.col("report_date")))
        .groupBy("division", "report_date", F.col("points").alias("paced_points"))
        .agg(
            F.sum("count").alias("aes"),
            count_aes_if(final_points < prorated_points).alias("ended_lower"),
            count_aes_if(final_points > prorated_points).alias("ended_higher"),
            (count_aes_if(final_points == prorated_points) / F.sum("count")).alias(
                "held_share"
            ),
        )
    )


def run_proration_backtest(
    spark: SparkSession,
    data_dir: str,
    since: date = LOAN_TABLE_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Measure how often each day's prorated funding score matched the final month-end tier."""
    sources = Sources(spark, data_dir)
    monthly_fundings = get_closed_month_fundings(
        sources.loans, sources.moves, since, report_date
    )
    return proration_backtest(monthly_fundings, sources.loans, sources.targets)
