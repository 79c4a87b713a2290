"""Heavy-hitter detection for accounts with more weekly events than one person could produce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import start_of_week
from floorboard.operators.groups import with_group_totals
from floorboard.sources.tables import Sources


def find_heavy_accounts(events: DataFrame, percent: int) -> DataFrame:
    """Return the employee codes that account for at least ``percent`` of a week's events.

    Counts per code and week are partially aggregated before the shuffle and are far smaller than
    the log, so a sketch would save little. ``event_estimate`` is therefore an exact count.
    """
    counts = (
        events.dropna(subset=["employee_code", "activity_date"])
        .groupBy(start_of_week("activity_date").alias("week_start"), "employee_code")
        .agg(F.expr("count(*) AS event_estimate"))
    )
    counts_with_totals = with_group_totals(
        counts,
        ["week_start"],
        spread_by="employee_code",
        week_events=F.sum("event_estimate"),
    )
    return counts_with_totals.filter(
        F.col("event_estimate") * 100 >= F.col("week_events") * percent
    )


def run_approx_heavy_accounts(
    spark: SparkSession, data_dir: str, percent: int = 2
) -> DataFrame:
    """Find shared or automated accounts that dominate a week, as exclusion list candidates."""
    return find_heavy_accounts(Sources(spark, data_dir).events, percent)
