"""Compute pay tiers for closed months and statistics for calibrating targets."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorboard.defaults import LOAN_TABLE_START, REPORT_DATE
from floorboard.functions.clock import date_range, start_of_day, start_of_month
from floorboard.functions.loans import is_refi
from floorboard.functions.roster import in_plus_division, is_active
from floorboard.functions.scoring import (
    BELOW_MINIMUM_POINTS,
    LEVEL_POINTS,
    level_points,
)
from floorboard.operators.day_ranges import expand_to_dates
from floorboard.operators.distribution import cumulative_histogram, quantile
from floorboard.plans.people.assignments import build_assignment_intervals
from floorboard.sources.tables import Sources

AE_MONTH_KEYS = ["employee_code", "month_start"]


def count_monthly_fundings(loans: DataFrame) -> DataFrame:
    """Count distinct funded loans per AE and calendar month as ``funded``."""
    return (
        loans.dropna(subset=["employee_code", "loan_num", "funded_date"])
        .groupBy("employee_code", start_of_month("funded_date").alias("month_start"))
        .agg(F.expr("count(DISTINCT loan_num) AS funded"))
    )


def get_closed_month_fundings(
    loans: DataFrame, moves: DataFrame, since: date, report_date: date
) -> DataFrame:
    """Return monthly refi fundings and division for AEs active in a Plus division at month end."""
    start = since.replace(day=1)
    end = report_date.replace(day=1)
    month_starts = [day for day in date_range(start, end) if day.day == 1 and day < end]
    assignments = build_assignment_intervals(moves).filter(
        is_active() & in_plus_division()
    )
    month_end_assignments = expand_to_dates(
        assignments, month_starts, "month_start"
    ).filter(
        "effective_date <= last_day(month_start)"
        " AND (replaced_on IS NULL OR replaced_on > last_day(month_start))"
    )
    in_range = F.col("funded_date").between(start_of_day(start), start_of_day(end))
    fundings = count_monthly_fundings(loans.filter(in_range & is_refi()))
    return month_end_assignments.join(fundings, AE_MONTH_KEYS, "left").selectExpr(
        *AE_MONTH_KEYS, "division", "zeroifnull(funded) AS funded"
    )


def get_credited_loans(loans: DataFrame) -> DataFrame:
    """Return distinct refi loans per AE-month, with the earliest funding date as ``funded_on``."""
    return (
        loans.filter(is_refi())
        .dropna(subset=["employee_code", "loan_num", "funded_date"])
        .groupBy(
            "employee_code",
            start_of_month("funded_date").alias("month_start"),
            "loan_num",
        )
        .agg(F.to_date(F.min("funded_date")).alias("funded_on"))
    )


def with_points(
    df: DataFrame, targets: DataFrame, proration_factor: Column | int = 1
) -> DataFrame:
    """Add the maximum ``points`` that ``funded`` earns against the division's prorated targets."""
    points = level_points(
        F.col("funded"), F.col("expectation"), F.col("close_month") * proration_factor
    )
    joined = df.join(targets, "division", "left")
    return joined.groupBy(*df.columns).agg(F.max(points).alias("points"))


def month_end_tiers(monthly_fundings: DataFrame, targets: DataFrame) -> DataFrame:
    """Score each closed AE-month and add the previous calendar month's points."""
    ae_window = Window.partitionBy("employee_code").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(ae_window) == F.add_months(
        "month_start", -1
    )
    previous_points = F.when(is_consecutive, F.lag("points").over(ae_window))
    return with_points(monthly_fundings, targets).withColumn(
        "previous_points", previous_points
    )


def target_calibration(monthly_fundings: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute monthly funding quartiles and the top and bottom tiers' shares per division.

    Points depend only on division and funded count, so each distinct pair is scored once.
    """

    def build_tier_share_sql(points: int) -> str:
        scored_count_sql = "sum(nvl2(points, occurrences, 0))"
        return f"try_divide(sum(if(points = {points}, occurrences, 0)), {scored_count_sql})"

    return (
        with_points(
            cumulative_histogram(monthly_fundings, ["division"], "funded"), targets
        )
        .groupBy("division")
        .agg(
            F.expr("sum(occurrences) AS ae_months"),
            *[
                quantile("funded", percent).alias(f"funded_p{percent}")
                for percent in (25, 50, 75)
            ],
            F.expr(build_tier_share_sql(LEVEL_POINTS["goal"])).alias("goal_share"),
            F.expr(build_tier_share_sql(BELOW_MINIMUM_POINTS)).alias(
                "below_minimum_share"
            ),
        )
    )


def run_month_end_tiers(
    spark: SparkSession,
    data_dir: str,
    since: date = LOAN_TABLE_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Compute each AE's pay tier for every closed month, using their division as of month end."""
    sources = Sources(spark, data_dir)
    monthly_fundings = get_closed_month_fundings(
        sources.loans, sources.moves, since, report_date
    )
    return month_end_tiers(monthly_fundings, sources.targets)


def run_target_calibration(
    spark: SparkSession,
    data_dir: str,
    since: date = LOAN_TABLE_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Summarize actual monthly AE fundings per division as a baseline for setting targets."""
    sources = Sources(spark, data_dir)
    monthly_fundings = get_closed_month_fundings(
        sources.loans, sources.moves, since, report_date
    )
    return target_calibration(monthly_fundings, sources.targets)
