"""Loan pull-through rates, stage durations and time to funding."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorboard.defaults import REPORT_DATE
from floorboard.functions.clock import days_between, start_of_month
from floorboard.functions.loans import (
    LOSS_COLUMNS,
    STAGE_COLUMNS,
    earliest_end_date,
    program_class,
)
from floorboard.operators.distribution import cumulative_histogram, quantile
from floorboard.sources.tables import Sources


def _classify_loans(loans: DataFrame) -> DataFrame:
    return loans.filter("uw_program_nm IS NOT NULL").withColumn(
        "program_class", program_class()
    )


def pullthrough_cohorts(loans: DataFrame) -> DataFrame:
    """Return distinct loan counts and pull-through rates for each monthly PreIP cohort."""
    per_loan = (
        _classify_loans(loans)
        .dropna(subset=["employee_code", "loan_num"])
        .groupBy("employee_code", "program_class", "loan_num")
        .agg(
            F.expr("min(pre_in_process_dtm) AS started"),
            F.expr("min(funded_date) AS funded"),
        )
        .filter("started IS NOT NULL")
        .withColumn("days_to_fund", days_between("started", "funded"))
    )
    return (
        per_loan.withColumn("cohort_month", start_of_month("started"))
        .groupBy("employee_code", "program_class", "cohort_month")
        .agg(
            F.expr("count(*) AS loan_count"),
            F.expr("count(days_to_fund) AS funded"),
            F.expr("count_if(days_to_fund BETWEEN 0 AND 30) AS funded_30d"),
            F.expr("count_if(days_to_fund BETWEEN 0 AND 60) AS funded_60d"),
        )
        .withColumn("pullthrough_rate", F.expr("funded / loan_count"))
    )


def loan_stage_durations(loans: DataFrame) -> DataFrame:
    """Summarize days between consecutive stages, by program class and month of the later stage.

    A stage dated before its predecessor is counted as out of order and excluded from the durations.
    """
    transitions = [
        F.struct(
            F.lit(to_stage).alias("to_step"),
            start_of_month(to_stage).alias("month_start"),
            days_between(from_stage, to_stage).alias("days"),
        )
        for from_stage, to_stage in pairwise(STAGE_COLUMNS)
    ]
    durations = (
        _classify_loans(loans)
        .select("program_class", F.inline(F.array(*transitions)))
        .filter("days IS NOT NULL")
        .withColumn("days", F.expr("if(days >= 0, days, NULL)"))
    )
    keys = ["program_class", "to_step", "month_start"]
    return (
        cumulative_histogram(durations, keys, "days")
        .groupBy(*keys)
        .agg(
            F.expr("max(group_size) AS measured"),
            F.expr("sum(occurrences) - max(group_size) AS out_of_order"),
            F.expr("try_divide(sum(days * occurrences), max(group_size)) AS mean_days"),
            quantile("days", 50).alias("p50_days"),
            quantile("days", 90).alias("p90_days"),
        )
    )


def time_to_fund_curve(loans: DataFrame, report_date: date) -> DataFrame:
    """Compute the Aalen-Johansen estimate of the share of loans funded by each day after PreIP.

    Loan loss is a competing risk, and open loans are right-censored at the report date. The windows
    run over one row per program class and age in days.
    """
    last_observed_date = F.least(F.to_date(earliest_end_date()), F.lit(report_date))
    keys = ["program_class", "age_days"]
    counts_by_age = (
        _classify_loans(loans)
        .withColumn("age_days", days_between("pre_in_process_dtm", last_observed_date))
        .filter("age_days >= 0")
        .withColumn(
            "is_funded", F.to_date("funded_date").eqNullSafe(last_observed_date)
        )
        .withColumn(
            "is_lost",
            ~F.col("is_funded")
            & (F.to_date(F.least(*LOSS_COLUMNS)) == last_observed_date),
        )
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("count_if(is_funded) AS funded"),
            F.expr("count_if(is_lost) AS lost"),
        )
    )
    class_window = Window.partitionBy("program_class")
    cumulative_window = class_window.orderBy("age_days")
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("loans").over(class_window.orderBy(F.desc("age_days")))
        )
        .withColumn(
            "still_open",
            F.product(F.expr("1 - (funded + lost) / at_risk")).over(cumulative_window),
        )
        .withColumn(
            "open_before", F.lag("still_open", default=1.0).over(cumulative_window)
        )
        .withColumn(
            "funded_share",
            F.expr("sum(open_before * funded / at_risk)").over(cumulative_window),
        )
        .select(*keys, "at_risk", "funded", "lost", "still_open", "funded_share")
    )


def run_pullthrough_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each AE's pull-through rate from PreIP to funding, by month and program class."""
    return pullthrough_cohorts(Sources(spark, data_dir).loans)


def run_loan_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duration of each loan stage in days to identify bottlenecks."""
    return loan_stage_durations(Sources(spark, data_dir).loans)


def run_time_to_fund_curve(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report the share of loans funded by each day after PreIP, adjusted for lost and open ones."""
    return time_to_fund_curve(Sources(spark, data_dir).loans, report_date)
