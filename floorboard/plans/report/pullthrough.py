"""Pull-through: of the loans that reached PreIP 60 to 30 days ago, how many have funded since.

Each row in the window counts once for every row with the same AE and loan number (the ``twins``
column), since any of those duplicates may record the funding. Duplicates are counted per loan and
applied as a multiplier, which avoids the quadratic row explosion of a self-join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import REPORT_DATE
from floorboard.functions.clock import start_of_day
from floorboard.functions.loans import is_refi
from floorboard.functions.periods import window_end, window_start
from floorboard.functions.roster import AE_DATE_KEYS, in_plus_division
from floorboard.operators.day_ranges import expand_to_dates
from floorboard.operators.groups import sum_columns
from floorboard.operators.joins import bloom_semi_join
from floorboard.sources.tables import Sources

REFI_COLUMNS = ("preip", "funded_since")
OTHER_COLUMNS = ("preip_other", "funded_since_other")

# A loan's contribution to each metric. Rows with a null loan number count once and never as funded.
LOAN_CONTRIBUTION_EXPRS = {
    "preip": "refi_in_window * nvl2(loan_num, twins, 1)",
    "funded_since": "refi_in_window * nvl2(loan_num, funded_twins, 0)",
    "preip_other": "other_in_window * nvl2(loan_num, twins, 1)",
    "funded_since_other": "other_in_window * nvl2(loan_num, funded_twins, 0)",
}


def is_in_pullthrough_window(first_date: date, last_date: date) -> Column:
    """Check whether a loan row reached PreIP in the window of any report date in the range."""
    start_date = window_start(F.lit(first_date))
    end_date = window_end(F.lit(last_date))
    return F.col("pre_in_process_dtm").between(
        start_of_day(start_date), start_of_day(end_date)
    )


def prefilter_window_loans(
    loans: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Filter to in-window rows and their duplicates, allowing a few Bloom filter false positives.

    The window covers a small part of the table, but duplicates can have any date. The first scan
    pushes down the window predicate to find the loan keys, and the second filters on those keys
    before the shuffle.
    """
    window_loans = loans.filter(is_in_pullthrough_window(first_date, last_date))
    return bloom_semi_join(loans, window_loans, ["employee_code", "loan_num"])


def compute_loan_contributions(loans: DataFrame, report_date: date) -> DataFrame:
    """Compute each loan number's contribution to its AE's pull-through counts."""
    in_window = is_in_pullthrough_window(report_date, report_date)
    return (
        prefilter_window_loans(loans, report_date, report_date)
        .groupBy("employee_code", "loan_num")
        .agg(
            F.count_if(in_window & is_refi()).alias("refi_in_window"),
            F.count_if(in_window & ~is_refi()).alias("other_in_window"),
            F.expr("count(*) AS twins"),
            F.expr("count(funded_date) AS funded_twins"),
        )
        .withColumns(
            {name: F.expr(expr) for name, expr in LOAN_CONTRIBUTION_EXPRS.items()}
        )
        .select("employee_code", "loan_num", *LOAN_CONTRIBUTION_EXPRS)
    )


def pullthrough_figures(loans: DataFrame, report_date: date) -> DataFrame:
    """Aggregate refi and non-refi pull-through counts by employee code."""
    grouped_by_ae = compute_loan_contributions(loans, report_date).groupBy(
        "employee_code"
    )
    return grouped_by_ae.agg(*sum_columns(*LOAN_CONTRIBUTION_EXPRS)).withColumn(
        "report_date", F.lit(report_date)
    )


def pullthrough(
    metrics: DataFrame, roster: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Return pull-through counts per Plus-division AE, scaled by roster row count.

    Counts are null for a program class with no loans in the window.
    """
    roster_counts = (
        roster.filter(in_plus_division())
        .groupBy("employee_code")
        .agg(F.expr("count(*) AS roster_rows"))
    )
    count_exprs = [
        f"if({preip_column} > 0, {name} * roster_rows, NULL) AS {name}"
        for preip_column, funded_column in (REFI_COLUMNS, OTHER_COLUMNS)
        for name in (preip_column, funded_column)
    ]
    roster_by_date = expand_to_dates(
        roster_counts, report_dates, "report_date", by="employee_code"
    )
    return metrics.join(roster_by_date, AE_DATE_KEYS).selectExpr(
        "report_date", "employee_code", *count_exprs
    )


def compute_pullthrough_for_date(sources: Sources, report_date: date) -> DataFrame:
    """Compute ``pullthrough`` for one date from the current source tables."""
    metrics = pullthrough_figures(sources.loans, report_date)
    return pullthrough(metrics, sources.roster, [report_date])


def select_program_class(counts: DataFrame, columns: tuple[str, str]) -> DataFrame:
    """Select one program class's two counts, dropping AEs with no loans in that class."""
    return counts.select("employee_code", *columns).dropna(subset=columns)


def run_pullthrough_refi(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count total and funded refi loans in the pull-through window per Plus-division AE."""
    return select_program_class(
        compute_pullthrough_for_date(Sources(spark, data_dir), report_date),
        REFI_COLUMNS,
    )


def run_pullthrough_other(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count total and funded non-refi loans in the pull-through window per Plus-division AE."""
    return select_program_class(
        compute_pullthrough_for_date(Sources(spark, data_dir), report_date),
        OTHER_COLUMNS,
    )
