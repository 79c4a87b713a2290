"""Basic loan counts for the report: month-to-date fundings and orders, open loans and opt-outs.

Loans are aggregated to one row per AE before the roster join, so the house desk's large share of
the table does not skew the join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import REPORT_DATE
from floorboard.functions.clock import start_of_day
from floorboard.functions.loans import (
    customer_exit_date,
    is_open_refi,
    is_opt_out,
    is_refi,
)
from floorboard.functions.periods import month_start, week_end, week_start
from floorboard.functions.roster import AE_DATE_KEYS, ae_name, in_plus_division
from floorboard.operators.day_ranges import expand_to_dates
from floorboard.sources.tables import Sources


def build_count_conditions(report_date: date) -> dict[str, Column]:
    """Build the conditions for month-to-date fundings and orders, and report-week opt-outs.

    Only 00:00 is included on the week's last day, which covers date-only entries.
    """
    day = F.lit(report_date)
    month_start_ts = start_of_day(month_start(day))
    in_week = customer_exit_date().between(
        start_of_day(week_start(day)), start_of_day(week_end(day))
    )
    return {
        "funded_mo": F.col("funded_date") >= month_start_ts,
        "ao_mo": F.col("appr_ord_date") >= month_start_ts,
        "voo": in_week & is_opt_out(),
    }


def month_figures(loans: DataFrame, report_date: date, refi: bool = True) -> DataFrame:
    """Count month-to-date fundings and appraisal orders per AE for refi or non-refi programs.

    Every AE who ever had such a loan gets a row, because zeros are scored but missing rows are not.
    Report-week opt-outs are counted in the same aggregation to avoid another scan of the loans.
    """
    return (
        loans.filter(is_refi() == refi)
        .groupBy("employee_code")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in build_count_conditions(report_date).items()
            ]
        )
        .withColumn("report_date", F.lit(report_date))
    )


def _scale_by_roster_rows(
    metrics: DataFrame,
    roster: DataFrame,
    group_columns: Sequence[str] = (),
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    roster_counts = roster.groupBy("employee_code", ae_name(), *group_columns).agg(
        F.expr("count(*) AS roster_rows")
    )
    return roster_counts.join(metrics, "employee_code").selectExpr(
        "report_date",
        "employee_code",
        "ae_name",
        *group_columns,
        "funded_mo * roster_rows AS funded_mo",
        "ao_mo * roster_rows AS ao_mo",
        *passthrough_columns,
    )


def month_counts(
    refi_metrics: DataFrame, roster: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return monthly refi counts per Plus-division AE and division, scaled by roster row count.

    ``passthrough_columns`` are included without scaling.
    """
    return _scale_by_roster_rows(
        refi_metrics,
        roster.filter(in_plus_division()),
        ["division"],
        passthrough_columns,
    )


def month_counts_other(other_metrics: DataFrame, roster: DataFrame) -> DataFrame:
    """Return monthly non-refi counts per AE in any division, scaled by roster row count."""
    return _scale_by_roster_rows(other_metrics, roster).withColumnsRenamed(
        {"funded_mo": "funded_mo_other", "ao_mo": "ao_mo_other"}
    )


def open_figures(loans: DataFrame, report_date: date) -> DataFrame:
    """Count open refi applications per AE, deduplicated by application timestamp."""
    return (
        loans.filter(is_open_refi())
        .groupBy("employee_code")
        .agg(F.expr("count(DISTINCT application_dtm) AS current_pipe"))
        .withColumn("report_date", F.lit(report_date))
    )


def open_loans(
    metrics: DataFrame, roster: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Join open application counts to each distinct employee code and name on the roster."""
    ae_names = roster.select("employee_code", ae_name()).distinct()
    roster_by_date = expand_to_dates(
        ae_names, report_dates, "report_date", by="employee_code"
    )
    return roster_by_date.join(metrics, AE_DATE_KEYS).select(
        "report_date", "employee_code", "ae_name", "current_pipe"
    )


def opt_outs(loans: DataFrame, report_date: date) -> DataFrame:
    """Count refi loans per AE with a post-approval customer opt-out in the report week."""
    return (
        loans.filter(build_count_conditions(report_date)["voo"] & is_refi())
        .groupBy("employee_code")
        .agg(F.expr("count(*) AS voo"))
        .withColumn("report_date", F.lit(report_date))
    )


def run_month_counts(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count month-to-date refi fundings and appraisal orders for each Plus-division AE."""
    sources = Sources(spark, data_dir)
    metrics = month_figures(sources.loans, report_date)
    return month_counts(metrics, sources.roster).drop("report_date")


def run_month_counts_other(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count month-to-date fundings and orders for non-refi loans, which transferred AEs retain."""
    sources = Sources(spark, data_dir)
    metrics = month_figures(sources.loans, report_date, refi=False)
    return month_counts_other(metrics, sources.roster).drop("report_date")


def run_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each AE's refi applications that are in process and still open."""
    sources = Sources(spark, data_dir)
    metrics = open_figures(sources.loans, REPORT_DATE)
    return open_loans(metrics, sources.roster, [REPORT_DATE]).drop("report_date")


def run_opt_outs(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count each AE's approved refi loans whose customer opted out during the report week."""
    return opt_outs(Sources(spark, data_dir).loans, report_date).drop("report_date")
