"""Audit trail linking scorecard metrics to their source records, used to resolve disputes."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import EXCLUDED_CODES, REPORT_DATE
from floorboard.functions.events import (
    ACTIVITY_METRICS,
    activity_increments,
    activity_sums,
)
from floorboard.functions.loans import is_open_refi, is_refi
from floorboard.functions.periods import in_report_week
from floorboard.functions.roster import is_active_refi_plus, is_reported
from floorboard.operators.joins import semi_join, union_by_name
from floorboard.plans.report.loan_counts import build_count_conditions
from floorboard.plans.report.pullthrough import (
    LOAN_CONTRIBUTION_EXPRS,
    compute_loan_contributions,
)
from floorboard.sources.scratch import new_work_dir
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources


def get_audit_trail_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the audit trail table, partitioned by report date."""
    schema = (
        "employee_code string, figure string, event_id bigint, loan_num string, "
        "application_dtm timestamp_ntz, amount bigint, report_date date"
    )
    return StoredTable(spark, path, schema, "report_date", rebalance=False)


def audit_trail(
    sources: Sources, report_date: date, excluded_codes: Sequence[str]
) -> DataFrame:
    """Return the ``amount`` each event, loan number or open application adds to an AE's ``figure``.

    Uses the same rules as the report, so an AE's amounts reconcile with their report row unless
    the report has multiplied them because of duplicate roster rows.
    """

    def unpivot_metrics(
        df: DataFrame, id_column: str, metric_columns: Iterable[str]
    ) -> DataFrame:
        return df.unpivot(
            ["employee_code", id_column], list(metric_columns), "figure", "amount"
        )

    conditions = build_count_conditions(report_date)
    events = (
        sources.events.filter(in_report_week("activity_date", report_date))
        .filter(
            F.greatest(
                *[increment != 0 for increment in activity_increments().values()]
            )
        )
        .groupBy("employee_code", "event_id")
        .agg(*activity_sums())
    )
    loans = (
        sources.loans.filter(is_refi() & F.greatest(*conditions.values()))
        .groupBy("employee_code", "loan_num")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    applications = (
        sources.loans.filter(is_open_refi() & F.isnotnull("application_dtm"))
        .selectExpr("employee_code", "application_dtm", "1L AS current_pipe")
        .distinct()
    )
    loan_contributions = compute_loan_contributions(sources.loans, report_date)
    trail = union_by_name(
        unpivot_metrics(events, "event_id", ACTIVITY_METRICS),
        unpivot_metrics(loans, "loan_num", conditions),
        unpivot_metrics(loan_contributions, "loan_num", LOAN_CONTRIBUTION_EXPRS),
        unpivot_metrics(applications, "application_dtm", ["current_pipe"]),
    )
    reported_aes = sources.roster.filter(
        is_active_refi_plus() & is_reported(excluded_codes)
    )
    return semi_join(trail.filter("amount != 0"), reported_aes, ["employee_code"])


def run_figure_audit_trail(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    excluded_codes: Sequence[str] = EXCLUDED_CODES,
    work_dir: str | None = None,
) -> DataFrame:
    """Write and return the audit trail of events and loans for each reported AE's counts."""
    table = get_audit_trail_table(spark, work_dir or new_work_dir(spark, "audit-trail"))
    trail = audit_trail(Sources(spark, data_dir), report_date, excluded_codes)
    table.replace(
        trail.withColumn("report_date", F.lit(report_date)), [str(report_date)]
    )
    return table.read([str(report_date)]).drop("report_date")
