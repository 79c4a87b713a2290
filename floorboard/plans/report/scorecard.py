"""The scorecard: one row per active Refi Plus AE.

The report is built in two layers. ``ReportMetrics`` aggregates the large tables to one row per AE,
login or extension day. ``build_report`` joins those to the roster and the targets. Single-date,
backfill and streaming runs differ only in how they compute the metrics.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from floorboard.defaults import EXCLUDED_CODES, REPORT_DATE
from floorboard.functions.roster import AE_DATE_KEYS, is_reported
from floorboard.plans.report import activity, loan_counts, phone
from floorboard.plans.report.pullthrough import pullthrough, pullthrough_figures
from floorboard.plans.report.scores import AO_MONTH, AO_WEEK, FUND, with_scores
from floorboard.plans.report.targets import prorated_targets
from floorboard.sources.tables import Sources

REPORT_COLUMNS = {
    "ae_name": "string",
    "employee_code": "string",
    "division": "string",
    "team_desc": "string",
    "net_web_leads": "bigint",
    "net_router_leads": "bigint",
    "opens": "bigint",
    "pitches": "bigint",
    "aos": "bigint",
    "outbounds": "bigint",
    "talk_hours": "decimal(10,1)",
    "voo": "bigint",
    "current_pipe": "bigint",
    "ao_mo": "bigint",
    "funded_mo": "bigint",
    "headcount": "bigint",
    "preip": "bigint",
    "funded_since": "bigint",
    "preip_other": "bigint",
    "funded_since_other": "bigint",
    "fund_target": "decimal(14,2)",
    "fund_points": "int",
    "fund_level": "string",
    "ao_month_target": "decimal(14,2)",
    "ao_month_points": "int",
    "ao_month_level": "string",
    "ao_week_target": "decimal(29,6)",
    "ao_week_points": "int",
    "ao_week_level": "string",
}
DATED_REPORT_SCHEMA = "report_date date, " + ", ".join(
    map(" ".join, REPORT_COLUMNS.items())
)
REPORT_SORT_COLUMNS = ("team_desc", "ae_name", "employee_code")

# Missing pull-through and scores stay null, because 0 would read as an actual result.
ZERO_FILL_COLUMNS = (
    "outbounds",
    "talk_hours",
    "voo",
    "current_pipe",
    "ao_mo",
    "funded_mo",
    "headcount",
)


@dataclass(frozen=True)
class ReportMetrics:
    """Event, loan and phone aggregates for each report date, before the roster join."""

    report_dates: Sequence[date]
    activity: DataFrame
    lead_takers: DataFrame
    phone_days: DataFrame
    month_loans: DataFrame
    open_loans: DataFrame
    pullthrough: DataFrame


def compute_metrics_for_date(sources: Sources, report_date: date) -> ReportMetrics:
    """Compute the metrics for one date from the current source tables."""
    return ReportMetrics(
        report_dates=[report_date],
        activity=activity.compute_activity_metrics(sources.events, report_date),
        lead_takers=activity.lead_takers(sources.events, report_date),
        phone_days=phone.compute_phone_metrics(
            sources.snapshots, sources.talk_time, report_date
        ),
        month_loans=loan_counts.month_figures(sources.loans, report_date),
        open_loans=loan_counts.open_figures(sources.loans, report_date),
        pullthrough=pullthrough_figures(sources.loans, report_date),
    )


def join_report_stages(
    report: DataFrame,
    ae_stages: Sequence[DataFrame],
    headcount: DataFrame,
    partitioned_by_ae: bool = False,
) -> DataFrame:
    """Left-join each stage to the report, adding only the report columns it does not have yet.

    If a stage has several rows for an AE (listed on the roster under two names or divisions), the
    join produces a report row for each. ``headcount`` is keyed by team, or by team and AE. With
    ``partitioned_by_ae``, its join needs only a sort and runs first, while the rows are narrow.
    """
    headcount_keys = [
        name for name in (*AE_DATE_KEYS, "team_desc") if name in headcount.columns
    ]
    if partitioned_by_ae:
        report = report.join(headcount, headcount_keys, "left")
    for stage in ae_stages:
        missing_columns = REPORT_COLUMNS.keys() - set(report.columns)
        new_columns = [name for name in stage.columns if name in missing_columns]
        report = report.join(
            stage.select(*AE_DATE_KEYS, *new_columns), AE_DATE_KEYS, "left"
        )
    if not partitioned_by_ae:
        report = report.join(headcount, headcount_keys, "left")
    columns = [
        (
            f"coalesce({name}, CAST(0 AS {dtype})) AS {name}"
            if name in ZERO_FILL_COLUMNS
            else name
        )
        for name, dtype in REPORT_COLUMNS.items()
    ]
    return report.selectExpr("report_date", *columns)


def build_report(
    metrics: ReportMetrics,
    roster: DataFrame,
    targets: DataFrame,
    excluded_codes: Sequence[str],
) -> DataFrame:
    """Build the unsorted report for each date in ``metrics``, with ``report_date`` first."""
    dates = metrics.report_dates
    prorated = prorated_targets(targets, dates)
    weekly_counts = activity.weekly_activity(metrics.activity, roster, dates)
    monthly_counts = loan_counts.month_counts(metrics.month_loans, roster, "voo")
    calls = phone.phone_daily(metrics.phone_days, roster, dates)
    # Repartitioning by AE once pays off for multiple dates. For one date it only costs memory.
    partitioned_by_ae = len(dates) > 1
    return join_report_stages(
        with_scores(weekly_counts, prorated, AO_WEEK).filter(
            is_reported(excluded_codes)
        ),
        [
            with_scores(monthly_counts, prorated, FUND, AO_MONTH),
            phone.phone_totals(
                calls.repartition("employee_code") if partitioned_by_ae else calls
            ),
            loan_counts.open_loans(metrics.open_loans, roster, dates),
            pullthrough(metrics.pullthrough, roster, dates),
        ],
        activity.map_headcount_to_aes(
            activity.team_headcount(metrics.lead_takers, roster), roster
        ),
        partitioned_by_ae,
    )


def build_report_for_date(
    sources: Sources, report_date: date, excluded_codes: Sequence[str]
) -> DataFrame:
    """Build the report for one date from the current source tables."""
    metrics = compute_metrics_for_date(sources, report_date)
    return build_report(metrics, sources.roster, sources.targets, excluded_codes)


def run_scorecard(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    excluded_codes: Sequence[str] = EXCLUDED_CODES,
) -> DataFrame:
    """Return the full report: each AE's activity, calls, loans, team headcount and three scores."""
    report = build_report_for_date(
        Sources(spark, data_dir), report_date, excluded_codes
    )
    return report.drop("report_date").orderBy(*REPORT_SORT_COLUMNS)
