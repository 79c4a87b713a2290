"""Naive scorecard implementation, used as a correctness and performance baseline.

Each stage joins at row level before aggregating and is materialised before the next one starts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorboard.defaults import EXCLUDED_CODES
from floorboard.functions import roster as staff
from floorboard.functions.events import activity_sums
from floorboard.functions.loans import is_open_refi, is_refi
from floorboard.functions.periods import in_report_week
from floorboard.functions.scoring import level_points
from floorboard.plans.report.activity import filter_lead_events
from floorboard.plans.report.loan_counts import build_count_conditions
from floorboard.plans.report.pullthrough import is_in_pullthrough_window
from floorboard.plans.report.scorecard import (
    REPORT_SORT_COLUMNS,
    REPORT_COLUMNS,
    ZERO_FILL_COLUMNS,
)
from floorboard.plans.report.targets import prorated_targets
from floorboard.sources.tables import Sources

AE_KEY = "employee_code"


def _checkpoint_stage(df: DataFrame) -> DataFrame:
    return df.checkpoint()


def _get_first_per_key(
    df: DataFrame, keys: list[str], *order_by: Column | str
) -> DataFrame:
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_num).filter("place = 1")


def build_stepwise_report(sources: Sources, report_date: date) -> DataFrame:
    roster = sources.roster.select("*", staff.ae_name())
    loans = sources.loans
    plus_aes, active_refi_aes = map(
        roster.where, (staff.in_plus_division(), staff.is_active_refi_plus())
    )
    snapshots = sources.snapshots.filter(in_report_week("call_date", report_date))
    conditions = build_count_conditions(report_date)
    targets = _checkpoint_stage(prorated_targets(sources.targets, [report_date]))

    def aggregate_pullthrough(program_filter: Column, suffix: str) -> DataFrame:
        cohort = loans.filter(
            is_in_pullthrough_window(report_date, report_date) & program_filter
        ).select(AE_KEY, "loan_num")
        joined = cohort.join(plus_aes, AE_KEY).join(loans, [AE_KEY, "loan_num"], "left")
        return joined.groupBy(AE_KEY).agg(
            F.count("*").alias(f"preip{suffix}"),
            F.count("funded_date").alias(f"funded_since{suffix}"),
        )

    def score_metric(
        df: DataFrame, metric: str, value_col: str, *tiebreakers: str
    ) -> DataFrame:
        target = F.col(f"{metric}_target")
        points = level_points(F.col(value_col), F.col("expectation"), target)
        scored = df.join(targets, "division").filter(points.isNotNull())
        best = _get_first_per_key(
            scored,
            [AE_KEY],
            points.desc(),
            "division",
            "ae_name",
            *tiebreakers,
            target.desc(),
        )
        level = F.col("expectation").alias(f"{metric}_level")
        return best.select(AE_KEY, target, points.alias(f"{metric}_points"), level)

    monthly_counts = _checkpoint_stage(
        loans.filter(is_refi())
        .join(plus_aes, AE_KEY)
        .groupBy(AE_KEY, "ae_name", "division")
        .agg(
            *[
                F.count_if(conditions[name]).alias(name)
                for name in ("funded_mo", "ao_mo")
            ]
        )
    )
    report = weekly_activity = _checkpoint_stage(
        active_refi_aes.join(
            sources.events.filter(in_report_week("activity_date", report_date)),
            AE_KEY,
            "left",
        )
        .groupBy(AE_KEY, "ae_name", "division", "team_desc")
        .agg(*activity_sums())
    )
    call_metrics = (
        active_refi_aes.join(snapshots, "extension", "left")
        .join(sources.talk_time, ["extension", "call_date"], "left")
        .withColumn("extension", F.expr("nvl2(call_date, extension, NULL)"))
        .fillna(0)
    )
    dedup_order = (F.desc("outbound_count"), F.desc("total_talk_sec"), AE_KEY)
    daily_calls = _checkpoint_stage(
        _get_first_per_key(
            call_metrics, ["agent_name", "extension", "call_date"], *dedup_order
        )
    )
    for ae_metrics in (
        daily_calls.groupBy(AE_KEY, "agent_name").agg(
            F.expr("sum(outbound_count) AS outbounds"),
            F.expr(
                "CAST(sum(total_talk_sec) / 3600BD AS DECIMAL(10, 1)) AS talk_hours"
            ),
        ),
        loans.filter(is_open_refi())
        .join(roster, AE_KEY)
        .groupBy(AE_KEY, "ae_name")
        .agg(F.expr("count(DISTINCT application_dtm) AS current_pipe")),
        loans.filter(conditions["voo"] & is_refi())
        .groupBy(AE_KEY)
        .agg(F.expr("count(*) AS voo")),
        aggregate_pullthrough(is_refi(), ""),
        aggregate_pullthrough(~is_refi(), "_other"),
        score_metric(monthly_counts, "fund", "funded_mo"),
        score_metric(monthly_counts, "ao_month", "ao_mo"),
        score_metric(weekly_activity, "ao_week", "aos", "team_desc"),
    ):
        report = report.join(
            _checkpoint_stage(ae_metrics.drop("ae_name")), AE_KEY, "left"
        )
    ae_lead_events = plus_aes.filter(staff.is_active()).join(
        filter_lead_events(sources.events, report_date), "user_id"
    )
    headcount = ae_lead_events.groupBy("team_desc").agg(
        F.expr("count(DISTINCT user_id) AS headcount")
    )
    return (
        report.join(monthly_counts.select(AE_KEY, "funded_mo", "ao_mo"), AE_KEY, "left")
        .join(_checkpoint_stage(headcount), "team_desc", "left")
        .filter(staff.is_reported(EXCLUDED_CODES))
        .fillna(0, ZERO_FILL_COLUMNS)
        .select(*REPORT_COLUMNS)
        .orderBy(*REPORT_SORT_COLUMNS)
    )
