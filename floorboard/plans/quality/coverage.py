"""Diagnose missing rows, missing scores and incorrect divisions on the AE scorecard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import EXCLUDED_CODES, REPORT_DATE
from floorboard.functions.events import ORDER_EVENTS, has_event_name
from floorboard.functions.periods import in_report_week
from floorboard.functions.roster import (
    in_plus_division,
    is_active,
    is_active_refi_plus,
    is_excluded,
    is_reported,
)
from floorboard.functions.scoring import LEVEL_POINTS
from floorboard.operators.joins import null_safe_join
from floorboard.plans.people.assignments import ASSIGNMENT_COLUMNS
from floorboard.sources.tables import Sources

TARGET_COLUMNS = ("close_month", "ao_month", "ao_week")


def unreported_work(
    roster: DataFrame,
    events: DataFrame,
    report_date: date,
    excluded_codes: Sequence[str],
) -> DataFrame:
    """Return employee codes that have events in the report week but no scorecard row, along with
    the first matching exclusion reason."""
    event_counts = (
        events.filter(in_report_week("activity_date", report_date))
        .groupBy("employee_code")
        .agg(
            F.expr("count(*) AS event_count"),
            F.count_if(has_event_name(*ORDER_EVENTS)).alias("aos"),
        )
    )
    roster_counts = roster.groupBy("employee_code").agg(
        F.count_if(is_active()).alias("active_rows"),
        F.count_if(is_active_refi_plus()).alias("refi_plus_rows"),
        F.count_if(is_active_refi_plus() & is_reported(excluded_codes)).alias(
            "reported_rows"
        ),
    )
    reason = (
        F.when(F.isnull("active_rows"), "not_on_roster")
        .when(F.col("active_rows") == 0, "inactive")
        .when(F.col("refi_plus_rows") == 0, "other_division")
        .when(is_excluded(excluded_codes), "excluded_code")
        .otherwise("manager_or_trainee")
    )
    return (
        event_counts.join(roster_counts, "employee_code", "left")
        .filter("zeroifnull(reported_rows) = 0")
        .select("employee_code", reason.alias("reason"), "event_count", "aos")
    )


def roster_drift(roster: DataFrame, moves: DataFrame, report_date: date) -> DataFrame:
    """Return roster values that differ from the AE's latest move as of ``report_date``."""
    latest_moves = (
        moves.filter(F.col("effective_date") <= report_date)
        .groupBy("employee_code")
        .agg(
            F.max(F.struct("effective_date", "move_id", *ASSIGNMENT_COLUMNS)).alias(
                "move"
            )
        )
    )
    stack_args = ", ".join(
        f"'{name}', {name}, move.{name}" for name in ASSIGNMENT_COLUMNS
    )
    return (
        null_safe_join(
            roster.select("employee_code", *ASSIGNMENT_COLUMNS),
            latest_moves,
            ["employee_code"],
        )
        .selectExpr(
            "employee_code",
            f"stack({len(ASSIGNMENT_COLUMNS)}, {stack_args}) AS (field, on_roster, by_moves)",
            "move.effective_date AS moved_on",
        )
        .filter("on_roster IS DISTINCT FROM by_moves")
        .distinct()
    )


def target_gaps(roster: DataFrame, targets: DataFrame) -> DataFrame:
    """Return target errors per staffed Plus division and metric, with the number of affected AEs.

    Checks for levels that are missing, have conflicting values, or are set below a lower level.
    """
    headcounts = (
        roster.filter(is_active() & in_plus_division())
        .groupBy("division")
        .agg(F.expr("count(DISTINCT employee_code) AS active_aes"))
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in TARGET_COLUMNS)
    level_bounds = [
        F.expr(f"{bound}(if(expectation = '{level}', target, NULL)) AS {bound}_{level}")
        for level in LEVEL_POINTS
        for bound in ("min", "max")
    ]
    error_conditions = {
        **{f"no_{level}": f"min_{level} IS NULL" for level in LEVEL_POINTS},
        **{
            f"conflicting_{level}": f"min_{level} < max_{level}"
            for level in LEVEL_POINTS
        },
        "levels_out_of_order": "least(min_expectation, min_goal) < max_minimum"
        " OR min_goal < max_expectation",
    }
    errors_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in error_conditions.items()
    )
    return (
        headcounts.join(targets, "division", "left")
        .selectExpr(
            "*", f"stack({len(TARGET_COLUMNS)}, {stack_args}) AS (figure, target)"
        )
        .groupBy("division", "figure", "active_aes")
        .agg(*level_bounds)
        .selectExpr(
            "division",
            "figure",
            f"explode(array_compact(array({errors_sql}))) AS problem",
            "active_aes",
        )
    )


def run_unreported_work(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    excluded_codes: Sequence[str] = EXCLUDED_CODES,
) -> DataFrame:
    """Find employees with activity in the report week who are missing from the scorecard, and why."""
    sources = Sources(spark, data_dir)
    return unreported_work(sources.roster, sources.events, report_date, excluded_codes)


def run_roster_drift(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find AEs who may be scored incorrectly because the roster differs from their move history."""
    sources = Sources(spark, data_dir)
    return roster_drift(sources.roster, sources.moves, report_date)


def run_target_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or conflicting targets that leave AEs unscored or inflate their scores."""
    sources = Sources(spark, data_dir)
    return target_gaps(sources.roster, sources.targets)
