"""Detect report metrics that are inflated or misattributed because of bad source rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import REPORT_DATE
from floorboard.functions.clock import days_between
from floorboard.functions.events import NEW_LEAD_EVENTS, has_event_name
from floorboard.functions.loans import is_refi
from floorboard.operators.joins import lookup_join, semi_join, anti_join
from floorboard.plans.report.loan_counts import month_counts, month_figures
from floorboard.plans.report.scores import FUND, ScoreSpec, scores
from floorboard.plans.report.targets import prorated_targets
from floorboard.sources.tables import Sources

_RECOUNT_SCORE = ScoreSpec("recount", "true_funded", FUND.tie_breakers)


def inflated_fund_scores(
    loans: DataFrame, roster: DataFrame, targets: DataFrame, report_date: date
) -> DataFrame:
    """Return AEs with overcounted fundings, along with their reported and corrected points.

    The report counts a loan once per combination of loan row and roster row, with no upper bound on
    the funding date. The corrected count deduplicates by loan number, or by the full row when the
    number is null. It excludes fundings dated after the report date or before the application date.
    """
    is_month_to_date = F.to_date("funded_date").between(
        report_date.replace(day=1), report_date
    )
    is_before_application = (
        days_between("application_dtm", "funded_date") < 0
    ).eqNullSafe(True)
    dedup_key = F.struct(
        "loan_num", F.when(F.isnull("loan_num"), F.struct(*loans.columns))
    )
    corrected_counts = (
        loans.filter(is_month_to_date & ~is_before_application & is_refi())
        .groupBy("employee_code")
        .agg(F.count_distinct(dedup_key).alias("true_funded"))
    )

    def with_corrected_count(df: DataFrame) -> DataFrame:
        return lookup_join(df, corrected_counts, ["employee_code"], "left").fillna(
            0, "true_funded"
        )

    counts = with_corrected_count(
        month_counts(month_figures(loans, report_date), roster)
    )
    prorated = prorated_targets(targets, [report_date])
    prorated = prorated.withColumn("recount_target", F.col("fund_target"))
    scored = scores(counts, prorated, FUND, _RECOUNT_SCORE)
    return (
        with_corrected_count(scored.drop("true_funded"))
        .filter("funded_mo > true_funded")
        .select(
            "employee_code", "funded_mo", "fund_points", "true_funded", "recount_points"
        )
        .withColumnRenamed("recount_points", "true_points")
        .withColumn("points_changed", F.expr("NOT fund_points <=> true_points"))
    )


def login_mismatches(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Return (AE, login) pairs from events where the roster assigns that login only to others."""
    join_keys = ["employee_code", "user_id"]
    login_activity = (
        events.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) AS event_count"),
            F.count_if(has_event_name(*NEW_LEAD_EVENTS)).alias("leads"),
            F.expr("max(activity_date) AS last_seen"),
        )
    )
    return semi_join(anti_join(login_activity, roster, join_keys), roster, ["user_id"])


def run_inflated_fund_scores(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find AEs whose fundings include duplicate or misdated rows, and flag any score changes."""
    sources = Sources(spark, data_dir)
    return inflated_fund_scores(
        sources.loans, sources.roster, sources.targets, report_date
    )


def run_login_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity recorded under another employee's login, which misattributes team headcount."""
    sources = Sources(spark, data_dir)
    return login_mismatches(sources.events, sources.roster)
