"""Team rankings for the dashboard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import EXCLUDED_CODES, REPORT_DATE
from floorboard.functions.roster import AE_DATE_KEYS, is_reported
from floorboard.operators.groups import with_preceding_aggregates
from floorboard.operators.joins import lookup_join
from floorboard.plans.report import activity, loan_counts
from floorboard.plans.report.scores import AO_MONTH, AO_WEEK, FUND, scores
from floorboard.plans.report.targets import prorated_targets
from floorboard.sources.scratch import materialize
from floorboard.sources.tables import Sources

_CHUNKS_PER_POINT = 100


def team_points(
    sources: Sources, report_date: date, excluded_codes: Sequence[str]
) -> DataFrame:
    """Compute each team's number of reported AEs, total points and headcount.

    Only the stages needed for scoring are built; phone and pull-through metrics are not scored.
    """
    roster = sources.roster
    events = sources.events
    dates = [report_date]
    prorated = prorated_targets(sources.targets, dates)
    weekly_counts = activity.weekly_activity(
        activity.compute_activity_metrics(events, report_date), roster, dates
    )
    monthly_counts = loan_counts.month_counts(
        loan_counts.month_figures(sources.loans, report_date), roster
    )
    members = weekly_counts.filter(is_reported(excluded_codes)).select(
        "team_desc", *AE_DATE_KEYS
    )
    members = members.dropna().distinct()
    for ae_scores in (
        scores(weekly_counts, prorated, AO_WEEK),
        scores(monthly_counts, prorated, FUND, AO_MONTH),
    ):
        members = lookup_join(members, ae_scores, AE_DATE_KEYS, "left")
    headcount = activity.team_headcount(
        activity.lead_takers(events, report_date), roster
    )
    points = "zeroifnull(fund_points) + zeroifnull(ao_month_points) + zeroifnull(ao_week_points)"
    return (
        members.groupBy("team_desc")
        .agg(F.expr("count(*) AS aes"), F.expr(f"sum({points}) AS points"))
        .join(headcount, "team_desc", "left")
        .selectExpr(
            "team_desc",
            "aes",
            "zeroifnull(headcount) AS headcount",
            "points",
            "points / headcount AS points_per_head",
        )
    )


def team_ranking(teams: DataFrame) -> DataFrame:
    """Rank teams by points per head. Ties share a rank; teams with no headcount get a null rank.

    Ranks come from cumulative team counts per value, which avoids a single-partition sort.
    """
    value_counts = (
        teams.filter("points_per_head IS NOT NULL").groupBy("points_per_head").count()
    )
    sort_key = -F.col("points_per_head")
    ranks = with_preceding_aggregates(
        value_counts,
        [],
        [sort_key],
        [F.floor(sort_key * _CHUNKS_PER_POINT)],
        ahead=(F.sum, F.col("count")),
    ).selectExpr("points_per_head", "zeroifnull(ahead) + 1 AS team_rank")
    return lookup_join(teams, ranks, ["points_per_head"], "left")


def run_team_ranking(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    excluded_codes: Sequence[str] = EXCLUDED_CODES,
) -> DataFrame:
    """Rank teams by their AEs' total points divided by working headcount."""
    teams = team_points(Sources(spark, data_dir), report_date, excluded_codes)
    return team_ranking(materialize(teams, "team-points"))
