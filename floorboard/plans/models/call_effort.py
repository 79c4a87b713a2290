"""Linear regression of pitch counts on outbound call volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import start_of_week
from floorboard.functions.events import PITCH, has_event_name
from floorboard.functions.roster import is_active
from floorboard.operators.joins import null_safe_join
from floorboard.plans.phones.daily import daily_calls
from floorboard.sources.tables import Sources


def call_effort_regression(
    roster: DataFrame, events: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of AEs' weekly pitches on weekly calls, per division.

    Constant columns are detected from the integer min and max, not from a near-zero variance.
    """
    active_aes = roster.filter(is_active()).select(
        "employee_code", "extension", "division"
    )
    calls = (
        daily_calls(snapshots)
        .groupBy("extension", start_of_week("call_date").alias("week_start"))
        .agg(F.expr("sum(outbounds) AS calls"))
    )
    pitches = (
        events.filter(has_event_name(PITCH))
        .groupBy("employee_code", start_of_week("activity_date").alias("week_start"))
        .agg(F.expr("count(*) AS pitches"))
    )
    ae_weekly_calls = active_aes.dropna().distinct().join(calls, "extension")
    moments = (
        null_safe_join(
            ae_weekly_calls, pitches, ["employee_code", "week_start"], "left"
        )
        .fillna(0, "pitches")
        .groupBy("division")
        .agg(
            F.expr("count(*) AS observations"),
            F.expr("avg(calls) AS mean_calls"),
            F.expr("avg(pitches) AS mean_pitches"),
            F.expr("covar_pop(calls, pitches) AS covariance"),
            F.expr(
                "if(min(calls) < max(calls), var_pop(calls), NULL) AS calls_variance"
            ),
            F.expr(
                "if(min(pitches) < max(pitches), var_pop(pitches), NULL) AS pitches_variance"
            ),
        )
    )
    return moments.selectExpr(
        "division",
        "observations",
        "covariance / calls_variance AS slope",
        "mean_pitches - slope * mean_calls AS intercept",
        "covariance / sqrt(calls_variance * pitches_variance) AS correlation",
    )


def run_call_effort_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the extra weekly pitches associated with each extra outbound call, per division."""
    sources = Sources(spark, data_dir)
    return call_effort_regression(sources.roster, sources.events, sources.snapshots)
