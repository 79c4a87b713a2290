"""A forecast of each AE's weekly appraisal orders.

An AE has only a few orders a week, so last week's count is mostly noise. Total event volume is ten
times higher and reflects workload changes quickly. The forecast is therefore the exponentially
weighted average of the AE's weekly events multiplied by their long-run order rate.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import monday_on_or_before
from floorboard.functions.events import ORDER_EVENTS, has_event_name
from floorboard.sources.scratch import materialize
from floorboard.sources.tables import Sources

FIRST_FORECAST_WEEK = date(2024, 1, 1)

# The weight of a week relative to the one after it.
WEEKLY_DECAY = 0.75
# Prior strength: at this many events, an AE's own order rate and the global rate have equal weight.
PRIOR_EVENTS = 200


def weekly_ao_forecast(events: DataFrame, first_week: date, weeks: int) -> DataFrame:
    """Forecast orders for ``weeks`` weeks, with actuals and the last known week as a baseline."""
    first_week = monday_on_or_before(first_week)
    events_with_week = (
        events.filter("employee_code IS NOT NULL")
        .filter(F.col("activity_date") < first_week + timedelta(weeks=weeks))
        .withColumn("week", F.floor(F.datediff("activity_date", F.lit(first_week)) / 7))
        .withColumn("is_order", has_event_name(*ORDER_EVENTS))
    )
    ae_stats = (
        events_with_week.groupBy("employee_code")
        .agg(
            F.expr("-min(week) AS weeks_seen"),
            F.expr("count_if(week < 0) AS past_events"),
            F.expr("count_if(week < 0 AND is_order) AS past_orders"),
            F.expr(
                f"sum(if(week < 0, pow({WEEKLY_DECAY}, -week - 1), 0)) AS recent_events"
            ),
            F.expr("count_if(week = -1 AND is_order) AS baseline_aos"),
            F.array(
                *[F.expr(f"count_if(week = {n} AND is_order)") for n in range(weeks)]
            ).alias("actuals"),
        )
        .filter("past_events > 0")
    )
    ae_stats = materialize(ae_stats, "order-history")
    global_rate = ae_stats.selectExpr("sum(past_orders) / sum(past_events)").scalar()
    smoothed_rate = (F.col("past_orders") + PRIOR_EVENTS * global_rate) / (
        F.col("past_events") + PRIOR_EVENTS
    )
    total_weight = (1 - F.pow(WEEKLY_DECAY, "weeks_seen")) / (1 - WEEKLY_DECAY)
    return (
        ae_stats.withColumn(
            "forecast_aos", smoothed_rate * F.col("recent_events") / total_weight
        )
        .select("*", F.posexplode("actuals").alias("week", "actual_aos"))
        .select(
            "employee_code",
            F.date_add(F.lit(first_week), 7 * F.col("week")).alias("week_start"),
            "actual_aos",
            "baseline_aos",
            "forecast_aos",
        )
    )


def run_weekly_ao_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = FIRST_FORECAST_WEEK,
    weeks: int = 3,
) -> DataFrame:
    """Report each AE's forecast and actual appraisal orders per week."""
    return weekly_ao_forecast(Sources(spark, data_dir).events, first_week, weeks)
