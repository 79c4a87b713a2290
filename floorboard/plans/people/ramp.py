"""Measure new-hire ramp-up by week of tenure."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorboard.defaults import EVENT_LOG_START, REPORT_DATE
from floorboard.functions.events import ORDER_EVENTS, has_event_name
from floorboard.functions.roster import is_active
from floorboard.operators.groups import sum_columns
from floorboard.operators.joins import lookup_join, union_by_name
from floorboard.plans.people.assignments import deduplicate_moves
from floorboard.sources.tables import Sources


def get_observed_tenure(moves: DataFrame, since: date, report_date: date) -> DataFrame:
    """Return each AE's ``hired_on`` date and the ``first_week`` and ``last_week`` of their first
    employment period that fall entirely within ``[since, report_date)``."""
    hired_on = F.min(F.when(is_active(), F.col("effective_date")))
    has_left = (F.col("effective_date") > F.col("hired_on")) & ~is_active().eqNullSafe(
        True
    )
    end_date = F.least(
        F.min(F.when(has_left, F.col("effective_date"))), F.lit(report_date)
    )
    return (
        deduplicate_moves(moves)
        .withColumn("hired_on", hired_on.over(Window.partitionBy("employee_code")))
        .groupBy("employee_code", "hired_on")
        .agg((_tenure_week(end_date) - 1).alias("last_week"))
        .withColumn("first_week", F.greatest(_tenure_week(F.lit(since) + 6), F.lit(0)))
        .filter("first_week <= last_week")
    )


def _tenure_week(date_col: Column) -> Column:
    return F.floor(F.datediff(date_col, "hired_on") / 7).cast("int")


def new_hire_ramp(
    moves: DataFrame,
    events: DataFrame,
    loans: DataFrame,
    since: date,
    report_date: date,
) -> DataFrame:
    """Count observed AEs, orders and fundings per tenure week, including AEs with no activity."""
    tenure = get_observed_tenure(moves, since, report_date)

    def count_by_tenure_week(
        df: DataFrame, date_col: Column, id_col: str, output_col: str
    ) -> DataFrame:
        in_range_df = df.filter(
            date_col.between(since, report_date - timedelta(days=1))
        )
        return (
            lookup_join(in_range_df, tenure, ["employee_code"])
            .withColumn("service_week", _tenure_week(date_col))
            .filter("service_week BETWEEN first_week AND last_week")
            .groupBy("service_week")
            .agg(F.count_distinct("employee_code", id_col).alias(output_col))
        )

    weekly_counts = union_by_name(
        tenure.selectExpr(
            "explode(sequence(first_week, last_week)) AS service_week", "1 AS aes"
        ),
        count_by_tenure_week(
            events.filter(has_event_name(*ORDER_EVENTS)),
            F.col("activity_date"),
            "event_id",
            "aos",
        ),
        count_by_tenure_week(loans, F.to_date("funded_date"), "loan_num", "funded"),
    )
    return (
        weekly_counts.fillna(0)
        .groupBy("service_week")
        .agg(*sum_columns("aes", "aos", "funded"))
        .selectExpr("*", "aos / aes AS aos_per_ae", "funded / aes AS funded_per_ae")
    )


def run_new_hire_ramp(
    spark: SparkSession,
    data_dir: str,
    since: date = EVENT_LOG_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Compute orders and fundings per AE by tenure week to estimate new-hire ramp-up time."""
    sources = Sources(spark, data_dir)
    return new_hire_ramp(
        sources.moves, sources.events, sources.loans, since, report_date
    )
