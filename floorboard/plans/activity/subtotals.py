"""Event counts with subtotals by organisation level and by product dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import start_of_week
from floorboard.functions.events import (
    NEW_LEAD_EVENTS,
    ORDER_EVENTS,
    PITCH,
    has_event_name,
)
from floorboard.operators.groups import sum_columns
from floorboard.sources.tables import Sources


def division_rollup(roster: DataFrame, events: DataFrame) -> DataFrame:
    """Count weekly working AEs, leads and orders at team, division and sales floor grain.

    Each event belongs to one AE and week, so events are deduplicated once, before the roster join.
    Each AE then appears once in each of their groups, so plain sums can replace distinct counts.
    """
    weekly_counts = (
        events.dropna(subset=["employee_code", "activity_date"])
        .select(
            "employee_code",
            start_of_week("activity_date").alias("week_start"),
            F.when(has_event_name(*NEW_LEAD_EVENTS), F.col("event_id")).alias(
                "lead_event"
            ),
            F.when(has_event_name(*ORDER_EVENTS), F.col("event_id")).alias(
                "order_event"
            ),
        )
        .distinct()
        .groupBy("employee_code", "week_start")
        .agg(F.expr("count(lead_event) AS leads"), F.expr("count(order_event) AS aos"))
    )
    memberships = roster.selectExpr(
        "employee_code",
        "stack(3, 'team', division, team_desc, 'division', division, NULL, 'floor', NULL, NULL)"
        " AS (grain, division, team_desc)",
    ).distinct()
    return (
        weekly_counts.join(memberships, "employee_code")
        .groupBy("week_start", "grain", "division", "team_desc")
        .agg(F.expr("count(*) AS aes"), *sum_columns("leads", "aos"))
    )


def product_mix_cube(events: DataFrame) -> DataFrame:
    """Count pitches and orders for every grouping set of product, loan backing and channel.

    Events are pre-aggregated at the finest grain so the cube does not replicate them eight times.
    """
    dimensions = ["product_cat", "va_fha", "marketing_channel"]
    return (
        events.filter(has_event_name(PITCH, *ORDER_EVENTS))
        .groupBy(*dimensions)
        .agg(
            F.count_if(has_event_name(PITCH)).alias("pitches"),
            F.count_if(has_event_name(*ORDER_EVENTS)).alias("aos"),
        )
        .cube(*dimensions)
        .agg(
            F.expr("CAST(grouping_id() AS INT) AS rolled_up"),
            *sum_columns("pitches", "aos")
        )
        .selectExpr(
            "rolled_up",
            *dimensions,
            "pitches",
            "aos",
            "try_divide(aos, pitches) AS aos_per_pitch"
        )
    )


def run_division_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly leads, orders and working AEs by team, by division and for the sales floor."""
    sources = Sources(spark, data_dir)
    return division_rollup(sources.roster, sources.events)


def run_product_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion from pitch to appraisal order by product, loan backing and channel."""
    return product_mix_cube(Sources(spark, data_dir).events)
