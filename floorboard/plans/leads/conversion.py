"""Conversion of leads into funded loans, adjusted for each AE's lead mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import start_of_week
from floorboard.functions.events import (
    NEW_LEAD_EVENTS,
    TRANSFER_IN,
    earliest_event,
    has_event_name,
)
from floorboard.operators.groups import sum_columns, with_group_totals
from floorboard.sources.tables import Sources

_PEER_GROUP_KEYS = ["marketing_channel", "week_start"]


def mix_adjusted_conversion(events: DataFrame, loans: DataFrame) -> DataFrame:
    """Compare each AE's funded leads with the number expected for the same channels and weeks.

    A lead is attributed to the recipient of its latest transfer, or else to its original AE. Both
    tables are reduced to one row per lead before the join.
    """
    transfer = F.when(
        has_event_name(TRANSFER_IN), F.struct("event_dtm", "event_id", "employee_code")
    )
    is_transferred = F.expr("transfer.event_dtm >= arrival.event_dtm")
    owner = F.coalesce(
        F.when(is_transferred, F.col("transfer.employee_code")), "arrival.employee_code"
    )
    funded_leads = loans.dropna(subset=["lead_id", "funded_date"]).selectExpr(
        "lead_id", "1 AS funded"
    )
    owner_counts = (
        events.filter(has_event_name(*NEW_LEAD_EVENTS, TRANSFER_IN))
        .dropna(subset=["lead_id", "employee_code", "event_dtm"])
        .groupBy("lead_id")
        .agg(
            earliest_event(NEW_LEAD_EVENTS, "employee_code", "marketing_channel").alias(
                "arrival"
            ),
            F.max(transfer).alias("transfer"),
        )
        .filter("arrival IS NOT NULL")
        .join(funded_leads.distinct(), "lead_id", "left")
        .groupBy(
            owner.alias("employee_code"),
            "arrival.marketing_channel",
            start_of_week("arrival.event_dtm").alias("week_start"),
        )
        .agg(F.expr("count(*) AS leads"), F.expr("count(funded) AS funded"))
    )
    conversion_rate = F.sum("funded") / F.sum("leads")
    return (
        with_group_totals(
            owner_counts, _PEER_GROUP_KEYS, "employee_code", share=conversion_rate
        )
        .groupBy("employee_code")
        .agg(
            *sum_columns("leads", "funded"),
            F.expr("sum(leads * share) AS expected_funded")
        )
        .withColumn("conversion_index", F.try_divide("funded", "expected_funded"))
    )


def run_mix_adjusted_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each AE's conversion against the floor-wide rate for the same channel and lead age."""
    sources = Sources(spark, data_dir)
    return mix_adjusted_conversion(sources.events, sources.loans)
