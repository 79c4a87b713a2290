"""First-touch attribution of loans to marketing channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import start_of_month
from floorboard.functions.events import NEW_LEAD_EVENTS, earliest_event, has_event_name
from floorboard.sources.tables import Sources


def channel_attribution(events: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate leads, applicants, funded loans and funded amount by first-touch channel and month.

    Both sides are aggregated to one row per lead before the join.
    """
    first_touches = (
        events.filter(has_event_name(*NEW_LEAD_EVENTS))
        .dropna(subset=["lead_id", "event_dtm"])
        .groupBy("lead_id")
        .agg(earliest_event(NEW_LEAD_EVENTS, "marketing_channel").alias("touch"))
        .select("lead_id", "touch.*")
    )
    loan_outcomes = (
        loans.filter("lead_id IS NOT NULL")
        .groupBy("lead_id", F.expr("nvl2(funded_date, loan_num, NULL) AS funded_loan"))
        .agg(F.expr("max(loan_amount) AS amount"))
        .groupBy("lead_id")
        .agg(
            F.expr("count(funded_loan) AS funded_loans"),
            F.expr("sum(nvl2(funded_loan, amount, 0)) AS funded_amount"),
        )
    )
    return (
        first_touches.join(loan_outcomes, "lead_id", "left")
        .groupBy("marketing_channel", start_of_month("event_dtm").alias("month_start"))
        .agg(
            F.expr("count(*) AS leads"),
            F.expr("count(funded_loans) AS applied"),
            F.expr("zeroifnull(sum(funded_loans)) AS funded_loans"),
            F.expr("zeroifnull(sum(funded_amount)) AS funded_amount"),
        )
    )


def run_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loan outcomes for each marketing channel's leads to guide marketing spend."""
    sources = Sources(spark, data_dir)
    return channel_attribution(sources.events, sources.loans)
