"""The fact table for dashboard drill-downs: one row per AE and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import start_of_month
from floorboard.functions.events import NEW_LEAD_EVENTS, ORDER_EVENTS, has_event_name
from floorboard.functions.loans import is_refi
from floorboard.operators.joins import union_by_name
from floorboard.plans.phones.daily import daily_calls, aggregate_daily_talk_time
from floorboard.sources.scratch import new_work_dir
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources

FACT_COLUMNS = ("leads", "aos", "funded", "outbounds", "talk_sec")


def daily_facts(sources: Sources) -> DataFrame:
    """Aggregate daily facts for AEs on the roster, keeping days with at least one nonzero metric.

    A shared extension counts for each of its AEs. Duplicate roster rows do not affect the result.
    """
    events = sources.events.filter(
        has_event_name(*NEW_LEAD_EVENTS, *ORDER_EVENTS)
    ).select(
        "employee_code",
        F.col("activity_date").alias("fact_date"),
        has_event_name(*NEW_LEAD_EVENTS).cast("int").alias("leads"),
        has_event_name(*ORDER_EVENTS).cast("int").alias("aos"),
    )
    fundings = sources.loans.filter(is_refi()).selectExpr(
        "employee_code", "to_date(funded_date) AS fact_date", "1 AS funded"
    )
    phone_metrics = (
        union_by_name(
            daily_calls(sources.snapshots), aggregate_daily_talk_time(sources.talk_time)
        )
        .join(
            sources.roster.select("employee_code", "extension").distinct(), "extension"
        )
        .selectExpr("employee_code", "call_date AS fact_date", "outbounds", "talk_sec")
    )
    facts = (
        union_by_name(events, fundings, phone_metrics)
        .dropna(subset=["employee_code", "fact_date"])
        .groupBy("employee_code", "fact_date")
        .agg(*[F.expr(f"zeroifnull(sum({fact})) AS {fact}") for fact in FACT_COLUMNS])
        .filter(" OR ".join(f"{fact} != 0" for fact in FACT_COLUMNS))
    )
    return facts.join(
        sources.roster.select("employee_code").distinct(), "employee_code"
    )


class FactTable:
    """The stored facts, partitioned by month so that date range queries can prune partitions."""

    def __init__(self, spark: SparkSession, path: str):
        fact_ddl = ", ".join(f"{fact} bigint" for fact in FACT_COLUMNS)
        schema = f"employee_code string, fact_date date, {fact_ddl}, fact_month date"
        self.rows = StoredTable(spark, path, schema, partition_by="fact_month")

    def rebuild(self, sources: Sources) -> None:
        """Overwrite the whole table atomically."""
        self.rows.replace(
            daily_facts(sources).withColumn("fact_month", start_of_month("fact_date"))
        )

    def between(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return the facts in an inclusive date range. Either bound may be omitted."""
        facts = self.rows.read()
        fact_date = F.col("fact_date")
        fact_month = F.col("fact_month")
        if start_date:
            facts = facts.filter(
                (fact_date >= start_date) & (fact_month >= start_date.replace(day=1))
            )
        if end_date:
            facts = facts.filter((fact_date <= end_date) & (fact_month <= end_date))
        return facts.drop("fact_month")


def run_dashboard_daily_facts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store and return each AE's daily leads, orders, fundings, calls and talk time."""
    table = FactTable(spark, work_dir or new_work_dir(spark, "daily-facts"))
    table.rebuild(Sources(spark, data_dir))
    return table.between()
