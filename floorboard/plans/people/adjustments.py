"""Late loan corrections to months whose pay tiers are already settled."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import LOAN_TABLE_START, REPORT_DATE
from floorboard.operators.joins import semi_join, anti_join, union_by_name
from floorboard.plans.people.tiers import (
    AE_MONTH_KEYS,
    get_credited_loans,
    get_closed_month_fundings,
    with_points,
)
from floorboard.plans.upkeep.loan_merge import merge_loan_updates
from floorboard.sources.scratch import cached, new_work_dir
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources, conform


class PayTiers:
    """Stored tables for ``settled`` pay tiers, their ``counted`` loans and later ``adjustments``."""

    def __init__(self, spark: SparkSession, path: str):
        def make_table(name: str, columns_ddl: str) -> StoredTable:
            schema = f"employee_code string, month_start date, {columns_ddl}"
            return StoredTable(spark, f"{path}/{name}", schema, "month_start")

        self.settled = make_table(
            "settled", "division string, funded bigint, points int"
        )
        self.counted = make_table("counted", "loan_num string")
        self.adjustments = make_table(
            "adjustments",
            "division string, loans_gained bigint, loans_lost bigint, funded_before bigint, "
            "funded_after bigint, points_before int, points_after int",
        )

    def settle(self, sources: Sources, since: date, report_date: date) -> None:
        """Write the closed months that are not yet settled. Settled months are immutable."""
        closed_months = get_closed_month_fundings(
            sources.loans, sources.moves, since, report_date
        )
        with cached(
            anti_join(closed_months, self.settled.read(), ["month_start"])
        ) as unsettled:
            if partitions := self.settled.partitions_of(unsettled):
                loans = semi_join(
                    get_credited_loans(sources.loans), unsettled, AE_MONTH_KEYS
                )
                self.counted.replace(loans, partitions)
                self.settled.replace(
                    with_points(unsettled, sources.targets), partitions
                )

    def adjust(self, corrected_loans: DataFrame, targets: DataFrame) -> None:
        """Overwrite the adjustments with the differences between corrected and counted loans.

        Differences are always computed against the settled state, so reruns are idempotent.
        """
        settled = self.settled.read()
        current_loans = semi_join(
            get_credited_loans(corrected_loans), settled, ["month_start"]
        )
        counted_loans = self.counted.read()
        differences = (
            union_by_name(
                current_loans.withColumn("net", F.lit(1)),
                counted_loans.withColumn("net", F.lit(-1)),
            )
            .groupBy(*AE_MONTH_KEYS, "loan_num")
            .agg(F.expr("sum(net) AS net"))
            .filter("net != 0")
            .groupBy(*AE_MONTH_KEYS)
            .agg(
                F.expr("count_if(net > 0) AS loans_gained"),
                F.expr("count_if(net < 0) AS loans_lost"),
            )
        )
        changed = (
            settled.withColumnsRenamed(
                {"funded": "funded_before", "points": "points_before"}
            )
            .join(differences, AE_MONTH_KEYS)
            .withColumn("funded", F.expr("funded_before + loans_gained - loans_lost"))
        )
        column_renames = {"funded": "funded_after", "points": "points_after"}
        self.adjustments.replace(
            with_points(changed, targets).withColumnsRenamed(column_renames)
        )


def run_pay_tier_adjustments(
    spark: SparkSession,
    data_dir: str,
    since: date = LOAN_TABLE_START,
    report_date: date = REPORT_DATE,
    work_dir: str | None = None,
) -> DataFrame:
    """Report AEs who gain or lose loans and points in settled months due to late corrections."""
    sources = Sources(spark, data_dir)
    tiers = PayTiers(spark, work_dir or new_work_dir(spark, "pay-tiers"))
    tiers.settle(sources, since, report_date)
    corrected = merge_loan_updates(sources.raw("loans"), sources.raw("loan_updates"))
    tiers.adjust(conform(corrected, "loans"), sources.targets)
    return tiers.adjustments.read()
