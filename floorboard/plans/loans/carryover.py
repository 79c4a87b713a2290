"""Loans that an AE started in one division and funded in another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.loans import is_refi
from floorboard.operators.joins import lookup_join
from floorboard.plans.people.assignments import get_divisions_as_of
from floorboard.sources.tables import Sources


def carryover_loans(loans: DataFrame, moves: DataFrame) -> DataFrame:
    """Count funded loans by AE, application division and funding division, where the two differ.

    Few AEs ever change division, so loans are filtered to those AEs first. Divisions are looked up
    once per AE and day, and joining on both keys reduces skew from high-volume AEs.
    """
    transferred_aes = (
        moves.groupBy("employee_code")
        .agg(F.expr("min(division) != max(division) AS transferred"))
        .filter("transferred")
    )
    all_funded = loans.dropna(
        subset=["loan_num", "application_dtm", "funded_date"]
    ).select(
        "employee_code",
        "loan_num",
        F.to_date("application_dtm").alias("from_day"),
        F.to_date("funded_date").alias("to_day"),
        (~is_refi()).alias("is_other"),
    )
    funded = lookup_join(all_funded.distinct(), transferred_aes, ["employee_code"])
    lookup_dates = funded.selectExpr(
        "employee_code", "explode(array(from_day, to_day)) AS day"
    )
    divisions = get_divisions_as_of(lookup_dates, moves)
    for prefix in ("from", "to"):
        division_lookup = divisions.toDF(
            "employee_code", f"{prefix}_day", f"{prefix}_division"
        )
        funded = funded.join(division_lookup, ["employee_code", f"{prefix}_day"])
    keys = ["employee_code", "from_division", "to_division"]
    return (
        funded.filter("from_division != to_division")
        .groupBy(*keys, "loan_num")
        .agg(F.expr("any(is_other) AS is_other"))
        .groupBy(*keys)
        .agg(F.expr("count(*) AS funded"), F.expr("count_if(is_other) AS funded_other"))
    )


def run_carryover_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loans carried over by transferred AEs and credited to their new division."""
    sources = Sources(spark, data_dir)
    return carryover_loans(sources.loans, sources.moves)
