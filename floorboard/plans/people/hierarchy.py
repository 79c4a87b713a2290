"""Roll up funded loan counts through the reporting hierarchy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import REPORT_DATE
from floorboard.functions.clock import start_of_day
from floorboard.operators.joins import semi_join
from floorboard.operators.rollup import roll_up
from floorboard.plans.report.loan_counts import month_figures
from floorboard.sources.scratch import materialize
from floorboard.sources.tables import Sources


def manager_rollup(roster: DataFrame, loans: DataFrame, report_date: date) -> DataFrame:
    """Count this month's funded refi loans per employee, individually and including all reports.

    Employees can have multiple managers and the hierarchy can contain cycles. Each employee is
    still counted only once per total.
    """
    employees = roster.select("employee_code").dropna().distinct()
    edges = roster.selectExpr(
        "employee_code AS source", "manager_code AS target"
    ).dropna()
    month_loans = loans.filter(
        F.col("funded_date") >= start_of_day(report_date.replace(day=1))
    )
    funded = employees.join(
        month_figures(month_loans, report_date), "employee_code", "left"
    )
    own_counts = materialize(
        funded.selectExpr("employee_code AS node", "zeroifnull(funded_mo) AS value"),
        "own",
    )
    totals = roll_up(own_counts, semi_join(edges, employees.toDF("target"), ["target"]))
    return totals.join(own_counts.toDF("node", "own_funded"), "node").selectExpr(
        "node AS employee_code",
        "nodes - 1 AS reports",
        "steps AS depth",
        "own_funded",
        "value AS total_funded",
    )


def run_manager_rollup(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Roll up the month's funded refi loans to managers at every level of the hierarchy."""
    sources = Sources(spark, data_dir)
    return manager_rollup(sources.roster, sources.loans, report_date)
