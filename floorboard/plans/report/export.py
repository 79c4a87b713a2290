"""Export the scorecard with dashboard column headers and the roster's original casing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import EXCLUDED_CODES, REPORT_DATE
from floorboard.operators.joins import null_safe_join
from floorboard.plans.report.scorecard import REPORT_SORT_COLUMNS, build_report_for_date
from floorboard.sources.scratch import new_work_dir
from floorboard.sources.tables import Sources

# Maps each report column to the header the dashboard expects.
EXPORT_HEADERS = {
    "ae_name": "AE Name",
    "employee_code": "Employee_Code",
    "division": "WaterFallDivision",
    "team_desc": "Team_Desc",
    "net_web_leads": "Net Web Leads",
    "net_router_leads": "Net Router Leads",
    "opens": "Open",
    "pitches": "Pitches",
    "aos": "AOs",
    "outbounds": "Outbounds",
    "talk_hours": "TalkTime",
    "voo": "VOO",
    "current_pipe": "Current Pipe",
    "ao_mo": "AOmo",
    "funded_mo": "FundedMo",
    "headcount": "Headcount",
    "preip": "PreIP2mo",
    "funded_since": "FundedSince",
    "preip_other": "PreIP2moOther",
    "funded_since_other": "FundedSinceOther",
    "fund_target": "CurrentFundExpMonth",
    "fund_points": "FundExpectationPoints",
    "fund_level": "FundExpReached",
    "ao_month_target": "CurrentAOExpMonth",
    "ao_month_points": "AOMonthExpectationPoints",
    "ao_month_level": "AOMoExpReached",
    "ao_week_target": "CurrentAOExpWeek",
    "ao_week_points": "AOWeekExpectationPoints",
    "ao_week_level": "AOWeekExpReached",
}

# SQL expressions that derive each label column's display value from the raw roster.
_DISPLAY_EXPRS = {
    "ae_name": "concat(rtrim(fst_nm), ' ', rtrim(lst_nm))",
    "employee_code": "rtrim(employee_code)",
    "division": "rtrim(waterfall_division)",
    "team_desc": "rtrim(team_desc)",
}


def format_for_display(report: DataFrame, raw_roster: DataFrame) -> DataFrame:
    """Sort and format the report, using the casing of the matching roster row that sorts first."""
    display_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in _DISPLAY_EXPRS.items()
    )
    display_lookup = raw_roster.groupBy(
        *[F.expr(f"lower({expr}) AS {name}") for name, expr in _DISPLAY_EXPRS.items()]
    ).agg(F.expr(f"min(struct({display_fields})) AS stored"))

    def format_column(name: str) -> Column:
        if name in _DISPLAY_EXPRS:
            return F.col(f"stored.{name}")
        return F.initcap(name) if name.endswith("_level") else F.col(name)

    return (
        null_safe_join(report, display_lookup, list(_DISPLAY_EXPRS))
        .orderBy(*REPORT_SORT_COLUMNS)
        .select(
            *[
                format_column(name).alias(header)
                for name, header in EXPORT_HEADERS.items()
            ]
        )
    )


def run_scorecard_export(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    excluded_codes: Sequence[str] = EXCLUDED_CODES,
    export_dir: str | None = None,
) -> DataFrame:
    """Write the dashboard-formatted report to a new directory as Parquet and read it back."""
    sources = Sources(spark, data_dir)
    export_dir = export_dir or new_work_dir(spark, "scorecard-export")
    formatted = format_for_display(
        build_report_for_date(sources, report_date, excluded_codes),
        sources.raw("ae_roster"),
    )
    formatted.write.parquet(export_dir)
    exported = spark.read.schema(formatted.schema).parquet(export_dir)
    return exported.orderBy(
        *[F.lower(EXPORT_HEADERS[name]) for name in REPORT_SORT_COLUMNS]
    )
