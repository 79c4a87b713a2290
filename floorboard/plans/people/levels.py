"""Look up each AE's weekly targets, without proration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorboard.operators.joins import null_safe_join


def get_min_weekly_target(
    roster: DataFrame, targets: DataFrame, level: str
) -> DataFrame:
    """Return each AE's ``ao_week`` target at ``level``, using the minimum across their divisions."""
    min_target = F.expr("min(ao_week) AS ao_week")
    division_targets = (
        targets.filter(F.col("expectation") == level)
        .dropna(subset=["division", "ao_week"])
        .groupBy("division")
        .agg(min_target)
    )
    ae_divisions = roster.filter("employee_code IS NOT NULL").select(
        "employee_code", "division"
    )
    return (
        null_safe_join(ae_divisions, division_targets, ["division"])
        .groupBy("employee_code")
        .agg(min_target)
    )
