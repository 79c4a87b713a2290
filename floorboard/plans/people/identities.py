"""Cluster employee codes that share a login or phone extension.

The report joins an AE's events on employee code, headcount on login and calls on extension.
When codes share one of these keys, e.g. after a rehire, activity can be attributed to the wrong AE.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.operators.graph import connected_components
from floorboard.operators.groups import with_group_totals
from floorboard.sources.tables import Sources


def ae_identity_clusters(roster: DataFrame) -> DataFrame:
    """Label each employee code with the minimum code and size of its connected component.

    Codes that share an identifier are linked to the group's minimum code rather than pairwise.
    """
    employees = roster.filter("employee_code IS NOT NULL")
    identifiers = (
        employees.selectExpr(
            "employee_code AS source",
            "stack(2, 'login', user_id, 'extension', extension) AS (kind, value)",
        )
        .filter("value != ''")
        .distinct()
    )
    edges = with_group_totals(
        identifiers, ["kind", "value"], spread_by="source", target=F.min("source")
    )
    components = connected_components(edges).withColumnRenamed("node", "employee_code")
    clusters = (
        employees.select("employee_code")
        .distinct()
        .join(components, "employee_code", "left")
        .selectExpr(
            "employee_code", "coalesce(component, employee_code) AS cluster_code"
        )
    )
    return with_group_totals(
        clusters, ["cluster_code"], spread_by="employee_code", cluster_size=F.count("*")
    )


def run_ae_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of employee codes whose activity may be misattributed via shared join keys."""
    return ae_identity_clusters(Sources(spark, data_dir).roster)
