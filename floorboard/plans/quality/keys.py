"""Detect duplicate keys, which inflate report metrics, and orphan keys, which cause undercounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.loans import earliest_end_date
from floorboard.functions.roster import is_active
from floorboard.operators.joins import anti_join, bloom_semi_join, union_by_name
from floorboard.sources.schemas import CANONICAL_COLUMN_NAMES
from floorboard.sources.tables import Sources

ROSTER_KEYS = ("employee_code", "user_id", "phone_extension", "agent_name")

# Columns that reference the roster, by source table.
FOREIGN_KEYS = {
    "loans": ("ae_emp_id",),
    "ae_events": ("employee_code", "user_id"),
    "phone_snapshots": ("agent_reporting",),
    "talk_time": ("reporting",),
}


def _build_unpivot_expr(columns_by_label: dict[str, str], label_col: str) -> str:
    """Build a SQL expression that unpivots source columns to (label, canonical name, value) rows."""
    canonical_names = {
        label: CANONICAL_COLUMN_NAMES.get(column, column)
        for label, column in columns_by_label.items()
    }
    stack_args = ", ".join(
        f"'{label}', '{name}', {name}" for label, name in canonical_names.items()
    )
    return f"stack({len(canonical_names)}, {stack_args}) AS ({label_col}, key_name, key_value)"


def roster_key_conflicts(roster: DataFrame) -> DataFrame:
    """Return employee codes, logins, extensions and agent names shared by multiple roster rows."""
    distinct_rows = roster.groupBy(*roster.columns).agg(F.expr("count(*) AS copies"))
    return (
        distinct_rows.selectExpr(
            "*", _build_unpivot_expr({key: key for key in ROSTER_KEYS}, "key_kind")
        )
        .filter("key_value IS NOT NULL")
        .groupBy("key_kind", "key_value")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count(*) AS variants"),
            F.sum(F.when(is_active(), F.col("copies")).otherwise(0)).alias(
                "active_rows"
            ),
        )
        .filter("row_count > 1")
    )


def orphan_keys(sources: Sources) -> DataFrame:
    """Return foreign key values missing from the roster, with row counts per source column.

    Each table is scanned once and aggregated by key value before the anti join with the roster.
    """
    foreign_key_dfs = [
        sources.conformed(table).selectExpr(
            _build_unpivot_expr(
                {f"{table}.{column}": column for column in columns}, "source_column"
            )
        )
        for table, columns in FOREIGN_KEYS.items()
    ]
    key_counts = (
        union_by_name(*foreign_key_dfs)
        .groupBy("source_column", "key_name", "key_value")
        .agg(F.expr("count(*) AS row_count"))
    )
    roster_keys = sources.roster.selectExpr(
        _build_unpivot_expr({key: key for key in ROSTER_KEYS}, "key_kind")
    )
    return anti_join(key_counts, roster_keys.dropna(), ["key_name", "key_value"]).drop(
        "key_name"
    )


def duplicate_loans(loans: DataFrame) -> DataFrame:
    """Return duplicate loan numbers, flagging those whose rows disagree on whether the loan ended.

    Loan numbers are counted first so that full rows are shuffled only for duplicate keys.
    """
    keyed_loans = loans.filter("loan_num IS NOT NULL")
    duplicate_keys = keyed_loans.groupBy("loan_num").count().filter("count > 1")
    has_ended = earliest_end_date().isNotNull()
    return (
        bloom_semi_join(keyed_loans, duplicate_keys, ["loan_num"])
        .groupBy(*loans.columns)
        .agg(F.expr("count(*) AS copies"))
        .groupBy("loan_num")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count(*) AS variants"),
            F.expr("count(DISTINCT employee_code) AS aes"),
            F.expr("sum(nvl2(funded_date, copies, 0)) AS funded_rows"),
            (F.bool_or(has_ended) & ~F.bool_and(has_ended)).alias("state_conflict"),
        )
        .filter("row_count > 1")
    )


def run_roster_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate roster codes, logins, extensions and names that fan out or merge report rows."""
    return roster_key_conflicts(Sources(spark, data_dir).roster)


def run_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes, logins and extensions omitted from the report because they have no roster row."""
    return orphan_keys(Sources(spark, data_dir))


def run_duplicate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan records, which inflate counts or make ended loans appear open."""
    return duplicate_loans(Sources(spark, data_dir).loans)
