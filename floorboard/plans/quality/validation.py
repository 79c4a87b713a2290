"""Validate source schemas and quarantine invalid rows before the report runs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import DAY, days_between
from floorboard.functions.scoring import LEVEL_POINTS
from floorboard.functions.text import normalize_text
from floorboard.operators.joins import union_by_name
from floorboard.sources.schemas import get_schema_ddl
from floorboard.sources.scratch import new_work_dir
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources

ACCEPTED = "ok"


@dataclass(frozen=True)
class _ValidationRules:
    keys: tuple[str, ...]
    day: str | None
    is_impossible: Column

    def verdict(self) -> Column:
        """Return a raw row's first validation error, or ``ACCEPTED`` if it passes all checks."""
        key_lengths = F.array(
            *[F.zeroifnull(F.length(F.rtrim(key))) for key in self.keys]
        )
        status = F.when(F.array_contains(key_lengths, 0), "missing_key")
        if self.day:
            status = status.when(F.isnull(self.day), "missing_date")
        return status.when(self.is_impossible, "bad_value").otherwise(ACCEPTED)


def _is_null_or_not_in(column: str, *allowed: str) -> Column:
    return F.isnull(column) | ~normalize_text(column).isin(*allowed)


def _rules() -> dict[str, _ValidationRules]:
    return {
        "ae_roster": _ValidationRules(
            ("employee_code",), None, _is_null_or_not_in("active_cd", "y", "n")
        ),
        "loans": _ValidationRules(
            ("loan_num", "ae_emp_id"),
            "application_dtm",
            days_between("application_dtm", "funded_date") < 0,
        ),
        "ae_events": _ValidationRules(
            ("employee_code",), "activity_date", F.isnull("event_name")
        ),
        "phone_snapshots": _ValidationRules(
            ("agent_reporting",), "midnight_start_date", F.col("outbound_count") < 0
        ),
        "talk_time": _ValidationRules(
            ("reporting",), "talk_date", ~F.col("total_talk_sec").between(0, DAY)
        ),
        "division_targets": _ValidationRules(
            ("division",), None, _is_null_or_not_in("expectation", *LEVEL_POINTS)
        ),
    }


class ValidatedSources:
    """The report's six source tables, stored unmodified and partitioned by validation status."""

    def __init__(self, spark: SparkSession, path: str):
        self._rules = _rules()
        self._tables = {
            name: StoredTable(
                spark,
                f"{path}/{name}",
                f"{get_schema_ddl(name)}, verdict string",
                "verdict",
                rebalance=False,
            )
            for name in self._rules
        }

    def load(self, sources: Sources) -> None:
        """Write every row with its validation status, in one pass per table.

        Nothing is written if any source fails schema validation.
        """
        sources.check(*self._tables)
        for name, table in self._tables.items():
            table.replace(
                sources.raw(name).withColumn("verdict", self._rules[name].verdict())
            )

    def accepted(self, table_name: str) -> DataFrame:
        """Return the rows of a source table that passed validation."""
        return self._tables[table_name].read([ACCEPTED]).drop("verdict")

    def quarantined(self, table_name: str) -> DataFrame:
        """Return a source table's invalid rows, with the failure reason in ``verdict``."""
        return self._tables[table_name].read().filter(F.col("verdict") != ACCEPTED)

    def counts(self) -> DataFrame:
        """Count stored rows per source table and validation status."""
        status_dfs = [
            table.read().select(F.lit(name).alias("source_table"), "verdict")
            for name, table in self._tables.items()
        ]
        grouped = union_by_name(*status_dfs).groupBy("source_table", "verdict")
        return grouped.agg(F.expr("count(*) AS row_count"))


def run_source_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine rows with a missing key, missing date or invalid value, and return row counts."""
    validated = ValidatedSources(spark, work_dir or new_work_dir(spark, "validated"))
    validated.load(Sources(spark, data_dir))
    return validated.counts()
