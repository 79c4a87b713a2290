"""Read the source tables with their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from floorboard.functions.text import normalize_text
from floorboard.sources.files import Folder
from floorboard.sources.schema_check import find_column_errors, find_file_errors
from floorboard.sources.schemas import CANONICAL_COLUMN_NAMES, SCHEMAS, get_schema_ddl

CATALOG_PREFIX = "catalog:"


class SchemaError(ValueError):
    """Raised when no sources exist, or a declared column is missing or has the wrong type."""


def conform(raw_df: DataFrame, table: str) -> DataFrame:
    """Normalize the string columns of a table or stream and apply canonical key names.

    The ``remark`` column is free text that is never compared, so it is left unchanged.
    """
    text_columns = [
        name
        for name, dtype in SCHEMAS[table].items()
        if dtype == "string" and name != "remark"
    ]
    renames = {
        old: new for old, new in CANONICAL_COLUMN_NAMES.items() if old in SCHEMAS[table]
    }
    return raw_df.withColumns(
        {name: normalize_text(name) for name in text_columns}
    ).withColumnsRenamed(renames)


class Sources:
    """The source tables at one location. Each property returns a conformed table.

    The location is either a directory containing ``<table>.parquet`` files or directories, or
    ``catalog:<namespace>`` for tables in any catalog registered with the session.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.in_catalog = self.location.startswith(CATALOG_PREFIX)

    def address(self, table: str) -> str:
        """Return a table's path or its qualified catalog name."""
        if self.in_catalog:
            return f"{self.location.removeprefix(CATALOG_PREFIX)}.{table}"
        return f"{self.location}/{table}.parquet"

    def present(self) -> list[str]:
        """List the source tables at this location. Raise ``SchemaError`` if there are none."""
        if self.in_catalog:
            tables = [
                name
                for name in SCHEMAS
                if self.spark.catalog.tableExists(self.address(name))
            ]
        else:
            folder = Folder(self.spark, self.location)
            tables = [name for name in SCHEMAS if folder.has(f"{name}.parquet")]
        if not tables:
            raise SchemaError(f"No source tables in {self.location}")
        return tables

    def raw(self, table: str) -> DataFrame:
        """Read a table's declared columns with their original names and values."""
        if self.in_catalog:
            return self.spark.table(self.address(table)).select(*SCHEMAS[table])
        return self.spark.read.schema(get_schema_ddl(table)).parquet(
            self.address(table)
        )

    def conformed(self, table: str) -> DataFrame:
        """Read a table with normalized text and canonical key names."""
        return conform(self.raw(table), table)

    def check(self, *tables: str) -> None:
        """Raise ``SchemaError`` if any file is missing a declared column or has a type mismatch."""
        errors = []
        for table in tables:
            if self.in_catalog:
                errors += find_column_errors(
                    self.spark.table(self.address(table)), table
                )
            else:
                errors += find_file_errors(self.spark, self.address(table), table)
        if errors:
            raise SchemaError(
                f"Unusable sources in {self.location}: {'; '.join(errors)}"
            )

    @cached_property
    def roster(self) -> DataFrame:
        return self.conformed("ae_roster")

    @cached_property
    def targets(self) -> DataFrame:
        return self.conformed("division_targets")

    @cached_property
    def loans(self) -> DataFrame:
        return self.conformed("loans")

    @cached_property
    def events(self) -> DataFrame:
        return self.conformed("ae_events")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.conformed("phone_snapshots")

    @cached_property
    def talk_time(self) -> DataFrame:
        return self.conformed("talk_time")

    @cached_property
    def phone_states(self) -> DataFrame:
        return self.conformed("phone_states")

    @cached_property
    def moves(self) -> DataFrame:
        return self.conformed("roster_moves")
