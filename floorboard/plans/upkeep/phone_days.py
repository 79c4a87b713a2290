"""Upsert append-only counter readings into a table with one row per extension and day."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import REPORT_DATE
from floorboard.functions.clock import start_of_day
from floorboard.functions.phones import EXTENSION_DAY_KEYS, outbound_call_count
from floorboard.operators.joins import get_newer_changes
from floorboard.sources.arrivals import apply_new_rows
from floorboard.sources.scratch import cached, new_work_dir
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources

FIRST_UPSERT_DAY = REPORT_DATE - timedelta(weeks=1)


def get_phone_day_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of each extension's highest daily reading and its earliest capture time."""
    schema = (
        "extension string, call_date date, outbounds int, captured_at timestamp_ntz"
    )
    return StoredTable(spark, path, schema, partition_by="call_date")


def upsert_readings(table: StoredTable, snapshots: DataFrame) -> None:
    """Upsert readings that are new, higher, or equal but earlier. Only changed days are written."""
    readings = snapshots.dropna(subset=EXTENSION_DAY_KEYS).select(
        *EXTENSION_DAY_KEYS, outbound_call_count().alias("outbounds"), "captured_at"
    )
    tie_breaker = start_of_day(F.col("call_date")) - F.col("captured_at")
    sort_key = F.struct("outbounds", tie_breaker.alias("earliness"))
    stored_readings = table.read(table.partitions_of(readings))
    with cached(
        get_newer_changes(readings, stored_readings, EXTENSION_DAY_KEYS, sort_key)
    ) as updates:
        table.upsert(updates, EXTENSION_DAY_KEYS)


def run_phone_day_upsert(
    spark: SparkSession,
    data_dir: str,
    first_upsert_day: date = FIRST_UPSERT_DAY,
    work_dir: str | None = None,
    new_only: bool = False,
) -> DataFrame:
    """Upsert batches of readings and return one row of call counts per extension and day.

    With ``new_only``, the readings since the last such run form one batch. Otherwise, the batches
    are the backlog, ``first_upsert_day``, all later days, and a replay of ``first_upsert_day``.
    """
    snapshots = Sources(spark, data_dir).snapshots
    table = get_phone_day_table(spark, work_dir or new_work_dir(spark, "phone-days"))
    if new_only:
        apply_new_rows(
            snapshots, "phone_snapshots", table, partial(upsert_readings, table)
        )
        return table.read()
    capture_date = F.to_date("captured_at")
    cutoff = F.lit(first_upsert_day)
    for batch_filter in (
        capture_date < cutoff,
        capture_date == cutoff,
        capture_date > cutoff,
        capture_date == cutoff,
    ):
        upsert_readings(table, snapshots.filter(batch_filter))
    return table.read()
