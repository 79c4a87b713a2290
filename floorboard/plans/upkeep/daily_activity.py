"""Daily activity metrics per AE, refreshed incrementally from newly loaded events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import REPORT_DATE
from floorboard.functions.clock import instant, start_of_week
from floorboard.functions.events import (
    ACTIVITY_METRICS,
    ACTIVITY_SCHEMA,
    activity_increments,
)
from floorboard.operators.groups import sum_columns
from floorboard.operators.joins import union_by_name
from floorboard.sources.scratch import new_work_dir
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources

FIRST_REFRESH_DAY = REPORT_DATE - timedelta(days=2)

_KEYS = ("employee_code", "activity_date", "week_start")
_WATERMARK_COLUMNS = {metric: f"{metric}_at_mark" for metric in ACTIVITY_METRICS}


def get_daily_activity_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of metrics per AE and day, with the portion of each loaded at the watermark.

    The watermark, ``loaded_until`` in the table's progress, is the latest load time processed.
    """
    watermark_ddl = ", ".join(
        f"{column} bigint" for column in _WATERMARK_COLUMNS.values()
    )
    key_ddl = "employee_code string, activity_date date, week_start date"
    return StoredTable(
        spark, path, f"{key_ddl}, {ACTIVITY_SCHEMA}, {watermark_ddl}", "week_start"
    )


def refresh_activity(table: StoredTable, events: DataFrame) -> None:
    """Add events loaded since the last refresh to their activity dates, however late they arrive.

    More rows may still arrive with a load time equal to the watermark, so that portion is
    subtracted and recomputed. Counts and watermark commit atomically, so a restart never
    double-counts.
    """
    previous_progress = table.progress()
    if watermark := previous_progress.get("loaded_until"):
        events = events.filter(F.col("loaded_at") >= instant(watermark))
    events = events.dropna(subset=["employee_code", "activity_date"])
    events = events.withColumn("week_start", start_of_week("activity_date"))
    load_counts = events.groupBy("week_start", "loaded_at").count()
    latest_loads = dict(
        load_counts.groupBy("week_start")
        .agg(F.max(F.struct("loaded_at", "count")))
        .collect()
    )
    if not latest_loads:
        return
    watermark = max(latest_loads.values()).loaded_at
    rows_at_watermark = sum(
        count for loaded_at, count in latest_loads.values() if loaded_at == watermark
    )
    progress = {"loaded_until": str(watermark), "rows_at_mark": rows_at_watermark}
    if progress == previous_progress:
        return

    weeks = list(map(str, latest_loads))
    is_at_watermark = F.col("loaded_at") == instant(str(watermark))
    finalized_counts = table.read(weeks).selectExpr(
        *_KEYS,
        *[
            f"{metric} - {column} AS {metric}"
            for metric, column in _WATERMARK_COLUMNS.items()
        ],
    )
    increments = events.withColumns(activity_increments()).select(
        *_KEYS, *ACTIVITY_METRICS, "loaded_at"
    )
    watermark_sums = [
        F.sum(F.when(is_at_watermark, F.col(metric)).otherwise(0)).alias(column)
        for metric, column in _WATERMARK_COLUMNS.items()
    ]
    counts = (
        union_by_name(finalized_counts, increments)
        .groupBy(*_KEYS)
        .agg(*sum_columns(*ACTIVITY_METRICS), *watermark_sums)
    )
    table.replace(counts, weeks, progress)


def run_activity_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    first_refresh_day: date = FIRST_REFRESH_DAY,
    work_dir: str | None = None,
    new_only: bool = False,
) -> DataFrame:
    """Return each AE's daily leads and sales, built once and then refreshed incrementally.

    With ``new_only``, run a single refresh. Otherwise, refresh with the events loaded before
    ``first_refresh_day``, then through that day, then with the full log twice.
    """
    events = Sources(spark, data_dir).events
    table = get_daily_activity_table(
        spark, work_dir or new_work_dir(spark, "daily-activity")
    )
    load_date = F.to_date("loaded_at")
    cutoff = F.lit(first_refresh_day)
    prior_snapshots = (
        []
        if new_only
        else [
            events.filter(load_date < cutoff),
            events.filter(load_date <= cutoff),
            events,
        ]
    )
    for snapshot in (*prior_snapshots, events):
        refresh_activity(table, snapshot)
    return table.read().drop("week_start", *_WATERMARK_COLUMNS.values())
