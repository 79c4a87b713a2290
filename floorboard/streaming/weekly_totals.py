"""Streaming weekly aggregates: activity per AE, calls per extension and headcount per team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import start_of_week
from floorboard.functions.events import (
    ACTIVITY_SCHEMA,
    NEW_LEAD_EVENTS,
    activity_sums,
    has_event_name,
)
from floorboard.functions.phones import EXTENSION_DAY_KEYS, outbound_call_count
from floorboard.functions.roster import in_plus_division, is_active, is_active_refi_plus
from floorboard.sources.arrivals import BATCH_BYTES
from floorboard.sources.tables import Sources
from floorboard.streaming.job import StreamingJob, append_idempotent

_WEEKDAYS = range(7)


class WeeklyActivity(StreamingJob):
    """Sums the five activity metrics in the state store and upserts changed rows by AE and week.

    The roster is joined after aggregation, so high-volume accounts are never joined event by event.
    """

    output_mode = "update"

    def __init__(self, sources: Sources, work_dir: str | None = None):
        super().__init__(sources, work_dir)
        schema = f"employee_code string, week_start date, {ACTIVITY_SCHEMA}"
        self.figures = self.table("figures", schema, "week_start")

    def changes(self, events: DataFrame) -> DataFrame:
        active_aes = (
            self.sources.roster.filter(is_active_refi_plus())
            .select("employee_code")
            .distinct()
        )
        return (
            events.dropna(subset=["employee_code", "activity_date"])
            .groupBy(
                "employee_code", start_of_week("activity_date").alias("week_start")
            )
            .agg(*activity_sums())
            .join(
                active_aes.withColumn("is_followed", F.lit(True)),
                "employee_code",
                "left",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.figures.upsert(
            batch.filter("is_followed"), ["employee_code", "week_start"]
        )

    def result(self) -> DataFrame:
        return self.figures.read()


class PhoneTotals(StreamingJob):
    """Tracks each day's maximum call count per extension and week, and upserts the weekly sum.

    Pivoting the seven days into one row computes the sum of daily maxima in a single aggregation.
    """

    feeds = ("phone_snapshots",)
    output_mode = "update"

    def __init__(self, sources: Sources, work_dir: str | None = None):
        super().__init__(sources, work_dir)
        schema = (
            "extension string, week_start date, days_reported bigint, outbounds bigint"
        )
        self.totals = self.table("totals", schema, "week_start")

    def changes(self, snapshots: DataFrame) -> DataFrame:
        daily_maxima = [
            F.max(F.when(F.weekday("call_date") == n, outbound_call_count()))
            for n in _WEEKDAYS
        ]
        return (
            snapshots.dropna(subset=EXTENSION_DAY_KEYS)
            .groupBy("extension", start_of_week("call_date").alias("week_start"))
            .agg(F.array_compact(F.array(*daily_maxima)).alias("days"))
            .selectExpr(
                "extension",
                "week_start",
                "size(days) AS days_reported",
                "aggregate(days, 0L, (total, calls) -> total + calls) AS outbounds",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch, ["extension", "week_start"])

    def result(self) -> DataFrame:
        return self.totals.read()


class TeamHeadcount(StreamingJob):
    """Records which users took a lead each week and recomputes headcount for each batch's weeks."""

    def __init__(self, sources: Sources, work_dir: str | None = None):
        super().__init__(sources, work_dir)
        self.takers = self.table(
            "takers", "user_id string, week_start date", "week_start"
        )
        self.counts = self.table(
            "counts",
            "team_desc string, week_start date, headcount bigint",
            "week_start",
        )

    def changes(self, events: DataFrame) -> DataFrame:
        leads = events.filter(has_event_name(*NEW_LEAD_EVENTS))
        return leads.select(
            "user_id", start_of_week("event_dtm").alias("week_start")
        ).dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        append_idempotent(self.takers, batch.distinct(), batch_id)
        weeks = self.takers.partitions_of(batch)
        active_aes = self.sources.roster.filter(is_active() & in_plus_division())
        counts = (
            self.takers.read(weeks)
            .distinct()
            .join(active_aes.select("team_desc", "user_id").distinct(), "user_id")
            .groupBy("team_desc", "week_start")
            .agg(F.expr("count(*) AS headcount"))
        )
        self.counts.replace(counts, weeks)

    def result(self) -> DataFrame:
        return self.counts.read()


def run_stream_weekly_activity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally compute the five activity metrics per active Refi Plus AE and week."""
    return WeeklyActivity(Sources(spark, data_dir), work_dir).catch_up(batch_bytes)


def run_stream_phone_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally compute weekly outbound calls per extension from phone counter snapshots."""
    return PhoneTotals(Sources(spark, data_dir), work_dir).catch_up(batch_bytes)


def run_stream_team_headcount(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally count the AEs who took a lead, per team and week."""
    return TeamHeadcount(Sources(spark, data_dir), work_dir).catch_up(batch_bytes)
