"""Refresh the talk-time table from the phone system's raw state intervals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import DAY, exact_seconds_between, start_of_week
from floorboard.functions.phones import EXTENSION_DAY_KEYS
from floorboard.operators.intervals import split_by_time_bucket, remove_overlaps
from floorboard.operators.joins import anti_join
from floorboard.sources.schemas import get_schema_ddl
from floorboard.sources.scratch import cached, new_work_dir
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources, conform

TOTAL_COLUMN_BY_STATE = {"talk": "total_talk_sec", "idle": "total_idle_sec"}


def aggregate_state_durations(phone_states: DataFrame) -> DataFrame:
    """Sum talk and idle seconds per extension and day, counting overlapping time once."""
    intervals = phone_states.filter("ended_at > started_at").filter(
        F.col("agent_state").isin(*TOTAL_COLUMN_BY_STATE)
    )
    return (
        split_by_time_bucket(
            remove_overlaps(intervals, ["extension", "agent_state"]), DAY
        )
        .groupBy("extension", F.to_date("slot_start").alias("call_date"))
        .agg(
            *[
                _sum_seconds_in_state(state).alias(column)
                for state, column in TOTAL_COLUMN_BY_STATE.items()
            ]
        )
    )


def _sum_seconds_in_state(state: str) -> Column:
    seconds = F.when(
        F.col("agent_state") == state, exact_seconds_between("started_at", "ended_at")
    )
    return F.zeroifnull(F.sum(seconds).cast("bigint"))


def _marked(daily_totals: DataFrame, refreshed: bool) -> DataFrame:
    return daily_totals.withColumns(
        {"refreshed": F.lit(refreshed), "week_start": start_of_week("call_date")}
    )


class TalkTimeTable:
    """Stored talk time with one row per extension and day, partitioned by week."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "extension string, call_date date, total_talk_sec bigint, total_idle_sec bigint, "
            "refreshed boolean, week_start date"
        )
        self.rows = StoredTable(
            spark, f"{path}/talk_time", schema, partition_by="week_start"
        )
        self.quarantine = StoredTable(
            spark, f"{path}/quarantine", get_schema_ddl("phone_states")
        )

    def start_from(self, talk_time: DataFrame) -> None:
        """Seed the table with the maximum totals per extension and day, if not yet initialized."""
        if not self.rows.version():
            max_totals = [
                F.max(column).alias(column) for column in TOTAL_COLUMN_BY_STATE.values()
            ]
            daily_totals = (
                talk_time.dropna(subset=EXTENSION_DAY_KEYS)
                .groupBy(*EXTENSION_DAY_KEYS)
                .agg(*max_totals)
            )
            self.rows.replace(_marked(daily_totals, refreshed=False))

    def refresh(self, raw_states: DataFrame) -> None:
        """Recompute and upsert the totals for each extension and day in ``raw_states``.

        The input must contain all intervals for those days. Intervals with no end time or a
        non-positive duration are quarantined unchanged.
        """
        invalid_states = raw_states.filter("(ended_at > started_at) IS NOT TRUE")
        self.quarantine.upsert(
            anti_join(invalid_states, self.quarantine.read(), invalid_states.columns),
            invalid_states.columns,
        )
        totals = aggregate_state_durations(conform(raw_states, "phone_states"))
        with cached(_marked(totals, refreshed=True)) as daily_totals:
            existing_totals = self.rows.read(self.rows.partitions_of(daily_totals))
            changed_totals = anti_join(
                daily_totals, existing_totals, daily_totals.columns
            )
            self.rows.upsert(changed_totals, ["week_start", *EXTENSION_DAY_KEYS])

    def talk_time(self) -> DataFrame:
        """Return the current table with the source's column names."""
        source_names = {"extension": "reporting", "call_date": "talk_date"}
        return self.rows.read().drop("week_start").withColumnsRenamed(source_names)


def run_talk_time_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the talk-time table with its latest days recomputed from the raw phone states."""
    sources = Sources(spark, data_dir)
    table = TalkTimeTable(spark, work_dir or new_work_dir(spark, "talk-time"))
    table.start_from(sources.talk_time)
    table.refresh(sources.raw("phone_states"))
    return table.talk_time()
