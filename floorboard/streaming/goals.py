"""Notifications for AEs who reach their weekly goal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import MINUTE, start_of_week, time_bucket
from floorboard.functions.events import ORDER_EVENTS, has_event_name
from floorboard.functions.roster import is_active
from floorboard.operators.groups import with_preceding_aggregates
from floorboard.operators.joins import lookup_join, semi_join
from floorboard.plans.people.levels import get_min_weekly_target
from floorboard.sources.arrivals import BATCH_BYTES
from floorboard.sources.tables import Sources
from floorboard.streaming.job import StreamingJob, append_idempotent

_AE_WEEK_KEYS = ["employee_code", "week_start"]


def find_goals_reached(orders: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the timestamp of the order that reached ``goal`` for each AE and week."""
    order_counts = orders.groupBy(*_AE_WEEK_KEYS, "event_dtm").agg(
        F.expr("count(*) AS orders")
    )
    minute_buckets = [time_bucket("event_dtm", MINUTE)]
    prior_orders_agg = (F.sum, F.col("orders"))
    running_counts = with_preceding_aggregates(
        order_counts,
        _AE_WEEK_KEYS,
        ["event_dtm"],
        minute_buckets,
        earlier=prior_orders_agg,
    )
    return (
        lookup_join(running_counts, goals, ["employee_code"])
        .filter("goal - zeroifnull(earlier) BETWEEN 1 AND orders")
        .selectExpr(*_AE_WEEK_KEYS, "goal", "event_dtm AS reached_at")
    )


class GoalNotices(StreamingJob):
    """Stores orders and recomputes the notification for each AE and week with new orders."""

    def __init__(self, sources: Sources, work_dir: str | None = None):
        super().__init__(sources, work_dir)
        key_schema = "employee_code string, week_start date"
        self.orders = self.table(
            "orders",
            f"{key_schema}, event_id bigint, event_dtm timestamp_ntz",
            "week_start",
        )
        self.notices = self.table(
            "notices", f"{key_schema}, goal int, reached_at timestamp_ntz", "week_start"
        )

    def changes(self, events: DataFrame) -> DataFrame:
        orders = events.filter(has_event_name(*ORDER_EVENTS)).withColumn(
            "week_start", start_of_week("event_dtm")
        )
        return orders.select(*_AE_WEEK_KEYS, "event_id", "event_dtm").dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        append_idempotent(self.orders, batch, batch_id)
        stored_orders = self.orders.read(self.orders.partitions_of(batch))
        orders = semi_join(stored_orders, batch, _AE_WEEK_KEYS).distinct()
        self.notices.upsert(
            find_goals_reached(orders, self._goals()), _AE_WEEK_KEYS, scope=batch
        )

    def result(self) -> DataFrame:
        return self.notices.read()

    def _goals(self) -> DataFrame:
        active_roster = self.sources.roster.filter(is_active())
        targets = self.sources.targets
        goals = get_min_weekly_target(
            active_roster, targets.filter("ao_week > 0"), "goal"
        )
        return goals.withColumnRenamed("ao_week", "goal")


def run_stream_goal_reached(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the time at which each AE reaches the full weekly goal for appraisal orders."""
    return GoalNotices(Sources(spark, data_dir), work_dir).catch_up(batch_bytes)
