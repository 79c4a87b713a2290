"""Streaming scorecard, updated incrementally from AE events and phone snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import EXCLUDED_CODES, REPORT_DATE
from floorboard.functions.events import (
    ACTIVITY_METRICS,
    ACTIVITY_SCHEMA,
    activity_increments,
)
from floorboard.functions.periods import in_report_week
from floorboard.functions.phones import EXTENSION_DAY_KEYS, outbound_call_count
from floorboard.operators.day_ranges import expand_to_dates
from floorboard.operators.groups import sum_columns
from floorboard.operators.joins import null_safe_join, semi_join, union_by_name
from floorboard.plans.report.activity import filter_lead_events
from floorboard.plans.report.loan_counts import month_figures, open_figures
from floorboard.plans.report.phone import with_talk_time
from floorboard.plans.report.pullthrough import (
    LOAN_CONTRIBUTION_EXPRS,
    pullthrough_figures,
)
from floorboard.plans.report.scorecard import (
    DATED_REPORT_SCHEMA,
    ReportMetrics,
    build_report,
)
from floorboard.sources.arrivals import BATCH_BYTES
from floorboard.sources.scratch import Scratch, materialize
from floorboard.sources.shards import staff_shard
from floorboard.sources.tables import Sources
from floorboard.streaming.job import StreamingJob

_LOAN_METRICS = ("funded_mo", "ao_mo", "current_pipe", "voo", *LOAN_CONTRIBUTION_EXPRS)
_STATE_KEYS = ("employee_code", "user_id", *EXTENSION_DAY_KEYS)
# Maps each metric key to the roster column shared by all report rows that depend on that metric.
_REPORT_KEY_BY_SOURCE_KEY = {
    "employee_code": "employee_code",
    "user_id": "team_desc",
    "extension": "agent_name",
}


class LiveScorecard(StreamingJob):
    """Maintains weekly metrics in the state store and recomputes the report rows a batch affects.

    Both streams feed one aggregation, so their relative progress does not matter. State is a few
    rows per AE, and loan metrics are computed once, so no batch rereads past events or loans.
    State is specific to one report date; each new date needs a new work directory.
    """

    feeds = ("ae_events", "phone_snapshots")
    output_mode = "update"

    def __init__(
        self,
        sources: Sources,
        work_dir: str | None = None,
        report_date: date = REPORT_DATE,
        excluded_codes: Sequence[str] = EXCLUDED_CODES,
    ):
        super().__init__(sources, work_dir)
        self.report_date = report_date
        self.excluded_codes = excluded_codes
        metrics_schema = ", ".join(f"{name} bigint" for name in _LOAN_METRICS)
        # Without a rebalance, each loan metric group gets its own files, so reads can skip the rest.
        self.loan_figures = self.table(
            "loan_figures", f"employee_code string, {metrics_schema}", rebalance=False
        )
        self.live_figures = self.table(
            "live_figures",
            "employee_code string, user_id string, extension string, call_date date, "
            f"{ACTIVITY_SCHEMA}, outbounds int, shard int",
            "shard",
        )
        self.report = self.table(
            "scorecard", f"{DATED_REPORT_SCHEMA}, shard int", "shard"
        )
        self._scratch = Scratch("redrawn-roster")

    def prepare(self) -> None:
        progress = {"report_date": str(self.report_date)}
        if not self.loan_figures.version():
            stages = (month_figures, open_figures, pullthrough_figures)
            metric_dfs = [
                stage(self.sources.loans, self.report_date) for stage in stages
            ]
            self.loan_figures.replace(union_by_name(*metric_dfs), progress=progress)
        elif self.loan_figures.progress() != progress:
            raise ValueError(
                f"{self.work_dir} holds the live scorecard of another report date"
            )

    def changes(self, events: DataFrame, snapshots: DataFrame) -> DataFrame:
        week_events = events.filter(in_report_week("activity_date", self.report_date))
        week_snapshots = snapshots.filter(in_report_week("call_date", self.report_date))
        facts = union_by_name(
            week_events.withColumns(activity_increments()).select(
                "employee_code", *ACTIVITY_METRICS
            ),
            filter_lead_events(events, self.report_date).select("user_id"),
            week_snapshots.select(
                *EXTENSION_DAY_KEYS, outbound_call_count().alias("outbounds")
            ),
        )
        return facts.groupBy(*_STATE_KEYS).agg(
            *sum_columns(*ACTIVITY_METRICS), F.expr("max(outbounds) AS outbounds")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("shard", staff_shard(*_STATE_KEYS))
        has_changes = self.live_figures.upsert(updates, ["shard", *_STATE_KEYS])
        if not self.report.version():
            self.report.replace(self._lines_of(self.sources.roster))
        elif has_changes:
            roster = self._scratch.save(
                _get_affected_roster_rows(self.sources.roster, batch)
            )
            affected = roster.filter("is_redrawn").withColumn(
                "shard", staff_shard("employee_code")
            )
            report_rows = semi_join(self._lines_of(roster), affected, ["employee_code"])
            self.report.upsert(report_rows, ["shard", "employee_code"], scope=affected)

    def result(self) -> DataFrame:
        report_rows = (
            self.report.read()
            if self.report.version()
            else self._lines_of(self.sources.roster)
        )
        return report_rows.drop("report_date", "shard")

    def _lines_of(self, roster: DataFrame) -> DataFrame:
        def select_metrics(df: DataFrame, *columns: str) -> DataFrame:
            non_null = df.filter(
                " AND ".join(f"{name} IS NOT NULL" for name in columns)
            )
            return expand_to_dates(
                non_null.select(*columns), [self.report_date], "report_date"
            )

        live_metrics = self.live_figures.read()
        loan_metrics = self.loan_figures.read()
        talk_time = self.sources.talk_time.filter(
            in_report_week("call_date", self.report_date)
        )
        metrics = ReportMetrics(
            report_dates=[self.report_date],
            activity=select_metrics(live_metrics, "employee_code", *ACTIVITY_METRICS),
            lead_takers=select_metrics(live_metrics, "user_id"),
            phone_days=with_talk_time(
                select_metrics(live_metrics, *EXTENSION_DAY_KEYS, "outbounds"),
                talk_time,
            ),
            month_loans=select_metrics(
                loan_metrics, "employee_code", "funded_mo", "ao_mo", "voo"
            ),
            open_loans=select_metrics(loan_metrics, "employee_code", "current_pipe"),
            pullthrough=select_metrics(
                loan_metrics, "employee_code", *LOAN_CONTRIBUTION_EXPRS
            ),
        )
        report_rows = build_report(
            metrics, roster, self.sources.targets, self.excluded_codes
        )
        return report_rows.withColumn("shard", staff_shard("employee_code"))


def _get_affected_roster_rows(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the roster rows needed to recompute the report rows affected by updated metrics.

    A report row depends on its employee code's activity, its team's user IDs for headcount, and the
    calls of everyone with the same agent name. ``is_redrawn`` is true if any of those changed.

    All three dependencies are resolved in the same two joins, so ``updates`` is referenced once.
    A second reference to the streaming aggregate would miss the cache, and Spark would recompute it.
    """

    def with_match_flag(
        df: DataFrame, flag_col: str, lookup: DataFrame, *keys: str
    ) -> DataFrame:
        for key in keys:
            lookup_keys = lookup.select(key, F.lit(True).alias(f"by_{key}")).distinct()
            df = null_safe_join(df, lookup_keys, [key], "left")
        match_cols = [f"by_{key}" for key in keys]
        return df.withColumn(flag_col, F.coalesce(*match_cols, F.lit(False))).drop(
            *match_cols
        )

    stack_args = ", ".join(
        f"'{key}', {key}, {report_key}"
        for key, report_key in _REPORT_KEY_BY_SOURCE_KEY.items()
    )
    dependencies = roster.selectExpr(
        "employee_code",
        f"stack({len(_REPORT_KEY_BY_SOURCE_KEY)}, {stack_args}) AS (kind, key, shared)",
    )
    changed_keys = updates.unpivot(
        [], list(_REPORT_KEY_BY_SOURCE_KEY), "kind", "key"
    ).dropna()
    affected = semi_join(
        dependencies,
        semi_join(dependencies, changed_keys, ["kind", "key"]),
        ["kind", "shared"],
    )
    flagged = materialize(
        with_match_flag(roster, "is_redrawn", affected, "employee_code"),
        "marked-roster",
    )
    candidates = with_match_flag(
        flagged, "is_needed", flagged.filter("is_redrawn"), "team_desc", "agent_name"
    )
    return candidates.filter("is_needed").drop("is_needed")


def run_stream_scorecard(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    excluded_codes: Sequence[str] = EXCLUDED_CODES,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally process events and phone snapshots and return the full scorecard."""
    job = LiveScorecard(Sources(spark, data_dir), work_dir, report_date, excluded_codes)
    return job.catch_up(batch_bytes)
