"""Point-in-time backfill of the report, using the data available at the start of each date.

Running the report once per date would rescan the source tables for every date. Instead, each source
row is mapped to the range of report dates it contributes to: from the day after it became available
until it falls out of the reporting week, month or window. Summing those ranges yields the metrics
for all dates with no more table scans than a single report.

The aggregation also partitions the ranges by AE. That partitioning is preserved while they are
exploded to dates, scored and joined into report rows, so per-AE, per-date rows are not shuffled in
those steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorboard.defaults import EVENT_LOG_START, EXCLUDED_CODES, REPORT_DATE
from floorboard.functions.clock import add_days, date_range, start_of_month
from floorboard.functions.events import ACTIVITY_METRICS, activity_increments
from floorboard.functions.loans import earliest_end_date, is_refi
from floorboard.functions.periods import (
    WINDOW_END_DAYS_AGO,
    WINDOW_START_DAYS_AGO,
    week_start,
)
from floorboard.functions.phones import EXTENSION_DAY_KEYS, outbound_call_count
from floorboard.operators.day_ranges import (
    DayRange,
    sum_overlapping_ranges,
    build_day_ranges,
    explode_days,
)
from floorboard.operators.groups import sum_columns, estimate_num_tasks
from floorboard.plans.report.activity import filter_lead_events
from floorboard.plans.report.phone import with_talk_time
from floorboard.plans.report.publish import get_report_table
from floorboard.plans.report.pullthrough import (
    LOAN_CONTRIBUTION_EXPRS,
    prefilter_window_loans,
)
from floorboard.plans.report.scorecard import ReportMetrics, build_report
from floorboard.session import configured
from floorboard.sources.scratch import new_work_dir
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources

FIRST_REPORT_DATE = EVENT_LOG_START + timedelta(days=1)
DATES_PER_BATCH = 120

_AE_KEYS = ["employee_code"]


def _week_expiry_date(timestamp_column: str) -> Column:
    """Return the first report date whose week starts after the timestamp (next week's Tuesday)."""
    return F.date_add(F.next_day(F.to_date(timestamp_column), "Monday"), 1)


def _first_report_date_after(timestamp_column: str, days: int) -> Column:
    """Return the first report date D where timestamp <= the start of day D - ``days``."""
    return add_days(F.expr(f"{timestamp_column} - INTERVAL 1 MICROSECOND"), days + 1)


def _loan_visible_from() -> Column:
    """Return a loan row's first report date. Rows with no application time are always visible."""
    return F.coalesce(add_days("application_dtm"), F.expr("DATE '0001-01-01'"))


def _clamp_to_loan_visibility(day: Column) -> Column:
    """Return the later of ``day`` and the loan row's first visible date, preserving nulls."""
    return F.when(day.isNotNull(), F.greatest(day, _loan_visible_from()))


def _explode_report_dates(ranges: DataFrame) -> DataFrame:
    """Explode ranges into one row per report date.

    Hints a sort-merge join because Spark estimates the size from the unexploded ranges, which is
    far too low and could trigger a broadcast.
    """
    return explode_days(ranges, "report_date").hint("merge")


@dataclass(frozen=True)
class _HistoricalMetrics:
    """Computes point-in-time metrics for all report dates from ``first`` to ``last``."""

    sources: Sources
    first: date
    last: date

    def _ranges(self, df: DataFrame, keys: list[str], *ranges: DayRange) -> DataFrame:
        return build_day_ranges(df, keys, ranges, self.first, self.last)

    def _totals(self, df: DataFrame, keys: list[str], *ranges: DayRange) -> DataFrame:
        return sum_overlapping_ranges(self._ranges(df, keys, *ranges), keys)

    def _in_some_week(self, df: DataFrame, date_column: str) -> DataFrame:
        return df.filter(
            F.col(date_column).between(week_start(F.lit(self.first)), self.last)
        )

    def activity(self) -> DataFrame:
        effective_range = DayRange(
            add_days(F.greatest("activity_date", F.to_date("loaded_at"))),
            _week_expiry_date("activity_date"),
            activity_increments(),
        )
        events = self._in_some_week(self.sources.events, "activity_date")
        has_nonzero_metric = " OR ".join(f"{name} != 0" for name in ACTIVITY_METRICS)
        ranges = self._ranges(events, _AE_KEYS, effective_range).filter(
            has_nonzero_metric
        )
        return _explode_report_dates(sum_overlapping_ranges(ranges, _AE_KEYS))

    def lead_takers(self) -> DataFrame:
        """Return user IDs with a lead per report date, using each week's earliest-loaded lead."""
        effective_range = DayRange(
            add_days("loaded_at"), _week_expiry_date("event_dtm"), {}
        )
        user_weeks = (
            self._ranges(
                filter_lead_events(self.sources.events, self.first),
                ["user_id"],
                effective_range,
            )
            .groupBy("user_id", "until_day")
            .agg(F.expr("min(from_day) AS from_day"))
            .withColumn("leads", F.lit(1))
        )
        return _explode_report_dates(
            sum_overlapping_ranges(user_weeks, ["user_id"])
            .filter("leads > 0")
            .drop("leads")
        )

    def phone_days(self) -> DataFrame:
        """Return week-to-date totals per extension, with ``call_date`` set to the week start.

        The report only sums an extension's daily values, so one row per report date is enough.
        ``call_date`` is null if the week has no snapshot yet.
        """
        max_outbounds = F.expr("CAST(max(outbounds) AS INT) AS outbounds")
        effective_range = DayRange(
            add_days(F.greatest("call_date", F.to_date("captured_at"))),
            _week_expiry_date("call_date"),
            {"outbounds": outbound_call_count()},
        )
        snapshots = self._in_some_week(self.sources.snapshots, "call_date")
        snapshot_ranges = (
            self._ranges(snapshots, EXTENSION_DAY_KEYS, effective_range)
            .groupBy(*EXTENSION_DAY_KEYS, "from_day", "until_day")
            .agg(max_outbounds)
            .repartition("extension")
        )
        as_of_window = Window.partitionBy(*EXTENSION_DAY_KEYS).orderBy("from_day")
        running_max_calls = snapshot_ranges.withColumns(
            {
                "outbounds": F.max("outbounds").over(as_of_window).cast("bigint"),
                "until_day": F.coalesce(
                    F.lead("from_day").over(as_of_window), "until_day"
                ),
            }
        )
        amounts = {
            "outbounds": F.col("outbounds"),
            "talk_sec": F.col("talk_sec"),
            "days": 1,
        }
        weekly_totals = self._totals(
            with_talk_time(
                running_max_calls,
                self._in_some_week(self.sources.talk_time, "call_date"),
            ),
            ["extension"],
            DayRange(F.col("from_day"), F.col("until_day"), amounts),
            DayRange(F.lit(self.first), None, {}),
        )
        week_start_date = F.when(F.col("days") > 0, week_start(F.col("report_date")))
        return (
            _explode_report_dates(weekly_totals)
            .withColumn("call_date", week_start_date)
            .drop("days")
        )

    def month_loans(self) -> DataFrame:
        def build_month_range(milestone_column: str, metric: str) -> DayRange:
            next_month = F.add_months(start_of_month(milestone_column), 1)
            return DayRange(
                _clamp_to_loan_visibility(add_days(milestone_column)),
                next_month,
                {metric: 1},
            )

        def build_opt_out_range(
            exit_column: str, superseded_on: Column | None = None
        ) -> DayRange:
            effective_from = _clamp_to_loan_visibility(
                _first_report_date_after(exit_column, 1)
            )
            from_day = F.when(
                F.col(exit_column) > F.col("approved_date"), effective_from
            )
            until_day = F.least(_week_expiry_date(exit_column), F.lit(superseded_on))
            return DayRange(from_day, until_day, {"voo": 1})

        totals = self._totals(
            self.sources.loans.filter(is_refi()),
            _AE_KEYS,
            DayRange(_loan_visible_from(), None, {"loans": 1}),
            build_month_range("funded_date", "funded_mo"),
            build_month_range("appr_ord_date", "ao_mo"),
            build_opt_out_range("rescinded_dtm"),
            build_opt_out_range(
                "withdrawn_dt", superseded_on=add_days("rescinded_dtm")
            ),
        )
        return _explode_report_dates(totals.filter("loans > 0").drop("loans"))

    def open_loans(self) -> DataFrame:
        in_process_from = _clamp_to_loan_visibility(add_days("in_process_date"))
        open_range = DayRange(
            in_process_from, add_days(earliest_end_date()), {"open_rows": 1}
        )
        application_keys = [*_AE_KEYS, "application_dtm"]
        ranges = (
            self._ranges(
                self.sources.loans.filter(is_refi()), application_keys, open_range
            )
            .groupBy(*application_keys, "from_day", "until_day")
            .agg(*sum_columns("open_rows"))
        )
        distinct_applications = (
            sum_overlapping_ranges(ranges, application_keys, few_per_key=True)
            .filter("open_rows > 0")
            .withColumn("current_pipe", F.expr("nvl2(application_dtm, 1, 0)"))
            .drop("application_dtm")
        )
        totals = (
            sum_overlapping_ranges(distinct_applications, _AE_KEYS)
            .filter("open_rows > 0")
            .drop("open_rows")
        )
        return _explode_report_dates(totals)

    def pullthrough(self) -> DataFrame:
        window_entry_date = _first_report_date_after(
            "pre_in_process_dtm", WINDOW_END_DAYS_AGO
        )
        loan_keys = [*_AE_KEYS, "loan_num"]
        row_count = F.col("count")
        refi_flag = F.col("refi")
        grouped_loans = prefilter_window_loans(
            self.sources.loans, self.first, self.last
        ).groupBy(
            *loan_keys,
            is_refi().cast("int").alias("refi"),
            _clamp_to_loan_visibility(window_entry_date).alias("enters"),
            add_days("pre_in_process_dtm", WINDOW_START_DAYS_AGO + 1).alias("leaves"),
            _loan_visible_from().alias("known"),
            _clamp_to_loan_visibility(add_days("funded_date")).alias("funded"),
        )
        window_counts = {
            "refi_in_window": row_count * refi_flag,
            "other_in_window": row_count * (1 - refi_flag),
        }
        # Repartition by loan before each row expands into up to six range start and end deltas.
        loan_totals = self._totals(
            grouped_loans.count().repartition(*loan_keys),
            loan_keys,
            DayRange(F.col("enters"), F.col("leaves"), window_counts),
            DayRange(F.col("known"), None, {"twins": row_count}),
            DayRange(F.col("funded"), None, {"funded_twins": row_count}),
        )
        loan_contributions = loan_totals.filter(
            "refi_in_window + other_in_window > 0"
        ).selectExpr(
            *_AE_KEYS,
            "from_day",
            "until_day",
            *[f"{expr} AS {name}" for name, expr in LOAN_CONTRIBUTION_EXPRS.items()],
        )
        return _explode_report_dates(
            sum_overlapping_ranges(loan_contributions, _AE_KEYS)
        )


def build_historical_reports(
    sources: Sources, report_dates: Sequence[date], excluded_codes: Sequence[str]
) -> DataFrame:
    """Build the report as of the start of each report date.

    Loan milestones, events and phone snapshots count only once they have occurred and been loaded.
    The roster, targets and talk time are not versioned, so their current values are used.
    """
    history = _HistoricalMetrics(sources, min(report_dates), max(report_dates))
    metrics = ReportMetrics(
        report_dates=report_dates,
        activity=history.activity(),
        lead_takers=history.lead_takers(),
        phone_days=history.phone_days(),
        month_loans=history.month_loans(),
        open_loans=history.open_loans(),
        pullthrough=history.pullthrough(),
    )
    return build_report(metrics, sources.roster, sources.targets, excluded_codes)


def _get_backfill_settings(sources: Sources, dates: Sequence[date]) -> dict[str, str]:
    """Return Spark settings that reuse AE partitioning for AE/date joins and avoid spills."""
    num_days = len(date_range(min(dates), max(dates)))
    required_partitions = estimate_num_tasks(
        max(sources.roster.count() * num_days, sources.loans.count())
    )
    current_partitions = int(sources.spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.shuffle.partitions": str(
            max(required_partitions, current_partitions)
        ),
        # AQE sizes partitions from the input ranges, which grow many times larger when exploded.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    }


def backfill(
    sources: Sources,
    table: StoredTable,
    first_date: date,
    last_date: date,
    excluded_codes: Sequence[str] = EXCLUDED_CODES,
    dates_per_batch: int = DATES_PER_BATCH,
) -> list[date]:
    """Write missing partitions and return their dates. An interruption loses at most one batch."""
    existing_partitions = set(table.partitions())
    missing_dates = [
        day
        for day in date_range(first_date, last_date)
        if str(day) not in existing_partitions
    ]
    for start in range(0, len(missing_dates), dates_per_batch):
        batch_dates = missing_dates[start : start + dates_per_batch]
        with configured(sources.spark, _get_backfill_settings(sources, batch_dates)):
            table.replace(
                build_historical_reports(sources, batch_dates, excluded_codes),
                map(str, batch_dates),
            )
    return missing_dates


def run_scorecard_history(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    last_date: date = REPORT_DATE,
    excluded_codes: Sequence[str] = EXCLUDED_CODES,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill the report for a date range, using the data available at the start of each day."""
    table = get_report_table(
        spark, work_dir or new_work_dir(spark, "scorecard-history")
    )
    backfill(Sources(spark, data_dir), table, first_date, last_date, excluded_codes)
    return table.read(map(str, date_range(first_date, last_date)))
