"""Run the report in checkpointed stages that can be inspected, stopped and resumed."""

import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.defaults import EXCLUDED_CODES, REPORT_DATE
from floorboard.functions.roster import is_reported
from floorboard.operators.joins import union_by_name
from floorboard.plans.report import activity, loan_counts, phone, pullthrough, targets
from floorboard.plans.report.publish import get_report_table
from floorboard.plans.report.scorecard import join_report_stages
from floorboard.plans.report.scores import AO_MONTH, AO_WEEK, FUND, ScoreSpec, scores
from floorboard.sources.files import RunFolder
from floorboard.sources.scratch import new_work_dir
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources

_JOINED_STAGES = (
    "month_counts",
    "phone_totals",
    "open_loans",
    "opt_outs",
    "pullthrough_refi",
    "pullthrough_other",
    "fund_scores",
    "ao_month_scores",
    "ao_week_scores",
)


class StagedRun:
    """A run for one date. Writes the ``scorecard`` and ``row_counts`` tables under ``work_dir``.

    Until it succeeds, the run keeps its stages in a dedicated folder named after the report date.
    A stage is complete once its marker file points to a fully written attempt.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str,
        report_date: date = REPORT_DATE,
        excluded_codes: Sequence[str] = EXCLUDED_CODES,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._report_date = report_date
        self._excluded_codes = excluded_codes
        self.scorecard = get_report_table(spark, f"{work_dir}/scorecard")
        self.row_counts = StoredTable(
            spark,
            f"{work_dir}/row_counts",
            "report_date date, stage string, row_count bigint",
            partition_by="report_date",
        )
        self._stages = self._own_folder(work_dir)

    def save_stages(self, stop_after: str | None = None) -> list[str]:
        """Save the incomplete stages in order and return their names."""
        builders = self._builders()
        if stop_after is not None and stop_after not in builders:
            raise ValueError(
                f"Unknown stage {stop_after!r}; the stages are {', '.join(builders)}"
            )
        saved_stages = []
        for name, build in builders.items():
            if not self._is_saved(name):
                self._save(name, build().drop("report_date"))
                saved_stages.append(name)
            if name == stop_after:
                break
        return saved_stages

    def stage(self, name: str) -> DataFrame:
        """Read the saved output of a completed stage."""
        attempt_dir, schema = self._stages.read_text(f"{name}.done").splitlines()
        return self._spark.read.schema(schema).parquet(self._stages.child(attempt_dir))

    def finish(self) -> DataFrame:
        """Save remaining stages, write the report, delete the stages and return the row counts."""
        self.save_stages()
        partitions = [str(self._report_date)]
        report = self._dated("weekly_activity").filter(
            is_reported(self._excluded_codes)
        )
        ae_stages = [self._dated(name) for name in _JOINED_STAGES]
        self.scorecard.replace(
            join_report_stages(report, ae_stages, self._dated("team_headcount")),
            partitions,
        )

        tables = {name: self.stage(name) for name in self._builders()}
        tables["scorecard"] = self.scorecard.read(partitions)
        counts = [
            df.selectExpr(f"'{name}' AS stage", "count(*) AS row_count")
            for name, df in tables.items()
        ]
        cleared_progress = {str(self._report_date): None}
        self.row_counts.replace(
            self._with_date(union_by_name(*counts)), partitions, cleared_progress
        )
        self._stages.remove()
        return self.row_counts.read(partitions).drop("report_date")

    def _builders(self) -> dict[str, Callable[[], DataFrame]]:
        run_args = (self._spark, self._data_dir, self._report_date)
        return {
            "month_counts": lambda: loan_counts.run_month_counts(*run_args),
            "month_counts_other": lambda: loan_counts.run_month_counts_other(*run_args),
            "pullthrough_refi": lambda: self._pullthrough(pullthrough.REFI_COLUMNS),
            "pullthrough_other": lambda: self._pullthrough(pullthrough.OTHER_COLUMNS),
            "open_loans": lambda: loan_counts.run_open_loans(
                self._spark, self._data_dir
            ),
            "weekly_activity": lambda: activity.run_weekly_activity(*run_args),
            "phone_daily": lambda: phone.run_phone_daily(*run_args),
            "phone_totals": lambda: phone.phone_totals(self._dated("phone_daily")),
            "opt_outs": lambda: loan_counts.run_opt_outs(*run_args),
            "team_headcount": lambda: activity.run_team_headcount(*run_args),
            "prorated_targets": lambda: targets.run_prorated_targets(*run_args),
            "fund_scores": lambda: self._scores("month_counts", FUND),
            "ao_month_scores": lambda: self._scores("month_counts", AO_MONTH),
            "ao_week_scores": lambda: self._scores("weekly_activity", AO_WEEK),
        }

    def _own_folder(self, work_dir: str) -> RunFolder:
        """Return the folder of this date's interrupted run, or a new one.

        A run records its folder's random id in the ``row_counts`` progress when it starts, and
        clears it in the commit that writes the counts, so a finished run's stages are never reused.
        """
        date_key = str(self._report_date)
        if not (run_id := self.row_counts.progress().get(date_key)):
            run_id = uuid.uuid4().hex
            self.row_counts.record({date_key: run_id})
        return RunFolder(self._spark, work_dir, f"stages-{date_key}", uuid.UUID(run_id))

    def _is_saved(self, name: str) -> bool:
        return self._stages.has(f"{name}.done")

    def _save(self, name: str, df: DataFrame) -> None:
        attempt_dir = f"{name}-{uuid.uuid4().hex}"
        df.write.parquet(self._stages.child(attempt_dir))
        self._stages.create_text(f"{name}.done", f"{attempt_dir}\n{df.schema.toDDL()}")

    def _pullthrough(self, columns: tuple[str, str]) -> DataFrame:
        """Build one program class's stage. The expensive loan scan is saved once for both."""
        if not self._is_saved("pullthrough"):
            sources = Sources(self._spark, self._data_dir)
            self._save(
                "pullthrough",
                pullthrough.compute_pullthrough_for_date(sources, self._report_date),
            )
        return pullthrough.select_program_class(self.stage("pullthrough"), columns)

    def _scores(self, counts_stage: str, spec: ScoreSpec) -> DataFrame:
        return scores(self._dated(counts_stage), self._dated("prorated_targets"), spec)

    def _dated(self, name: str) -> DataFrame:
        return self._with_date(self.stage(name))

    def _with_date(self, df: DataFrame) -> DataFrame:
        return df.withColumn("report_date", F.lit(self._report_date))


def run_scorecard_staged_run(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    excluded_codes: Sequence[str] = EXCLUDED_CODES,
    restart_after: str = "phone_daily",
    work_dir: str | None = None,
) -> DataFrame:
    """Run the staged report with one stop and restart, and return each stage's row count."""
    work_dir = work_dir or new_work_dir(spark, "staged-run")
    StagedRun(spark, data_dir, work_dir, report_date, excluded_codes).save_stages(
        restart_after
    )
    return StagedRun(spark, data_dir, work_dir, report_date, excluded_codes).finish()
