"""The three scores, from -1 to 2, that compare an AE's counts with their division's levels."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorboard.defaults import REPORT_DATE
from floorboard.functions.roster import AE_DATE_KEYS
from floorboard.functions.scoring import (
    level_points,
    points_if_missed,
    points_if_reached,
)
from floorboard.plans.report.activity import compute_activity_metrics, weekly_activity
from floorboard.plans.report.loan_counts import month_counts, month_figures
from floorboard.plans.report.targets import prorated_targets
from floorboard.sources.tables import Sources


@dataclass(frozen=True)
class ScoreSpec:
    """Defines a score that compares a count column with the prorated target ``<name>_target``.

    An AE can have several rows and a division several levels. Candidates are ranked by points
    descending, then ``tie_breakers`` ascending, then target descending.
    """

    name: str
    count: str
    tie_breakers: tuple[str, ...]

    def ladder(self) -> Column:
        """Return an aggregate that collects a division's tiers, sorted from best to worst.

        ``needs`` is a tier's required count. The last tier, for missing the minimum, requires 0.
        """
        target = F.col(f"{self.name}_target")
        level = F.col("expectation")

        def collect_tiers(points: Column, required_count: Column) -> Column:
            tier = F.struct(
                (-points).alias("minus_points"),
                (-target).alias("minus_target"),
                level.alias("level"),
                required_count.cast("bigint").alias("needs"),
            )
            return F.collect_set(F.when(points.isNotNull() & target.isNotNull(), tier))

        reached_tiers = collect_tiers(points_if_reached(level), F.ceil(target))
        return F.sort_array(
            F.concat(reached_tiers, collect_tiers(points_if_missed(level), F.lit(0)))
        )

    def best(self) -> Column:
        """Return an aggregate that selects the top-ranked tier from the rows' matched tiers."""
        tier = f"{self.name}_rung"
        sort_keys = ", ".join(
            [
                f"{tier}.minus_points",
                *self.tie_breakers,
                f"{tier}.minus_target",
                f"{tier}.level",
            ]
        )
        return F.expr(f"min(nvl2({tier}, struct({sort_keys}, {self.count}), NULL))")

    def outputs(self) -> list[str]:
        """Return expressions that extract target, points and level from the ``<name>`` struct."""
        return [
            f"-{self.name}.minus_target AS {self.name}_target",
            f"-{self.name}.minus_points AS {self.name}_points",
            f"{self.name}.level AS {self.name}_level",
        ]


FUND = ScoreSpec("fund", "funded_mo", ("division", "ae_name"))
AO_MONTH = ScoreSpec("ao_month", "ao_mo", ("division", "ae_name"))
AO_WEEK = ScoreSpec("ao_week", "aos", ("division", "ae_name", "team_desc"))


def _with_best_tiers(
    counts: DataFrame, prorated: DataFrame, *specs: ScoreSpec
) -> DataFrame:
    """Add the best tier that each row reaches. A division's few levels are collected into one
    array, so the join does not fan out."""
    join_keys = ["report_date", "division"]
    tiers = prorated.groupBy(*join_keys).agg(
        *[s.ladder().alias(f"{s.name}_ladder") for s in specs]
    )
    best_tier_exprs = [
        f"get(filter({s.name}_ladder, rung -> rung.needs <= {s.count}), 0) AS {s.name}_rung"
        for s in specs
    ]
    return counts.join(tiers, join_keys, "left").selectExpr("*", *best_tier_exprs)


def scores(counts: DataFrame, prorated: DataFrame, *specs: ScoreSpec) -> DataFrame:
    """Return one row per AE with at least one score, including the count behind each score."""
    columns = [
        column for s in specs for column in (f"{s.name}.{s.count}", *s.outputs())
    ]
    return (
        _with_best_tiers(counts, prorated, *specs)
        .groupBy(*AE_DATE_KEYS)
        .agg(*[spec.best().alias(spec.name) for spec in specs])
        .dropna(how="all", subset=[spec.name for spec in specs])
        .selectExpr(*AE_DATE_KEYS, *columns)
    )


def with_scores(counts: DataFrame, prorated: DataFrame, *specs: ScoreSpec) -> DataFrame:
    """Add each AE's scores to all their rows, without recomputing ``counts``.

    Each window partition has one row per name, division and team of an AE. These are the same
    rows that are later joined to produce that AE's report rows.
    """
    ae_window = Window.partitionBy(*AE_DATE_KEYS)
    return (
        _with_best_tiers(counts, prorated, *specs)
        .withColumns({spec.name: spec.best().over(ae_window) for spec in specs})
        .selectExpr(
            *counts.columns, *[column for spec in specs for column in spec.outputs()]
        )
    )


def build_tier_detail(
    counts: DataFrame, prorated: DataFrame, spec: ScoreSpec
) -> DataFrame:
    """Join each row to every level of its division and compute the points and shortfall."""
    achieved = F.col(spec.count)
    target = F.col(f"{spec.name}_target")
    shortfall = F.when(achieved >= target, 0).otherwise(F.ceil(target - achieved))
    return counts.join(prorated, ["report_date", "division"], "left").select(
        *AE_DATE_KEYS,
        *[name for name in counts.columns if name in spec.tie_breakers],
        spec.count,
        "expectation",
        target,
        level_points(achieved, F.col("expectation"), target).alias(
            f"{spec.name}_points"
        ),
        shortfall.cast("bigint").alias("shortfall"),
    )


def _get_month_counts_and_targets(
    sources: Sources, report_date: date
) -> tuple[DataFrame, DataFrame]:
    counts = month_counts(month_figures(sources.loans, report_date), sources.roster)
    return counts, prorated_targets(sources.targets, [report_date])


def _get_week_counts_and_targets(
    sources: Sources, report_date: date
) -> tuple[DataFrame, DataFrame]:
    metrics = compute_activity_metrics(sources.events, report_date)
    counts = weekly_activity(metrics, sources.roster, [report_date])
    return counts, prorated_targets(sources.targets, [report_date])


def run_fund_scores(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score each AE on the loans they have funded this month."""
    counts, prorated = _get_month_counts_and_targets(
        Sources(spark, data_dir), report_date
    )
    return scores(counts, prorated, FUND).drop("report_date")


def run_ao_month_scores(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score each AE on the appraisals they have ordered this month."""
    counts, prorated = _get_month_counts_and_targets(
        Sources(spark, data_dir), report_date
    )
    return scores(counts, prorated, AO_MONTH).drop("report_date")


def run_ao_week_scores(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score each AE on the appraisals they have ordered in the report week."""
    counts, prorated = _get_week_counts_and_targets(
        Sources(spark, data_dir), report_date
    )
    return scores(counts, prorated, AO_WEEK).drop("report_date")


def run_fund_tier_detail(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return how many more fundings each AE needs for every level of their division."""
    counts, prorated = _get_month_counts_and_targets(
        Sources(spark, data_dir), report_date
    )
    return build_tier_detail(counts, prorated, FUND).drop("report_date")


def run_ao_week_tier_detail(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each AE's appraisal order shortfall this week for every level of their division."""
    counts, prorated = _get_week_counts_and_targets(
        Sources(spark, data_dir), report_date
    )
    return build_tier_detail(counts, prorated, AO_WEEK).drop("report_date")
