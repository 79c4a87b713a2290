"""SCD Type 2 history of each AE's division and team, maintained from the feed of roster moves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorboard.operators.joins import semi_join, get_newer_changes, union_by_name
from floorboard.plans.people.assignments import ASSIGNMENT_COLUMNS, deduplicate_moves
from floorboard.sources.arrivals import apply_new_rows, split_into_batches
from floorboard.sources.scratch import cached, new_work_dir
from floorboard.sources.shards import staff_shard
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources


def with_validity_periods(moves: DataFrame) -> DataFrame:
    """Deduplicate moves, flag assignment changes as period starts and add ``valid_to``."""
    assignment = F.struct(*ASSIGNMENT_COLUMNS)
    ae_window = Window.partitionBy("employee_code")
    previous_assignment = F.lag(assignment).over(ae_window.orderBy("effective_date"))
    later_moves_window = ae_window.orderBy(F.desc("effective_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        deduplicate_moves(moves)
        .withColumn("starts_period", ~assignment.eqNullSafe(previous_assignment))
        .withColumn(
            "valid_to",
            F.expr("min(if(starts_period, effective_date, NULL))").over(
                later_moves_window
            ),
        )
    )


class RosterHistory:
    """The stored history of roster assignments.

    No-op moves are also stored but hidden from readers, because a backdated move can be inserted
    before one of them and make it the start of a period.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "employee_code string, effective_date date, valid_to date, division string, "
            "team_desc string, active_cd string, move_id bigint, starts_period boolean, shard int"
        )
        self.rows = StoredTable(spark, path, schema, partition_by="shard")

    def merge(self, moves: DataFrame) -> None:
        """Recompute the validity periods of AEs with a new or corrected move in the batch."""
        shard = staff_shard("employee_code")
        moves = moves.withColumn("shard", shard)
        stored_moves = self.rows.read(self.rows.partitions_of(moves))
        updates = get_newer_changes(
            moves, stored_moves, ["employee_code", "effective_date"], F.col("move_id")
        )
        with cached(updates):
            affected_moves = union_by_name(
                semi_join(stored_moves, updates, ["employee_code"]), updates
            )
            periods = with_validity_periods(affected_moves).withColumn("shard", shard)
            self.rows.upsert(periods, ["shard", "employee_code"], scope=updates)

    def periods(self) -> DataFrame:
        """Return the periods. ``valid_to`` is the next period's start, or null for the last one."""
        period_starts = self.rows.read().filter("starts_period")
        return period_starts.selectExpr(
            "employee_code",
            "effective_date AS valid_from",
            "valid_to",
            *ASSIGNMENT_COLUMNS
        )


def run_roster_history(
    spark: SparkSession,
    data_dir: str,
    batches: int = 2,
    work_dir: str | None = None,
    new_only: bool = False,
) -> DataFrame:
    """Merge batches of moves and return each AE's division and team history.

    With ``new_only``, the moves since the last such run form one batch. Otherwise, the whole feed
    is split into ``batches``.
    """
    history = RosterHistory(spark, work_dir or new_work_dir(spark, "roster-history"))
    moves = Sources(spark, data_dir).moves
    if new_only:
        apply_new_rows(moves, "roster_moves", history.rows, history.merge)
    else:
        for batch in split_into_batches(moves, "roster_moves", batches):
            history.merge(batch)
    return history.periods()
