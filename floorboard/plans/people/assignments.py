"""Point-in-time AE assignments, derived from the feed of hires, transfers and exits.

After deduplication an AE has at most one move per day, which bounds the window partition sizes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorboard.operators.joins import union_by_name

ASSIGNMENT_COLUMNS = ("division", "team_desc", "active_cd")


def deduplicate_moves(moves: DataFrame) -> DataFrame:
    """Return the latest move by ``move_id`` for each AE and effective date."""
    return (
        moves.groupBy("employee_code", "effective_date")
        .agg(F.max(F.struct("move_id", *ASSIGNMENT_COLUMNS)).alias("move"))
        .select("employee_code", "effective_date", "move.*")
    )


def build_assignment_intervals(moves: DataFrame) -> DataFrame:
    """Deduplicate moves and add ``replaced_on``, the AE's next move date (null for the last)."""
    window = Window.partitionBy("employee_code").orderBy("effective_date")
    return deduplicate_moves(moves).withColumn(
        "replaced_on", F.lead("effective_date").over(window)
    )


def get_divisions_as_of(lookup_dates: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the ``division`` per distinct ``employee_code`` and ``day``, null before any move."""
    timeline = union_by_name(
        lookup_dates.select("employee_code", "day")
        .distinct()
        .withColumn("is_asked", F.lit(True)),
        deduplicate_moves(moves).selectExpr(
            "employee_code", "effective_date AS day", "struct(division) AS move"
        ),
    )
    moves_first_window = Window.partitionBy("employee_code").orderBy(
        "day", F.asc_nulls_first("is_asked")
    )
    return (
        timeline.withColumn(
            "move", F.last("move", ignorenulls=True).over(moves_first_window)
        )
        .filter("is_asked")
        .select("employee_code", "day", "move.division")
    )
