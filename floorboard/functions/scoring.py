"""Scoring rules for the target levels set by managers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points for reaching each level, and the penalty for missing the minimum.
LEVEL_POINTS = {"minimum": 0, "expectation": 1, "goal": 2}
BELOW_MINIMUM_POINTS = -1


def points_if_reached(level: Column) -> Column:
    """Return the points for reaching a level, or null if the level is unknown."""
    return F.coalesce(
        *[F.when(level == name, points) for name, points in LEVEL_POINTS.items()]
    )


def points_if_missed(level: Column) -> Column:
    """Return the penalty for missing the minimum level, or null for any other level."""
    return F.when(level == "minimum", BELOW_MINIMUM_POINTS)


def level_points(actual: Column, level: Column, target: Column) -> Column:
    """Score one level independently of the others. Returns null if the target is null."""
    meets_target = actual >= target
    return F.when(meets_target, points_if_reached(level)).when(
        ~meets_target, points_if_missed(level)
    )
