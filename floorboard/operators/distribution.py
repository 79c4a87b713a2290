"""Exact quantiles and ranks computed from histograms, without sorting a group's raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorboard.operators.joins import null_safe_join


def cumulative_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
    chunk_width: int | None = None,
) -> DataFrame:
    """Build a cumulative histogram for ``quantile``, with one row per group and integer value.

    ``occurrences`` is the value's row count. ``at_or_below`` and ``group_size`` are the cumulative
    and total counts of the group's non-null values. If a group can have too many distinct values
    to sort in one task, set ``chunk_width`` to partition them into ranges of that width.
    """
    occurrences = F.sum(weight_col) if weight_col else F.count("*")
    histogram = df.groupBy(*keys, value_col).agg(occurrences.alias("occurrences"))
    non_null_count = F.expr(f"nvl2({value_col}, occurrences, 0)")
    if chunk_width is None:
        return _with_cumulative_counts(histogram, keys, value_col, non_null_count)
    histogram = histogram.withColumn("_chunk", F.expr(f"{value_col} DIV {chunk_width}"))
    chunks = histogram.groupBy(*keys, "_chunk").agg(
        F.sum(non_null_count).alias("_chunk_size")
    )
    chunks = _with_cumulative_counts(chunks, keys, "_chunk", F.col("_chunk_size"))
    chunk_running_count = F.sum(non_null_count).over(
        Window.partitionBy(*keys, "_chunk").orderBy(value_col)
    )
    return (
        null_safe_join(histogram, chunks, [*keys, "_chunk"])
        .withColumn(
            "at_or_below", F.expr("at_or_below - _chunk_size") + chunk_running_count
        )
        .drop("_chunk", "_chunk_size")
    )


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order_by: str, count: Column
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy(order_by)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "at_or_below": F.sum(count).over(running_window),
            "group_size": F.sum(count).over(group_window),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent`` of its group at or below it."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE at_or_below * 100 >= group_size * {percent})"
    )
