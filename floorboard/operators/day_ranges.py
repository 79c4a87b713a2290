"""Operators for metrics that apply over half-open date ranges ``[from_day, until_day)``.

Input rows are never exploded by day. Each range becomes a positive delta at its start and a
negative delta at its end. Deltas are summed per key and day, and only the totals are exploded.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorboard.operators.groups import sum_columns


class DayRange(NamedTuple):
    """A row's amounts over a date range. A null start means empty; a null end means open-ended."""

    from_day: Column
    until_day: Column | None
    amounts: dict[str, Column | int]


def build_day_ranges(
    df: DataFrame,
    keys: Sequence[str],
    ranges: Sequence[DayRange],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Explode each row into its non-empty ranges, clipped to ``[first_day, last_day]``."""
    amount_cols = list(
        dict.fromkeys(name for day_range in ranges for name in day_range.amounts)
    )
    start = F.lit(first_day)
    end = F.lit(last_day + timedelta(days=1))

    def clip_range(day_range: DayRange) -> Column:
        return F.struct(
            F.greatest(F.coalesce(day_range.from_day, end), start).alias("from_day"),
            F.least(F.lit(day_range.until_day), end).alias("until_day"),
            *[
                F.lit(day_range.amounts.get(name, 0)).cast("bigint").alias(name)
                for name in amount_cols
            ],
        )

    return df.select(*keys, F.inline(F.array(*map(clip_range, ranges)))).filter(
        "from_day < until_day"
    )


def sum_overlapping_ranges(
    ranges: DataFrame, keys: Sequence[str], few_per_key: bool = False
) -> DataFrame:
    """Convert each key's overlapping ranges into consecutive ranges with summed amounts.

    Gaps between ranges are zero-filled. Deltas are pre-aggregated so that the window sees at most
    one row per key and day. Set ``few_per_key`` to skip that shuffle when keys have few ranges.
    """
    amount_cols = [
        name for name in ranges.columns if name not in (*keys, "from_day", "until_day")
    ]
    deltas = (
        (ranges.repartition(*keys) if few_per_key else ranges)
        .selectExpr(
            *keys, *amount_cols, "stack(2, from_day, 1, until_day, -1) AS (day, sign)"
        )
        .selectExpr(
            *keys,
            "day",
            *[f"coalesce(sign * {name}, 0) AS {name}" for name in amount_cols],
        )
    )
    if not few_per_key:
        deltas = deltas.groupBy(*keys, "day").agg(*sum_columns(*amount_cols))
    day_window = Window.partitionBy(*keys).orderBy("day")
    return deltas.select(
        *keys,
        F.col("day").alias("from_day"),
        F.lead("day").over(day_window).alias("until_day"),
        *[F.sum(name).over(day_window).alias(name) for name in amount_cols],
    ).filter("from_day < until_day")


def explode_days(ranges: DataFrame, date_col: str) -> DataFrame:
    """Explode each range into one row per day in ``date_col``. Ranges must be non-empty."""
    epoch_days = F.expr(
        "explode(sequence(unix_date(from_day), unix_date(until_day) - 1))"
    )
    return (
        ranges.withColumn(date_col, epoch_days)
        .withColumn(date_col, F.date_from_unix_date(date_col))
        .drop("from_day", "until_day")
    )


def expand_to_dates(
    df: DataFrame, dates: Sequence[date], date_col: str, by: str | None = None
) -> DataFrame:
    """Replicate each row that has no ``date_col`` value once per date in ``dates``.

    A single date stays a literal in the query plan. Pass a downstream join key as ``by`` to
    repartition before exploding and prevent a broadcast, as Spark would underestimate the size.
    """
    if len(dates) == 1:
        return df.withColumn(date_col, F.lit(dates[0]))
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    dates_expr = f"CAST(array({date_literals}) AS ARRAY<DATE>)"
    if date_col in df.columns:
        dates_expr = f"nvl2({date_col}, array({date_col}), {dates_expr})"
    partitioned = df.repartition(by).hint("merge") if by else df
    return partitioned.withColumn(date_col, F.expr(f"explode({dates_expr})"))
