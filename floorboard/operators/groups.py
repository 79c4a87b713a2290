"""Skew-tolerant window aggregates for groups that may be too large for one task.

A standard window shuffles all rows of a group to one task. That is fine when the calendar bounds
the group size, such as an AE's weeks. These operators give the same results for unbounded groups by
splitting them across tasks. Splitting costs extra shuffles, so on raw rows
``transform_by_group_size`` applies it only to skewed groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from floorboard.operators.joins import null_safe_join, union_by_name

NUM_SALTS = 1024

# A hash bucket is skewed if it has at least CROWDED_ROWS rows and over SKEW_FACTOR times the mean.
NUM_SIZE_BUCKETS = 16_384
CROWDED_ROWS = 5_000
SKEW_FACTOR = 4

# Sorting and grouping this many narrow rows uses at most a few hundred MB per task.
ROWS_PER_TASK = 250_000

AggregateSpec = tuple[Callable[[str], Column], Column]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def estimate_num_tasks(row_count: int) -> int:
    """Return the number of tasks needed to keep each within about ``ROWS_PER_TASK`` rows."""
    return row_count // ROWS_PER_TASK + 1


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, split_groups)``, enabling splitting only for skewed groups.

    One pass over the keys counts rows in a fixed number of hash buckets. All groups in a non-skewed
    bucket must be small, so they are repartitioned in a single shuffle that is reused by every
    window and aggregation on the keys. Each row goes through exactly one of the two branches.

    The row count also sets that shuffle's partition count, so more rows mean more tasks rather than
    larger ones. Spark would size it by compressed bytes, capped at the session's number of shuffle
    partitions.
    """
    bucket = F.pmod(F.xxhash64(*keys), NUM_SIZE_BUCKETS)
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    row_count, candidates = bucket_counts.agg(
        F.zeroifnull(F.sum("count")),
        F.expr(
            f"collect_list(struct(bucket, count)) FILTER (WHERE count >= {CROWDED_ROWS})"
        ),
    ).first()
    mean_size = row_count / NUM_SIZE_BUCKETS
    num_tasks = estimate_num_tasks(row_count)

    def repartition_by_keys(unskewed: DataFrame) -> DataFrame:
        if num_tasks == 1:
            return unskewed.repartition(*keys)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return unskewed.repartition(max(num_tasks, parallelism), *keys)

    skewed_buckets = [
        str(bucket_id)
        for bucket_id, size in candidates
        if size > SKEW_FACTOR * mean_size
    ]
    if not skewed_buckets:
        return transform(repartition_by_keys(df), False)
    bucketed = df.withColumn("_bucket", bucket)
    is_skewed = F.expr(f"_bucket IN ({', '.join(skewed_buckets)})")
    unskewed, skewed = (
        bucketed.filter(condition).drop("_bucket")
        for condition in (~is_skewed, is_skewed)
    )
    return transform(repartition_by_keys(unskewed), False).unionByName(
        transform(skewed, True)
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    split_groups: bool = True,
    **totals: Column,
) -> DataFrame:
    """Add aggregates computed over each row's entire group.

    With ``split_groups``, rows are salted by ``spread_by``, a column that varies within the group.
    Totals are replicated only to the salts that the group uses, so a large group is distributed
    over ``NUM_SALTS`` tasks while the replicas never outnumber the input rows.
    """
    if not split_groups:
        group_window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: total.over(group_window) for name, total in totals.items()}
        )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), NUM_SALTS))
    aggregates = [total.alias(name) for name, total in totals.items()]
    totals_per_salt = (
        salted.groupBy(*keys)
        .agg(*aggregates, F.expr("collect_set(_salt) AS _salt"))
        .withColumn("_salt", F.explode("_salt"))
    )
    return null_safe_join(salted, totals_per_salt, [*keys, "_salt"]).drop("_salt")


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    chunk_exprs: Sequence[Column],
    split_groups: bool = True,
    **agg_specs: AggregateSpec,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, null for the first row.

    Each spec is ``name=(agg_func, value)``, where ``agg_func`` is ``F.sum``, ``F.min`` or
    ``F.max``. With ``split_groups``, ``chunk_exprs`` partition a group into contiguous ranges of
    ``order_by``, such as minutes, listed from coarsest to finest. Each chunk is sorted
    independently, starting with a prefix row that aggregates all earlier chunks. Prefix rows are
    computed recursively from the chunk summaries, so only the coarsest summaries of a group are
    ever shuffled to a single task.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding)
            for name, (agg_func, _) in agg_specs.items()
        }

    df = df.withColumns({name: value for name, (_, value) in agg_specs.items()})
    if not (split_groups and chunk_exprs):
        return df.withColumns(
            aggregate_preceding(Window.partitionBy(*keys).orderBy(*order_by))
        )

    chunk_cols = [
        f"_chunk_{level}_of_{len(chunk_exprs)}" for level in range(len(chunk_exprs))
    ]
    df = df.withColumns(dict(zip(chunk_cols, chunk_exprs)))
    summaries = df.groupBy(*keys, *chunk_cols).agg(
        *[agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()]
    )
    summary_specs = {
        name: (agg_func, F.col(name)) for name, (agg_func, _) in agg_specs.items()
    }
    prefix_rows = (
        with_preceding_aggregates(
            summaries,
            keys,
            chunk_cols,
            [F.col(name) for name in chunk_cols[:-1]],
            **summary_specs,
        )
        .dropna(how="all", subset=list(agg_specs))
        .withColumn("_head", F.lit(True))
    )
    chunk_window = Window.partitionBy(*keys, *chunk_cols).orderBy(
        F.desc_nulls_last("_head"), *order_by
    )
    aggregated = union_by_name(df, prefix_rows).withColumns(
        aggregate_preceding(chunk_window)
    )
    return aggregated.filter("_head IS NULL").drop("_head", *chunk_cols)
