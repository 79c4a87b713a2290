"""Tests that distributed operators match simple single-task reference implementations."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from floorboard.operators.distribution import cumulative_histogram, quantile
from floorboard.operators.graph import connected_components, page_rank, shortest_paths
from floorboard.operators.groups import (
    transform_by_group_size,
    with_group_totals,
    with_preceding_aggregates,
)
from floorboard.operators.rollup import roll_up
from floorboard.plans.leads.outlook import lead_stage_outlook
from floorboard.plans.phones.concurrency import run_peak_concurrent_calls
from floorboard.sources.tables import Sources
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.rows import span


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where a third of the keys and some of the values are null."""
    return spark.range(3_000).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, pmod(hash(id), 200)) AS key",
        "if(id % 7 = 0, NULL, hash(id, 1) % 500) AS value",
    )


def make_edges_df(spark, edges):
    values = ", ".join(f"({source}, {target}, 1L)" for source, target in edges)
    return spark.sql(f"SELECT * FROM VALUES {values} AS edges (source, target, weight)")


def test_splits_only_skewed_groups_and_preserves_all_rows(rows, low_crowding_bar):
    result_df = transform_by_group_size(
        rows, ["key"], lambda df, split: df.withColumn("split", F.lit(split))
    )
    assert_same_rows(
        result_df.collect(), rows.withColumn("split", F.isnull("key")).collect()
    )


@pytest.mark.parametrize("size", [4_000, 16_000])
@pytest.mark.parametrize("key", ["id DIV 2", "if(id % 4 = 0, NULL, id DIV 2)"])
def test_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, low_crowding_bar, size, key
):
    def with_partition_id(df, split):
        return df.withColumn("task", F.lit(None) if split else F.spark_partition_id())

    monkeypatch.setattr("floorboard.operators.groups.ROWS_PER_TASK", 500)
    result_df = transform_by_group_size(
        spark.range(size).selectExpr(f"{key} AS key"), ["key"], with_partition_id
    )
    partition_sizes = dict(result_df.groupBy("task").count().collect())
    assert sum(partition_sizes.values()) == size
    assert (
        max(
            count
            for partition_id, count in partition_sizes.items()
            if partition_id is not None
        )
        < 700
    )


def test_group_totals_match_window_sum(rows):
    actual_df = with_group_totals(rows, ["key"], spread_by="id", total=F.sum("value"))
    expected_df = rows.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("chunk_sizes", [[], [1], [64], [10_000], [640, 8]])
def test_preceding_aggregates_match_window_aggregates(rows, chunk_sizes):
    aggregates = {
        agg_fn.__name__: (agg_fn, F.col("value")) for agg_fn in (F.sum, F.min, F.max)
    }
    chunk_keys = [F.expr(f"id DIV {size}") for size in chunk_sizes]
    actual_df = with_preceding_aggregates(
        rows, ["key"], ["id"], chunk_keys, **aggregates
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumns(
        {name: agg_fn(col).over(window) for name, (agg_fn, col) in aggregates.items()}
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("chunk_width", [None, 50])
def test_quantiles_match_percentile_disc(rows, chunk_width):
    histogram_df = cumulative_histogram(rows, ["key"], "value", chunk_width=chunk_width)
    actual_df = histogram_df.groupBy("key").agg(
        quantile("value", 25), quantile("value", 50)
    )
    percentile_exprs = [
        f"percentile_disc({p}) WITHIN GROUP (ORDER BY value)" for p in (0.25, 0.5)
    ]
    expected_df = rows.groupBy("key").agg(
        *[F.expr(expr).cast("int") for expr in percentile_exprs]
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_connected_components_with_long_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((300, leaf) for leaf in range(200, 260))]
    edges += [(401, 402), (402, 400), (400, 401), (500, 500)]
    expected = {node: 0 for node in range(1, 100)} | {401: 400, 402: 400}
    expected |= {node: 200 for node in [*range(201, 260), 300]}
    assert_same_rows(
        connected_components(make_edges_df(spark, edges)).collect(), expected.items()
    )


def compute_hop_distances(start, edges):
    """Return the minimum hop count to each reachable node, including `start` if it is on a cycle."""
    distances, frontier, hops = {}, {start}, 0
    while (
        frontier := {target for source, target in edges if source in frontier}
        - distances.keys()
    ):
        hops += 1
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_shortest_paths_with_shortcuts_and_cycles(spark):
    edges = [(n, n + 1) for n in range(40)] + [(3, 9), (12, 10), (20, 20), (0, 1)]
    expected = [
        (n, *path)
        for n in range(41)
        for path in compute_hop_distances(n, edges).items()
    ]
    paths_df = shortest_paths(
        make_edges_df(spark, edges).withColumnRenamed("weight", "steps")
    )
    assert_same_rows(paths_df.collect(), expected)


def test_roll_up_with_multiple_parents_and_cycles(spark):
    rng, edges = random.Random(1), []
    for offset in range(0, 600, 20):
        group = range(offset, offset + 20)
        edges += [
            (n, rng.choice([n - 1, n - 1, rng.randrange(offset, n)])) for n in group[1:]
        ]
        edges += [(offset, rng.choice(group))] * (offset % 40 == 0)
        edges += [
            (rng.choice(group), rng.choice(group)) for _ in range(offset // 20 % 5)
        ]
    descendant_depths = {node: {node: 0} for node in range(600)}
    for start in descendant_depths:
        for node, hops in compute_hop_distances(start, edges).items():
            descendant_depths[node].setdefault(start, hops)
    values_df = spark.range(600).selectExpr("int(id) AS node", "id AS value")
    assert_same_rows(
        roll_up(values_df, make_edges_df(spark, edges)).collect(),
        [
            (node, len(depths), sum(depths), max(depths.values()))
            for node, depths in descendant_depths.items()
        ],
    )


def test_roll_up_of_deep_chain_with_multi_parent_leaf(spark):
    size = 20_000
    chain_df = spark.range(size - 1).selectExpr("id AS source", "id + 1 AS target")
    values_df = spark.range(size).selectExpr("id AS node", "2L AS value")
    totals_df = roll_up(values_df, chain_df.union(spark.sql("SELECT 0, 2")))
    assert sorted(totals_df.collect()) == [
        (n, n + 1, 2 * n + 2, n - (n > 1)) for n in range(size)
    ]


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = [(0, 1), (0, 2), (1, 2), (2, 3), (4, 3), (4, 0), (1, 5)]
    adjacency = np.zeros((6, 6))
    adjacency[tuple(zip(*edges))] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.2 / 6 + 0.8 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    ranks_df = page_rank(
        make_edges_df(spark, edges), iterations=7, damping=0.8
    ).orderBy("node")
    assert [row.score for row in ranks_df.collect()] == pytest.approx(
        list(scores), rel=1e-12
    )


def test_large_markov_chain_solver_matches_sql(spark, awkward_dir):
    outlook_df = lead_stage_outlook(
        Sources(spark, awkward_dir).events, horizon=20, small_chain=20
    )
    assert_matches_statement(outlook_df, "lead_stage_outlook", awkward_dir)


def test_concurrent_calls_include_hour_in_session_dst_gap(spark, tables):
    calls = [
        span("2024-03-10 01:30", "2024-03-10 03:00"),
        span("2024-03-10 02:10", "2024-03-10 02:20"),
    ]
    one_am = datetime(2024, 3, 10, 1)
    two_am = datetime(2024, 3, 10, 2)
    assert_same_rows(
        run_peak_concurrent_calls(spark, tables(phone_states=calls)).collect(),
        [(one_am, 1, one_am.replace(minute=30), 1_800), (two_am, 1, two_am, 3_600)],
    )
