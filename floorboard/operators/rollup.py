"""Hierarchical rollups over each node's descendants in a graph that is mostly a forest.

Along single-parent chains, totals are propagated upward by pointer doubling, using one row per node
and one pass for each doubling of the depth. Only a multi-parent node or a cycle can create multiple
paths between two nodes. The transitive closure is therefore computed only for multi-parent nodes
and nodes on or above a cycle, and each contributes the total of its single-parent subtree.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorboard.operators.graph import CHECKPOINT_INTERVAL, shortest_paths
from floorboard.operators.groups import sum_columns, with_group_totals
from floorboard.operators.joins import (
    null_safe_join,
    semi_join,
    anti_join,
    union_by_name,
)
from floorboard.sources.scratch import Scratch, materialize


def roll_up(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate each ``node`` in ``values`` with all of its descendants, counting each once.

    Edges point from child (``source``) to parent (``target``). Returns the number of ``nodes``, the
    sum of their ``value``, and their maximum shortest-path distance to the node as ``steps``.
    """
    distinct_edges = (
        edges.filter("source != target").select("source", "target").distinct()
    )
    counted_edges = materialize(
        with_group_totals(distinct_edges, ["source"], "target", parents=F.count("*")),
        "links",
    )
    single_parent_edges = counted_edges.filter("parents = 1").selectExpr(
        "source AS node", "target AS above"
    )
    jump_tables, has_single_parent_cycle = _build_jump_tables(single_parent_edges)
    initial_totals = values.selectExpr("node", "1L AS nodes", "value", "0 AS steps")
    subtree_totals = _propagate_to_ancestors(initial_totals, jump_tables, _totals)

    one_hop_paths = counted_edges.selectExpr(
        "source", "target AS node", "1 AS steps", "parents"
    )
    multi_parent_paths = one_hop_paths.filter("parents > 1").drop("parents")
    has_multi_parent_nodes = not multi_parent_paths.isEmpty()
    if not has_multi_parent_nodes and not has_single_parent_cycle:
        return subtree_totals
    cycle_nodes = (
        jump_tables[-1] if has_single_parent_cycle else single_parent_edges.limit(0)
    ).selectExpr("above AS node")
    if has_multi_parent_nodes:
        multi_parent_paths = _expand_paths(
            _propagate_to_ancestors(multi_parent_paths, jump_tables, _keep_min_steps)
        )
        cycle_nodes = union_by_name(
            cycle_nodes,
            semi_join(
                multi_parent_paths,
                multi_parent_paths.filter("source = node"),
                ["source"],
            ),
        )
    cycle_nodes = materialize(cycle_nodes.select("node").distinct(), "looped")

    # cycle_nodes holds nodes on or above a cycle. Each one's subtree stops at the next such node.
    acyclic_totals = anti_join(subtree_totals, cycle_nodes, ["node"])
    child_totals = null_safe_join(
        acyclic_totals, single_parent_edges, ["node"]
    ).withColumns({"node": F.col("above"), "steps": F.col("steps") + 1})
    subtree_totals = union_by_name(
        acyclic_totals,
        _totals(
            semi_join(
                union_by_name(initial_totals, child_totals), cycle_nodes, ["node"]
            )
        ),
    )
    cycle_out_edges = semi_join(
        one_hop_paths.drop("parents"), cycle_nodes.toDF("source"), ["source"]
    )
    ancestor_paths = _expand_paths(
        union_by_name(multi_parent_paths, cycle_out_edges)
    ).filter("source != node")
    contributions = null_safe_join(
        ancestor_paths,
        subtree_totals.withColumnsRenamed({"node": "source", "steps": "height"}),
        ["source"],
    ).withColumn("steps", F.expr("steps + height"))
    return _totals(union_by_name(subtree_totals, contributions))


def _build_jump_tables(parents: DataFrame) -> tuple[list[DataFrame], bool]:
    """Return tables of each node's ancestor 1, 2, 4, ... hops up, and whether a cycle exists.

    Each doubling leaves fewer distinct ancestors, until none remain or only those on cycles.
    """
    jump_tables = []
    jump_table = parents
    previous_count = None
    while ancestor_count := jump_table.select("above").distinct().count():
        if ancestor_count == previous_count:
            return jump_tables, True
        jump_tables = [*jump_tables, jump_table]
        previous_count = ancestor_count
        doubled = null_safe_join(
            jump_table.toDF("node", "via"), jump_table.toDF("via", "above"), ["via"]
        )
        jump_table = materialize(doubled.drop("via"), "jumps")
    return jump_tables, False


def _propagate_to_ancestors(
    rows: DataFrame,
    jump_tables: Sequence[DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Combine each row into all of its ancestors. Each distance has one binary decomposition."""
    scratch = Scratch("passed-up")
    for level, jump_table in enumerate(jump_tables):
        if level and level % CHECKPOINT_INTERVAL == 0:
            rows = scratch.save(rows)
        stack_expr = (
            f"stack(2, node, steps, above, steps + {2**level}) AS (node, steps)"
        )
        propagated = null_safe_join(rows, jump_table, ["node"], "left")
        propagated = propagated.selectExpr(
            *rows.drop("node", "steps").columns, stack_expr
        )
        rows = combine(propagated.dropna(subset="node"))
    return scratch.save(rows)


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(
        *sum_columns("nodes", "value"), F.max("steps").alias("steps")
    )


def _keep_min_steps(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source", "node").agg(F.min("steps").alias("steps"))


def _expand_paths(rows: DataFrame) -> DataFrame:
    paths = shortest_paths(rows.withColumnRenamed("node", "target"))
    return paths.withColumnRenamed("target", "node")
