"""Iterative graph algorithms over edge lists with ``source`` and ``target`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorboard.operators.groups import with_group_totals
from floorboard.operators.joins import null_safe_join, union_by_name
from floorboard.sources.scratch import Scratch, materialize

CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node connected to it.

    The smallest node of each component is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration roughly halves the
    length of a chain.
    """
    scratch = Scratch("components")
    current_edges = scratch.save(
        edges.filter("source != target")
        .selectExpr(
            "greatest(source, target) AS node", "least(source, target) AS other"
        )
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = scratch.save(_small_star(_large_star(current_edges)))
    return current_edges.withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], spread_by="other", lowest=F.min("other"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("other > node")
        .selectExpr("other AS node", "least(node, lowest) AS other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_min_neighbour(edges)
        .selectExpr("if(other = lowest, node, other) AS node", "lowest AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND any(other < node) AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``steps`` from each ``source`` to every reachable ``target``.

    Each edge has a positive weight in ``steps``. Every iteration doubles the maximum hop count by
    extending only the paths with the most hops, so paths of up to d edges take log2(d) iterations.
    A node on a cycle also reaches itself. Cycles terminate because they yield no shorter path.
    """

    def keep_shortest(paths: DataFrame) -> DataFrame:
        shortest = F.min(F.struct("steps", "edges")).alias("best")
        return (
            paths.groupBy("source", "target")
            .agg(shortest)
            .select("source", "target", "best.*")
        )

    scratch = Scratch("paths")
    paths, max_hops = (
        scratch.save(keep_shortest(edges.withColumn("edges", F.lit(1)))),
        1,
    )
    while not (frontier := paths.filter(F.col("edges") == max_hops)).isEmpty():
        extended = null_safe_join(
            frontier.selectExpr("source", "target AS via", "steps AS so_far"),
            paths.withColumnRenamed("source", "via"),
            ["via"],
        ).selectExpr(
            "source",
            "target",
            "so_far + steps AS steps",
            f"edges + {max_hops} AS edges",
        )
        paths, max_hops = (
            scratch.save(keep_shortest(union_by_name(paths, extended))),
            2 * max_hops,
        )
    return paths.drop("edges")


def propagate(edges: DataFrame, values: DataFrame, iterations: int) -> DataFrame:
    """Iteratively replace each ``node``'s ``value`` with the weighted sum over its sources."""
    edges = materialize(edges.selectExpr("source AS node", "target", "weight"), "edges")
    scratch = Scratch("values")
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            values = scratch.save(values)
        values = (
            null_safe_join(edges, values, ["node"])
            .groupBy(F.expr("target AS node"))
            .agg(F.expr("sum(weight * value) AS value"))
        )
    return values


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` and its total outgoing (``sent``) and
    incoming (``received``) edge weight.

    Rank that is redistributed uniformly, by teleportation and from dangling nodes, is routed
    through a virtual teleport node. Each iteration is then one join and one aggregation, with no
    global total to collect in between.
    """
    edges = materialize(edges, "weighted-edges")
    endpoints_expr = "stack(2, source, weight, 0 * weight, target, 0 * weight, weight)"
    nodes = materialize(
        edges.selectExpr(f"{endpoints_expr} AS (node, sent, received)")
        .groupBy("node")
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received")),
        "nodes",
    )
    uniform_weight = F.lit(1 / max(nodes.count(), 1))
    teleport_prob = (
        F.when(F.col("sent") == 0, 1.0).otherwise(1 - damping).alias("pooled_share")
    )
    targets = nodes.select(F.col("node").alias("target"), teleport_prob)

    sources = nodes.selectExpr("node AS source", "sent")
    damped_edges = null_safe_join(
        null_safe_join(edges, sources, ["source"]), targets, ["target"]
    ).withColumn("weight", damping * F.col("weight") / F.col("sent"))
    teleport_edges = targets.withColumn("weight", uniform_weight)
    transitions = _with_teleport_target(
        union_by_name(damped_edges, teleport_edges), F.col("source")
    )
    initial_scores = _with_teleport_target(teleport_edges).selectExpr(
        "target AS node", "weight AS value"
    )
    scores = propagate(transitions, initial_scores, iterations).withColumnRenamed(
        "value", "score"
    )
    return nodes.join(scores, "node")


def _with_teleport_target(transitions: DataFrame, *keys: Column) -> DataFrame:
    """Add edges to the teleport node (null) for the weight each target redistributes uniformly."""
    stack_expr = F.expr(
        "stack(2, target, weight, NULL, weight * pooled_share) AS (target, weight)"
    )
    return (
        transitions.select(*keys, stack_expr)
        .groupBy(*keys, "target")
        .agg(F.sum("weight").alias("weight"))
    )
