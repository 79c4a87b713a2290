"""Probability that a lead converts to an appraisal order, given its AE's latest action.

Each AE is modeled as a separate Markov chain. States are event names, and transitions are those
observed on the AE's leads up to the first order (a win). A lead with no further events is lost.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import day_and_minute_buckets
from floorboard.functions.events import ORDER_EVENTS, has_event_name
from floorboard.operators.graph import propagate
from floorboard.operators.groups import (
    transform_by_group_size,
    with_preceding_aggregates,
)
from floorboard.operators.joins import (
    null_safe_join,
    semi_join,
    anti_join,
    union_by_name,
)
from floorboard.sources.scratch import materialize
from floorboard.sources.tables import Sources

# A chain with up to this many states and distinct transitions is solved within a single row.
MAX_SMALL_CHAIN_SIZE = 2_000

_IDS_PER_CHUNK = 10_000
_PATH_KEYS = ["lead_id", "employee_code"]
_STATE_KEYS = ["employee_code", "event_name"]


def _with_path_history(events: DataFrame, split: bool) -> DataFrame:
    timestamp_id_bucket = F.expr(
        f"struct(event_dtm, event_id DIV {_IDS_PER_CHUNK} AS ids)"
    )
    return with_preceding_aggregates(
        events.distinct(),
        _PATH_KEYS,
        ["event_dtm", "event_id"],
        [*day_and_minute_buckets("event_dtm"), timestamp_id_bucket],
        split,
        previous=(F.max, F.struct("event_dtm", "event_id", "event_name")),
        already_won=(F.max, has_event_name(*ORDER_EVENTS)),
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Count each AE's transitions from the ``previous`` state to ``event_name``.

    A null ``previous`` marks the start of a path, and a null ``event_name`` is the won state.
    """
    valid_events = events.select(
        *_PATH_KEYS, "event_dtm", "event_id", "event_name"
    ).dropna()
    return (
        transform_by_group_size(valid_events, _PATH_KEYS, _with_path_history)
        .filter("already_won IS NOT TRUE")
        .groupBy(
            "employee_code",
            F.expr("previous.event_name AS previous"),
            F.when(~has_event_name(*ORDER_EVENTS), F.col("event_name")).alias(
                "event_name"
            ),
        )
        .agg(F.expr("count(*) AS times"))
    )


def _aggregate_states(transitions: DataFrame) -> DataFrame:
    """Count visits per state. Each has exactly one transition: to a next event, won or lost."""
    visited = transitions.filter("event_name IS NOT NULL")
    return visited.groupBy(*_STATE_KEYS).agg(F.expr("sum(times) AS moves"))


def _select_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.filter("previous IS NOT NULL").selectExpr(
        "employee_code", "previous AS event_name", "event_name AS next", "times"
    )


def _solve_with_maps(transitions: DataFrame, horizon: int) -> DataFrame:
    """Collect each small chain into a map and iterate on it, avoiding a shuffle per iteration."""
    outgoing = (
        _select_transitions(transitions)
        .groupBy(*_STATE_KEYS)
        .agg(F.expr("collect_list(struct(next, times)) AS exits"))
    )
    state_entry = "struct(event_name, struct(moves, coalesce(exits, array()) AS exits))"
    chains = (
        _aggregate_states(transitions)
        .join(outgoing, _STATE_KEYS, "left")
        .groupBy("employee_code")
        .agg(F.expr(f"map_from_entries(collect_list({state_entry})) AS chain"))
    )

    def update_probabilities(probabilities: Column, _: Column) -> Column:
        def add_transition(acc: Column, transition: Column) -> Column:
            probability = F.when(transition["next"].isNull(), 1.0).otherwise(
                probabilities[transition["next"]]
            )
            return acc + transition["times"] * probability

        return F.transform_values(
            "chain",
            lambda _, state: F.aggregate(state["exits"], F.lit(0.0), add_transition)
            / state["moves"],
        )

    initial_probabilities = F.transform_values("chain", lambda _, __: F.lit(0.0))
    probabilities = F.aggregate(
        F.array_repeat(F.lit(0), horizon), initial_probabilities, update_probabilities
    )
    return chains.select(
        "*", F.explode(probabilities).alias("event_name", "win_chance")
    ).selectExpr(*_STATE_KEYS, "chain[event_name].moves AS moves", "win_chance")


def _solve_with_joins(transitions: DataFrame, horizon: int) -> DataFrame:
    """Propagate win probabilities backwards along the transitions, with one join per iteration."""

    def node_sql(state_expr: str) -> str:
        return (
            f"named_struct('employee_code', employee_code, 'event_name', {state_expr})"
        )

    states = _aggregate_states(transitions)
    won_nodes = states.selectExpr(
        f"{node_sql('CAST(NULL AS STRING)')} AS node", "1D AS value"
    ).distinct()
    reverse_edges = null_safe_join(
        _select_transitions(transitions), states, _STATE_KEYS
    ).selectExpr(
        f"{node_sql('next')} AS source",
        f"{node_sql('event_name')} AS target",
        "times / moves AS weight",
    )
    self_loops = won_nodes.selectExpr(
        "node AS source", "node AS target", "value AS weight"
    )
    probabilities = propagate(
        union_by_name(reverse_edges, self_loops), won_nodes, horizon
    ).select("node.*", "value")
    return states.join(probabilities, _STATE_KEYS, "left").selectExpr(
        *_STATE_KEYS, "moves", "coalesce(value, 0D) AS win_chance"
    )


def lead_stage_outlook(
    events: DataFrame, horizon: int, small_chain: int = MAX_SMALL_CHAIN_SIZE
) -> DataFrame:
    """Return the probability of winning within ``horizon`` transitions, per AE and event name.

    With the usual ten event names every chain is small. If free text ends up in the names, chains
    too large for a single row are solved with distributed joins, which give the same result.
    """
    transitions = materialize(count_transitions(events), "lead-paths")
    large_chains = (
        transitions.groupBy("employee_code")
        .count()
        .filter(F.col("count") > small_chain)
    )
    if large_chains.isEmpty():
        return _solve_with_maps(transitions, horizon)
    return union_by_name(
        _solve_with_maps(
            anti_join(transitions, large_chains, ["employee_code"]), horizon
        ),
        _solve_with_joins(
            semi_join(transitions, large_chains, ["employee_code"]), horizon
        ),
    )


def run_lead_stage_outlook(
    spark: SparkSession, data_dir: str, horizon: int = 20
) -> DataFrame:
    """Estimate each AE's probability of an appraisal order after each type of lead event."""
    return lead_stage_outlook(Sources(spark, data_dir).events, horizon)
