"""Louvain community detection (Blondel, Guillaume, Lambiotte and Lefebvre, 2008).

Nodes move to the neighbouring group with the highest modularity gain; then the groups become the
nodes of a smaller graph. Updates are synchronous, so two nodes could swap groups indefinitely. To
prevent oscillation, a node can always move to a group with higher total strength, but to one with
lower total strength only in about half of the passes, and never from a singleton group. Weights
are integers and ties are broken by name, so the result is deterministic.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.operators.graph import Graph, resolve_final_groups
from spanloom.operators.layout import is_broadcastable, salted_join
from spanloom.scratch import materialize_with_sum

log = logging.getLogger(__name__)


def communities(graph: Graph, min_gain: float = 0.05) -> DataFrame:
    """Return communities in ``resolve_final_groups`` format. None spans two connected components.

    A level ends when the relative modularity gain of a pass is at most ``min_gain``, and the search
    ends when that holds for a whole level. The first pass only seeds groups, so it is not checked.
    """
    groupings, level_graph = [], graph
    while True:
        groups, modularity_before, modularity_after = _optimize_modularity(
            level_graph, min_gain
        )
        groupings.append(groups)
        log.info(
            "communities: modularity %.3f after level %d",
            modularity_after,
            len(groupings),
        )
        if not _has_improved(modularity_before, modularity_after, min_gain):
            return resolve_final_groups(groupings)
        level_graph = level_graph.collapse(groups, keep_loops=True)


def _optimize_modularity(
    graph: Graph, min_gain: float
) -> tuple[DataFrame, float, float]:
    """Run local moves from singletons; return the best grouping and modularity before and after."""
    singletons = graph.nodes().select("node", F.col("node").alias("group"), "strength")
    groups, total_strength = materialize_with_sum(singletons, "strength")
    history = []
    while len(history) < 3 or _has_improved(history[-2][0], history[-1][0], min_gain):
        pass_result = _run_local_move_pass(
            graph, groups, total_strength or 1.0, seed=len(history)
        )
        moves, modularity = materialize_with_sum(pass_result, "modularity")
        history.append((modularity, groups))
        groups = moves.drop("modularity")
    best_modularity, best_groups = max(history, key=lambda entry: entry[0])
    return best_groups, history[0][0], best_modularity


def _has_improved(before: float, after: float, min_gain: float) -> bool:
    return after - before > min_gain * abs(before)


def _run_local_move_pass(
    graph: Graph, groups: DataFrame, total_strength: float, seed: int
) -> DataFrame:
    """Return each node's next ``group`` and its contribution to the current ``modularity``.

    A group's ``mass`` is the total strength of its nodes. Each neighbouring group is a candidate
    (``offer``), scored by the node's edge weight into it minus the expected weight for that mass.
    """
    group_masses = groups.groupBy("group").agg(F.sum("strength").alias("mass"))
    members = salted_join(groups, group_masses, ["group"])
    if is_broadcastable(groups):
        # Spark cannot infer that the join preserves the row count, and would shuffle to find out.
        members = F.broadcast(members)
    is_self_loop = F.col("node") == F.col("neighbour")
    node_group_weights = (
        graph.send(members)
        .groupBy("neighbour", "group", "mass")
        .agg(F.sum("weight"), F.sum(F.when(is_self_loop, 0).otherwise(F.col("weight"))))
        .toDF("node", "offer", "offer_mass", "weight", "weight_to_others")
    )
    strength = F.col("strength")
    mass = F.col("mass")
    candidate_mass = F.col("offer_mass")
    is_current_group = F.col("offer") == F.col("group")
    has_higher_mass = (candidate_mass > mass) | (
        (candidate_mass == mass) & (F.col("offer") > F.col("group"))
    )
    allow_lower_mass = (mass > strength) & (F.xxhash64(F.lit(seed), "node") < 0)
    move_gain = F.col("weight_to_others") - strength / total_strength * candidate_mass
    scored = (
        graph.send(members, node_group_weights)
        .groupBy("node", "group", "strength", "mass")
        .agg(
            F.max(
                F.when(
                    ~is_current_group & (has_higher_mass | allow_lower_mass),
                    F.struct(move_gain.alias("worth"), "offer"),
                )
            ).alias("best"),
            F.sum(F.when(is_current_group, F.col("weight")).otherwise(0)).alias(
                "inner"
            ),
            F.sum(
                F.when(is_current_group, F.col("weight_to_others")).otherwise(0)
            ).alias("ties"),
        )
    )
    stay_gain = F.col("ties") - strength / total_strength * (mass - strength)
    new_group = F.when(F.col("best.worth") > stay_gain, F.col("best.offer"))
    # Use decimals because, unlike doubles, their sum does not depend on the order of addition.
    modularity = (
        (F.col("inner") - strength / total_strength * mass) / total_strength
    ).cast("decimal(28, 24)")
    return scored.select(
        "node",
        F.coalesce(new_group, "group").alias("group"),
        strength,
        modularity.alias("modularity"),
    )
