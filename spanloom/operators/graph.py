"""Weighted undirected graphs as DataFrames: reachability, connected components and centrality.

Iterative algorithms checkpoint their state to shared scratch storage, so only a few steps are
recomputed after an executor is lost.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.operators.layout import is_broadcastable, find_hot_keys, salted_join
from spanloom.operators.operands import union_by_name
from spanloom.scratch import materialize, materialize_with_count

STEPS_PER_CHECKPOINT = 5


def symmetrize_pairs(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Emit each row twice in one pass: unchanged, and with ``first`` and ``second`` swapped."""
    swapped = F.struct(F.col(second).alias(first), F.col(first).alias(second))
    other_columns = [name for name in pairs.columns if name not in (first, second)]
    return pairs.select(
        F.inline(F.array(F.struct(first, second), swapped)), *other_columns
    )


@dataclass(frozen=True)
class Graph:
    """A weighted undirected graph.

    ``arcs`` has ``node``, ``neighbour`` and ``weight`` columns, with each edge in both directions.
    """

    arcs: DataFrame

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph from one row per edge: two node columns followed by a weight."""
        arcs = symmetrize_pairs(
            edges.toDF("node", "neighbour", "weight"), "node", "neighbour"
        )
        return cls(materialize(arcs))

    def nodes(self) -> DataFrame:
        """Return each ``node`` with its ``degree`` and its total edge weight as ``strength``."""
        return self.arcs.groupBy("node").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        )

    def send(self, state: DataFrame, arcs: DataFrame | None = None) -> DataFrame:
        """Join ``state`` (one row per ``node``) to each node's arcs, salting high-degree nodes."""
        arcs = self.arcs if arcs is None else arcs
        if self._hubs is None:
            return arcs.join(state, "node")
        return salted_join(arcs, state, ["node"], hot=self._hubs)

    def reached_from(self, nodes: DataFrame) -> DataFrame:
        """Return each ``node`` adjacent to any of ``nodes``, with the smallest one as ``via``."""
        return (
            self.send(nodes).groupBy("neighbour").agg(F.min("node")).toDF("node", "via")
        )

    def collapse(self, groups: DataFrame, keep_loops: bool) -> "Graph":
        """Contract each ``group`` into a single node, summing the weights of parallel edges."""

        def relabel_and_reverse(arcs: DataFrame) -> DataFrame:
            labelled = self.send(groups.select("node", "group"), arcs)
            return labelled.select("neighbour", "group", "weight").toDF(
                "node", "neighbour", "weight"
            )

        arcs = relabel_and_reverse(relabel_and_reverse(self.arcs))
        if not keep_loops:
            arcs = arcs.filter(F.col("node") != F.col("neighbour"))
        merged = arcs.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
        return Graph(materialize(merged))

    @cached_property
    def _hubs(self) -> DataFrame | None:
        """The hot keys of ``arcs``, cached across steps, or None if no salting is needed."""
        if is_broadcastable(self.arcs):
            return None
        hubs, n_hubs = materialize_with_count(find_hot_keys(self.arcs, ["node"]))
        return hubs if n_hubs else None


@dataclass(frozen=True)
class Cliques:
    """A graph stored as ``(clique, node)`` membership rows, to avoid enumerating its edges."""

    members: DataFrame

    @classmethod
    def from_members(cls, members: DataFrame) -> "Cliques":
        """Build a graph from distinct membership rows, dropping single-node cliques."""
        sizes = members.groupBy("clique").count().filter(F.col("count") > 1)
        return cls(materialize(salted_join(members, sizes, ["clique"], "left_semi")))

    def nodes(self) -> DataFrame:
        """Return the distinct ``node`` values."""
        return self.members.select("node").distinct()

    def reached_from(self, nodes: DataFrame) -> DataFrame:
        """Return each ``node`` in a clique with any of ``nodes``, with the smallest as ``via``."""
        source_members = salted_join(self.members, nodes, ["node"], "left_semi")
        cliques = source_members.groupBy("clique").agg(F.min("node").alias("via"))
        reached_members = salted_join(self.members, cliques, ["clique"])
        return reached_members.groupBy("node").agg(F.min("via").alias("via"))


def resolve_final_groups(groupings: Sequence[DataFrame]) -> DataFrame:
    """Map each ``node`` through successive groupings to its final group.

    Each ``group`` is labelled with its smallest node and returned with its ``size``.
    """
    resolved = groupings[-1].select("node", "group")
    for grouping in reversed(groupings[:-1]):
        joined = salted_join(
            grouping, resolved.toDF("group", "onward"), ["group"], "left"
        )
        resolved = materialize(
            joined.select("node", F.coalesce("onward", "group").alias("group"))
        )
    group_stats = resolved.groupBy("group").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return (
        salted_join(resolved, group_stats, ["group"])
        .drop("group")
        .toDF("node", "group", "size")
    )


def connected_components(graph: Graph) -> DataFrame:
    """Compute the connected components, in the format returned by ``resolve_final_groups``.

    Each node is assigned to the node with the smallest hash in its neighbourhood, and the groups
    are contracted into a smaller graph. This takes a logarithmic number of steps regardless of
    path length (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    The number of hops per step increases as the graph shrinks and each hop gets cheaper.
    """
    groupings, remaining = [], graph
    for step in count():
        groups = materialize(
            _group_by_min_hash_neighbour(
                remaining, min(2 + step, STEPS_PER_CHECKPOINT), seed=step
            )
        )
        groupings.append(groups)
        remaining = remaining.collapse(groups, keep_loops=False)
        if remaining.arcs.isEmpty():
            return resolve_final_groups(groupings)


def _group_by_min_hash_neighbour(graph: Graph, hops: int, seed: int) -> DataFrame:
    def select_min_hash_group(messages: DataFrame) -> DataFrame:
        sort_key = F.struct(F.xxhash64(F.lit(seed), "group"), "group")
        candidates = messages.select(
            F.explode(F.array("node", "neighbour")).alias("node"), "group"
        )
        return candidates.groupBy("node").agg(F.min(sort_key)["group"].alias("group"))

    groups = select_min_hash_group(graph.arcs.withColumn("group", F.col("node")))
    for _ in range(hops - 1):
        groups = select_min_hash_group(graph.send(groups))
    return groups


def compute_hop_distances(graph: Graph | Cliques, sources: Sequence[str]) -> DataFrame:
    """Compute the ``hops`` from the nearest source to each ``node`` by breadth-first search.

    ``via`` is the smallest predecessor on a shortest path. In an undirected graph, any visited
    neighbour of the frontier is in the current or previous level, so each step anti-joins only
    those two levels instead of all visited nodes.
    """
    nodes = graph.nodes().select("node")
    frontier = materialize(
        nodes.filter(F.col("node").isin(list(sources))).select(
            "node",
            F.lit(None).cast("string").alias("via"),
            F.lit(0).cast("bigint").alias("hops"),
        )
    )
    levels = [frontier]
    while not frontier.isEmpty():
        frontier = materialize(
            graph.reached_from(frontier.select("node"))
            .join(union_by_name(levels[-2:]), "node", "left_anti")
            .withColumn("hops", F.lit(len(levels)).cast("bigint"))
        )
        levels.append(frontier)
    return nodes.join(union_by_name(levels), "node", "left").select(
        "node", "hops", "via"
    )


def page_rank(graph: Graph, iterations: int, damping: float) -> DataFrame:
    """Run weighted PageRank for fixed iterations, returning ``node``, ``degree`` and ``score``."""
    nodes, n_nodes = materialize_with_count(graph.nodes())
    transition_prob = (F.col("weight") / F.col("strength")).alias("share")
    transitions = materialize(
        graph.send(nodes).select("node", "neighbour", transition_prob)
    )
    uniform_score = 1 / max(n_nodes, 1)
    scores = nodes.select("node", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        score = (1 - damping) * uniform_score + damping * F.sum(
            F.col("score") * F.col("share")
        )
        scores = (
            graph.send(scores, transitions)
            .groupBy("neighbour")
            .agg(score)
            .toDF("node", "score")
        )
        if iteration % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node").select("node", "degree", "score")
