"""Test graph algorithms on topologies that can occur in the gene network."""

from itertools import combinations

from spanloom.operators.communities import communities
from spanloom.operators.graph import (
    Graph,
    connected_components,
    compute_hop_distances,
    page_rank,
)
from spanloom.plans.network import gene_communities
from tests.plain import graphs
from tests.plain.queries import build_gene_graph
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, create_df


def make_graph(spark, edges) -> Graph:
    return Graph.from_edges(
        create_df(spark, edges, "a STRING, b STRING, weight BIGINT")
    )


def test_connected_components_on_long_path(spark):
    edges = [(f"p{n}", f"p{n + 1}", 1) for n in range(150)] + [("𝛾", "￠", 1)]
    expected = graphs.component_rows(graphs.build_adjacency(edges))
    assert_same_rows(connected_components(make_graph(spark, edges)), expected)


def test_page_rank_and_hop_distances_with_salted_hub(spark, as_on_a_cluster):
    edges = [("hub", f"n{n}", 1 + n % 3) for n in range(12_000)] + [
        ("n1", "far", 1),
        ("x", "y", 2),
    ]
    graph = make_graph(spark, edges)
    adjacency = graphs.build_adjacency(edges)
    assert_same_rows(page_rank(graph, 3, 0.85), graphs.page_rank_rows(adjacency, 3))
    assert_same_rows(
        compute_hop_distances(graph, ["n7", "absent"]),
        graphs.hop_rows(adjacency, ["n7"]),
    )


def test_detects_sparsely_connected_cliques_as_communities(spark):
    cliques = [[f"{prefix}{n}" for n in range(5)] for prefix in "abcd"] + [["y0", "y1"]]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges += [("a1", "b2", 1), ("b1", "c2", 1), ("c1", "d2", 1)]
    expected = [(node, clique[0], len(clique)) for clique in cliques for node in clique]
    assert_same_rows(communities(make_graph(spark, edges)), expected)


def test_gene_communities_have_high_modularity_and_are_deterministic(
    spark, folder, data_dir, settings
):
    rows = gene_communities(spark, folder).collect()
    graph = build_gene_graph(folder)
    community_by_gene = {row.gene_id: row.community_id for row in rows}
    component_by_gene = {
        node: component_id for node, component_id, _ in graphs.component_rows(graph)
    }
    assert sorted(row.gene_id for row in rows) == sorted(graph)
    for row in rows:
        members = [
            node
            for node, community_id in community_by_gene.items()
            if community_id == row.community_id
        ]
        assert (row.community_id, row.n_genes) == (min(members), len(members))
        assert component_by_gene[row.gene_id] == component_by_gene[row.community_id]
    if folder == data_dir:
        assert graphs.modularity(graph, community_by_gene) > 0.6

    settings(CLUSTER_LIKE_CONF)
    assert_same_rows(gene_communities(spark, folder), rows)
