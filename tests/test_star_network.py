"""Tests for the star-topology gene network, which avoids generating all gene pairs."""

from spanloom.plans.network import build_star_network
from tests.support import create_df

SCHEMA = "doc_id STRING, sentence_start BIGINT, sentence_end BIGINT, identifier STRING"


def test_edge_count_is_linear_and_pair_weights_are_preserved(spark, as_on_a_cluster):
    genes = [("list", 0, 9, f"g{n}") for n in range(2_000)]
    pairs = [(f"d{n}", 0, 9, gene) for n in range(20) for gene in "ab"]
    arcs = build_star_network(
        create_df(spark, [*genes, *pairs, ("one", 0, 9, "c")], SCHEMA)
    ).arcs
    weights = {(src, dst): weight for src, dst, weight in arcs.collect()}
    assert weights.pop(("a", "b")) == weights.pop(("b", "a")) == 20
    assert len(weights) == 2 * 1_999 and set(dict(weights.keys())) == {
        row[3] for row in genes
    }
