"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from spanloom.llm import documents as document_tables
from spanloom.llm.components import link_components
from spanloom.llm.count_tree import Boxes, CountTree
from spanloom.llm.jaccard_join import JaccardJoin
from spanloom.llm.queries import ngram_jaccard_join
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents,
    documents,
    read_sample_texts,
    split_words,
    words,
)
from tests.support import assert_same_rows, create_df


def build_shingle_sets(
    texts: dict[int, str | None], n_words: int
) -> dict[int, frozenset]:
    def extract_shingles(text: str | None) -> frozenset:
        tokens = split_words((text or "").encode().lower().decode())
        starts = range(max(len(tokens) - n_words + 1, bool(tokens)))
        return frozenset(" ".join(tokens[start : start + n_words]) for start in starts)

    return {doc_id: extract_shingles(text) for doc_id, text in texts.items()}


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple[int, int, float]]:
    return [
        (id_a, id_b, len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(sorted(shingle_sets.items()), 2)
        if a and b and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def find_component_ids(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        edge[:2] for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def expected_component_rows(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple]:
    component_ids = find_component_ids(
        shingle_sets, brute_force_similar_pairs(shingle_sets, threshold_pct)
    )
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for word in words(rng, n_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def make_edge_case_corpus() -> dict[int, str | None]:
    """Build star and chain graphs of near-duplicates above, below and exactly at the thresholds."""
    rng = random.Random(3)
    hub = words(rng, 140)
    passage = words(rng, 60)
    long_text = words(rng, 60_000)
    chain = []
    for _ in range(40):
        chain.append(
            apply_random_edits(
                rng, chain[-1] if chain else words(rng, 120), rng.randint(1, 3)
            )
        )
    unique_tokens = [f"n{i}" for i in range(30)]
    token_lists = [
        *(apply_random_edits(rng, hub, rng.randrange(5)) for _ in range(120)),
        *(passage + words(rng, rng.randrange(25)) for _ in range(40)),
        *(words(rng, rng.randrange(1, 40), n_kinds=2) for _ in range(60)),
        *(unique_tokens[:length] for length in (11, 12, 20, 24, 29)),
        *(*chain, long_text, apply_random_edits(rng, long_text, 300)),
    ]
    texts = [
        *map(" ".join, token_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two\tWORDS",
        "two words\n",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return {i * 10 - 50: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(("n_words", "percent"), [(3, 90), (5, 80)])
def test_components_and_links_match_brute_force_on_edge_cases(
    spark, as_on_a_cluster, n_words, percent
):
    texts = make_edge_case_corpus()
    shingle_sets = build_shingle_sets(texts, n_words)
    join = JaccardJoin(
        make_dirty_documents(spark, texts),
        n_words,
        percent / 100,
        n_groups=32,
        tile_size=20,
    )
    assert_same_rows(join.components(), expected_component_rows(shingle_sets, percent))

    min_ids = {
        shingle_sets[doc_id]: doc_id
        for doc_id in sorted(shingle_sets, reverse=True)
        if shingle_sets[doc_id]
    }
    members = [
        (doc_id, len(shingles), min_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]
    assert_same_rows(join.membership(), members)
    assert_same_rows(
        join.links(),
        brute_force_similar_pairs(
            {min_ids[shingles]: shingles for shingles in min_ids}, percent
        ),
    )


def test_keeps_one_document_per_component_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(document_tables, "BROADCAST_BYTES", 0)
    texts = make_edge_case_corpus()
    canonical_ids = {
        row[2] for row in expected_component_rows(build_shingle_sets(texts, 5), 80)
    }
    deduplicated = JaccardJoin(documents(spark, texts)).without_near_duplicates()
    assert_same_rows(
        deduplicated, [(doc_id, texts[doc_id]) for doc_id in canonical_ids]
    )


def test_empty_input(spark):
    assert JaccardJoin(documents(spark, {})).without_near_duplicates().collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, data_dir):
    expected = expected_component_rows(
        build_shingle_sets(read_sample_texts(data_dir), 3), 90
    )
    assert_same_rows(ngram_jaccard_join(spark, data_dir), expected)


def test_count_tree_returns_exactly_the_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(0)
    counts = rng.poisson(9, (30, 6))[rng.integers(30, size=700)] + rng.poisson(
        0.4, (700, 6)
    )
    sizes = counts.sum(axis=1)
    classes = rng.integers(5, size=700)
    points = Boxes(counts, sizes, sizes, classes, classes)
    max_overlap = np.minimum(counts[:, None], counts).sum(axis=2)
    is_candidate = (10 * max_overlap >= 9 * (sizes[:, None] + sizes - max_overlap)) & (
        classes[:, None] != classes
    )
    pair_batches = CountTree(points).search(points, Fraction(9, 10))
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == list(
        zip(*np.nonzero(is_candidate))
    )


@pytest.mark.parametrize("links_per_task", [100, 1_000])
def test_connected_components_with_single_and_multiple_tasks(spark, links_per_task):
    rng = random.Random(8)
    nodes = rng.sample(range(10_000), 300)
    edges = [edge for edge in zip(nodes, nodes[1:]) if rng.random() < 0.95]
    components = link_components(
        create_df(spark, edges, "a BIGINT, b BIGINT"), links_per_task
    )
    assert_same_rows(components, find_component_ids(sum(edges, ()), edges).items())
