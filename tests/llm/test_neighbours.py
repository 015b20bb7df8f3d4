"""Tests for nearest-neighbour search, using brute-force k-NN as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spanloom.llm import neighbours
from spanloom.llm.neighbours import (
    SearchSettings,
    chi_square_quantile,
    nearest_neighbours,
)
from spanloom.llm.queries import approximate_neighbours
from tests.support import assert_same_rows, create_df, read_table

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_knn(vectors: dict[int, list[float]], k: int):
    ids = np.array(list(vectors))
    embeddings = np.array(list(vectors.values()), float)
    for query_id in ids[ids % 20 == 0]:
        scores = (embeddings * vectors[query_id]).sum(axis=1)
        top_k = [
            row for row in np.lexsort([ids, -scores])[: k + 1] if ids[row] != query_id
        ][:k]
        yield from (
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        )


def assert_good_recall(rows, vectors: dict[int, list[float]], k: int) -> None:
    expected = list(brute_force_knn(vectors, k))
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in expected)
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for query_id, _, vec_id, score in rows:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    actual_pairs = {(row.query_id, row.vec_id) for row in rows}
    assert sum((row[0], row[2]) in actual_pairs for row in expected) >= 0.95 * len(
        expected
    )


def make_manifold_vectors(n_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((n_vectors, 3)) @ rng.standard_normal((3, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(("spread", "max_sample"), [(0, 10_000), (0.5, 128)])
def test_recall_across_multiple_cells(spark, spread, max_sample):
    norms = np.random.default_rng(2).lognormal(0, spread, (3_000, 1))
    vectors = dict(enumerate((make_manifold_vectors(3_000) * norms).tolist()))
    df = create_df(spark, list(vectors.items()), SCHEMA)
    settings = SearchSettings(cell_size=500, max_sample=max_sample)
    rows = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10, settings).collect()
    assert_good_recall(rows, vectors, 10)


def test_early_termination_skips_most_leaves(monkeypatch):
    vectors = make_manifold_vectors(8_192)
    verify = neighbours._ShardIndex._verify
    query_counts = []

    def spy_verify(index, leaf, queries, active_queries, thresholds):
        query_counts.append(len(active_queries))
        return verify(index, leaf, queries, active_queries, thresholds)

    monkeypatch.setattr(neighbours._ShardIndex, "_verify", spy_verify)
    batch = pa.record_batch(
        {
            "vec_id": range(8_192),
            "floor": [-math.inf] * 8_192,
            "embedding": vectors.tolist(),
        }
    )
    directions = np.random.default_rng(0).standard_normal((33, 8))
    space = neighbours._ProjectionSpace(directions, 1.0, chi_square_quantile(0.95, 8))
    assert (
        len(neighbours._ShardIndex(space, batch, k=5, leaf_size=32).search(batch[:100]))
        == 500
    )
    assert sum(query_counts) < 0.15 * 100 * 256


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=0.002)
    assert chi_square_quantile(0.99, 5) == pytest.approx(15.086, abs=0.002)


@pytest.mark.parametrize("k", [3, 500])
def test_handles_edge_case_rows_and_ties(spark, k):
    valid = {vec_id: [0.1, 0.7, 0.3] for vec_id in range(1, 200)}
    valid |= {0: [2.0, 0, 0], -20: [-1.0, -1, -1], 201: [0.5, 0, 0]}
    invalid = [
        None,
        [],
        [0.0, 0, 0],
        [1.0, None, 1],
        [math.nan, 1, 1],
        [math.inf, 1, 1],
    ]
    rows = [
        *(valid | {201: [0.5]}).items(),
        (0, [2.0, 0, 0]),
        (0, [1.0]),
        (None, [9.0, 9, 9]),
    ]
    rows += [(1_000 + 20 * i, vector) for i, vector in enumerate(invalid)]
    df = create_df(spark, rows, SCHEMA).withColumns(
        {"score": F.lit("x"), "rank": F.lit(None)}
    )
    settings = SearchSettings(confidence=0.999_999, cell_size=64)
    result_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), k, settings)
    assert_same_rows(result_df, brute_force_knn(valid, k))


def test_empty_input_returns_no_rows(spark):
    assert (
        nearest_neighbours(
            create_df(spark, [], SCHEMA), create_df(spark, [], SCHEMA)
        ).collect()
        == []
    )


def test_query_recall_on_sample_embeddings(spark, data_dir):
    vectors = {row[0]: row[1] for row in read_table(data_dir, "embeddings")}
    assert_good_recall(approximate_neighbours(spark, data_dir).collect(), vectors, 20)
