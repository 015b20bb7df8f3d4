"""Quality classifier tests: FTRL updates against the published formulas, and held-out accuracy."""

import math
import random
import zlib

import numpy as np
import pytest

from spanloom.llm.quality_classifier import Ftrl, score_quality, train_quality_model
from spanloom.llm.queries import quality_classifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents,
    documents,
    random_prose,
    copy_with_flipped_labels,
    words,
)
from tests.support import assert_same_rows, create_df, read_table

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def test_ftrl_updates_match_scalar_reference():
    rng = np.random.default_rng(1)
    learner = Ftrl(l1=0.8, epochs=2)
    examples = [
        (rng.permutation(30)[:4], rng.random(4), int(rng.integers(2)))
        for _ in range(60)
    ]
    z, n = [0.0] * 30, [0.0] * 30

    def get_weight(i: int) -> float:
        denom = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return (
            0
            if abs(z[i]) <= learner.l1
            else (math.copysign(learner.l1, z[i]) - z[i]) / denom
        )

    for indices, values, label in examples * 2:
        predicted = 1 / (
            1 + math.exp(-sum(get_weight(i) * x for i, x in zip(indices, values)))
        )
        for i, gradient in zip(indices, (predicted - label) * values):
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / learner.alpha
            z[i], n[i] = z[i] + gradient - sigma * get_weight(i), n[i] + gradient**2
    weights = learner.fit(examples, 30)
    assert weights == pytest.approx([get_weight(i) for i in range(30)])
    assert 0 < np.count_nonzero(weights) < 30


def test_shard_averaged_model_handles_edge_case_rows(spark):
    rng = random.Random(2)

    def make_text(is_good: int, n_words: int) -> str:
        return (
            random_prose(rng, n_words)
            if is_good
            else " ".join(sorted(words(rng, n_words // 20) * 20))
        )

    texts = {doc_id: make_text(doc_id % 2, 100) for doc_id in range(260)}
    texts |= {
        260: make_text(0, 200_000),
        261: make_text(1, 200_000),
        **dict(enumerate(EDGE_CASE_TEXTS, 300)),
    }
    labels = [
        (doc_id, doc_id % 2) for doc_id in [*range(200), *range(20), 300, 301, 999]
    ]
    docs_df = make_dirty_documents(spark, texts)
    labels_df = create_df(spark, [*labels, (None, 1), (201, None)], LABEL_SCHEMA)
    scored = score_quality(
        docs_df, train_quality_model(docs_df, labels_df, shard_bytes=50_000)
    ).collect()
    assert len(scored) == docs_df.count() and all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        set(texts.values()) - {None}
    )
    held_out = [row for row in scored if row.text and 200 <= (row.doc_id or 0) < 300]
    assert all(row.predicted == row.doc_id % 2 for row in held_out)


def test_handles_empty_inputs(spark):
    model = train_quality_model(
        documents(spark, {}), create_df(spark, [], LABEL_SCHEMA)
    )
    assert score_quality(documents(spark, {}), model).collect() == []
    assert_same_rows(
        score_quality(documents(spark, {1: "a"}), model), [(1, "a", 0.5, 1)]
    )


def test_query_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    rows = {row.doc_id: row for row in quality_classifier(spark, data_dir).collect()}
    held_out = {doc_id for doc_id in rows if zlib.crc32(str(doc_id).encode()) % 5 == 0}
    assert held_out == {doc_id for doc_id, row in rows.items() if row.held_out}
    labels = [row for row in read_table(data_dir, "labels") if row[0] in held_out]
    n_correct = sum(rows[doc_id].predicted == quality for doc_id, quality, _ in labels)
    assert n_correct >= 0.97 * len(labels)
    flipped_dir = copy_with_flipped_labels(data_dir, tmp_path, held_out)
    assert_same_rows(quality_classifier(spark, flipped_dir), rows.values())
