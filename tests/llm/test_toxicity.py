"""Tests for maximal-scoring segments and toxic passage detection in held-out texts.

The "toxic" words are nonsense placeholders invented for these tests.
"""

import random
import zlib
from itertools import combinations

import numpy as np

from spanloom.llm.queries import toxic_passages
from spanloom.llm.toxicity import maximal_segments, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents,
    documents,
    random_prose,
    copy_with_flipped_labels,
)
from tests.support import assert_same_rows, create_df, read_table

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_WORDS = ["grue", "snarfle", "blörg", "quux"]


def reference_maximal_segments(scores: list[int], lo: int, hi: int) -> list[tuple]:
    spans = combinations(range(lo, hi + 1), 2)
    candidates = [
        (sum(scores[start:end]), start - end, start, end) for start, end in spans
    ]
    total, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = reference_maximal_segments(scores, lo, start)
    right = reference_maximal_segments(scores, end, hi)
    return [*left, (start, end, total), *right]


def test_maximal_segments_match_brute_force():
    rng = random.Random(1)
    for _ in range(1_500):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(25))]
        assert maximal_segments(np.array(scores)) == reference_maximal_segments(
            scores, 0, len(scores)
        )


def test_segment_scan_stays_linear_on_declining_prefix_sums():
    assert len(maximal_segments(np.tile([1, -2], 300_000))) == 300_000


def test_locates_toxic_passages_in_edge_case_rows(spark):
    rng = random.Random(2)
    texts = {doc_id: random_prose(rng, 150) for doc_id in range(300)}
    for doc_id in range(0, 300, 5):
        texts[doc_id] += " " + " ".join(rng.choices(TOXIC_WORDS, k=3))
    duplicate_text = f"{random_prose(rng, 50)} harmless {random_prose(rng, 50)} grue"
    texts |= {doc_id: f"{duplicate_text} {doc_id}" for doc_id in range(300, 400, 5)}
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in [*texts, 0, 1, 501, 502]]
    filler = [random_prose(rng, 10_000) for _ in range(3)]
    injected = ["Grue, snarfle quux", "blörg QUUX snarfled"]
    long_text = " ".join([filler[0], injected[0], filler[1], injected[1], filler[2]])
    texts |= dict(
        enumerate([*EDGE_CASE_TEXTS, "harmless", " ".join(filler), long_text], 501)
    )

    docs_df = make_dirty_documents(spark, texts)
    model = train_toxicity_model(
        docs_df, create_df(spark, [*labels, (None, 1), (7, None)], LABEL_SCHEMA)
    )
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    for row in rows:
        assert row.predicted == any(word in (row.text or "") for word in TOXIC_WORDS)
        if row.text == long_text:
            detected = [
                row.text.encode()[span.start : span.end].decode()
                for span in row.passages
            ]
            assert detected == injected


def test_handles_empty_inputs(spark):
    model = train_toxicity_model(
        documents(spark, {}), create_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, {}), model).collect() == []
    row = score_toxicity(documents(spark, {1: "grue"}), model).first()
    assert (row.n_tokens, row.passages, row.predicted) == (1, [], 0)


def test_query_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    large_dir = data_dir.replace("sf0.01", "sf0.1")
    rows = {
        row.doc_id: row
        for row in toxic_passages(spark, large_dir).drop("passages").collect()
    }
    held_out = {doc_id for doc_id in rows if zlib.crc32(str(doc_id).encode()) % 4 == 2}
    assert held_out == {doc_id for doc_id, row in rows.items() if row.held_out}
    labels = {
        row[0]: row[2] for row in read_table(large_dir, "labels") if row[0] in held_out
    }
    n_errors = sum(rows[doc_id].predicted != toxic for doc_id, toxic in labels.items())
    assert n_errors <= 0.1 * sum(labels.values())
    flipped_dir = copy_with_flipped_labels(large_dir, tmp_path, held_out)
    assert_same_rows(toxic_passages(spark, flipped_dir).drop("passages"), rows.values())
