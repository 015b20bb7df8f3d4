"""Tests comparing quality counts with plain Python and the CRF with brute-force enumeration."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from spanloom.llm.chain_crf import ChainCrf, fit_chain_crf
from spanloom.llm.quality_rules import (
    apply_quality_rules,
    train_line_model,
    weak_line_labels,
)
from spanloom.llm.queries import quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents,
    documents,
    random_prose,
    read_sample_texts,
    split_words,
    words,
)
from tests.support import assert_same_rows, create_df, read_table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 50 or 2 * len(repeated) > len(tokens),
    )


def test_crf_decoding_and_expectations_match_brute_force():
    rng = np.random.default_rng(3)
    model = ChainCrf(rng.standard_normal(9), rng.standard_normal((2, 2)))
    offsets = np.cumsum([0, 1, 2, 7, 5, 8, 8])
    features = rng.integers(9, size=(offsets[-1], 2))
    best_labels = []
    marginals = []
    transitions = np.zeros((2, 2))
    for start, end in pairwise(offsets):
        paths = np.array(list(product([0, 1], repeat=end - start)))
        scores = paths @ model.weights[features[start:end]].sum(axis=1)
        scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        probabilities = np.exp(scores) / np.exp(scores).sum()
        best_labels += paths[scores.argmax()].tolist()
        marginals += (probabilities @ paths).tolist()
        np.add.at(transitions, (paths[:, :-1], paths[:, 1:]), probabilities[:, None])
    assert model.decode(features, offsets).tolist() == best_labels
    expected = pytest.approx(marginals), pytest.approx(transitions)
    assert model.expectations(features, offsets) == expected


def test_crf_fit_converges_to_regularized_optimum():
    rng = np.random.default_rng(4)
    features = rng.integers(4, size=(3_000, 2)) + [0, 4]
    offsets = np.arange(0, 3_001, 10)
    labels = ((features[:, 0] > 0) ^ (rng.random(3_000) < 0.02)).astype(int)
    model = fit_chain_crf(features, labels, offsets, n_features=8, l2=0.5)
    residuals = np.repeat(labels - model.expectations(features, offsets)[0], 2)
    assert np.bincount(features.ravel(), residuals) == pytest.approx(
        0.5 * model.weights, abs=0.2
    )


def make_synthetic_page(
    rng: random.Random, n_paragraphs: int, n_menus: int
) -> tuple[str, list[bool]]:
    """Build a labelled page of prose and menu blocks. One-word lines need context to classify."""
    blocks = rng.sample(
        [True] * n_paragraphs + [False] * n_menus, n_paragraphs + n_menus
    )
    lines = []
    for is_content in blocks:
        context = [
            random_prose(rng, 30) + "." if is_content else " | ".join(words(rng, 25))
            for _ in "ab"
        ]
        lines += [context[0], random_prose(rng, 1), context[1]]
    return "\n".join(lines), [is_content for is_content in blocks for _ in range(3)]


def test_classifies_held_out_lines_by_features_and_context(spark):
    rng = random.Random(7)
    examples = [
        make_synthetic_page(rng, rng.randint(1, 30), rng.randint(1, 30))
        for _ in range(30)
    ]
    examples += [(None, [True]), ("a\nb", [True]), ("a", [None]), ("a", None)]
    model = train_line_model(
        create_df(spark, examples, "text STRING, is_content ARRAY<BOOLEAN>")
    )
    texts, labels = zip(
        make_synthetic_page(rng, 4, 1),
        make_synthetic_page(rng, 1, 4),
        make_synthetic_page(rng, 3, 0),
    )
    result_df = apply_quality_rules(documents(spark, dict(enumerate(texts))), model)
    expected = zip(range(3), labels, [True, False, True])
    assert_same_rows(result_df.select("doc_id", "is_content", "kept"), expected)


def test_handles_edge_case_rows_with_empty_training_set(spark):
    rng = random.Random(8)
    distinct = [f"n{i}" for i in range(50)]
    boundary_cases = [
        distinct,
        distinct[1:],
        distinct[:25] + ["a"] * 25,
        distinct[:25] + ["a"] * 26,
    ]
    texts = [
        "".join(rng.choices("ab é#<\n\n \t\r", k=rng.randrange(400)))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "\n".join(words(rng, 200_000, 40)),
    ]
    empty_docs_df = documents(spark, {})
    empty_labels_df = create_df(spark, [], "doc_id BIGINT, quality INT")
    model = train_line_model(weak_line_labels(empty_docs_df, empty_labels_df))
    docs_df = make_dirty_documents(spark, dict(enumerate(texts)))
    expected = [reference_counts(text) for (text,) in docs_df.select("text").collect()]
    result_df = apply_quality_rules(docs_df, model).select(*COUNT_COLUMNS, "kept")
    assert_same_rows(result_df, [(*counts, not counts[-1]) for counts in expected])
    assert apply_quality_rules(empty_docs_df, model).collect() == []


def test_query_counts_and_accuracy_on_sample_corpus(spark, data_dir):
    rows = {row.doc_id: row for row in quality_rules(spark, data_dir).collect()}
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text in read_sample_texts(data_dir).items()
    ]
    assert_same_rows([row[:7] for row in rows.values()], expected)
    labels = [
        row for row in read_table(data_dir, "labels") if not rows[row[0]].base_failed
    ]
    assert sum(
        rows[doc_id].kept == quality for doc_id, quality, _ in labels
    ) >= 0.98 * len(labels)
