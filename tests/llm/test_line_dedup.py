"""Test line deduplication against a reference implementation that tracks every line n-gram."""

import random

import pytest

from spanloom.llm import documents as document_tables
from spanloom.llm.line_dedup import delete_repeated_lines, compute_fingerprints
from spanloom.llm.queries import line_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents,
    documents,
    read_sample_texts,
    words,
)
from tests.support import assert_same_rows


def reference_line_dedup(texts: dict[int, str | None], *ngram_sizes: int):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        lines, deleted = text.split("\n") if text else [], set()
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        for size in ngram_sizes:
            for start in range(len(non_blank) - size + 1):
                indices, ngram = zip(*non_blank[start : start + size])
                if ngram in seen:
                    deleted.update(range(indices[0], indices[-1] + 1))
                seen.add(ngram)
        retained_lines = [line for i, line in enumerate(lines) if i not in deleted]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(deleted)


def make_edge_case_corpus() -> dict[int, str | None]:
    rng = random.Random(9)
    line_pool = ["a", "b", "c", " c\r", "é", "", " "]
    long_doc_lines = words(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=rng.randrange(25))) for _ in range(60)),
        *(
            "\n".join([*words(rng, 3), *"all rights are quite reserved".split()])
            for _ in range(30)
        ),
        "\n".join(long_doc_lines + long_doc_lines[100:200]),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -3))


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(1, 1), (3, 2), (5, 2)])
def test_deduplicates_edge_cases_without_broadcast(
    spark, as_on_a_cluster, monkeypatch, min_lines, gram_lines
):
    monkeypatch.setattr(document_tables, "BROADCAST_BYTES", 0)
    texts = make_edge_case_corpus()
    deduplicated = delete_repeated_lines(
        make_dirty_documents(spark, texts), min_lines, gram_lines
    )
    result = deduplicated.select("doc_id", "text", "n_lines", "n_deleted_lines")
    assert_same_rows(result, reference_line_dedup(texts, min_lines))


def test_removes_short_repeats_in_edge_cases_without_broadcast(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(document_tables, "BROADCAST_BYTES", 0)
    texts = make_edge_case_corpus()
    deduplicated = delete_repeated_lines(
        make_dirty_documents(spark, texts), short_repeats=True
    )
    result = deduplicated.select("doc_id", "text", "n_lines", "n_deleted_lines")
    assert_same_rows(result, reference_line_dedup(texts, 1, 3))


def test_query_removes_repeats_of_any_length(spark, tmp_path):
    # Synthetic (input text, expected output) pairs.
    cases = [
        ("a\nb\nc\nfooter", "a\nb\nc\nfooter"),
        ("one\n footer\r\ntwo", "one\ntwo"),
        ("three\na\nb\nfour", "three\nfour"),
        ("footer", ""),
        ("five\n\nsix\nfive", "five\n\nsix"),
        ("seven\na\n\nb\n\nc\neight", "seven\neight"),
    ]
    texts, expected = zip(*cases)
    documents(spark, dict(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        line_dedup(spark, str(tmp_path)).select("doc_id", "text"), enumerate(expected)
    )


def test_winnowing_selects_about_two_fingerprints_per_window(spark):
    text = "\n".join(words(random.Random(1), 5_000))
    fingerprints = compute_fingerprints(
        documents(spark, {1: text}), min_lines=10, gram_lines=2
    )
    assert 900 < fingerprints.count() < 1_100


def test_empty_input(spark):
    assert delete_repeated_lines(documents(spark, {})).collect() == []


def test_query_matches_reference_on_sample_corpus(spark, data_dir):
    result = line_dedup(spark, data_dir).drop("deleted_runs")
    assert_same_rows(result, reference_line_dedup(read_sample_texts(data_dir), 1, 3))
