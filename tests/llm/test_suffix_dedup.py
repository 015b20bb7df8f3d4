"""Tests for substring deduplication, using brute-force sliding-window counts as the reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from spanloom.llm import documents as document_tables
from spanloom.llm import suffix_dedup, suffix_index
from spanloom.llm.queries import suffix_array_dedup
from spanloom.llm.suffix_dedup import remove_repeated_strings
from spanloom.llm.suffix_index import IndexFamily
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents,
    documents,
    random_prose,
    read_sample_texts,
)
from tests.support import assert_same_rows


def reference_suffix_dedup(texts: dict[int, str | None], min_bytes: int):
    """Yield each document's id, UTF-8 bytes, removed spans and retained segments."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(data: bytes):
        return (
            hash(data[pos : pos + min_bytes])
            for pos in range(len(data) - min_bytes + 1)
        )

    counts = Counter(
        window_hash for data in encoded.values() for window_hash in hash_windows(data)
    )
    for doc_id, data in encoded.items():
        mask = bytearray(b"k" * len(data))
        for pos, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                mask[pos : pos + min_bytes] = b"r" * min_bytes
        kept_parts = [data[slice(*run.span())] for run in re.finditer(b"k+", mask)]
        yield doc_id, data, [run.span() for run in re.finditer(b"r+", mask)], kept_parts


def make_edge_case_corpus(min_bytes: int) -> dict[int, str | None]:
    rng = random.Random(min_bytes)
    passage = random_prose(rng, 90)
    long_text = random_prose(rng, 30_000)
    min_match = "".join(rng.choices("ABCDEFGH", k=min_bytes))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_prose(rng, 20)} {passage} {random_prose(rng, 20)}"
            for _ in range(40)
        ),
        *(f"<{min_match}>", f"[{min_match}]", f"({min_match[1:]})"),
        *(min_match[: min_bytes // 2], min_match[min_bytes // 2 :]),
        *(f"é{min_match.lower()}𝛾", f"ĩ{min_match.lower()}𝛿"),
        *(
            "a" * 3_000,
            "b" * min_bytes,
            "c" * (min_bytes + 1),
            "\x00" * 500,
            "de " * 400,
        ),
        *("".join(rng.choices("xy", k=600)) for _ in range(5)),
        *[random_prose(rng, 200)] * 3,
        *(long_text, long_text[70_000:71_000]),
    ]
    return dict(enumerate(texts, -5))


@pytest.mark.parametrize("min_bytes", [9, 20, 200])
def test_handles_edge_case_rows_across_shards_and_batches(
    spark, as_on_a_cluster, min_bytes
):
    texts = make_edge_case_corpus(min_bytes)
    deduped_df = remove_repeated_strings(
        make_dirty_documents(spark, texts),
        min_bytes,
        segments_per_shard=2_000,
        suffixes_per_batch=150,
    )
    expected = [
        (
            doc_id,
            len(data),
            sum(end - start for start, end in spans),
            spans,
            b"".join(kept_parts),
        )
        + (
            texts[doc_id]
            and "".join(part.decode(errors="ignore") for part in kept_parts),
        )
        for doc_id, data, spans, kept_parts in reference_suffix_dedup(texts, min_bytes)
    ]
    columns = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes", "text")
    assert_same_rows(deduped_df.select(*columns).collect(), expected)


def test_passage_in_every_document_does_not_skew_shards(
    spark, as_on_a_cluster, monkeypatch
):
    def spy_in_shards(segments, segments_per_shard):
        anchor_counts.extend(
            row[1] for row in segments.groupBy("anchor").count().collect()
        )
        return original_in_shards(segments, 10_000)

    rng = random.Random(3)
    anchor_counts = []
    original_in_shards = suffix_dedup._in_shards
    passage = random_prose(rng, 30)
    texts = {
        doc_id: f"{random_prose(rng, 10)} {passage} {random_prose(rng, 10)}"
        for doc_id in range(600)
    }
    monkeypatch.setattr(suffix_dedup, "_in_shards", spy_in_shards)
    deduped_df = remove_repeated_strings(
        documents(spark, texts), 60, segments_per_shard=200
    )
    expected = [
        (doc_id, spans) for doc_id, _, spans, _ in reference_suffix_dedup(texts, 60)
    ]
    assert_same_rows(deduped_df.select("doc_id", "removed_spans").collect(), expected)
    assert max(anchor_counts) <= 50 and sum(anchor_counts) > 3_000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, {})).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [document_tables.BROADCAST_BYTES, 0])
def test_query_matches_reference_on_sample_corpus(
    spark, data_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(document_tables, "BROADCAST_BYTES", broadcast_bytes)
    expected = [
        (doc_id, len(data), len(data) - sum(map(len, kept_parts)), len(spans))
        + (hashlib.sha256(b"".join(kept_parts)).hexdigest(),)
        for doc_id, data, spans, kept_parts in reference_suffix_dedup(
            read_sample_texts(data_dir), 200
        )
    ]
    assert_same_rows(suffix_array_dedup(spark, data_dir), expected)


def test_index_levels_merge_in_powers_of_two_and_stay_sorted(monkeypatch):
    monkeypatch.setattr(suffix_index, "_SCANNED_AT_ONCE", 7)
    rng, index, windows, matched = random.Random(1), IndexFamily(depth=8), [], set()
    for n_batches in range(1, 14):
        text = bytes(rng.choices(b"\x00a\xff", k=47))
        matched.update(index.add(text, np.arange(40), len(windows) + np.arange(40)))
        windows += [text[pos : pos + 8] for pos in range(40)]
        expected_sizes = [size for size in (8, 4, 2, 1) if n_batches & size]
        assert [level.n_batches for level in index.levels] == expected_sizes
    assert matched == {
        label for label, window in enumerate(windows) if windows.count(window) > 1
    }
    indexed = [
        [level.text[pos : pos + 8] for pos in level.suffixes] for level in index.levels
    ]
    assert all(level == sorted(level) for level in indexed)
    assert sorted(sum(indexed, [])) == sorted(set(windows))
