"""Tests for repeated-key detection, which shuffles keys in packed batches."""

from collections import Counter

import numpy as np

from spanloom.llm import repeated_keys
from spanloom.llm.arrays import mix64
from spanloom.llm.repeated_keys import HOT_KEY_THRESHOLD, RepeatedKeys
from tests.llm.corpora import documents


def test_counts_are_correct_when_task_input_is_chunked(spark, settings, monkeypatch):
    monkeypatch.setattr(repeated_keys, "_PORTION_BYTES", 600)
    monkeypatch.setattr(repeated_keys, "_COUNTED_BYTES", 1)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    numbers = {doc_id: [1_000 + doc_id, 1 + doc_id // 3] for doc_id in range(601)}
    for doc_id in [*range(80), 600]:
        numbers[doc_id].append(0)

    def extract_keys(doc_ids, texts):
        parsed = [[int(word) for word in text.split()] for text in texts.to_pylist()]
        flat = np.array(sum(parsed, []))
        return {
            "key": mix64(flat),
            "doc_id": np.repeat(doc_ids, [*map(len, parsed)]),
            "number": flat,
        }

    exchange = RepeatedKeys(1_300, {"number": "i4"}, entries_per_task=500)
    texts = {doc_id: " ".join(map(str, values)) for doc_id, values in numbers.items()}
    actual = exchange.entries(
        exchange.find(documents(spark, texts), extract_keys).toArrow()
    )
    counts = Counter(sum(numbers.values(), [])) | Counter({0: HOT_KEY_THRESHOLD})
    expected = [
        (doc, n, counts[n]) for doc in numbers for n in numbers[doc] if counts[n] > 1
    ]
    assert sorted(zip(actual["doc_id"], actual["number"], actual["count"])) == sorted(
        expected
    )


def test_hot_key_entries_are_emitted_before_last_chunk():
    def make_chunk(key_bits: list[int]) -> dict:
        zeros = np.zeros(len(key_bits), np.uint16)
        return {"home": zeros, "rest": np.array(key_bits, np.uint32), "count": zeros}

    chunks = [
        make_chunk([7] * (HOT_KEY_THRESHOLD - 1) + [1, 2]),
        make_chunk([7, 2]),
        make_chunk([7, 3]),
    ]
    results = repeated_keys._find_repeated_entries(iter(chunks))
    actual = [Counter(zip(result["rest"], result["count"])) for result in results]
    assert actual == [
        {},
        {(7, HOT_KEY_THRESHOLD): HOT_KEY_THRESHOLD},
        {(7, HOT_KEY_THRESHOLD): 1},
        {(2, 2): 2},
    ]
