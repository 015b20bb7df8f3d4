"""Tests comparing packing with exhaustive search and token ids with the ``tokenizers`` package."""

import math
import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spanloom.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from spanloom.llm.byte_pairs import BatchTokenizer
from spanloom.llm.packing import assemble_sequences, pack_documents
from spanloom.llm.queries import BYTE_PAIR_FILE, best_fit_packing, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents,
    documents,
    random_prose,
    read_sample_texts,
)
from tests.support import assert_same_rows


def reference_token_ids(texts, file: str = BYTE_PAIR_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_pieces(texts: dict[int, str | None], capacity: int):
    for doc_id, ids in zip(texts, reference_token_ids(texts.values())):
        ids = np.array([*ids, 0], "<u4")
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def group_and_check_sequences(rows, capacity: int) -> dict[int, list]:
    """Group rows by sequence, asserting they are contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the optimal bin count by bitmask DP, minimizing (bins, last bin load) per subset."""
    best = [(1, 0)] + [(math.inf, 0)] * (2 ** len(lengths) - 1)
    for subset, (n_bins, load) in enumerate(best):
        for item, length in enumerate(lengths):
            state = (
                (n_bins, load + length)
                if load + length <= capacity
                else (n_bins + 1, length)
            )
            best[subset | 1 << item] = min(best[subset | 1 << item], state)
    return best[-1][0]


def test_bin_completion_is_optimal_and_improves_on_best_fit():
    rng, n_improved = random.Random(2), 0
    for _ in range(400):
        min_length, max_length = rng.choice([(1, 50), (8, 26), (10, 22)])
        lengths = [rng.randint(min_length, max_length) for _ in range(10)]
        bins = complete_bins(lengths, 50, math.inf)
        assert sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= 50
        assert (
            bin_count_lower_bound(lengths, 50)
            <= len(bins)
            == optimal_bin_count(lengths, 50)
        )
        n_improved += len(bins) < len(best_fit_decreasing(lengths, 50))
    assert n_improved > 10


@pytest.mark.parametrize("max_steps", [0, 500, 150_000])
def test_packs_all_items_when_step_limit_is_reached(max_steps):
    lengths = random.Random(4).choices(range(450, 900), k=3_000)
    bins = complete_bins(lengths, 2048, max_steps)
    baseline = best_fit_decreasing(lengths, 2048)
    assert sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= 2048
    assert len(bins) <= (0.96 if max_steps > 500 else 1) * len(baseline)


@pytest.mark.parametrize("file", [BYTE_PAIR_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(file):
    rng = random.Random(5)
    parts = [
        *"     \n\n\t\r\x1c\x85\xa0\u2003\u3000aeé'sЖ٣.7日😀\x00",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3_000)]
    texts += [*EDGE_CASE_TEXTS, "x" * 20_000, " " * 20_000]
    texts += [f"a b{chr(code)}c {chr(code)}7 .{chr(code)} z" for code in range(0x900)]
    ids, offsets = BatchTokenizer(tokenizer_file(file)).encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == reference_token_ids(texts, file)


def test_packs_edge_case_rows_across_shards(spark):
    rng = random.Random(6)
    boundary_texts = [" a" * n_tokens for n_tokens in (62, 63, 64, 127, 128)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *boundary_texts,
        *(random_prose(rng, n) for n in [*range(60), 20_000]),
    ]
    texts = dict(enumerate(texts))
    path = tokenizer_file(BYTE_PAIR_FILE)
    packed_df = pack_documents(
        make_dirty_documents(spark, texts), path, capacity=64, pieces_per_shard=200
    )
    rows = packed_df.collect()
    assert_same_rows([row[:5] for row in rows], expected_pieces(texts, 64))
    expected = [
        (
            sequence_id,
            b"".join(row.ids for row in pieces),
            [row.doc_id for row in pieces],
        )
        for sequence_id, pieces in group_and_check_sequences(rows, 64).items()
    ]
    assert_same_rows(assemble_sequences(packed_df).drop("offsets"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(documents(spark, {}), tokenizer_file(BYTE_PAIR_FILE)).collect()
        == []
    )


def test_query_packs_sample_corpus_near_optimally(spark, data_dir):
    rows = best_fit_packing(spark, data_dir).collect()
    pieces = expected_pieces(read_sample_texts(data_dir), 2048)
    assert_same_rows(
        [row[:5] for row in rows], [(*row[:4], zlib.crc32(row[4])) for row in pieces]
    )
    assert (
        len(group_and_check_sequences(rows, 2048))
        <= bin_count_lower_bound([row.length for row in rows], 2048) + 1
    )
