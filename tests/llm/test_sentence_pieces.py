"""Tests comparing token ids with ``sentencepiece`` and exhaustive search, plus round trips."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from spanloom.llm.piece_lattice import PrefixViterbi, Vocabulary
from spanloom.llm.queries import (
    SENTENCE_PIECE_FILE,
    sentence_piece_encoding,
    tokenizer_file,
)
from spanloom.llm.sentence_pieces import PieceModel, decode_ids, encode_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents,
    documents,
    random_prose,
    read_sample_texts,
)
from tests.support import assert_same_rows, create_df, get_query_plan


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(SENTENCE_PIECE_FILE))


@pytest.fixture
def model() -> PieceModel:
    return PieceModel(tokenizer_file(SENTENCE_PIECE_FILE))


def test_viterbi_finds_optimal_segmentation_and_scores_each_prefix_once():
    rng = random.Random(1)

    def make_strings(n: int, max_length: int) -> list[str]:
        return sorted(
            {
                "".join(rng.choices("abc", k=rng.randint(1, max_length)))
                for _ in range(n)
            }
        )

    def get_segmentations(word: str) -> list[list[str]]:
        if not word:
            return [[]]
        prefixes = [word[:n] for n in range(1, len(word) + 1) if word[:n] in scores]
        return [
            [prefix, *rest]
            for prefix in prefixes
            for rest in get_segmentations(word[len(prefix) :])
        ]

    pieces = sorted({*"abc", *make_strings(40, 4)})
    words = make_strings(500, 9)
    scores = {piece: -rng.randrange(1, 40) / 4 for piece in pieces}
    viterbi = PrefixViterbi(
        Vocabulary({p: n for n, p in enumerate(pieces)}, scores, False)
    )
    ids, offsets = viterbi.encode(words)
    for word, start, end in zip(words, offsets, offsets[1:]):
        best = max(
            get_segmentations(word),
            key=lambda s: (sum(map(scores.get, s)), [*map(len, s[::-1])]),
        )
        assert [pieces[piece_id] for piece_id in ids[start:end]] == best
    assert viterbi.n_nodes == len(
        {word[: n + 1] for word in words for n in range(len(word))}
    )


def test_edge_case_rows_match_sentencepiece_and_round_trip(spark, model, library):
    rng = random.Random(2)
    parts = [
        *"    \n\taeiné日😀𝛾\x00.7-",
        "the",
        "ing",
        "<s>",
        "<0x41>",
        " " * 17,
        "=====",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2_000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "ab" * 50_000,
        random_prose(rng, 50_000),
        *(" " * n + "a" for n in range(70)),
    ]
    docs_df = make_dirty_documents(spark, dict(enumerate(["own▁mark", *texts])))
    encoded_df = encode_texts(docs_df, model).withColumnRenamed("text", "original")
    decoded_df = decode_ids(encoded_df, model).select(
        "original", "ids", "text", "round_trip"
    )
    expected = [
        (
            text,
            None if text is None else library.encode(text),
            text and text.replace("▁", " "),
        )
        + (text != "own▁mark",)
        for (text,) in docs_df.select("text").collect()
    ]
    assert_same_rows(decoded_df, expected)


def test_decoding_handles_special_and_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    cases = [([1, *word_ids, 2], "word"), ([*word_ids, lead_byte_id], "word\ufffd")]
    cases += [([], ""), (None, None)]
    cases += [
        ([*word_ids, unknown_id], library.decode([*word_ids, 0]))
        for unknown_id in (0, -1, 10**6, None)
    ]
    ids_df = create_df(spark, [(ids,) for ids, _ in cases], "ids ARRAY<INT>").coalesce(
        1
    )
    assert_same_rows(decode_ids(ids_df, model), cases)


def test_empty_input_returns_no_rows(spark, model):
    assert decode_ids(encode_texts(documents(spark, {}), model), model).collect() == []


def test_query_encodes_sample_corpus_without_shuffle(spark, data_dir, library):
    encoded_df = sentence_piece_encoding(spark, data_dir)
    assert "Exchange" not in get_query_plan(encoded_df)
    expected = {
        doc_id: library.encode(text)
        for doc_id, text in read_sample_texts(data_dir).items()
    }
    assert_same_rows(
        encoded_df, [(doc_id, ids, len(ids), True) for doc_id, ids in expected.items()]
    )
