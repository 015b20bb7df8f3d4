"""Test covered text, concordances, sentence splitting and dictionary matching on synthetic text."""

import random

import pytest

from spanloom.model import ANNOTATION_SCHEMA, SPAN_COLUMNS, STRING_SCHEMA
from spanloom.operators.concordance import build_marked_concordance
from spanloom.operators.dictionary import find_term_matches
from spanloom.operators.layout import apply_bloom_filter
from spanloom.operators.prose import prose_sentences
from spanloom.operators.selection import load_properties
from spanloom.operators.text import (
    get_requested_tiles,
    hydrate,
    with_context,
    with_text,
)
from spanloom.plans.quality import mention_offset_audit
from tests.odd_corpus import WORDS, make_edge_case_text
from tests.plain.formats import tag_spans, find_term_hits
from tests.support import assert_same_rows, create_df, get_query_plan

SPAN_SCHEMA = "doc_id STRING, start_offset BIGINT, end_offset BIGINT"

SAMPLE_SENTENCES = [
    ["Levels rose, e.g. in mice.", "They fell vs. Controls."],
    ["See Fig. 2 and ref. 14.", "The answer was no.", "We stopped."],
    ["It grew (not shown.)", "Then it died."],
    ['She asked "why?" and left.', '"It works."', "So it did."],
    ["We used E. coli from J. R. Smith.", "Cells lacked vitamin D.", "They died."],
    ["Rats, mice, etc. were used.", "So were dogs, etc.", "All lived."],
    ["Lee et al. (2001) agree, as do Kim et al.", "Others do not."],
    ["It held (see below. Table 1 has more) in all.", "p53 did not."],
    ["He wrote ([{'It is \"done.\"'}])", "Then he left."],
    ["A dose of 2.5 mg was given in the U.S. trial!", "Why?", "No end mark"],
]


def test_with_context_handles_varied_span_lengths_and_offsets(spark, as_on_a_cluster):
    rng = random.Random(2)
    texts = {
        "long": make_edge_case_text(rng, 15_000),
        "short": "a𝛾c",
        "empty": "",
        "unreadable": None,
    }
    starts = [
        0,
        1,
        1023,
        1024,
        1030,
        1031,
        16_391,
        40_000,
        len(texts["long"]) - 2,
        2**31,
        2**62,
    ]
    lengths = [0, 2, 1010, 1011, 5000, 20_000, 2**33]
    spans = [
        (key, pos, pos + n)
        for key in (*texts, "absent")
        for pos in starts
        for n in lengths
    ]

    def get_expected_context(doc_id, start, end):
        if (text := texts.get(doc_id)) is None:
            return None, None, None, None
        return (
            len(text),
            text[max(start - 7, 0) : start],
            text[start:end],
            text[end : end + 7],
        )

    strings = create_df(spark, list(texts.items()), STRING_SCHEMA)
    result = with_context(create_df(spark, spans * 2, SPAN_SCHEMA), strings, 7)
    assert_same_rows(
        result, [(*span, *get_expected_context(*span)) for span in spans * 2]
    )


def test_extracts_only_requested_strings_and_tiles(spark, as_on_a_cluster):
    strings = create_df(
        spark, [(str(n), f"{n:5}" * 9_000) for n in range(200)], STRING_SCHEMA
    )
    tile_keys = create_df(
        spark, [("17", 2048 + 10), ("17", 14)] * 2, "doc_id STRING, tile_id BIGINT"
    )
    assert apply_bloom_filter(strings, tile_keys, "doc_id").count() == 1
    tiles = get_requested_tiles(tile_keys, strings).selectExpr(
        "doc_id", "tile_id", "length(tile)"
    )
    assert_same_rows(tiles, [("17", 2048 + 10, 2 * 2**10), ("17", 14, 2 * 2**14)])


def test_offset_audit_shuffles_all_mentions_once(spark, as_on_a_cluster, data_dir):
    plan = get_query_plan(mention_offset_audit(spark, data_dir))
    assert (plan.count("Join"), plan.count("LeftOuter")) == (3, 1)


def test_small_span_set_prefilters_strings_with_semi_join(spark, as_on_a_cluster):
    strings = create_df(
        spark, [(str(n), f"text {n}") for n in range(1000)], STRING_SCHEMA
    )
    result = with_text(
        create_df(spark, [("17", 3, 9), ("absent", 0, 1)], SPAN_SCHEMA), strings
    )
    assert "LeftSemi" in get_query_plan(result)
    assert_same_rows(result, [("17", 3, 9, 7, "t 17"), ("absent", 0, 1, None, None)])


def test_hydrate_adds_or_replaces_text_property(spark):
    rows = [
        ("d", "s", "t", 1, 3, 0, "text=old&a=b"),
        ("absent", "s", "t", 1, 3, 1, None),
    ]
    annotations = load_properties(create_df(spark, rows, ANNOTATION_SCHEMA))
    result = hydrate(annotations, create_df(spark, [("d", "a𝛾cd")], STRING_SCHEMA))
    assert dict(result.select("annot_id", "properties").collect()) == {
        0: {"a": "b", "text": "𝛾c"},
        1: {"text": None},
    }


def test_concordance_nests_tags_and_skips_partial_overlaps(spark):
    rng = random.Random(4)
    text = make_edge_case_text(rng, 400)
    marks = {
        (pos, pos + rng.randrange(12))
        for pos in rng.choices(range(len(text) + 9), k=900)
    }
    rows = [("d", pos, pos + 3) for pos in range(0, len(text) + 60, 17)]
    result = build_marked_concordance(
        create_df(spark, rows, SPAN_SCHEMA),
        create_df(spark, [("d", text)], STRING_SCHEMA),
        create_df(
            spark,
            [("d", *span, "g") for span in marks],
            f"{SPAN_SCHEMA}, annot_type STRING",
        ),
        width=15,
    )
    starts = [max(start - 15, 0) for _, start, _ in rows]
    expected = [
        (*row, tag_spans(text[pos : row[2] + 15], pos, marks, "g"))
        for row, pos in zip(rows, starts)
    ]
    assert_same_rows(result, expected)


def test_concordance_closes_tags_of_different_types_in_order(spark):
    marks = [("d", 0, 4, "disease"), ("d", 2, 4, "gene"), ("d", 4, 5, "gene")]
    result = build_marked_concordance(
        create_df(spark, [("d", 0, 1)], SPAN_SCHEMA),
        create_df(spark, [("d", "abcdef")], STRING_SCHEMA),
        create_df(spark, marks, f"{SPAN_SCHEMA}, annot_type STRING"),
    )
    assert (
        result.first().marked == "<disease>ab<gene>cd</gene></disease><gene>e</gene>f"
    )


def test_prose_sentences(spark):
    texts = {
        str(index): " " + " \n".join(case) + " "
        for index, case in enumerate(SAMPLE_SENTENCES)
    }
    strings = create_df(
        spark, [*texts.items(), ("blank", " "), ("unreadable", None)], STRING_SCHEMA
    )
    actual = prose_sentences(strings).select("annot_id", *SPAN_COLUMNS).collect()
    assert_same_rows(
        [
            (int(doc_id), index, texts[doc_id][start:end])
            for index, doc_id, start, end in actual
        ],
        [
            (doc, *sentence)
            for doc, case in enumerate(SAMPLE_SENTENCES)
            for sentence in enumerate(case)
        ],
    )


@pytest.mark.parametrize(
    "max_broadcast_characters", [10_000, 0], ids=["broadcast", "joined"]
)
def test_find_term_matches(spark, max_broadcast_characters):
    rng = random.Random(6)
    terms = {*WORDS, "", " ", "B1", "kinase AB1", "1-2", "-2", "é ", "𝛾𝛾"}
    texts = [
        (str(index), make_edge_case_text(rng, 30 * index)) for index in range(20)
    ] + [("x", "AB1")]
    result = find_term_matches(
        create_df(spark, [*texts, ("unreadable", None)], STRING_SCHEMA),
        create_df(spark, [(term,) for term in terms] * 2, "term STRING"),
        max_broadcast_characters,
    )
    expected = [
        (doc_id, start, end, text[start:end])
        for doc_id, text in texts
        for start, end in find_term_hits(text, terms, 12)
    ]
    assert_same_rows(result, expected)
