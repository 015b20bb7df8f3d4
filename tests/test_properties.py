"""Tests for encoding, decoding and filtering properties. The malformed values are synthetic."""

import random
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from spanloom.functions.properties import percent_decode, percent_encode
from spanloom.operators.selection import (
    load_properties,
    with_properties,
    filter_by_property_value,
)
from tests.plain.formats import decode, properties, parse_stored_properties
from tests.support import assert_same_rows, create_df

QUERY_FRAGMENTS = "a= &a= &b= a b & = + % %61 %2b %20 %FF é \n".split(" ")
_RANDOM = random.Random(3)
EXTRA_QUERY_STRINGS = [
    None,
    "a=%+1",
    "a=%-0",
    "a=%１２",
    "a=%C3%A9",
    "a=a+b",
    "a=%61%20b",
    "a=%2B",
] + [
    "".join(_RANDOM.choices(QUERY_FRAGMENTS, k=_RANDOM.randrange(8)))
    for _ in range(3000)
]


@pytest.fixture(scope="module")
def rows(spark):
    return create_df(
        spark, list(enumerate(EXTRA_QUERY_STRINGS)), "annot_id BIGINT, other STRING"
    )


def test_loads_and_decodes_all_properties(rows):
    loaded = dict(load_properties(rows).collect())
    assert loaded == {
        annot_id: properties(query)
        for annot_id, query in enumerate(EXTRA_QUERY_STRINGS)
    }


def test_loads_and_decodes_only_selected_properties(rows):
    loaded = dict(load_properties(rows, keep=["a", "b"], decode=["b"]).collect())
    for annot_id, query in enumerate(EXTRA_QUERY_STRINGS):
        assert loaded[annot_id] == {
            name: decode(value) if name == "b" else value
            for name, value in parse_stored_properties(query).items()
            if name in ("a", "b")
        }


@pytest.mark.parametrize(
    "form", [lambda df: df, load_properties], ids=["stored", "loaded"]
)
def test_extracts_properties_as_columns(rows, form):
    expected = [
        (properties(query).get("a"), properties(query).get("b"))
        for query in EXTRA_QUERY_STRINGS
    ]
    assert_same_rows(with_properties(form(rows), "a", "b").select("a", "b"), expected)


@pytest.mark.parametrize(
    "values", [["a"], ["a b", "+", ""], ["é"], [*"ab", *map(str, range(40))]]
)
def test_filter_matches_all_encodings_of_a_value(rows, values):
    expected = [
        (annot_id,)
        for annot_id, query in enumerate(EXTRA_QUERY_STRINGS)
        if properties(query).get("a") in values
    ]
    assert expected
    for df in (rows, load_properties(rows)):
        assert_same_rows(
            filter_by_property_value(df, "a", *values).select("annot_id"), expected
        )


def test_percent_encoding_follows_uri_rules_and_round_trips(spark):
    values = [*map(chr, range(256)), "𝛾 %7E", ""]
    encoded = percent_encode(F.col("value"))
    df = create_df(spark, [(value,) for value in values], "value STRING")
    result_df = df.select(
        encoded.alias("encoded"), percent_decode(encoded).alias("decoded")
    )
    assert_same_rows(result_df, [(quote(value, safe=""), value) for value in values])
