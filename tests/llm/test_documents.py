"""Test that all three strategies for joining results back to documents return the same rows."""

import pytest
from pyspark.sql import functions as F

from spanloom.llm import documents
from spanloom.llm.documents import SPANS_TYPE, covered, filter_by_ids, with_span_results
from tests.support import assert_same_rows, create_df, get_query_plan

DOC_IDS = range(-50, 950)
FOUND = range(-50, 950, 10)

PLANS = {
    "broadcast": {},
    "screen with false passes": {"BROADCAST_BYTES": 0, "SCREEN_WORD_BITS": 2},
    "more ids than bits": {"BROADCAST_BYTES": 0, "SCREEN_WORD_BITS": 0},
}


@pytest.fixture(params=PLANS)
def plan(request, monkeypatch) -> str:
    for name, value in PLANS[request.param].items():
        monkeypatch.setattr(documents, name, value)
    return request.param


@pytest.fixture
def docs(spark):
    """Build documents with a narrower ID type than ``findings`` and conflicting column names."""
    rows = [(doc_id, None, "own", "own", "own") for doc_id in DOC_IDS]
    conflicting_fields = "screen_word STRING, screen_bits STRING, spans STRING"
    return create_df(spark, rows, f"doc_id INT, text STRING, {conflicting_fields}")


@pytest.fixture
def findings(spark):
    rows = [(doc_id, [{"start": 2, "end": 9}]) for doc_id in FOUND]
    return create_df(spark, rows, f"doc_id BIGINT, spans {SPANS_TYPE}")


@pytest.mark.parametrize(("how", "doc_ids"), [("left", DOC_IDS), ("inner", FOUND)])
def test_joins_spans_to_documents(plan, docs, findings, how, doc_ids):
    joined = with_span_results(
        docs, findings, lambda spans: {"n_covered": covered(spans)}, how
    )
    assert ("SortMergeJoin" in get_query_plan(joined)) == (plan != "broadcast")
    assert ("bit_or" in get_query_plan(joined)) == plan.startswith("screen")
    expected = [
        (doc_id, None, "own", "own", "own", 7 * (doc_id in FOUND)) for doc_id in doc_ids
    ]
    assert_same_rows(joined, expected)


def test_filter_by_ids_supports_semi_and_anti_joins(plan, docs, findings):
    for how, doc_ids in (
        ("left_semi", FOUND),
        ("left_anti", set(DOC_IDS) - set(FOUND)),
    ):
        filtered = filter_by_ids(docs, findings, how)
        assert filtered.dtypes == docs.dtypes
        assert_same_rows(filtered.select("doc_id"), zip(doc_ids))
