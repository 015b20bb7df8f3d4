"""Test span operators against nested loops on equal, adjacent, nested and large-offset spans."""

import random
import time

import pytest
from pyspark.sql import functions as F

from spanloom.model import ANNOTATION_SCHEMA, ANNOTATION_KEY, SPAN_COLUMNS
from spanloom.operators import containment, distance, grid
from spanloom.operators.operands import union_distinct, select_spans
from spanloom.operators.selection import load_properties
from tests.odd_corpus import make_edge_case_annotations
from tests.support import assert_same_rows, bag, create_df, get_query_plan

ROWS = make_edge_case_annotations(random.Random(5), ["a", "b", "c"])
FIRST = ROWS[: len(ROWS) * 2 // 3] + ROWS[:20]
SECOND = ROWS[len(ROWS) // 2 :]


def is_inside(inner, outer) -> bool:
    return inner[0] == outer[0] and outer[3] <= inner[3] and inner[4] <= outer[4]


def is_before(earlier, later, max_gap) -> bool:
    return earlier[0] == later[0] and 0 <= later[3] - earlier[4] <= max_gap


def get_expected_semi_join_rows(predicate) -> list[tuple]:
    return [
        row
        for row in FIRST
        if any(row != other and predicate(row, other) for other in SECOND)
    ]


@pytest.fixture(scope="module")
def first(spark):
    return create_df(spark, FIRST, ANNOTATION_SCHEMA)


@pytest.fixture(scope="module")
def second(spark):
    return create_df(spark, SECOND, ANNOTATION_SCHEMA)


def test_contained_in(first, second):
    assert_same_rows(
        containment.contained_in(first, second), get_expected_semi_join_rows(is_inside)
    )


def test_containing(first, second):
    expected = get_expected_semi_join_rows(lambda row, other: is_inside(other, row))
    assert_same_rows(containment.containing(first, second), expected)


def test_span_only_operands_match_their_source_rows(first):
    assert_same_rows(containment.contained_in(first, select_spans(first)), FIRST)
    assert_same_rows(containment.containing(first, select_spans(first)), FIRST)


def test_result_can_be_used_as_either_operand(first, second):
    contained_df = containment.contained_in(first, second)
    matches = get_expected_semi_join_rows(is_inside)
    expected = [
        row
        for row in matches
        if any(row != other and is_inside(row, other) for other in matches)
    ]
    assert_same_rows(containment.contained_in(contained_df, contained_df), expected)


def test_matching_normal_and_very_large_containers_adds_no_duplicates(spark):
    offset = 2**45
    row = ("d", "pubtator", "gene", offset, offset + 2, 0, None)
    containers = [
        ("d", 0, 2**62),
        ("d", offset - 3000, offset + 3000),
        ("d", offset + 1, 2**62),
    ]
    annotations = create_df(spark, [row, row], ANNOTATION_SCHEMA)
    spans = create_df(
        spark, containers, "doc_id STRING, start_offset BIGINT, end_offset BIGINT"
    )
    assert_same_rows(containment.contained_in(annotations, spans), [row, row])
    pairs = [(*row, *container[1:]) for container in containers[:2]]
    assert_same_rows(containment.join_containers(annotations, spans), pairs * 2)


def test_heavily_overlapping_spans_have_bounded_runtime_and_shuffles(
    spark, as_on_a_cluster
):
    def make_overlapping_spans(min_end: int):
        start = F.col("id") % 200
        end = min_end + (F.col("id") / 200).cast("bigint")
        doc_id = F.concat(F.lit("volume"), F.col("id") < 0)
        return (
            spark.range(0, 40_000, 1, 2).select(doc_id, start, end).toDF(*SPAN_COLUMNS)
        )

    short = make_overlapping_spans(200)
    long = make_overlapping_spans(399)
    inner = containment.contained_in(long, short)
    outer = containment.containing(short, long)
    assert [get_query_plan(df).count("Exchange") for df in (inner, outer)] == [3, 4]
    start_time = time.monotonic()
    for df in (inner, outer):
        assert_same_rows(df.drop("doc_id"), [(start, 399) for start in range(200)])
    assert time.monotonic() - start_time < 15


def test_range_replication_is_bounded_by_lane_count(first):
    cell_count = F.size(grid.range_cells(F.col("start_offset"), F.col("end_offset")))
    assert first.agg(F.max(cell_count)).first()[0] == grid.LANES


@pytest.mark.parametrize("max_gap", [-1, 0, 1, 5, 1500, 2**63 - 1])
def test_distance_operators(first, second, max_gap):
    earlier = get_expected_semi_join_rows(
        lambda row, other: is_before(row, other, max_gap)
    )
    later = get_expected_semi_join_rows(
        lambda row, other: is_before(other, row, max_gap)
    )
    assert_same_rows(distance.before(first, second, max_gap), earlier)
    assert_same_rows(distance.after(first, second, max_gap), later)
    assert_same_rows(distance.near(first, second, max_gap), {*earlier, *later})


def test_followed_by(first, second):
    expected = {
        (row[0], row[3], other[4], row[4], other[3])
        for row in FIRST
        for other in SECOND
        if is_before(row, other, 40)
    }
    assert_same_rows(distance.followed_by(first, second, 40), expected)


def test_union_distinct_deduplicates_annotations(first, second):
    assert_same_rows(union_distinct(first, second, first), set(ROWS))


def test_operators_accept_annotations_with_loaded_properties(first, second):
    left = load_properties(first)
    right = load_properties(second)
    result = union_distinct(
        containment.contained_in(left, right), distance.near(left, right, 3)
    )
    expected = get_expected_semi_join_rows(
        lambda row, other: (
            is_inside(row, other)
            or is_before(row, other, 3)
            or is_before(other, row, 3)
        )
    )
    assert result.columns == left.columns
    assert bag(result.select(*ANNOTATION_KEY)) == bag({row[:6] for row in expected})
