"""Tests for adding publication years to mentions in the containment join, using synthetic rows."""

from pyspark.sql import functions as F

from spanloom.jobs.store import build_mention_table
from spanloom.operators.containment import join_containers
from tests.odd_corpus import write_tables
from tests.support import assert_same_rows, create_df, row_counts
from tests.test_skew import get_max_partition_fraction, volume


def test_adding_pub_year_requires_no_extra_mention_shuffle(
    spark, as_on_a_cluster, tmp_path
):
    sections = [
        (doc_id, "section", annot_type, 0, 3000, 1, "year=2001")
        for doc_id in "ab"
        for annot_type in ("document", "abstract")
    ]
    mentions = [
        (doc_id, "pubtator", "gene", n, n + 1, n, "orig=G")
        for doc_id in "ab"
        for n in range(3000)
    ]
    with row_counts(spark) as counts:
        mentions_df = build_mention_table(
            spark, write_tables(tmp_path, annotations=sections + mentions)
        )
    assert mentions_df.filter("pub_year = '2001'").count() == len(mentions)
    # One shuffle for the containment join and one for deduplication.
    assert counts["shuffled"] // len(mentions) == 2


def test_pub_year_is_assigned_regardless_of_mention_offsets(
    spark, as_on_a_cluster, tmp_path
):
    large_offset = 2**40
    rows = [
        ("a", "section", "document", 0, 20, 1, "year=2001"),
        ("a", "section", "document", 0, 20, 2, "year=0999"),
        ("a", "section", "title", 0, 10, 3, None),
        ("a", "section", "abstract", 0, large_offset + 9, 4, None),
        ("a", "scnlp", "sentence", 0, 10, 7, None),
        ("a", "scnlp", "sentence", large_offset, large_offset + 9, 8, None),
        ("", "section", "document", None, None, 1, "year=2002"),
        ("undated", "section", "document", 0, 20, 1, "year=20x3"),
        (None, "section", "document", 0, 20, 1, "year=2004"),
        (None, "section", "title", 0, 20, 2, None),
    ]
    context_by_span = {
        ("a", 2, 2): ("title", 7, "0999"),
        ("a", 5000, 3): ("abstract", None, "0999"),
        ("a", large_offset, large_offset + 1): ("abstract", 8, "0999"),
        ("a", 1, 2**62): (None, None, "0999"),
        ("a", -5, -1): (None, None, "0999"),
        ("a", None, 3): (None, None, "0999"),
        ("a", 3, None): (None, None, "0999"),
        ("", large_offset + 5000, large_offset + 5001): (None, None, "2002"),
        ("undated", 0, 1): (None, None, None),
        (None, 0, 1): (None, None, None),
    }
    decoded_origs = {"orig=A+B": "A B", "orig=A%20B": "A B", "": None, None: None}
    expected = []
    for (doc_id, start, end), context in context_by_span.items():
        for query_string, orig in decoded_origs.items():
            rows.append((doc_id, "pubtator", "gene", start, end, 1, query_string))
            expected.append((doc_id, "gene", start, end, 1, orig, None, *context))
    mentions_df = build_mention_table(
        spark, write_tables(tmp_path, annotations=rows * 2)
    )
    assert_same_rows(mentions_df, expected)


def test_large_document_with_pub_year_is_distributed_across_partitions(
    spark, as_on_a_cluster
):
    years_df = create_df(
        spark, [("volumefalse", "2001")], "doc_id STRING, pub_year STRING"
    )
    joined_df = join_containers(
        volume(spark, 3000, 5), volume(spark, 3000, 80), "left", (), years_df
    )
    assert joined_df.agg(F.count("outer_pub_year")).first()[0] == 30_000
    assert get_max_partition_fraction(joined_df) < 0.5
