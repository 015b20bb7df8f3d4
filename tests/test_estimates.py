"""Test that approximate aggregates and samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from spanloom.plans.concepts import approx_concept_document_counts
from spanloom.plans.context import sample_mentions_for_review
from spanloom.plans.quality import approx_span_length_quantiles
from tests.odd_corpus import write_tables
from tests.plain.queries import parse_stored_mention, read_stored_mentions
from tests.support import assert_same_rows, read_table


def test_approx_document_counts_are_within_error_bounds(spark, folder):
    docs_by_concept = defaultdict(list)
    for row in read_table(folder, "annotations"):
        mention = parse_stored_mention(row[0], *row[2:])
        if row[1] == "pubtator" and mention.linked:
            docs_by_concept[mention.annot_type, mention.identifier].append(
                mention.doc_id
            )
    rows = approx_concept_document_counts(spark, folder).collect()
    mention_counts = [
        (*concept, len(doc_ids)) for concept, doc_ids in docs_by_concept.items()
    ]
    assert_same_rows([row[:3] for row in rows], mention_counts)
    errors = [
        (abs(row[3] - (n := len(set(docs_by_concept[row[:2]])))), n) for row in rows
    ]
    assert all(error <= max(0.2 * n, 2) for error, n in errors)
    assert sum(error <= max(0.05 * n, 1) for error, n in errors) >= 0.95 * len(errors)


def test_approx_length_quantiles_are_within_error_bounds(spark, folder):
    lengths_by_group = defaultdict(list)
    for row in read_table(folder, "annotations"):
        lengths_by_group[row[1:3]].append(row[4] - row[3])
    rows = approx_span_length_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(lengths_by_group)
    for row in rows:
        lengths = sorted(lengths_by_group[row[:2]])
        assert row.n_rows == len(lengths)
        assert (row.min_length, row.max_length) == (lengths[0], lengths[-1])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in lengths
            assert bisect_right(lengths, value) >= (quantile - 0.005) * len(lengths)
            assert bisect_left(lengths, value) <= (quantile + 0.005) * len(lengths)


def test_stratified_sample_is_unbiased_and_independent_of_row_order(
    spark, folder, tmp_path
):
    mentions = {mention[:5]: mention for mention in read_stored_mentions(folder)}
    texts = dict(read_table(folder, "doc_strings"))
    stratum_sizes = Counter(key[1] for key in mentions)
    largest_doc_id, _ = Counter(key[0] for key in mentions).most_common(1)[0]
    rows = sample_mentions_for_review(spark, folder).collect()

    assert len({row[:5] for row in rows}) == len(rows)
    for row in rows:
        text = texts.get(row.doc_id)
        context = text and text[max(row.start_offset - 60, 0) : row.end_offset + 60]
        assert row[5:] == (
            stratum_sizes[row.annot_type],
            mentions[row[:5]].orig,
            context,
        )
    for annot_type, size in stratum_sizes.items():
        sampled_doc_ids = [row.doc_id for row in rows if row.annot_type == annot_type]
        expected_fraction = (
            sum(key[:2] == (largest_doc_id, annot_type) for key in mentions) / size
        )
        assert len(sampled_doc_ids) == min(size, 100)
        assert (
            abs(
                sampled_doc_ids.count(largest_doc_id) / len(sampled_doc_ids)
                - expected_fraction
            )
            <= 0.25
        )

    reordered_dir = write_tables(
        tmp_path,
        annotations=read_table(folder, "annotations")[::-1],
        doc_strings=list(texts.items()),
    )
    assert_same_rows(sample_mentions_for_review(spark, reordered_dir), rows)
