"""Evaluate the trained models on held-out data, independently of the library's own metrics.

The edge-case corpus has no learnable signal, so it is only used to check output structure.
"""

import math
import re
from collections import Counter, defaultdict
from itertools import islice
from pathlib import Path

import numpy as np
import pytest

from spanloom.jobs.annotators import linguistic_sentence_spans
from spanloom.learning.embeddings import learn_concept_embeddings
from spanloom.learning.entity_tagger import learn_entity_tagger
from spanloom.learning.gene_disease_links import (
    predict_gene_disease_links,
    suggest_diseases,
)
from spanloom.learning.identifier_links import learn_identifier_links
from spanloom.learning.mention_types import learn_mention_types
from spanloom.learning.sentence_boundaries import learn_sentence_boundaries
from spanloom.model import ENTITY_TYPES
from spanloom.plans.quality import sentence_splitter_agreement
from tests.odd_corpus import write_tables
from tests.plain.formats import WHITE_SPACE, properties, find_sentence_spans
from tests.plain.queries import read_mentions_by_sentence, read_stored_mentions
from tests.support import assert_same_rows, bag, create_df, read_table


def held_out(folder) -> set[str]:
    years_by_doc = defaultdict(list)
    for row in read_table(folder, "annotations"):
        year = properties(row[6]).get("year") or ""
        if row[1:3] == ("section", "document") and len(year) == 4 and year.isdigit():
            years_by_doc[row[0]].append(year)
    return {doc_id for doc_id, years in years_by_doc.items() if min(years) >= "2018"}


def read_non_null_strings(folder) -> dict[str, str]:
    return {
        doc_id: text
        for doc_id, text in read_table(folder, "doc_strings")
        if text is not None
    }


def read_stored_sentences(folder, doc_ids) -> set[tuple]:
    return {
        (row[0], *row[3:5])
        for row in read_table(folder, "annotations")
        if row[1:3] == ("scnlp", "sentence") and row[0] in doc_ids
    }


def f1(predicted: set, gold: set) -> float:
    return 2 * len(predicted & gold) / (len(predicted) + len(gold))


def assert_sentences_cover_text(rows, texts: dict[str, str]) -> None:
    """Assert that spans are sequentially numbered, disjoint and cover all non-whitespace text."""
    spans_by_doc = defaultdict(list)
    for row in rows:
        spans_by_doc[row.doc_id].append(
            (row.annot_id, row.start_offset, row.end_offset)
        )
    assert spans_by_doc.keys() == {
        key for key, text in texts.items() if text.strip(WHITE_SPACE)
    }
    for doc_id, spans in spans_by_doc.items():
        text, prev_end = texts[doc_id], 0
        for expected_id, (annot_id, start, end) in enumerate(sorted(spans)):
            assert annot_id == expected_id and prev_end <= start < end <= len(text)
            assert not text[prev_end:start].strip(WHITE_SPACE)
            prev_end = end
        assert not text[prev_end:].strip(WHITE_SPACE)


@pytest.fixture
def logged(caplog):
    """Return a function that parses decimal metric values from the library's log messages."""
    caplog.set_level("INFO", "spanloom.learning")
    return lambda: [
        float(number) for number in re.findall(r"\d\.\d+", " ".join(caplog.messages))
    ]


def test_mention_types(spark, folder, data_dir, logged):
    rows = learn_mention_types(spark, folder).collect()
    test_ids = held_out(folder)
    valid_mentions = [
        m
        for m in read_stored_mentions(folder)
        if m.orig and m.annot_type in ENTITY_TYPES
    ]
    assert_same_rows(
        [row[:5] for row in rows],
        [m[:5] for m in valid_mentions if m.doc_id in test_ids],
    )
    assert {row.predicted_type for row in rows} <= set(ENTITY_TYPES)
    if folder == data_dir:
        assert sum(row.predicted_type == row.annot_type for row in rows) >= 0.95 * len(
            rows
        )
        type_groups = (
            [row for row in rows if row.annot_type == label] for label in ENTITY_TYPES
        )
        recalls = [
            np.mean([row.predicted_type == row.annot_type for row in group])
            for group in type_groups
        ]
        assert sorted(logged()) == pytest.approx(sorted(recalls), abs=0.001)


def test_identifier_links(spark, folder, data_dir, logged):
    rows = learn_identifier_links(spark, folder).collect()
    test_ids = held_out(folder)
    mentions = read_stored_mentions(folder)
    train_concepts = {
        (m.annot_type, m.identifier)
        for m in mentions
        if m.linked and m.doc_id not in test_ids
    }
    test_mentions = [m[:6] for m in mentions if m.orig and m.doc_id in test_ids]
    assert_same_rows([row[:6] for row in rows], test_mentions)
    assert {
        (row.annot_type, row.predicted_id) for row in rows if row.predicted_id
    } <= train_concepts
    if folder == data_dir:
        linked = [row for row in rows if row.identifier not in (None, "", "-")]
        n_correct = sum(row.predicted_id == row.identifier for row in linked)
        assert n_correct >= 0.95 * sum(row.predicted_id is not None for row in linked)
        assert n_correct >= 0.9 * sum(
            (row.annot_type, row.identifier) in train_concepts for row in linked
        )
        precision = n_correct / sum(row.predicted_id is not None for row in linked)
        assert logged()[:2] == pytest.approx(
            [precision, n_correct / len(linked)], abs=0.001
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    annotations = [
        ("old", "pubtator", "gene", 0, 3, 0, "orig=AB1&identifier=1"),
        ("old", "pubtator", "disease", 4, 9, 1, "orig=fever&identifier=2"),
        ("new", "section", "document", 0, 9, 1, "year=2020"),
        *[
            ("new", "pubtator", "gene", 4, 9, n, "orig=fever&identifier=3")
            for n in range(50)
        ],
    ]
    folder = write_tables(tmp_path, annotations=annotations)
    types_df = learn_mention_types(spark, folder)
    links_df = learn_identifier_links(spark, folder)
    assert {row.predicted_type for row in types_df.collect()} == {"disease"}
    assert {row.predicted_id for row in links_df.collect()} == {None}


@pytest.mark.parametrize(
    "learner",
    [learn_sentence_boundaries, learn_entity_tagger, predict_gene_disease_links],
)
def test_corrupting_held_out_annotations_does_not_change_predictions(
    spark, data_dir, tmp_path, learner
):
    small_dir = str(Path(data_dir).with_name("sf0.001"))
    test_ids = held_out(small_dir)
    rows = read_table(small_dir, "annotations")
    type_swaps = {"gene": "disease", "disease": "gene"}
    corrupted_rows = [
        (*row[:2], type_swaps.get(row[2], row[2]), row[3] + 7, row[4] + 7, *row[5:])
        for row in rows
        if row[0] in test_ids
    ]
    annotations = [row for row in rows if row[0] not in test_ids] + corrupted_rows
    strings = read_table(small_dir, "doc_strings")
    expected = learner(spark, small_dir).collect()
    assert corrupted_rows and expected
    corrupted_dir = write_tables(tmp_path, annotations=annotations, doc_strings=strings)
    assert_same_rows(learner(spark, corrupted_dir), expected)


def test_sentence_boundaries(spark, folder, data_dir, logged):
    rows = learn_sentence_boundaries(spark, folder).collect()
    texts = read_non_null_strings(folder)
    gold = read_stored_sentences(folder, held_out(folder) & texts.keys())
    assert_sentences_cover_text(rows, {doc_id: texts[doc_id] for doc_id, *_ in gold})
    if folder == data_dir:
        f1_score = f1({(row.doc_id, *row[2:]) for row in rows}, gold)
        assert f1_score >= 0.97 and logged()[-1] == pytest.approx(f1_score, abs=0.001)


def test_linguistic_sentences_cover_documents_in_key_list(spark, folder):
    doc_ids = {
        key for key, stage in read_table(folder, "doc_keys") if stage == "sentences"
    }
    texts = {
        key: text
        for key, text in read_non_null_strings(folder).items()
        if key in doc_ids
    }
    assert_sentences_cover_text(
        linguistic_sentence_spans(spark, folder).collect(), texts
    )


def test_splitter_agreement_with_stored_sentences(spark, folder, data_dir):
    texts = read_non_null_strings(folder)
    gold = read_stored_sentences(folder, texts.keys())
    doc_ids = {doc_id for doc_id, *_ in gold}
    predicted = {
        (doc_id, *span)
        for doc_id in doc_ids
        for span in find_sentence_spans(texts[doc_id])
    }
    metrics = {
        row.splitter: row
        for row in sentence_splitter_agreement(spark, folder).collect()
    }
    assert metrics["plain"][1:] == (len(predicted), len(gold), len(predicted & gold))
    if folder == data_dir:
        assert metrics["linguistic"].n_both >= 0.98 * max(
            metrics["linguistic"].n_split, len(gold)
        )


def test_entity_tagger(spark, folder, data_dir, logged):
    rows = learn_entity_tagger(spark, folder).collect()
    texts = read_non_null_strings(folder)
    test_ids = held_out(folder) & texts.keys()
    assert len({row[:4] for row in rows}) == len(rows)
    for doc_id, annot_type, start, end, orig in rows:
        assert doc_id in test_ids and annot_type in ENTITY_TYPES
        assert orig == texts[doc_id][start:end] and len(orig) == end - start > 0
    if folder == data_dir:
        gold = {
            m[:4]
            for m in read_stored_mentions(folder)
            if m[0] in test_ids and m[1] in ENTITY_TYPES
        }
        f1_score = f1({row[:4] for row in rows}, gold)
        assert f1_score >= 0.85 and logged()[-1] == pytest.approx(f1_score, abs=0.001)


def get_known_and_new_pairs(folder) -> tuple[set, set]:
    test_ids = held_out(folder)
    pairs_by_split = {False: set(), True: set()}
    for mentions in read_mentions_by_sentence(folder):
        for gene in (m for m in mentions if m.linked and m.annot_type == "gene"):
            diseases = (m for m in mentions if m.linked and m.annot_type == "disease")
            pairs_by_split[gene.doc_id in test_ids].update(
                (gene.identifier, m.identifier) for m in diseases
            )
    return pairs_by_split[False], pairs_by_split[True] - pairs_by_split[False]


def test_suggestions_match_or_beat_popularity_baseline_on_large_dataset(
    spark, data_dir
):
    large_dir = str(Path(data_dir).with_name("sf0.1"))
    known_pairs, new_pairs = get_known_and_new_pairs(large_dir)
    ranked = [
        disease
        for disease, _ in Counter(sorted(pair[1] for pair in known_pairs)).most_common()
    ]
    baseline_pairs = {
        (gene, disease)
        for gene in dict(known_pairs)
        for disease in islice((d for d in ranked if (gene, d) not in known_pairs), 10)
    }
    suggested = bag(
        predict_gene_disease_links(spark, large_dir).select("gene_id", "disease_id")
    )
    assert len(known_pairs) >= 5_000 and len(suggested.keys() & new_pairs) >= len(
        baseline_pairs & new_pairs
    )


def test_suggested_links(spark, folder, data_dir, logged):
    known_pairs, new_pairs = get_known_and_new_pairs(folder)
    known_counts = Counter(gene for gene, _ in known_pairs)
    diseases = {disease for _, disease in known_pairs}
    rows = predict_gene_disease_links(spark, folder).collect()
    suggested = {(row.gene_id, row.disease_id) for row in rows}

    expected_counts = Counter(
        {gene: min(10, len(diseases) - n) for gene, n in known_counts.items()}
    )
    assert (
        Counter(gene for gene, _ in suggested) == expected_counts
        and len(rows) == len(suggested) > 0
    )
    assert (
        not suggested & known_pairs
        and {disease for _, disease in suggested} <= diseases
    )
    expected_random_hits = sum(
        10 / (len(diseases) - known_counts[gene])
        for gene, disease in new_pairs
        if gene in known_counts and disease in diseases
    )
    if folder == data_dir:
        assert len(suggested & new_pairs) >= 4 * expected_random_hits
        assert logged()[-1] == pytest.approx(
            len(suggested & new_pairs) / len(new_pairs), abs=0.001
        )


def test_suggestions_match_brute_force_scoring(spark):
    known_pairs = {(f"g{n % 23}", f"d{n * n % 31}") for n in range(200)} | {
        ("lone", "d0")
    }
    diseases = {disease for _, disease in known_pairs}
    known_pairs |= {("greedy", disease) for disease in sorted(diseases)[2:]}
    community_by_gene = {f"g{n}": f"g{n % 3}" for n in range(23)}

    def get_top_suggestions(gene: str) -> list[tuple]:
        def score(disease: str) -> float:
            communities = [
                community_by_gene.get(g, g) for g, d in known_pairs if d == disease
            ]
            return communities.count(community_by_gene.get(gene, gene)) + 50 * len(
                communities
            ) / len(known_pairs)

        candidates = sorted(
            (-score(d), d) for d in diseases if (gene, d) not in known_pairs
        )
        return [
            (gene, rank, d, -neg_score)
            for rank, (neg_score, d) in enumerate(candidates[:4], 1)
        ]

    result_df = suggest_diseases(
        create_df(spark, list(known_pairs), "gene_id STRING, disease_id STRING"),
        create_df(
            spark, list(community_by_gene.items()), "gene_id STRING, community STRING"
        ),
        top=4,
    )
    assert_same_rows(
        result_df,
        [row for gene in dict(known_pairs) for row in get_top_suggestions(gene)],
    )


@pytest.fixture(scope="module")
def three_fields(tmp_path_factory) -> str:
    """Write a synthetic corpus of three topics, each with its own genes plus one shared gene."""
    annotations = [("unlinked", "pubtator", "gene", 0, 1, 0, "identifier=-")]
    strings = []
    for topic in "abc":
        for n in range(40):
            doc_id = f"{topic}{n}"
            genes = [
                "common",
                *(f"{topic}{(n + step) % 8}" for step in (0, 0, 1 + n % 3, 5)),
            ]
            strings.append((doc_id, " ".join(genes) if n else None))
            annotations.append((doc_id, "scnlp", "sentence", 0, 30, 0, None))
            annotations += [
                (doc_id, "pubtator", "gene", i, i + 1, i, f"identifier={gene}")
                for i, gene in enumerate(genes)
            ]
    folder = tmp_path_factory.mktemp("fields")
    return write_tables(folder, annotations=annotations * 2, doc_strings=strings)


def test_similar_concepts_share_a_topic(spark, three_fields):
    rows = learn_concept_embeddings(spark, three_fields, top=3).collect()
    assert len(rows) == 25 * 3
    assert all(math.isfinite(row.similarity) and row.similarity <= 1 for row in rows)
    assert all(
        row.identifier[0] == row.similar_id[0]
        for row in rows
        if row.identifier != "common"
    )


def test_approximate_nearest_neighbours_cover_all_concepts_with_high_recall(
    spark, data_dir, tmp_path
):
    neighbours, n_hits = defaultdict(set), 0
    for row in learn_concept_embeddings(spark, data_dir, str(tmp_path)).collect():
        neighbours[row.annot_type, row.identifier].add(row.similar_id)
    vectors = spark.read.parquet(str(tmp_path / "concept_vectors/rows")).toPandas()
    for annot_type, group in vectors.groupby("annot_type"):
        identifiers = group["identifier"].to_numpy()
        embeddings = np.stack(group["vector"])
        for identifier, order in zip(
            identifiers, np.argsort(np.eye(len(group)) * 9 - embeddings @ embeddings.T)
        ):
            assert len(neighbours[annot_type, identifier]) == min(5, len(group) - 1)
            n_hits += len(
                neighbours[annot_type, identifier] & set(identifiers[order[:5]])
            )
    assert len(vectors) > 1_000 and n_hits >= 0.9 * 5 * len(vectors)
