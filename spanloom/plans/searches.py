"""Span searches around the target genes. A *target* is a mention of one, of any annotation type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spanloom.corpus import Corpus
from spanloom.model import TARGET_GENES
from spanloom.operators.containment import (
    contained_in,
    containing,
    get_containing_spans,
    get_contained_spans,
)
from spanloom.operators.distance import after, before, near
from spanloom.operators.operands import select_spans
from spanloom.scratch import materialize

MAX_GAP = 30


def find_mentions_in_sections(
    corpus: Corpus, annot_type: str, section_type: str
) -> DataFrame:
    """Return the ``annot_type`` mentions contained in ``section_type`` sections."""
    return contained_in(
        corpus.mentions(annot_type), select_spans(corpus.sections(section_type))
    )


def find_mentions_in_target_titles(
    corpus: Corpus, annot_type: str, targets: Sequence[str]
) -> DataFrame:
    """Return the ``annot_type`` mentions in titles that contain a target."""
    titles = get_containing_spans(corpus.sections("title"), corpus.mentions_of(targets))
    return contained_in(corpus.mentions(annot_type), titles)


def find_mentions_in_target_sentences(
    corpus: Corpus, annot_type: str, targets: Sequence[str]
) -> DataFrame:
    """Return the ``annot_type`` mentions in sentences that contain a target."""
    sentences = get_containing_spans(corpus.sentences(), corpus.mentions_of(targets))
    return contained_in(corpus.mentions(annot_type), sentences)


def find_mentions_near_targets(
    corpus: Corpus, annot_type: str, targets: Sequence[str], max_gap: int = MAX_GAP
) -> DataFrame:
    """Return the distinct ``annot_type`` mentions within ``max_gap`` characters of a target."""
    return near(corpus.mentions(annot_type), corpus.mentions_of(targets), max_gap)


def spans_contained_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gene mentions in titles."""
    return find_mentions_in_sections(Corpus.read(spark, data_dir), "gene", "title")


def spans_containing(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = TARGET_GENES
) -> DataFrame:
    """Return the sentences that contain a target."""
    corpus = Corpus.read(spark, data_dir)
    return containing(corpus.sentences(), select_spans(corpus.mentions_of(targets)))


def spans_before(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] = TARGET_GENES,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Return the cell line mentions that end within ``max_gap`` characters before a target."""
    corpus = Corpus.read(spark, data_dir)
    return before(corpus.mentions("cellline"), corpus.mentions_of(targets), max_gap)


def spans_after(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] = TARGET_GENES,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Return the cell line mentions that start within ``max_gap`` characters after a target."""
    corpus = Corpus.read(spark, data_dir)
    return after(corpus.mentions("cellline"), corpus.mentions_of(targets), max_gap)


def spans_or(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] = TARGET_GENES,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Return the distinct cell line mentions within ``max_gap`` characters of a target.

    Equivalent to ``union_distinct`` of ``before`` and ``after``, but computed in one pass.
    """
    return find_mentions_near_targets(
        Corpus.read(spark, data_dir), "cellline", targets, max_gap
    )


def nested_span_search(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = TARGET_GENES
) -> DataFrame:
    """Find chemicals sharing an abstract sentence with a disease, where the title has a target."""
    corpus = Corpus.read(spark, data_dir)
    titles = get_containing_spans(corpus.sections("title"), corpus.mentions_of(targets))
    articles = get_containing_spans(corpus.sections("document"), titles)
    abstracts = get_contained_spans(corpus.sections("abstract"), articles)
    sentences = get_contained_spans(corpus.sentences(), abstracts)
    disease_sentences = materialize(
        get_containing_spans(sentences, corpus.mentions("disease"))
    )
    return contained_in(corpus.mentions("chemical"), disease_sentences)


def nested_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mentions contained in another mention, such as a gene in a disease name."""
    mentions = Corpus.read(spark, data_dir).mentions()
    return contained_in(mentions, mentions)
