"""Queries that require the document strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.model import ANNOTATION_KEY, MENTION_KEY, SPAN_COLUMNS, TARGET_GENES
from spanloom.operators.concordance import (
    CONTEXT_COLUMNS,
    CONTEXT_WIDTH,
    build_concordance,
    get_first_rows,
    build_marked_concordance,
)
from spanloom.operators.containment import contained_in, join_containers
from spanloom.operators.distance import followed_by, near
from spanloom.operators.layout import ensure_min_partitions
from spanloom.operators.operands import select_spans
from spanloom.operators.ranking import concat_distinct, get_top_n_per_group
from spanloom.operators.segments import WORD_CHARACTER, words
from spanloom.operators.selection import with_properties
from spanloom.operators.text import with_text
from spanloom.plans.searches import (
    MAX_GAP,
    find_mentions_in_target_sentences,
    find_mentions_near_targets,
)
from spanloom.scratch import materialize
from spanloom.sources.data_root import DataRoot


def hydrate_cell_line_mentions(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = TARGET_GENES
) -> DataFrame:
    """Return cell line mentions that share a sentence with a target, with their covered text."""
    root = DataRoot(spark, data_dir)
    cell_lines = materialize(
        find_mentions_in_target_sentences(
            Corpus(root.annotations()), "cellline", targets
        )
    )
    hydrated_mentions = with_properties(
        with_text(cell_lines, root.strings()), "orig", "identifier"
    )
    return hydrated_mentions.select(*ANNOTATION_KEY, "orig", "identifier", "text")


def cell_line_concordance(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] = TARGET_GENES,
    count: int = 5,
    width: int = CONTEXT_WIDTH,
) -> DataFrame:
    """Return keyword-in-context lines for the first ``count`` cell line mentions near a target."""
    root = DataRoot(spark, data_dir)
    cell_lines = find_mentions_near_targets(
        Corpus(root.annotations()), "cellline", targets
    )
    first_mentions, doc_filter = get_first_rows(cell_lines.select(*MENTION_KEY), count)
    return build_concordance(first_mentions, root.strings().filter(doc_filter), width)


def gene_marked_concordance(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] = TARGET_GENES,
    count: int = 10,
    width: int = CONTEXT_WIDTH,
) -> DataFrame:
    """Return gene-tagged context for the first ``count`` cell lines in a sentence with a target."""
    root = DataRoot(spark, data_dir)
    corpus = Corpus(root.annotations())
    cell_lines = (
        find_mentions_in_target_sentences(corpus, "cellline", targets)
        .select(*MENTION_KEY)
        .distinct()
    )
    first_mentions, doc_filter = get_first_rows(cell_lines, count)
    strings = root.strings()
    genes = corpus.mentions("gene")
    return build_marked_concordance(
        first_mentions, strings.filter(doc_filter), genes.filter(doc_filter), width
    )


def target_concordance_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    targets: Sequence[str] = TARGET_GENES,
    width: int = CONTEXT_WIDTH,
) -> DataFrame:
    """Write a keyword-in-context line for every distinct mention of a target."""
    root = DataRoot.for_job(spark, data_dir, out_dir)
    mentions = with_properties(
        Corpus(root.annotations()).mentions_of(targets), "identifier"
    )
    distinct_mentions = materialize(
        mentions.select(*MENTION_KEY, "identifier").distinct()
    )
    return root.save(
        "target_concordance",
        build_concordance(distinct_mentions, root.strings(), width),
    )


def sample_mentions_for_review(
    spark: SparkSession, data_dir: str, *, per_type: int = 100, seed: int = 0
) -> DataFrame:
    """Sample distinct mentions uniformly within each type, with context for manual review.

    Selects the mentions with the lowest hashes, so row order and partitioning do not matter.
    """
    root = DataRoot(spark, data_dir)
    mentions = Corpus(root.annotations()).mentions().distinct()
    sample_hash = F.xxhash64(F.lit(seed), *MENTION_KEY)
    sampled_mentions = get_top_n_per_group(
        mentions, per_type, [sample_hash, *MENTION_KEY], ["annot_type"]
    )
    population_sizes = mentions.groupBy("annot_type").agg(
        F.count("*").alias("n_population")
    )
    sample = materialize(
        with_properties(sampled_mentions.join(population_sizes, "annot_type"), "orig")
    )
    concordance = build_concordance(sample, root.strings())
    context = F.concat(*CONTEXT_COLUMNS).alias("context_text")
    return concordance.select(*MENTION_KEY, "n_population", "orig", context)


def chemical_disease_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentences mentioning both a chemical and a disease, with their text, for curation."""
    root = DataRoot(spark, data_dir)
    corpus = Corpus(root.annotations())
    identifier_aggs = [
        concat_distinct(F.when(F.col("annot_type") == annot_type, F.col("identifier")))
        for annot_type in ("chemical", "disease")
    ]
    sentences = (
        join_containers(
            corpus.linked_mentions("chemical", "disease"),
            select_spans(corpus.sentences()),
        )
        .groupBy("doc_id", "outer_start_offset", "outer_end_offset")
        .agg(*identifier_aggs)
        .toDF(*SPAN_COLUMNS, "chemicals", "diseases")
        .filter((F.col("chemicals") != "") & (F.col("diseases") != ""))
    )
    return with_text(materialize(sentences), root.strings()).drop("n_chars")


def chemical_disease_linking_phrases(
    spark: SparkSession, data_dir: str, *, max_gap: int = MAX_GAP
) -> DataFrame:
    """Count the short phrases between a chemical and a following disease in the same sentence."""
    root = DataRoot(spark, data_dir)
    corpus = Corpus(root.annotations())
    pairs = followed_by(
        corpus.mentions("chemical"), corpus.mentions("disease"), max_gap
    )
    same_sentence_pairs = contained_in(pairs, select_spans(corpus.sentences()))
    gaps = materialize(
        same_sentence_pairs.select("doc_id", "gap_start", "gap_end").toDF(*SPAN_COLUMNS)
    )
    return (
        with_text(gaps, root.strings())
        .filter(F.col("end_offset") <= F.col("n_chars"))
        .groupBy(F.trim("text").alias("phrase"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("doc_id").alias("n_documents"),
        )
        .filter(F.col("phrase") != "")
    )


def target_context_words(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] = TARGET_GENES,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Count the words near a target, along with their frequency in the whole corpus.

    Word offsets are only needed for documents with a target. Elsewhere, words are just counted.
    """
    root = DataRoot(spark, data_dir)
    strings = ensure_min_partitions(root.strings(), "doc_id")
    anchors = materialize(select_spans(Corpus(root.annotations()).mentions_of(targets)))
    occurrences = words(
        strings.join(anchors.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    context_counts = (
        near(occurrences.select(*SPAN_COLUMNS, "word"), anchors, max_gap)
        .groupBy(F.lower("word").alias("word"))
        .agg(
            F.count("*").alias("n_near"),
            F.count_distinct("doc_id").alias("n_documents"),
        )
    )
    all_words = F.regexp_extract_all("text", F.lit(f"{WORD_CHARACTER}++"), 0)
    corpus_counts = (
        strings.select(F.explode(all_words).alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .agg(F.count("*").alias("n_corpus"))
    )
    return context_counts.join(corpus_counts, "word")
