"""Stage four: corpus statistics and rankings of entities that co-occur with the target genes."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.model import (
    MENTION_SET,
    SECTION_SET,
    SENTENCE_SET,
    SPAN_COLUMNS,
    TARGET_GENES,
)
from spanloom.operators.containment import contained_in, get_containing_spans
from spanloom.operators.cooccurrence import get_sentence_members
from spanloom.operators.distance import near
from spanloom.operators.layout import apply_bloom_filter
from spanloom.operators.operands import select_spans, union_by_name
from spanloom.operators.ranking import (
    count_identifiers,
    mention_count_order,
    with_row_number,
    rank_identifiers,
    count_surface_forms,
    get_top_n_per_group,
    with_total,
)
from spanloom.operators.selection import load_properties, of_type, with_properties
from spanloom.plans.searches import (
    MAX_GAP,
    find_mentions_in_sections,
    find_mentions_in_target_sentences,
    find_mentions_in_target_titles,
    find_mentions_near_targets,
)
from spanloom.scratch import materialize
from spanloom.sources.data_root import DataRoot

log = logging.getLogger(__name__)


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting document rows, rows per annotation set and distinct documents."""
    return count_rows(Corpus.read(spark, data_dir))


def documents_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count document rows per year, in year order. Years are raw strings and are not normalized."""
    return with_row_number(
        count_years(Corpus.read(spark, data_dir)), "place", ["pub_year"]
    )


def title_diseases_with_targets(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = TARGET_GENES
) -> DataFrame:
    """Rank the diseases in titles that also mention a target."""
    diseases = find_mentions_in_target_titles(
        Corpus.read(spark, data_dir), "disease", targets
    )
    return rank_identifiers(diseases).drop("n_total")


def cell_lines_near_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[str] = TARGET_GENES,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Rank the cell lines within ``max_gap`` characters of a target, on either side."""
    cell_lines = find_mentions_near_targets(
        Corpus.read(spark, data_dir), "cellline", targets, max_gap
    )
    return rank_identifiers(cell_lines).drop("n_total")


def cell_lines_in_target_sentences(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = TARGET_GENES
) -> DataFrame:
    """Rank the cell lines that share a sentence with a target."""
    return rank_identifiers(
        find_mentions_in_target_sentences(
            Corpus.read(spark, data_dir), "cellline", targets
        )
    )


def genes_in_target_sentences(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = TARGET_GENES
) -> DataFrame:
    """For each target (``anchor_id``), rank the genes in its sentences, including the target."""
    corpus = Corpus.read(spark, data_dir)
    sentences = materialize(
        _get_sentences_by_anchor(corpus, corpus.mentions_of(targets))
    )
    return rank_identifiers(
        _get_genes_by_anchor(corpus, sentences, targets), by=["anchor_id"]
    )


def title_gene_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the genes in titles."""
    return rank_identifiers(
        find_mentions_in_sections(Corpus.read(spark, data_dir), "gene", "title")
    )


def abstract_gene_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the genes in abstracts."""
    return rank_identifiers(
        find_mentions_in_sections(Corpus.read(spark, data_dir), "gene", "abstract")
    )


def run_query_scenarios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    targets: Sequence[str] = TARGET_GENES,
    top: int = 5,
) -> DataFrame:
    """Run all ranking scenarios together and return the top identifiers for each.

    Also logs the corpus counts and writes the document counts per year to a table.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    corpus = Corpus(root.annotations())
    log.info("corpus: %s", count_rows(corpus).drop("n_doc_ids").first().asDict())
    root.save("documents_per_year", count_years(corpus))
    log.info(
        "documents per year: written to %s", root.output_path("documents_per_year")
    )

    anchors = materialize(corpus.mentions_of(targets))
    anchor_corpus = _materialize_anchor_corpus(corpus, anchors)
    sentences = materialize(_get_sentences_by_anchor(anchor_corpus, anchors))
    titles = get_containing_spans(anchor_corpus.sections("title"), anchors)
    mentions_by_scenario = {
        "title_diseases": contained_in(anchor_corpus.mentions("disease"), titles),
        "near_cell_lines": near(anchor_corpus.mentions("cellline"), anchors, MAX_GAP),
        "title_genes": find_mentions_in_sections(corpus, "gene", "title"),
        "abstract_genes": find_mentions_in_sections(corpus, "gene", "abstract"),
        "sentence_cell_lines": contained_in(
            anchor_corpus.mentions("cellline"), select_spans(sentences)
        ),
    }
    scenario_dfs = [
        df.select(F.lit(name).alias("scenario"), "other")
        for name, df in mentions_by_scenario.items()
    ]
    cooccurring_genes = _get_genes_by_anchor(anchor_corpus, sentences, targets).select(
        F.concat(F.lit("genes_with_"), "anchor_id").alias("scenario"), "other"
    )
    surface_forms = load_properties(
        count_surface_forms(
            union_by_name([*scenario_dfs, cooccurring_genes]), ["scenario"]
        )
    )
    counts = materialize(count_identifiers(surface_forms, ["scenario"]))
    top_ranked = get_top_n_per_group(
        with_total(counts, ["scenario"]), top, mention_count_order(), ["scenario"]
    )
    return top_ranked.select(
        "scenario", "place", "identifier", "labels", "n_mentions", "n_total"
    )


def count_rows(corpus: Corpus) -> DataFrame:
    """Compute the aggregate counts returned by ``corpus_counts``."""
    annot_set = F.col("annot_set")
    count_conditions = {
        "n_documents": (annot_set == SECTION_SET) & (F.col("annot_type") == "document"),
        "n_section": annot_set == SECTION_SET,
        "n_entity": annot_set == MENTION_SET,
        "n_sentence": annot_set == SENTENCE_SET,
    }
    return corpus.annotations.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.count_distinct("doc_id").alias("n_doc_ids"),
    )


def count_years(corpus: Corpus) -> DataFrame:
    """Count document rows per year, like ``documents_per_year`` but unordered."""
    documents = with_properties(corpus.sections("document"), "year")
    return documents.groupBy(F.col("year").alias("pub_year")).agg(
        F.count("*").alias("n_documents")
    )


def _materialize_anchor_corpus(corpus: Corpus, anchors: DataFrame) -> Corpus:
    """Materialize, in one pass, the rows the scenarios need from documents with an anchor."""
    candidates = of_type(
        corpus.annotations, "title", "sentence", "disease", "cellline", "gene"
    )
    return Corpus(materialize(apply_bloom_filter(candidates, anchors, "doc_id")))


def _get_sentences_by_anchor(corpus: Corpus, anchors: DataFrame) -> DataFrame:
    anchors_with_ids = with_properties(anchors, "identifier")
    return get_sentence_members(
        anchors_with_ids, corpus.sentences(), ["identifier"]
    ).toDF(*SPAN_COLUMNS, "anchor_id")


def _get_genes_by_anchor(
    corpus: Corpus, sentences: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Find genes per anchor. Searches all genes once, then explodes the few matches by target."""
    matched_genes = contained_in(corpus.mentions("gene"), select_spans(sentences))
    genes = matched_genes.withColumn(
        "anchor_id", F.explode(F.lit(sorted(set(targets))))
    )
    return contained_in(genes, sentences, by=["anchor_id"])
