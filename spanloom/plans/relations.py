"""Co-occurrence queries over mentions and concepts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus, min_year
from spanloom.model import CONCEPT_KEY, SPAN_COLUMNS
from spanloom.operators.cooccurrence import (
    SENTENCE_KEY_COLUMNS,
    pair_members,
    get_sentence_members,
)
from spanloom.operators.graph import symmetrize_pairs
from spanloom.operators.layout import find_hot_keys, salted_join
from spanloom.operators.nearest import with_nearest
from spanloom.operators.operands import select_spans
from spanloom.operators.ranking import get_top_n_per_group
from spanloom.operators.selection import of_type, with_properties
from spanloom.scratch import materialize


def gene_cell_line_sentence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of gene and cell line annotations that co-occur in a sentence."""
    corpus = Corpus.read(spark, data_dir)
    mention_cols = [
        "annot_type",
        "start_offset",
        "end_offset",
        "annot_id",
        "identifier",
    ]
    mentions = with_properties(corpus.mentions("gene", "cellline"), "identifier")
    members = materialize(
        get_sentence_members(mentions, corpus.sentences(), mention_cols)
    )

    def select_join_side(annot_type: str, prefix: str) -> DataFrame:
        prefixed_cols = [
            f"{prefix}_{name}" for name in ("start", "end", "annot_id", "identifier")
        ]
        return (
            of_type(members, annot_type)
            .drop("annot_type")
            .toDF(*SENTENCE_KEY_COLUMNS, *prefixed_cols)
        )

    return pair_members(
        select_join_side("gene", "gene"), select_join_side("cellline", "cell")
    )


def top_gene_partners(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """For each gene, return the ``top`` genes that share the most sentences with it."""
    pair_counts = (
        build_gene_pairs(get_genes_by_sentence(Corpus.read(spark, data_dir)))
        .groupBy("gene_id", "partner_id")
        .agg(
            F.count("*").alias("n_sentences"),
            F.count_distinct("doc_id").alias("n_documents"),
        )
    )
    partners = symmetrize_pairs(pair_counts, "gene_id", "partner_id")
    top_partners = get_top_n_per_group(
        partners, top, [F.desc("n_sentences"), "partner_id"], ["gene_id"]
    )
    return top_partners.select(
        "gene_id", "place", "partner_id", "n_sentences", "n_documents"
    )


def gene_disease_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score gene-disease pairs by sentence co-occurrence, and find the year they first co-occur.

    ``lift`` is the ratio of observed co-occurrences to those expected by chance.
    """
    corpus = Corpus.read(spark, data_dir)
    members = get_sentence_members(
        corpus.linked_mentions("gene", "disease"), corpus.sentences(), CONCEPT_KEY
    )
    members_with_year = materialize(
        salted_join(
            members, corpus.years(), ["doc_id"], "left", corpus.large_documents()
        )
    )
    genes, diseases = split_genes_and_diseases(members_with_year)
    pair_counts = materialize(
        pair_members(genes, diseases.drop("pub_year"))
        .groupBy("gene_id", "disease_id")
        .agg(
            F.count("*").alias("n_sentences"),
            F.count_distinct("doc_id").alias("n_documents"),
            min_year(F.col("pub_year")).alias("first_year"),
        )
    )
    pair_stats = pair_counts
    for concepts, join_key in ((genes, "gene_id"), (diseases, "disease_id")):
        marginal_counts = concepts.groupBy(join_key).agg(
            F.count("*").cast("double").alias(f"n_{join_key}")
        )
        pair_stats = salted_join(
            pair_stats,
            marginal_counts,
            [join_key],
            hot=find_hot_keys(pair_counts, [join_key]),
        )
    total_sentences = (
        select_spans(corpus.sentences())
        .distinct()
        .agg(F.count("*").cast("double"))
        .scalar()
    )
    lift = (
        F.col("n_sentences")
        * total_sentences
        / (F.col("n_gene_id") * F.col("n_disease_id"))
    )
    return pair_stats.select(
        "gene_id",
        "disease_id",
        "n_sentences",
        "n_documents",
        lift.alias("lift"),
        "first_year",
    )


def approx_frequent_concept_pairs(
    spark: SparkSession, data_dir: str, *, one_in: int = 5_000
) -> DataFrame:
    """Return concept pairs that make up at least ``1 / one_in`` of all sentence co-occurrences.

    The total pair count is derived from the number of concepts per sentence. A concept below the
    minimum support cannot be in a frequent pair, so the long tail is pruned before pairs are
    generated. The remaining pairs are cheap enough to count exactly.
    """
    corpus = Corpus.read(spark, data_dir)
    members = materialize(
        get_sentence_members(corpus.linked_mentions(), corpus.sentences(), CONCEPT_KEY)
    )
    group_size = F.col("count")
    n_pairs = (
        members.groupBy(*SENTENCE_KEY_COLUMNS)
        .count()
        .agg(F.sum(group_size * (group_size - 1) / 2))
        .first()[0]
        or 0
    )
    is_frequent = group_size * one_in >= n_pairs
    frequent_concepts = (
        members.groupBy(*CONCEPT_KEY).count().filter(is_frequent).drop("count")
    )
    candidates = materialize(
        salted_join(members, frequent_concepts, CONCEPT_KEY, "left_semi")
    )
    left_cols = ["type_a", "identifier_a"]
    right_cols = ["type_b", "identifier_b"]
    return (
        pair_members(
            candidates.toDF(*SENTENCE_KEY_COLUMNS, *left_cols),
            candidates.toDF(*SENTENCE_KEY_COLUMNS, *right_cols),
        )
        .filter(F.array(*left_cols) < F.array(*right_cols))
        .groupBy(*left_cols, *right_cols)
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "approx_sentences")
    )


def nearest_gene_for_mutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct mutation with the nearest linked gene in its document, if any."""
    corpus = Corpus.read(spark, data_dir)
    mutations = corpus.mentions("mutation").select(*SPAN_COLUMNS, "annot_id")
    return with_nearest(mutations, corpus.linked_mentions("gene"), "identifier").select(
        *mutations.columns,
        F.col("nearest.identifier").alias("gene_id"),
        F.col("nearest.start_offset").alias("gene_start"),
        F.col("nearest.end_offset").alias("gene_end"),
        "gap",
    )


def get_genes_by_sentence(corpus: Corpus) -> DataFrame:
    """Materialize one row per sentence and linked gene identifier."""
    genes = corpus.linked_mentions("gene")
    return materialize(get_sentence_members(genes, corpus.sentences(), ["identifier"]))


def build_gene_pairs(genes: DataFrame) -> DataFrame:
    """Return every gene pair in each sentence, with ``gene_id`` less than ``partner_id``."""
    pairs = pair_members(
        genes.toDF(*SENTENCE_KEY_COLUMNS, "gene_id"),
        genes.toDF(*SENTENCE_KEY_COLUMNS, "partner_id"),
    )
    return pairs.filter(F.col("gene_id") < F.col("partner_id"))


def split_genes_and_diseases(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sentence members into those with a ``gene_id`` and those with a ``disease_id``."""
    return tuple(
        of_type(members, annot_type)
        .drop("annot_type")
        .withColumnRenamed("identifier", f"{annot_type}_id")
        for annot_type in ("gene", "disease")
    )
