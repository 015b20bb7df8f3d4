"""Link prediction for genes and diseases that have not yet co-occurred.

Genes are clustered into communities by sentence co-occurrence. A disease is scored for a gene by
the number of genes it is linked to in that gene's community, smoothed with a global popularity
prior. This gives one ranking per community, from which each gene's known diseases are excluded.
A gene's best candidates are therefore near the top of the community or global ranking, which
avoids a cross join of genes and diseases.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.learning.holdout import FIRST_TEST_YEAR, Holdout, score
from spanloom.model import CONCEPT_KEY
from spanloom.operators.communities import communities
from spanloom.operators.cooccurrence import pair_members, get_sentence_members
from spanloom.operators.layout import salted_join
from spanloom.operators.ranking import with_row_number, get_top_n_per_group
from spanloom.operators.selection import of_type
from spanloom.plans.network import build_star_network
from spanloom.plans.relations import split_genes_and_diseases
from spanloom.scratch import materialize

log = logging.getLogger(__name__)

PAIR_COLUMNS = ["gene_id", "disease_id"]

# Weight of the global prior, in pseudo-counts, used to smooth each community's disease counts.
PRIOR_PAIRS = 50


def predict_gene_disease_links(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 10,
    first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict the ``top`` new diseases for each gene and log recall on unseen test pairs."""
    corpus = Corpus.read(spark, data_dir)
    holdout = Holdout.by_year(corpus, first_test_year)
    members = materialize(
        get_sentence_members(
            corpus.linked_mentions("gene", "disease"), corpus.sentences(), CONCEPT_KEY
        )
    )
    train_members = materialize(holdout.training(members))
    known_pairs = materialize(_gene_disease_pairs(train_members))
    gene_communities = communities(
        build_star_network(of_type(train_members, "gene"))
    ).select("node", "group")
    suggestions = materialize(
        suggest_diseases(
            known_pairs, gene_communities.toDF("gene_id", "community"), top
        )
    )
    new_pairs = _gene_disease_pairs(holdout.test(members)).join(
        known_pairs, PAIR_COLUMNS, "left_anti"
    )
    metrics = score(suggestions, new_pairs, PAIR_COLUMNS)
    log.info(
        "new test pairs: %d found, a share of %.3f", metrics.n_right, metrics.recall
    )
    return suggestions


def suggest_diseases(
    known_pairs: DataFrame, gene_communities: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` new diseases for each gene in ``known_pairs``, which must be distinct."""
    genes = materialize(
        known_pairs.groupBy("gene_id")
        .agg(F.count("*").alias("n_known"))
        .join(gene_communities, "gene_id", "left")
        .withColumn("community", F.coalesce("community", "gene_id"))
    )
    prior = (PRIOR_PAIRS * F.count("*") / max(known_pairs.count(), 1)).alias("score")
    sort_order = [F.desc("score"), "disease_id"]
    global_ranking = with_row_number(
        known_pairs.groupBy("disease_id").agg(prior), "rank", sort_order
    )
    community_counts = (
        salted_join(known_pairs, genes, ["gene_id"])
        .groupBy("community", "disease_id")
        .count()
    )
    smoothed = salted_join(
        materialize(community_counts), global_ranking, ["disease_id"]
    ).select(
        "community", "disease_id", (F.col("count") + F.col("score")).alias("score")
    )
    community_ranking = with_row_number(
        smoothed, "rank", sort_order, within=["community"]
    )

    candidate_ranks = genes.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.col("n_known") + top))
    )
    candidates = (
        salted_join(candidate_ranks, global_ranking, ["rank"])
        .unionByName(
            salted_join(candidate_ranks, community_ranking, ["community", "rank"])
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("score").alias("score"))
        .join(known_pairs, PAIR_COLUMNS, "left_anti")
    )
    top_candidates = get_top_n_per_group(candidates, top, sort_order, ["gene_id"])
    return top_candidates.select("gene_id", "place", "disease_id", "score")


def _gene_disease_pairs(members: DataFrame) -> DataFrame:
    return (
        pair_members(*split_genes_and_diseases(members))
        .select(*PAIR_COLUMNS)
        .distinct()
    )
