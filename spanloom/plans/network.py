"""Gene co-occurrence network, with edges weighted by the number of sentences two genes share."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.model import TARGET_GENES
from spanloom.operators.communities import communities
from spanloom.operators.cooccurrence import SENTENCE_KEY_COLUMNS
from spanloom.operators.graph import (
    Cliques,
    Graph,
    connected_components,
    compute_hop_distances,
    page_rank,
)
from spanloom.operators.layout import salted_join
from spanloom.plans.relations import build_gene_pairs, get_genes_by_sentence


def build_gene_network(corpus: Corpus) -> Graph:
    """Build the co-occurrence graph of the genes that have at least one edge."""
    pairs = build_gene_pairs(get_genes_by_sentence(corpus))
    return Graph.from_edges(pairs.groupBy("gene_id", "partner_id").count())


def build_star_network(genes: DataFrame) -> Graph:
    """Build a graph that connects each sentence's genes as a star instead of a clique.

    This preserves the full graph's connectivity with one edge per gene in a sentence. The centre
    is chosen by hashing the sentence and gene, so identifier sort order does not create hubs.
    """
    gene = F.col("identifier")
    centre = F.col("centre")
    min_hash_gene = F.min(F.struct(F.xxhash64(*SENTENCE_KEY_COLUMNS, gene), gene))[
        "identifier"
    ]
    centres = genes.groupBy(*SENTENCE_KEY_COLUMNS).agg(min_hash_gene.alias("centre"))
    edges = salted_join(genes, centres, SENTENCE_KEY_COLUMNS).filter(gene != centre)
    return Graph.from_edges(
        edges.groupBy(F.least(gene, centre), F.greatest(gene, centre)).count()
    )


def gene_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gene's connected component, identified by the component's minimum gene ID."""
    components = connected_components(
        build_star_network(get_genes_by_sentence(Corpus.read(spark, data_dir)))
    )
    return components.toDF("gene_id", "component_id", "n_genes")


def gene_network_pagerank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each gene's degree and weighted PageRank."""
    ranks = page_rank(
        build_gene_network(Corpus.read(spark, data_dir)), iterations, damping
    )
    return ranks.toDF("gene_id", "n_partners", "score")


def gene_hops_from_targets(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = TARGET_GENES
) -> DataFrame:
    """Return each gene's hop distance and next hop to the targets, or nulls if unreachable.

    Traverses the bipartite gene-sentence graph to avoid generating gene pairs.
    """
    genes = get_genes_by_sentence(Corpus.read(spark, data_dir))
    members = genes.select(F.struct(*SENTENCE_KEY_COLUMNS), "identifier").toDF(
        "clique", "node"
    )
    distances = compute_hop_distances(Cliques.from_members(members), targets)
    return distances.toDF("gene_id", "hops", "via_id")


def gene_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each gene to a community of frequently co-occurring genes."""
    assignments = communities(build_gene_network(Corpus.read(spark, data_dir)))
    return assignments.toDF("gene_id", "community_id", "n_genes")
