"""Concept embeddings and nearest neighbours, for query expansion by identifier.

Sentence vectors are initialized as hashed bags of words and propagated to the concepts they contain.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.learning.vectors import DIMENSIONS, propagate
from spanloom.model import CONCEPT_KEY, SPAN_COLUMNS
from spanloom.operators.cooccurrence import SENTENCE_KEY_COLUMNS, get_sentence_members
from spanloom.operators.layout import salted_join, spread
from spanloom.operators.ranking import with_row_number, get_top_n_per_group
from spanloom.operators.text import with_text
from spanloom.scratch import materialize
from spanloom.sources.data_root import DataRoot

PATH_BITS = 48
CONCEPTS_PER_BATCH = 256

_PAIR_SCHEMA = (
    "annot_type STRING, identifier STRING, similar_id STRING, similarity DOUBLE"
)


def learn_concept_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top: int = 5,
    smoothing_steps: int = 3,
    n_trees: int = 16,
    leaf_size: int = 48,
) -> DataFrame:
    """Write the embeddings table and return each concept's nearest neighbours of the same type.

    Each concept gets ``top`` neighbours, or all other concepts of its type if there are fewer.
    More trees and larger leaves improve recall.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    vectors = concept_vectors(
        Corpus(root.annotations()), root.strings(), smoothing_steps
    )
    return similar_concepts(
        root.save("concept_vectors", vectors), top, n_trees, leaf_size
    )


def concept_vectors(
    corpus: Corpus, strings: DataFrame, smoothing_steps: int
) -> DataFrame:
    """Compute a ``vector`` for every concept that occurs in a sentence."""
    occurrences = get_sentence_members(
        corpus.linked_mentions(), corpus.sentences(), CONCEPT_KEY
    )
    members = materialize(
        occurrences.repartitionByRange(*SENTENCE_KEY_COLUMNS, *CONCEPT_KEY)
    )
    sentence_vectors = _bag_of_words_vectors(
        members.select(*SENTENCE_KEY_COLUMNS).distinct(), strings
    )
    return propagate(members, SENTENCE_KEY_COLUMNS, sentence_vectors, smoothing_steps)


def similar_concepts(
    vectors: DataFrame, top: int, n_trees: int, leaf_size: int
) -> DataFrame:
    """Find approximate cosine nearest neighbours with an LSH forest (Bawa et al., 2005).

    Each tree splits the concepts of a type by random hyperplanes. Only concepts in the same leaf
    are compared, so the cost is linear rather than quadratic. A concept's global ``top`` can only
    come from its per-leaf ``top``, so all other pairs are pruned before the shuffle.
    """
    assignments = _build_lsh_leaves(vectors, n_trees, max(leaf_size, top + 1)).join(
        vectors, list(CONCEPT_KEY)
    )
    members = F.sort_array(F.collect_list(F.struct("identifier", "vector"))).alias(
        "members"
    )
    leaves = (
        spread(assignments, "annot_type", "leaf")
        .groupBy("annot_type", "leaf")
        .agg(members)
    )
    pairs = (
        _nearest_in_leaves(leaves, top)
        .repartition(*CONCEPT_KEY)
        .groupBy(*CONCEPT_KEY, "similar_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    top_pairs = get_top_n_per_group(
        pairs, top, [F.desc("similarity"), "similar_id"], CONCEPT_KEY
    )
    return top_pairs.select(*CONCEPT_KEY, "place", "similar_id", "similarity")


def _nearest_in_leaves(leaves: DataFrame, top: int) -> DataFrame:
    """Return each member's ``top`` cosine neighbours in its leaf, breaking ties by member order."""

    def search_leaf(
        annot_type: pa.Scalar, members: pa.StructArray
    ) -> Iterator[pa.RecordBatch]:
        ids, vectors = members.flatten()
        components = vectors.flatten().to_numpy().reshape(-1, DIMENSIONS).T
        n_neighbours = min(top, len(ids) - 1)
        for start in range(0, len(ids), CONCEPTS_PER_BATCH):
            query_idx = np.arange(start, min(start + CONCEPTS_PER_BATCH, len(ids)))
            # Unlike matmul, a fixed summation order gives a pair the same similarity in every leaf.
            products = (
                np.multiply.outer(values[query_idx], values) for values in components
            )
            similarities = np.minimum(reduce(np.add, products), 1).astype(np.float64)
            similarities[query_idx - start, query_idx] = -np.inf
            neighbour_idx = np.argsort(-similarities, kind="stable")[:, :n_neighbours]
            yield pa.record_batch(
                {
                    "annot_type": pa.repeat(annot_type, neighbour_idx.size),
                    "identifier": ids.take(query_idx.repeat(n_neighbours)),
                    "similar_id": ids.take(neighbour_idx.ravel()),
                    "similarity": np.take_along_axis(
                        similarities, neighbour_idx, 1
                    ).ravel(),
                }
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for annot_type, members in zip(*batch.columns):
                yield from search_leaf(annot_type, members.values)

    return leaves.select("annot_type", "members").mapInArrow(
        search_partition, _PAIR_SCHEMA
    )


def _build_lsh_leaves(vectors: DataFrame, n_trees: int, leaf_size: int) -> DataFrame:
    """Assign each concept a ``leaf`` per tree: a contiguous range of concepts sorted by LSH path.

    A path has one bit per hyperplane. Using ranges fills a small branch from its parent, so a leaf
    has at least ``leaf_size`` concepts, if the type has that many, and fewer than twice that.
    """
    normals = np.random.default_rng(0).standard_normal((n_trees, PATH_BITS, DIMENSIONS))

    @F.arrow_udf("ARRAY<BIGINT>")
    def compute_paths(batch: pa.Array) -> pa.Array:
        points = batch.flatten().to_numpy().reshape(-1, DIMENSIONS)
        bits = np.einsum("nd,tbd->ntb", points, normals) > 0
        return pa.array(
            (bits @ (1 << np.arange(bits.shape[2]))).tolist(), pa.list_(pa.int64())
        )

    tree_and_path = F.posexplode(compute_paths("vector")).alias("tree", "path")
    paths = materialize(vectors.select(*CONCEPT_KEY, tree_and_path))
    ranked = with_row_number(
        paths, "place", ["path", "identifier"], ["annot_type", "tree"]
    )
    n_leaves = F.greatest(F.floor(F.col("count") / leaf_size), F.lit(1))
    leaf_index = F.floor((F.col("place") - 1) * n_leaves / F.col("count")).alias("run")
    with_counts = salted_join(
        ranked, vectors.groupBy("annot_type").count(), ["annot_type"]
    )
    return with_counts.select(*CONCEPT_KEY, F.struct("tree", leaf_index).alias("leaf"))


def _bag_of_words_vectors(sentences: DataFrame, strings: DataFrame) -> DataFrame:
    text = F.lower(F.coalesce("text", F.lit("")))
    tokenized = with_text(
        materialize(sentences.toDF(*SPAN_COLUMNS)), strings
    ).withColumn("words", F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))
    hashed = HashingTF(
        inputCol="words", outputCol="bag", numFeatures=DIMENSIONS
    ).transform(tokenized)
    return hashed.select(*SPAN_COLUMNS, vector_to_array("bag", "float32")).toDF(
        *SENTENCE_KEY_COLUMNS, "vector"
    )
