"""Queries that run each operator with production settings on the full tables in a data directory.

The directory must contain ``documents.parquet``. Some queries also need ``labels.parquet``
(``doc_id``, ``quality``, ``toxic``) or ``embeddings.parquet`` (``vec_id``, ``embedding``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.llm.jaccard_join import JaccardJoin
from spanloom.llm.line_dedup import delete_repeated_lines
from spanloom.llm.neighbours import nearest_neighbours
from spanloom.llm.packing import pack_documents
from spanloom.llm.quality_classifier import score_quality, train_quality_model
from spanloom.llm.quality_rules import (
    apply_quality_rules,
    train_line_model,
    weak_line_labels,
)
from spanloom.llm.sentence_pieces import PieceModel, encode_texts
from spanloom.llm.suffix_dedup import remove_repeated_strings
from spanloom.llm.toxicity import score_toxicity, train_toxicity_model

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold`` out of ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(BYTE_PAIR_FILE, tokenizer_dir),
        payload=F.crc32("ids").alias("ids_crc32"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with word-trigram Jaccard similarity >= 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, n_words=3, threshold=0.9).components()


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes.

    Return each document's removal counts and a digest of its remaining bytes.
    """
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every 20th vector, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def sentence_piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and check whether it round-trips."""
    model = PieceModel(tokenizer_file(SENTENCE_PIECE_FILE, tokenizer_dir))
    encoded = encode_texts(read_table(spark, data_dir, "documents"), model)
    return encoded.select(
        "doc_id", "ids", F.array_size("ids").alias("n_ids"), "round_trip"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, content share and pass/fail flags."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_line_model(weak_line_labels(docs, labels.filter(~in_fold(0, 5))))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = apply_quality_rules(docs, model)
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "content_share"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, 5)
    scored = score_quality(docs, train_quality_model(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate single lines and runs of lines, keeping the first occurrence."""
    cleaned = delete_repeated_lines(
        read_table(spark, data_dir, "documents"), short_repeats=True
    )
    return cleaned.select(
        "doc_id", "text", "n_lines", "n_deleted_lines", "deleted_runs"
    )


def toxic_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and find toxic passages, holding out 25% of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(2, 4)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "passages"
    )
