"""Document quality classification using logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad click prediction", 2013). Shards of
the training set are fitted in parallel and their weights averaged. Scoring is one sparse dot
product per document and needs no shuffle.

Features include word-shape n-grams as well as word n-grams, so the model can detect all-caps text,
symbol noise and repetition even in words not seen during training.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.llm.arrays import mix64, to_struct_array
from spanloom.llm.documents import labelled_sample
from spanloom.llm.tasks import (
    Batches,
    n_parts,
    repartition_by_id,
    chunk_by_bytes,
    apply_text_udf,
)
from spanloom.llm.texts import Spans, Texts, ngram_hashes, ngram_spans
from spanloom.scratch import materialize

SHARD_BYTES = 12 << 20

# Map each byte to its class: uppercase, other letter or digit. All other bytes map to themselves.
_BYTE_CLASSES = np.arange(256)
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class NgramFeatures:
    """Word and shape n-grams of up to ``max_order`` words, hashed into ``2 ** n_bits`` columns.

    Each value is ``sqrt(n-gram count / word count)``, which normalises for text length.
    Column 0 is the intercept.
    """

    max_order: int = 2
    n_bits: int = 20

    def __len__(self) -> int:
        return 1 << self.n_bits

    def of(self, column: pa.Array) -> SparseRows:
        """Build a sparse feature matrix with one row per text."""
        texts = Texts(column)
        words = texts.words()
        word_hashes = texts.hashes(words.starts, words.ends)
        shape_hashes = _word_shapes(texts, words, word_hashes)
        flat_indices = [np.arange(len(texts)) << self.n_bits]
        for order in range(1, self.max_order + 1):
            ngrams = ngram_spans(words, order)
            row_bits = ngrams.owners() << self.n_bits
            for tokens in (word_hashes, shape_hashes):
                hashes = ngram_hashes(tokens, ngrams.starts, order) >> (
                    64 - self.n_bits
                )
                flat_indices.append(row_bits | np.maximum(hashes.view(np.int64), 1))
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows = flat_indices >> self.n_bits
        columns = flat_indices & (len(self) - 1)
        values = np.sqrt(counts / np.maximum(words.counts(), 1)[rows])
        values[columns == 0] = 1.0
        return SparseRows(rows, columns.astype(np.int32), values.astype(np.float32))


def _word_shapes(texts: Texts, words: Spans, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last byte classes and whether it repeats the previous word."""
    is_repeat = np.zeros(len(word_hashes), np.int64)
    bigram_starts = ngram_spans(words, 2).starts
    is_repeat[bigram_starts + 1] = (
        word_hashes[bigram_starts] == word_hashes[bigram_starts + 1]
    )
    first = _BYTE_CLASSES[texts.data[words.starts]]
    last = _BYTE_CLASSES[texts.data[words.ends - 1]]
    return mix64(first << 9 | last << 1 | is_repeat)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with learning rate ``alpha / (beta + sqrt(sum(gradient ** 2)))``."""

    alpha: float = 0.5
    beta: float = 0.2
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative regularised loss.

        As in the paper, ``z`` accumulates adjusted gradients and ``n`` squared gradients. A weight
        is exactly zero where ``abs(z) <= l1``.
        """
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], n_features: int
    ) -> np.ndarray:
        """Train online on ``(columns, values, label)`` examples and return the weights."""
        z, n = np.zeros(n_features), np.zeros(n_features)
        for columns, values, label in examples * self.epochs:
            old_n = n[columns]
            weights = self.weights(z[columns], old_n)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            n[columns] = new_n = old_n + gradient**2
            z[columns] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )
        return self.weights(z, n)


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hashed feature. Its size is independent of the corpus."""

    features: NgramFeatures
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        rows, columns, values = self.features.of(column)
        return _sigmoid(np.bincount(rows, self.weights[columns] * values))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 30_000,
    features: NgramFeatures = NgramFeatures(),
    learner: Ftrl = Ftrl(),
    shard_bytes: int = SHARD_BYTES,
) -> QualityModel:
    """Train on at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    With no training examples, all weights are zero and every text scores 0.5.
    """
    sample = materialize(labelled_sample(docs, labels, label, max_examples))
    n_shards = n_parts(
        sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0, shard_bytes
    )

    def fit_shard(batches: Batches) -> Batches:
        examples = []
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"]):
                rows, columns, values = features.of(batch["text"][chunk])
                row_splits = np.flatnonzero(np.diff(rows)) + 1
                targets = batch["label"][chunk].to_pylist()
                examples += zip(
                    np.split(columns, row_splits), np.split(values, row_splits), targets
                )
        weights = learner.fit(examples, len(features))
        nonzero_indices = np.flatnonzero(weights)
        yield pa.record_batch(
            {"feature": nonzero_indices, "weight": weights[nonzero_indices]}
        )

    sharded = sample.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(n_shards)))
    # Decimal addition is order-independent, which keeps training deterministic.
    weight_sum = F.sum(F.col("weight").cast("decimal(18, 12)")).cast("double")
    mean_weights = (
        repartition_by_id(sharded, n_shards, "shard")
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
        .mapInArrow(fit_shard, "feature BIGINT, weight DOUBLE")
        .groupBy("feature")
        .agg((weight_sum / n_shards).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(len(features), np.float32)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(features, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    All rows are preserved, and each score depends only on the row's text. Null or empty text is
    scored on the intercept alone. Existing columns with the same names are overwritten.
    """
    scored = apply_text_udf(
        docs, lambda column: to_struct_array(score=model.scores(column)), "score DOUBLE"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
