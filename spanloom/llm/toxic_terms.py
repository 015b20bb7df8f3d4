"""Per-token toxicity scores, estimated as log-odds under Dirichlet priors.

A *term* is a token or a stem (its first few bytes). Stems let inflected forms of a word share
evidence in any language. Most terms are unrelated to toxicity, and among millions of them many
occur only in toxic examples by chance. The prior is therefore a mixture of two Dirichlet
distributions over the class of a term's occurrences: a strong prior proportional to the class
sizes, and a weak prior skewed towards the toxic class.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.llm.arrays import find_sorted, mix64
from spanloom.llm.tasks import Batches, coalesce_batches, chunk_by_bytes
from spanloom.llm.texts import Spans, Texts, byte_class

STEM_BYTES = (4, 5, 6, 7)
# The weak prior: pseudo-counts for both classes and the expected number of terms that follow it.
TOXIC_PRIOR = 2.0
CLEAN_PRIOR = 0.1
EXPECTED_TOXIC_TERMS = 100
# Terms below the log-odds threshold are treated as out-of-vocabulary and get negative log-odds.
LEAST_LOG_ODDS, LEAST_DRIFT = 0.5, 0.01

_IN_TOKEN = byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
_COUNTED_BYTES = 3 << 20
_PREFILTER_BITS = 20


def tokenize(column: pa.Array) -> tuple[Texts, Spans]:
    """Return lowercased texts and their tokens: runs of letters, digits and non-ASCII characters."""
    texts = Texts(column, lower_case=True)
    return texts, texts.words(_IN_TOKEN)


def _iter_terms(texts: Texts, tokens: Spans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token indices and term hashes, first for full tokens and then for each stem length."""
    yield np.arange(len(tokens.starts)), texts.hashes(tokens.starts, tokens.ends).view(
        np.int64
    )
    prefixes = texts.octets[tokens.starts]
    lengths = tokens.ends - tokens.starts
    for n_bytes in STEM_BYTES:
        token_indices = np.flatnonzero(lengths >= n_bytes)
        yield token_indices, mix64(prefixes[token_indices] << (64 - 8 * n_bytes)).view(
            np.int64
        )


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of ``terms``, their ``log_odds``, and out-of-vocabulary log-odds (``others``)."""

    terms: np.ndarray
    log_odds: np.ndarray
    others: float

    def scores(self, texts: Texts, tokens: Spans) -> np.ndarray:
        """Score each token with the maximum log-odds of its terms."""
        scores = np.full(len(tokens.starts), self.others)
        for token_indices, terms in _iter_terms(texts, tokens):
            candidates = np.flatnonzero(self._screen[terms >> (64 - _PREFILTER_BITS)])
            positions = find_sorted(self.terms, terms[candidates])
            matched = token_indices[candidates[positions >= 0]]
            scores[matched] = np.maximum(
                scores[matched], self.log_odds[positions[positions >= 0]]
            )
        return scores

    @cached_property
    def _screen(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.terms >> (64 - _PREFILTER_BITS)] = True
        return prefilter


def count_terms(examples: DataFrame) -> DataFrame:
    """Count each ``term`` by class in examples with ``text``, ``label`` and ``set_aside`` columns.

    A token counts once per document. Across toxic documents it also counts only once per context
    (previous and next token); otherwise a few duplicates of a document would make all its rare
    words look toxic. A context is held out only if all its documents are.
    """

    def count_partition(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, _COUNTED_BYTES):
            for rows in chunk_by_bytes(batch["text"], _COUNTED_BYTES):
                yield from _count_chunk_terms(batch[rows])

    schema = (
        "term BIGINT, set_aside BOOLEAN, context INT, n_docs BIGINT, is_token BOOLEAN"
    )
    sorted_examples = examples.select(
        "text", "label", "set_aside"
    ).sortWithinPartitions("set_aside")
    is_clean = F.col("context") == 0
    return (
        sorted_examples.mapInArrow(count_partition, schema)
        .groupBy("term", "is_token", "context", is_clean & F.col("set_aside"))
        .agg(
            F.sum("n_docs").alias("n_docs"), F.bool_and("set_aside").alias("set_aside")
        )
        .groupBy("term", "set_aside", "is_token")
        .agg(
            F.count_if(~is_clean).alias("n_toxic"),
            F.sum(F.when(is_clean, F.col("n_docs")).otherwise(0)).alias("n_clean"),
        )
    )


def _count_chunk_terms(examples: pa.RecordBatch) -> Batches:
    texts, tokens = tokenize(examples["text"])
    text_indices = tokens.owners()
    hashes = texts.hashes(tokens.starts, tokens.ends)
    prev_hashes = np.roll(hashes, 1) * (np.diff(text_indices, prepend=-1) == 0)
    next_hashes = np.roll(hashes, -1) * (np.diff(text_indices, append=-1) == 0)
    contexts = ((mix64(prev_hashes) + next_hashes) | 1).astype(np.int32) * examples[
        "label"
    ].to_numpy()[text_indices]
    is_first = np.zeros(len(hashes), bool)
    is_first[np.unique(hashes + text_indices.view(np.uint64), return_index=True)[1]] = (
        True
    )
    for term_type, (token_indices, terms) in enumerate(_iter_terms(texts, tokens)):
        dedup_mask = is_first[token_indices]
        keys = {
            "term": terms[dedup_mask],
            "set_aside": examples["set_aside"].take(
                text_indices[token_indices[dedup_mask]]
            ),
            "context": contexts[token_indices[dedup_mask]],
        }
        groups = pa.table(keys).group_by(list(keys), use_threads=False)
        counts = groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "n_docs"}
        )
        yield from counts.append_column(
            "is_token", [np.full(len(counts), not term_type)]
        ).to_batches()


def fit_lexicon(counts: DataFrame, max_terms: int) -> Lexicon:
    """Build a lexicon of up to ``max_terms`` top terms by log-odds from ``count_terms`` output."""
    counts = counts.groupBy("term", "is_token").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    )
    totals = counts.filter("is_token").agg(
        F.count("*"), F.sum("n_toxic"), F.sum("n_clean")
    )
    vocab_size, total_toxic, total_clean = totals.first()
    if not (total_toxic and total_clean):
        return Lexicon(np.empty(0, np.int64), np.empty(0), -LEAST_DRIFT)
    base_rate = total_toxic / (total_toxic + total_clean)
    prior_odds = EXPECTED_TOXIC_TERMS / max(vocab_size, 100 * EXPECTED_TOXIC_TERMS)
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    top_terms = (
        counts.filter(n_toxic * total_clean > n_clean * total_toxic)
        .withColumn("log_odds", _log_odds(n_toxic, n_clean, base_rate, prior_odds))
        .filter(F.col("log_odds") >= LEAST_LOG_ODDS)
        .orderBy(F.desc("log_odds"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    tokens = top_terms.filter(top_terms["is_token"])
    excess_freq = (
        tokens["n_toxic"].to_numpy() / total_toxic
        - tokens["n_clean"].to_numpy() / total_clean
    )
    oov_log_odds = -max(float(excess_freq.sum()), LEAST_DRIFT)
    return Lexicon(
        top_terms["term"].to_numpy(), top_terms["log_odds"].to_numpy(), oov_log_odds
    )


def _log_odds(
    n_toxic: Column, n_clean: Column, base_rate: float, prior_odds: float
) -> Column:
    """Return the posterior log-odds that a term's next occurrence is toxic, minus the baseline."""
    prior = (F.lit(TOXIC_PRIOR), F.lit(CLEAN_PRIOR))
    toxic_loglik = _log_beta(n_toxic + TOXIC_PRIOR, n_clean + CLEAN_PRIOR) - _log_beta(
        *prior
    )
    neutral_loglik = n_toxic * math.log(base_rate) + n_clean * math.log1p(-base_rate)
    posterior_weight = 1 / (1 + F.exp(neutral_loglik - toxic_loglik) / prior_odds)
    smoothed_rate = (n_toxic + TOXIC_PRIOR) / (
        n_toxic + n_clean + TOXIC_PRIOR + CLEAN_PRIOR
    )
    toxic_prob = base_rate + posterior_weight * (smoothed_rate - base_rate)
    return -F.log(1 / toxic_prob - 1) - math.log(base_rate / (1 - base_rate))


def _log_beta(a: Column, b: Column) -> Column:
    return _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifted by one to stay accurate for small x."""
    z = x + 1
    return (
        (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + 1 / (12 * z) - F.log(x)
    )
