"""Toxic passage detection using maximal-scoring segments of token log-odds.

A single linear scan finds all maximal segments (Ruzzo and Tompa, 1999). Under the null model, a
clean text of n tokens has about ``n * rate * exp(-decay * s)`` segments scoring at least s (Karlin
and Altschul, 1990). This is a segment's *e-value*, which neither penalizes long texts nor dilutes
short passages within them. Evidence is summed over a text's passages and mapped to a probability
with a Gumbel CDF. Both distributions are fitted on examples held out from the lexicon.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    to_struct_array,
)
from spanloom.llm.documents import labelled_sample
from spanloom.llm.tasks import apply_text_udf
from spanloom.llm.toxic_terms import (
    LEAST_LOG_ODDS,
    Lexicon,
    count_terms,
    fit_lexicon,
    tokenize,
)
from spanloom.scratch import materialize

_HOLDOUT_MODULUS = 4
_LOCATIONS = np.arange(0.3, 4, 0.05).tolist()
_SCALES = np.arange(0.2, 1.2, 0.05).tolist()
_SEGMENTS_SCHEMA = "n_tokens BIGINT, passages ARRAY<STRUCT<start: BIGINT, end: BIGINT, log_odds: DOUBLE>>"


class _Segment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier segment starting at a lower prefix sum. Keeps the scan linear.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, sum)`` for every maximal-scoring segment.

    These are the highest-scoring segment and, recursively, the highest on either side of it.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive = np.flatnonzero(scores > 0)
    candidates = zip(
        positive.tolist(),
        prefix_sums[positive].tolist(),
        prefix_sums[positive + 1].tolist(),
    )
    segments: list[_Segment] = []
    for position, total_before, total_after in candidates:
        start, lower = position, len(segments) - 1
        while lower >= 0:
            previous = segments[lower]
            if previous.total_before < total_before:
                if previous.total_after >= total_after:
                    break
                start = previous.start
                total_before = previous.total_before
                del segments[lower:]
            lower = previous.lower
        segments.append(_Segment(start, position + 1, total_before, total_after, lower))
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in segments
    ]


@dataclass(frozen=True)
class NullDistribution:
    """Null model for segments in clean text: their ``rate`` per token and score ``decay``."""

    rate: float
    decay: float
    max_e_value: float = 0.02

    def log_e_value(self, passage: Column) -> Column:
        """Return the log expected count of segments scoring at least as high in ``n_tokens`` clean tokens."""
        excess = passage["log_odds"] - LEAST_LOG_ODDS
        return F.log(F.col("n_tokens") * self.rate) - self.decay * excess

    def significant(self) -> Column:
        """Return the ``passages`` with an e-value of at most ``max_e_value``."""
        return F.filter(
            "passages",
            lambda passage: self.log_e_value(passage) <= np.log(self.max_e_value),
        )

    def evidence(self) -> Column:
        """Return the total surprisal of significant passages, falling back to the top passage's."""

        def surprisal(passage: Column) -> Column:
            neg_log_e_value = -self.log_e_value(passage)
            return F.greatest(neg_log_e_value, F.lit(0.0)) + F.log1p(
                F.exp(-F.abs(neg_log_e_value))
            )

        total = F.aggregate(
            self.significant(), F.lit(0.0), lambda acc, x: acc + surprisal(x)
        )
        return F.greatest(total, F.array_max(F.transform("passages", surprisal)))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a null distribution, and Gumbel calibration parameters for the log evidence."""

    lexicon: Lexicon
    chance: NullDistribution
    location: float
    scale: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 40_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Train on up to ``max_examples`` documents labelled 0 or 1 in ``labels``.

    If either class has no examples, the model never detects a passage.
    """
    sample = labelled_sample(docs, labels, label, max_examples)
    examples = materialize(
        sample.withColumn("set_aside", F.hash("text") % _HOLDOUT_MODULUS == 0)
    )
    counts = materialize(count_terms(examples))
    train_lexicon = fit_lexicon(counts.filter(~F.col("set_aside")), max_terms)
    holdout = materialize(
        _with_segments(examples.filter("set_aside"), train_lexicon).drop("text")
    )
    null_dist = _fit_null_distribution(holdout.filter(F.col("label") == 0))
    histogram = holdout.groupBy(
        F.round(F.log1p(null_dist.evidence()), 2).alias("level"), "label"
    ).count()
    gumbel_params = _fit_gumbel_curve(
        np.array(sorted(histogram.collect()), float).reshape(-1, 3)
    )
    return ToxicityModel(fit_lexicon(counts, max_terms), null_dist, *gumbel_params)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``n_tokens``, the significant ``passages``, ``score`` (0 to 1) and ``predicted``.

    Each passage has ``start`` and ``end`` UTF-8 byte offsets, ``log_odds`` and ``e_value``. Ties
    between segments go to the shorter one. All rows are retained and scored only on their own text.
    Null or empty text has zero tokens and gets the minimum score. Existing columns with the same
    names are overwritten.
    """
    null_dist = model.chance
    score = F.exp(
        -F.exp((model.location - F.log1p(null_dist.evidence())) / model.scale)
    )
    passages = F.transform(
        null_dist.significant(),
        lambda passage: passage.withField(
            "e_value", F.exp(null_dist.log_e_value(passage))
        ),
    )
    scored = _with_segments(docs, model.lexicon).withColumns(
        {"score": score, "passages": passages}
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _with_segments(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    return apply_text_udf(
        docs, partial(_find_segments, lexicon=lexicon), _SEGMENTS_SCHEMA
    )


def _find_segments(column: pa.Array, lexicon: Lexicon) -> pa.Array:
    texts, tokens = tokenize(column)
    scores = lexicon.scores(texts, tokens)
    segments_by_text = [
        maximal_segments(text_scores)
        for text_scores in np.split(scores, tokens.offsets[1:-1])
    ]
    counts = [len(segments) for segments in segments_by_text]
    starts, ends, sums = (
        np.array([*chain.from_iterable(segments_by_text)], float).reshape(-1, 3).T
    )
    first_token = tokens.offsets[parent_indices(counts)]
    first_byte = texts.starts[parent_indices(counts)]
    passages = to_struct_array(
        start=tokens.starts[first_token + starts.astype(np.int64)] - first_byte,
        end=tokens.ends[first_token + ends.astype(np.int64) - 1] - first_byte,
        log_odds=sums,
    )
    return to_struct_array(
        n_tokens=tokens.counts(),
        passages=to_list_array(passages, lengths_to_offsets(counts)),
    )


def _fit_null_distribution(clean_docs: DataFrame) -> NullDistribution:
    """Fit a peaks-over-threshold model, smoothed with one pseudo-observation.

    The pseudo-observation has an excess of 1, the theoretical value for log-odds scores.
    """
    excesses = F.transform(
        "passages.log_odds", lambda log_odds: log_odds - LEAST_LOG_ODDS
    )
    excess = F.aggregate(excesses, F.lit(0.0), lambda acc, x: acc + x).cast(
        "decimal(20, 6)"
    )
    totals = clean_docs.agg(F.sum("n_tokens"), F.sum(F.size("passages")), F.sum(excess))
    n_tokens, n_peaks, total_excess = (
        float(total or 0) + 1 for total in totals.first()
    )
    return NullDistribution(rate=n_peaks / n_tokens, decay=n_peaks / total_excess)


def _fit_gumbel_curve(histogram: np.ndarray) -> tuple[float, float]:
    """Grid-search the Gumbel location and scale that best fit ``(level, label, count)`` rows.

    A pseudo-observation at each extreme regularizes the fit on small samples. Squared error is used
    so that a few toxic texts with no known terms cannot flatten the curve.
    """
    levels, labels, counts = np.vstack([histogram, [[0, 0, 1], [4, 1, 1]]]).T
    class_counts = np.where(labels == 1, counts @ labels, counts @ (1 - labels))
    targets = np.abs(labels - 1 / (class_counts + 2))

    def loss(params: tuple[float, float]) -> float:
        location, scale = params
        return counts @ (np.exp(-np.exp((location - levels) / scale)) - targets) ** 2

    return min(product(_LOCATIONS, _SCALES), key=loss)
