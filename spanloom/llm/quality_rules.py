"""Document quality filtering by the fraction of text that is content rather than boilerplate.

Two heuristics reject texts that are too short or too repetitive. For the rest, a conditional random
field (CRF) labels each line from its shape and neighbouring lines, so a short line can be content
within prose but boilerplate within a menu. Applying the rules needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from spanloom.llm.chain_crf import ChainCrf, fit_chain_crf
from spanloom.llm.documents import labelled_sample
from spanloom.llm.tasks import Batches, chunk_by_bytes, apply_text_udf
from spanloom.llm.texts import (
    WHITE_SPACE,
    Spans,
    Texts,
    byte_class,
    ngram_hashes,
    ngram_spans,
)
from spanloom.operators.layout import with_columns_evaluated_once, salted_join
from spanloom.scratch import materialize

REPEAT_WINDOW = 3
TRAINING_CHAIN_LINES = 64

_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_DIGITS = byte_class(string.digits.encode())
_WORD_CHARACTERS = byte_class({*range(0x80), *range(0xC0, 0x100)} - set(WHITE_SPACE))
_END_PUNCTUATION = list(b".!?\"'")

# Bin edges for each line metric. Each bin becomes one feature.
_FEATURE_BIN_EDGES = {
    "words": (1, 2, 4, 8, 16, 32, 64),
    "word_length": (3, 4, 6, 8, 12),
    "symbol_share": (0.001, 0.02, 0.05, 0.1, 0.2),
    "capital_share": (0.001, 0.1, 0.3, 0.5),
    "digit_share": (0.001, 0.1, 0.3),
    "repeat_share": (0.001, 0.25, 0.5, 0.9),
    "has_end_mark": (1,),
    "is_duplicate": (1,),
    "words_if_first": (1, 16),
    "words_if_last": (1, 16),
}
_FEATURE_OFFSETS = lengths_to_offsets(
    [len(edges) + 1 for edges in _FEATURE_BIN_EDGES.values()]
)

_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, content_chars BIGINT, is_content ARRAY<BOOLEAN>"
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


class _LineStats:
    """Per-line statistics for a batch of texts."""

    def __init__(self, column: pa.Array):
        self._texts = texts = Texts(column)
        self._spans = lines = texts.lines()
        self.offsets = lines.offsets
        words = texts.words()
        word_offsets = np.append(
            np.searchsorted(words.starts, lines.starts), len(words.starts)
        )
        self.n_words = np.diff(word_offsets)
        self.n_repeat_words = segment_sums(
            _in_repeated_window(texts, words), word_offsets
        )
        self.word_chars = self._count(_WORD_CHARACTERS)
        self.n_symbols = self._count(_SYMBOLS)
        keys = texts.hashes(lines.starts, lines.ends) + lines.owners().view(np.uint64)
        self.is_duplicate = self.n_words > 0
        self.is_duplicate[np.unique(keys, return_index=True)[1]] = False
        last_bytes = np.append(0, texts.data[words.ends - 1])[word_offsets[1:]]
        self._has_end_mark = np.isin(last_bytes, _END_PUNCTUATION) & (self.n_words > 0)

    def features(self) -> np.ndarray:
        """Return one row of feature indices per line."""
        n_words = np.maximum(self.n_words, 1)
        n_chars = np.maximum(self.word_chars, 1)
        metrics = {
            "words": self.n_words,
            "word_length": self.word_chars / n_words,
            "symbol_share": self.n_symbols / n_chars,
            "capital_share": self._count(_CAPITALS) / n_chars,
            "digit_share": self._count(_DIGITS) / n_chars,
            "repeat_share": self.n_repeat_words / n_words,
            "has_end_mark": self._has_end_mark,
            "is_duplicate": self.is_duplicate,
            "words_if_first": n_words * np.isin(self._spans.starts, self._texts.starts),
            "words_if_last": n_words * np.isin(self._spans.ends, self._texts.ends),
        }
        bins = [
            np.digitize(metrics[name], edges)
            for name, edges in _FEATURE_BIN_EDGES.items()
        ]
        return np.stack(bins, axis=1) + _FEATURE_OFFSETS[:-1]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return segment_sums(values, self.offsets)

    def _count(self, lookup_table: bytes) -> np.ndarray:
        return np.add.reduceat(
            self._texts.flags(lookup_table), self._spans.starts, dtype=np.int32
        )


def _in_repeated_window(texts: Texts, words: Spans) -> np.ndarray:
    ngrams = ngram_spans(words, REPEAT_WINDOW)
    keys = ngram_hashes(
        texts.hashes(words.starts, words.ends), ngrams.starts, REPEAT_WINDOW
    )
    keys += ngrams.owners().view(np.uint64)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[ngrams.starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    return is_repeated


def weak_line_labels(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 4_000,
    min_template_texts: int = 4,
) -> DataFrame:
    """Derive weak line labels for ``train_line_model`` from document-level labels.

    In a sample of at most ``max_examples`` documents, a line is content if its document has label 1
    and it appears in fewer than ``min_template_texts`` distinct texts. Positive documents that
    would be mostly boilerplate are treated as near-duplicates and dropped.
    """
    sample = materialize(labelled_sample(docs, labels, label, max_examples))
    lines = with_columns_evaluated_once(sample, version=F.xxhash64("text")).select(
        "doc_id",
        "label",
        "version",
        F.posexplode(F.split("text", "\n")).alias("place", "line"),
    )
    n_texts = F.count_distinct("version").alias("n_texts")
    templates = (
        lines.groupBy("line")
        .agg(n_texts)
        .filter(F.col("n_texts") >= min_template_texts)
    )
    is_content = (F.col("label") == 1) & F.col("n_texts").isNull()
    joined = salted_join(lines, materialize(templates), ["line"], "left")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("place", "line", is_content.alias("flag")))
    )
    net_content_chars = F.sum(F.when(is_content, 1).otherwise(-1) * F.length("line"))
    examples = joined.groupBy("doc_id", "label").agg(
        F.array_join(sorted_lines["line"], "\n").alias("text"),
        sorted_lines["flag"].alias("is_content"),
        net_content_chars.alias("balance"),
    )
    is_informative = (F.col("label") == 0) | (F.col("balance") > 0)
    return examples.filter(is_informative).select("doc_id", "text", "is_content")


def train_line_model(examples: DataFrame, max_chains: int = 5_000) -> ChainCrf:
    """Train a CRF on rows of ``text`` and ``is_content``, an array with one label per line.

    Texts are split into chains of up to ``TRAINING_CHAIN_LINES`` lines, and the model is fitted on
    at most ``max_chains`` of them. Rows without exactly one non-null label per line are ignored.
    With no training examples, the model labels every line as content.
    """

    def build_chains(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"]):
                stats = _LineStats(batch["text"][chunk])
                positions = concat_ranges(0, np.diff(stats.offsets))
                offsets = np.append(
                    np.flatnonzero(positions % TRAINING_CHAIN_LINES == 0),
                    len(positions),
                )
                features = to_list_array(
                    stats.features().astype(np.int16).ravel(),
                    offsets * len(_FEATURE_BIN_EDGES),
                )
                labels = to_list_array(batch["is_content"][chunk].flatten(), offsets)
                yield pa.record_batch({"items": features, "flags": labels})

    n_lines = F.size(F.split("text", "\n"))
    sample = (
        examples.select("text", "is_content")
        .filter((F.size("is_content") == n_lines) & F.forall("is_content", F.isnotnull))
        .mapInArrow(build_chains, "items ARRAY<SMALLINT>, flags ARRAY<BOOLEAN>")
        .orderBy(F.xxhash64("items", "flags"))
        .limit(max_chains)
        .toArrow()
    )
    return fit_chain_crf(
        pc.list_flatten(sample["items"])
        .to_numpy()
        .astype(np.int64)
        .reshape(-1, len(_FEATURE_BIN_EDGES)),
        pc.list_flatten(sample["flags"]).to_numpy().astype(np.int64),
        lengths_to_offsets(pc.list_value_length(sample["flags"]).to_numpy()),
        int(_FEATURE_OFFSETS[-1]),
    )


def apply_quality_rules(
    docs: DataFrame, model: ChainCrf, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add quality metrics, line labels and pass/fail flags. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words in a trigram that occurs more than once in the text;
    * ``base_failed``: too few words, or too many repeated words;
    * ``is_content``: one label per line;
    * ``content_chars``, ``content_share``: count and fraction of ``word_chars`` in content lines;
    * ``kept``: not ``base_failed``, and has enough content. Thresholds are inclusive.

    All rows are preserved, and each is evaluated on its text alone. Null or empty text has one line
    and zero counts, and fails. Existing columns with the same names are overwritten.
    """

    def compute_metrics(column: pa.Array) -> pa.Array:
        stats = _LineStats(column)
        is_content = model.decode(stats.features(), stats.offsets)
        return to_struct_array(
            n_words=stats.per_text(stats.n_words),
            word_chars=stats.per_text(stats.word_chars),
            n_symbols=stats.per_text(stats.n_symbols),
            n_dup_lines=stats.per_text(stats.is_duplicate),
            n_repeat_words=stats.per_text(stats.n_repeat_words),
            content_chars=stats.per_text(stats.word_chars * is_content),
            is_content=to_list_array(is_content, stats.offsets),
        )

    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    content_share = F.col("content_chars") / F.greatest("word_chars", F.lit(1))
    passes_filter = ~base_failed & (content_share >= thresholds.min_content_share)
    return apply_text_udf(docs, compute_metrics, _METRICS_SCHEMA).withColumns(
        {
            "base_failed": base_failed,
            "content_share": content_share,
            "kept": passes_filter,
        }
    )
