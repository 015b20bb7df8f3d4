"""Represent texts as sets of shingles (word n-grams)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spanloom.llm.arrays import mix64, lengths_to_offsets, parent_indices, run_offsets
from spanloom.llm.texts import Texts, ngram_hashes, ngram_spans


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle ``hashes`` for each text, delimited by ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, n_words: int) -> "ShingleSets":
        """Build shingle sets after lowercasing ASCII letters and splitting on ASCII whitespace.

        A text with fewer than ``n_words`` words becomes a single shingle. A text with no words
        yields an empty set.
        """
        texts = Texts(column, lower_case=True)
        words = texts.words()
        word_hashes = texts.hashes(words.starts, words.ends)
        ngrams = ngram_spans(words, n_words)
        short_rows = np.flatnonzero((words.counts() > 0) & (ngrams.counts() == 0))
        short_hashes = np.zeros(len(short_rows), np.uint64)
        for length in range(1, n_words):
            mask = words.counts()[short_rows] == length
            short_hashes[mask] = ngram_hashes(
                word_hashes, words.offsets[short_rows[mask]], length
            )
        hashes = ngram_hashes(word_hashes, ngrams.starts, n_words)
        hashes = np.insert(hashes, ngrams.offsets[short_rows], short_hashes)
        counts = np.maximum(ngrams.counts(), words.counts() > 0)
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        run_starts = run_offsets(hashes, parent_indices(counts))[:-1]
        return cls(
            hashes[run_starts], np.searchsorted(run_starts, lengths_to_offsets(counts))
        )

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a fingerprint of each set as two 64-bit integers."""
        prefix_sums = np.zeros((len(self.hashes) + 1, 2), np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(self.hashes), np.cumsum(
            mix64(self.hashes)
        )
        return np.diff(prefix_sums[self.offsets], axis=0)

    def group_counts(self, n_groups: int) -> np.ndarray:
        """Count each set's shingles in each of ``n_groups`` hash buckets."""
        flat_indices = parent_indices(self.sizes()) * n_groups + (
            self.hashes % n_groups
        ).view(np.int64)
        return np.bincount(flat_indices, minlength=len(self.sizes()) * n_groups).astype(
            np.int32
        )
