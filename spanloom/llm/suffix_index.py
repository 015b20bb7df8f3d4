"""Incremental text index backed by a logarithmic family of suffix arrays.

Suffix arrays do not support insertion, so the index maintains several (Bentley and Saxe,
"Decomposable searching problems", 1980). Each new batch gets its own array, which is merge-scanned
against every level for long matches and then added as a level. Levels with the same batch count
are merged, as with carries in a binary counter. After n batches there are at most log2(n) + 1
levels, and each suffix has been moved at most that many times.
"""

from dataclasses import dataclass, field

import numpy as np

_SCANNED_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes of ``text`` in byte order, one for each distinct prefix of ``depth`` bytes.

    ``suffixes`` holds their start offsets and ``labels`` their caller-assigned IDs.
    """

    text: bytes
    suffixes: np.ndarray
    labels: np.ndarray
    depth: int
    n_batches: int = 1

    def prefixes(self, ranks: slice = slice(None)) -> np.ndarray:
        """Return the first ``depth`` bytes of the suffixes at the given ranks."""
        return _prefixes(self.text, self.suffixes[ranks], self.depth)

    def merge_scan(self, other: "SuffixArray") -> tuple[np.ndarray, np.ndarray]:
        """Return the insertion rank of each suffix of ``other`` and whether it matches at that rank.

        Scans both arrays once, sequentially, one block at a time.
        """
        ranks = np.full(len(other.suffixes), len(self.suffixes))
        matches = np.zeros(len(other.suffixes), bool)
        cursor = 0
        pending = other.prefixes(slice(_SCANNED_AT_ONCE))
        for offset in range(0, len(self.suffixes), _SCANNED_AT_ONCE):
            block = self.prefixes(slice(offset, offset + _SCANNED_AT_ONCE))
            while n_in_range := np.searchsorted(pending, block[-1:], side="right")[0]:
                positions = np.searchsorted(block, pending[:n_in_range])
                ranks[cursor : cursor + n_in_range] = offset + positions
                matches[cursor : cursor + n_in_range] = (
                    block[positions] == pending[:n_in_range]
                )
                cursor = cursor + n_in_range
                pending = pending[n_in_range:]
                if not len(pending):
                    pending = other.prefixes(slice(cursor, cursor + _SCANNED_AT_ONCE))
        return ranks, matches

    def merged(self, other: "SuffixArray") -> "SuffixArray":
        """Return a merged suffix array over the concatenation of both texts."""
        ranks, _ = self.merge_scan(other)
        return SuffixArray(
            self.text + other.text,
            np.insert(self.suffixes, ranks, other.suffixes + len(self.text)),
            np.insert(self.labels, ranks, other.labels),
            self.depth,
            self.n_batches + other.n_batches,
        )


@dataclass
class IndexFamily:
    """Suffix array levels, largest first. Suffixes match if their first ``depth`` bytes are equal."""

    depth: int
    levels: list[SuffixArray] = field(default_factory=list)

    def add(self, text: bytes, suffixes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Index a batch and return the labels of all matched suffixes, both new and existing.

        ``suffixes`` must be non-empty, and each suffix must have at least ``depth`` bytes. Matching
        suffixes are stored only once, so duplicates do not grow the arrays.
        """
        order, offsets = _sorted_runs(text, suffixes, self.depth)
        run_lengths = np.diff(offsets)
        distinct = order[offsets[:-1]]
        matched_labels = [labels[order[np.repeat(run_lengths > 1, run_lengths)]]]

        batch = SuffixArray(text, suffixes[distinct], labels[distinct], self.depth)
        is_new = np.ones(len(distinct), bool)
        for level in self.levels:
            ranks, matches = level.merge_scan(batch)
            matched_labels += [batch.labels[matches], level.labels[ranks[matches]]]
            is_new &= ~matches
        if is_new.any():
            self._push(
                SuffixArray(
                    text, batch.suffixes[is_new], batch.labels[is_new], self.depth
                )
            )
        return np.concatenate(matched_labels)

    def _push(self, level: SuffixArray) -> None:
        while self.levels and self.levels[-1].n_batches == level.n_batches:
            level = self.levels.pop().merged(level)
        self.levels.append(level)


def _sorted_runs(
    text: bytes, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix sort order and the offsets of the runs of matching suffixes within it.

    Presorting on the first eight bytes as integers avoids most full-prefix comparisons.
    """
    sort_keys = _prefixes(text + bytes(8), suffixes, 8).view(">u8").astype(np.uint64)
    order = np.argsort(sort_keys)
    order = order[np.argsort(_prefixes(text, suffixes[order], depth), kind="stable")]
    prefix_bytes = (
        _prefixes(text, suffixes[order], depth).view(np.uint8).reshape(-1, depth)
    )
    return order, np.flatnonzero(
        np.r_[True, (prefix_bytes[1:] != prefix_bytes[:-1]).any(axis=1), True]
    )


def _prefixes(text: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    return np.ndarray(max(len(text) - depth + 1, 0), f"V{depth}", text, strides=(1,))[
        suffixes
    ]
