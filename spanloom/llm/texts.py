"""Text batches stored as a single byte array for vectorized word and line splitting."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spanloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a byte membership lookup table for ``Texts.flags``."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


IN_WORD = byte_class(set(range(256)) - set(WHITE_SPACE))


class Spans(NamedTuple):
    """Byte ranges in a batch. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each span."""
        return parent_indices(self.counts())


class Texts:
    """The UTF-8 bytes of a column, with a newline after each text. Nulls are treated as empty."""

    def __init__(self, column: pa.Array, lower_case: bool = False):
        values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        offsets = lengths_to_offsets(np.fromiter(map(len, values), np.int64) + 1)
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        self.n_bytes = int(offsets[-1])
        padded = b"\n".join([*values, b" " * 8])
        self._padded = padded.lower() if lower_case else padded
        self.data = np.frombuffer(self._padded, np.uint8, self.n_bytes)
        # Strided view of the eight bytes starting at each offset as a uint64.
        self.octets = np.ndarray(self.n_bytes, "<u8", self._padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.starts)

    def flags(self, table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a ``byte_class`` table."""
        return np.frombuffer(self._padded.translate(table), bool, self.n_bytes)

    def words(self, word_class: bytes = IN_WORD) -> Spans:
        """Return maximal runs of bytes in ``word_class`` (by default, all but ASCII whitespace)."""
        boundaries = np.flatnonzero(np.diff(self.flags(word_class), prepend=False))
        return self._spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Return the newline-delimited spans. Every text has at least one."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each range."""
        lengths = ends - starts
        n_chunks = np.maximum((lengths + 7) >> 3, 1)
        chunk_offsets = concat_ranges(0, n_chunks) << 3
        chunks = self.octets[np.repeat(starts, n_chunks) + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(lengths, n_chunks) - chunk_offsets, 8)
        ]
        chunks += chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64
        prefix_sums = np.cumsum(mix64(chunks))[np.cumsum(n_chunks) - 1]
        return mix64(
            np.diff(prefix_sums, prepend=np.uint64(0)) + lengths.astype(np.uint64)
        )

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(
            starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))
        )


def ngram_hashes(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram beginning at each index in ``starts``."""
    combined = np.zeros(len(starts), np.uint64)
    for step in range(n):
        combined = mix64(combined + hashes[starts + step])
    return combined


def ngram_spans(items: Spans, n: int) -> Spans:
    """Return all n-grams within each text as ranges of item indices."""
    counts = np.maximum(items.counts() - n + 1, 0)
    starts = concat_ranges(items.offsets[:-1], counts)
    return Spans(starts, starts + n, lengths_to_offsets(counts))
