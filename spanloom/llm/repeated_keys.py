"""Find the keys in each document that occur more than once in the corpus.

Documents have about one key per word, too many to shuffle as individual rows. Entries are instead
shuffled as *packets*: rows with one binary column per field, holding all entries from one chunk of
text for one task. Keys are truncated to 32 bits plus their task id. Collisions can cause false
positives but never false negatives, so callers use the result as a prefilter and then verify the
remaining candidates exactly.

To avoid skew, entries of a key that is frequent within a chunk are partitioned by document id. A
single entry still goes to the key's home task to flag it as a hot key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.llm.arrays import (
    to_binary_array,
    find_sorted,
    from_binary_array,
    run_offsets,
)
from spanloom.llm.tasks import (
    Batches,
    iter_document_chunks,
    coalesce_batches,
    limit_arrow_batch_size,
    n_parts,
    repartition_by_id,
)

Entries = dict[str, np.ndarray]

ENTRIES_PER_TASK = 1_600_000
# Counts are capped at this value. It is also assigned to keys that are frequent within one chunk.
HOT_KEY_THRESHOLD = 1 << 15

_PORTION_BYTES = 3 << 20
_CHUNK_HOT_KEY_THRESHOLD = 32
_COUNTED_BYTES = 32 << 20


@dataclass(frozen=True)
class RepeatedKeys:
    """A shuffle that finds duplicate keys, sized for about ``n_entries`` entries.

    ``fields`` maps the names of additional payload fields to their NumPy dtypes.
    """

    n_entries: float
    fields: dict[str, str]
    entries_per_task: int = ENTRIES_PER_TASK

    @property
    def n_tasks(self) -> int:
        """The task count: a prime, so that ids with a common stride are also distributed evenly."""
        candidates = count(max(2, n_parts(self.n_entries, self.entries_per_task)))
        return next(n for n in candidates if all(n % d for d in range(2, isqrt(n) + 1)))

    def find(
        self, docs: DataFrame, extract_keys: Callable[[np.ndarray, pa.Array], Entries]
    ) -> DataFrame:
        """Return packets of entries with duplicate keys. A document's entries share one ``task``.

        ``extract_keys(doc_ids, texts)`` must return a uniformly distributed 64-bit ``key``,
        ``doc_id`` and the payload fields.
        """

        def emit_keys(batches: Batches) -> Batches:
            for doc_ids, texts in iter_document_chunks(batches, _PORTION_BYTES):
                yield self._addressed_by_key(extract_keys(doc_ids, texts))

        def emit_duplicates(batches: Batches) -> Batches:
            for entries in _find_repeated_entries(
                map(self._unpack, coalesce_batches(batches, _COUNTED_BYTES))
            ):
                yield self._pack(entries, entries["doc_id"] % self.n_tasks)

        limit_arrow_batch_size(docs.sparkSession)
        schema = ", ".join(["task INT", *(f"{name} BINARY" for name in self._layout)])
        # Sort the rows so that a retried task emits identical packets.
        packets = docs.sortWithinPartitions("doc_id").mapInArrow(emit_keys, schema)
        return repartition_by_id(packets, self.n_tasks, "task").mapInArrow(
            emit_duplicates, schema
        )

    def task_of(self, doc_id: Column) -> Column:
        """Return the ``task`` that ``find`` assigns to a document's packets."""
        return F.pmod(doc_id, F.lit(self.n_tasks)).cast("int")

    def entries(self, packets: pa.RecordBatch) -> Entries:
        """Unpack ``find`` output into the truncated ``key``, ``count``, ``doc_id`` and payload."""
        entries = self._unpack(packets)
        return {"key": _short_keys(entries), **entries}

    @property
    def _layout(self) -> dict[str, str]:
        return {
            "home": "u4",
            "rest": "u4",
            "count": "u2",
            "doc_id": "i8",
            **self.fields,
        }

    def _addressed_by_key(self, entries: Entries) -> pa.RecordBatch:
        keys, n_tasks = entries["key"], self.n_tasks
        home_tasks = (keys >> 32).astype(np.uint32) % n_tasks
        unique_keys, counts = np.unique(keys, return_counts=True)
        hot_indices = np.flatnonzero(
            find_sorted(unique_keys[counts >= _CHUNK_HOT_KEY_THRESHOLD], keys) >= 0
        )
        rerouted_indices = np.delete(
            hot_indices, np.unique(keys[hot_indices], return_index=True)[1]
        )
        tasks = home_tasks.copy()
        known_counts = np.zeros(len(keys), np.uint16)
        tasks[rerouted_indices] = entries["doc_id"][rerouted_indices] % n_tasks
        known_counts[hot_indices] = HOT_KEY_THRESHOLD
        return self._pack(
            {**entries, "home": home_tasks, "rest": keys, "count": known_counts}, tasks
        )

    def _pack(self, entries: Entries, tasks: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(
            tasks.astype(np.min_scalar_type(self.n_tasks)), kind="stable"
        )
        offsets = run_offsets(tasks[order])
        columns = {
            name: to_binary_array(
                entries[name].astype(dtype, copy=False)[order], offsets
            )
            for name, dtype in self._layout.items()
        }
        return pa.record_batch(
            {"task": tasks[order[offsets[:-1]]].astype(np.int32), **columns}
        )

    def _unpack(self, packets: pa.RecordBatch) -> Entries:
        return {
            name: from_binary_array(packets[name], dtype)[0]
            for name, dtype in self._layout.items()
        }


def _short_keys(entries: Entries) -> np.ndarray:
    return entries["home"].astype(np.int64) << 32 | entries["rest"]


def _find_repeated_entries(chunks: Iterator[Entries]) -> Iterator[Entries]:
    """Count keys across ``chunks`` and yield the entries with duplicate keys.

    Hot-key entries are emitted immediately so that they do not accumulate in memory.
    """
    buffered, hot_keys = None, np.empty(0, np.int64)
    for entries in chunks:
        if buffered:
            entries = {
                name: np.concatenate([buffered[name], entries[name]])
                for name in entries
            }
        keys = _short_keys(entries)
        order = np.argsort(keys)
        hot_keys = np.union1d(hot_keys, keys[entries["count"] == HOT_KEY_THRESHOLD])
        keys = keys[order]
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        run_lengths = np.diff(offsets)
        counts = np.minimum(run_lengths, HOT_KEY_THRESHOLD).astype(np.uint16)
        hot_indices = find_sorted(keys, hot_keys)
        counts[hot_indices[hot_indices >= 0]] = HOT_KEY_THRESHOLD
        hot_keys = np.union1d(hot_keys, keys[counts == HOT_KEY_THRESHOLD])
        entries["count"] = np.empty(len(order), np.uint16)
        entries["count"][order] = np.repeat(counts, run_lengths)
        yield _filter_entries(entries, entries["count"] == HOT_KEY_THRESHOLD)
        buffered = _filter_entries(entries, entries["count"] < HOT_KEY_THRESHOLD)
    if buffered:
        yield _filter_entries(buffered, buffered["count"] > 1)


def _filter_entries(entries: Entries, mask: np.ndarray) -> Entries:
    return {name: values[mask] for name, values in entries.items()}
