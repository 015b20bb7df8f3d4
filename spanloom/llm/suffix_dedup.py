"""Exact substring deduplication using sharded suffix arrays.

Removes every long byte string that occurs more than once, following Lee et al., "Deduplicating
training data makes language models better" (2022). A *window* is the first ``min_bytes`` of a
suffix. Its *anchor* is a substring determined only by the window's content, so equal windows have
equal anchors. Adjacent windows usually share an anchor and are shuffled as one *segment* of text.

1. Count anchors. A window with a unique anchor cannot be a duplicate and is not indexed.
2. Partition the remaining segments into shards by anchor. Segments with a hot anchor are first
   split into single windows, which are partitioned by their full content. A task with many copies
   of a segment sends only two, which will match each other; the rest are removed directly.
3. Within each shard, add the segments in batches to a logarithmic family of suffix arrays.

Hashes are only used to route windows. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from spanloom.llm.documents import (
    UniqueDocuments,
    map_span_gaps,
    covered,
    deduplicate_by_id,
    bind_once,
    merge_spans,
    with_span_results,
)
from spanloom.llm.repeated_keys import Entries, RepeatedKeys
from spanloom.llm.suffix_index import IndexFamily
from spanloom.llm.tasks import (
    Batches,
    coalesce_batches,
    n_parts,
    repartition_by_id,
    chunk_by_bytes,
    chunk_by_weight,
)
from spanloom.llm.texts import Texts
from spanloom.operators.layout import find_hot_keys, salted_join
from spanloom.scratch import materialize, materialize_with_count

SEGMENTS_PER_SHARD = 25_000
SUFFIXES_PER_BATCH = 120_000

_POSITION_BITS = 16
_CUT_BYTES, _SEGMENTS_AT_ONCE = 1 << 20, 40_000
_SPAN_SCHEMA = "doc_id BIGINT, start BIGINT, end BIGINT"
# Duplicates that are not sent to a shard have a null anchor and null text.
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, anchor BIGINT, text BINARY"


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 200,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
    suffixes_per_batch: int = SUFFIXES_PER_BATCH,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a duplicate substring of at least ``min_bytes``.

    All occurrences are removed, including overlapping ones within a text. Matches are computed on
    the original input and never cross document boundaries. ``segments_per_shard`` and
    ``suffixes_per_batch`` only affect performance.

    Adds ``n_bytes`` (input size), ``n_removed``, ``removed_spans`` (maximal, half-open) and
    ``kept_bytes``, overwriting existing columns with those names. ``text`` retains only complete
    characters. Null text stays null and counts as zero bytes. ``deduplicate_by_id`` first reduces
    the input to one row per ``doc_id``, so a duplicate row does not match itself.
    """
    if not 1 <= min_bytes < 1 << _POSITION_BITS:
        raise ValueError(f"min_bytes must be positive and below {1 << _POSITION_BITS}")
    corpus = deduplicate_by_id(docs)
    segments = materialize(
        _extract_segments(
            corpus.texts(), _find_candidate_spans(corpus, min_bytes), min_bytes
        )
    )
    segments = _split_hot_anchors(segments, min_bytes, n_parts(segments_per_shard, 4))
    shards = _in_shards(segments.filter(_has_anchor()), segments_per_shard)
    search_fn = partial(
        _search_shard, min_bytes=min_bytes, suffixes_per_batch=suffixes_per_batch
    )
    known_duplicates = segments.filter(~_has_anchor()).select("doc_id", "start", "end")
    removed_spans = merge_spans(
        shards.mapInArrow(search_fn, _SPAN_SCHEMA).union(known_duplicates)
    )
    return with_span_results(corpus.rows, removed_spans, _remove_spans)


def _anchor_bytes(min_bytes: int) -> int:
    """Return the anchor length: half the window, or all of it for short windows.

    Half a window is long enough to be rare and short enough for many windows to share.
    """
    return min_bytes // 2 if min_bytes >= 16 else min_bytes


def _iter_anchored_segments(texts: Texts, min_bytes: int) -> Iterator[Entries]:
    """Yield segments as ``owner`` (text index), batch ``start`` and ``end``, and anchor ``key``.

    A window's anchor starts at its minimizer: the position whose next eight bytes have the
    smallest hash, with ties going to the leftmost.
    """
    n_candidates = min_bytes - _anchor_bytes(min_bytes) + 1
    n_windows = texts.n_bytes - min_bytes
    block_size = 1 << (_POSITION_BITS - 1)
    for offset in range(0, n_windows, block_size):
        hashes = (
            texts.octets[
                offset : min(offset + block_size, n_windows) + n_candidates - 1
            ]
            * GOLDEN_RATIO_64
        )
        hashes.view(np.uint16)[::4] = np.arange(len(hashes))
        minimizers = _window_minima(hashes, n_candidates).astype(np.uint16)
        runs = run_offsets(minimizers)
        anchors = offset + minimizers[runs[:-1]].astype(np.int64)
        text_indices = np.searchsorted(texts.starts, anchors, side="right") - 1
        starts = np.maximum(offset + runs[:-1], texts.starts[text_indices])
        ends = np.minimum(offset + runs[1:] - 1 + min_bytes, texts.ends[text_indices])
        is_valid = ends - starts >= min_bytes
        keys = texts.hashes(
            anchors[is_valid], anchors[is_valid] + _anchor_bytes(min_bytes)
        )
        yield {
            "owner": text_indices[is_valid],
            "start": starts[is_valid],
            "end": ends[is_valid],
            "key": keys,
        }


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _collect_anchored_segments(texts: Texts, min_bytes: int) -> Entries:
    dtypes = {"owner": np.int64, "start": np.int64, "end": np.int64, "key": np.uint64}
    chunks = list(_iter_anchored_segments(texts, min_bytes))
    return {
        name: np.concatenate([np.empty(0, dtype), *(chunk[name] for chunk in chunks)])
        for name, dtype in dtypes.items()
    }


def _find_candidate_spans(corpus: UniqueDocuments, min_bytes: int) -> DataFrame:
    """Return the spans in each document that cover all windows with a repeated anchor."""
    windows_per_segment = 1 + (min_bytes - _anchor_bytes(min_bytes)) / 2
    exchange = RepeatedKeys(
        2 * corpus.n_bytes / windows_per_segment, {"start": "u4", "more": "u2"}
    )

    def extract_anchors(doc_ids: np.ndarray, column: pa.Array) -> Entries:
        texts = Texts(column)
        segments = _collect_anchored_segments(texts, min_bytes)
        return {
            "key": segments["key"],
            "doc_id": doc_ids[segments["owner"]],
            "start": segments["start"] - texts.starts[segments["owner"]],
            "more": segments["end"] - segments["start"] - min_bytes,
        }

    def to_spans(batches: Batches) -> Batches:
        for entries in map(exchange.entries, coalesce_batches(batches)):
            starts = entries["start"].astype(np.int64)
            yield _merge_overlapping_spans(
                entries["doc_id"], starts, starts + entries["more"] + min_bytes
            )

    repeated_anchors = repartition_by_id(
        exchange.find(corpus.texts(), extract_anchors), exchange.n_tasks, "task"
    )
    return merge_spans(repeated_anchors.mapInArrow(to_spans, _SPAN_SCHEMA))


def _merge_overlapping_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping spans per document. No span may be strictly contained in another."""
    order = np.lexsort([starts, doc_ids])
    doc_ids = doc_ids[order]
    starts = starts[order]
    ends = ends[order]
    runs = run_offsets(doc_ids, np.cumsum(starts > np.roll(ends, 1)))
    first, last = runs[:-1], runs[1:] - 1
    return pa.record_batch(
        {"doc_id": doc_ids[first], "start": starts[first], "end": ends[last]}
    )


def _extract_segments(
    docs: DataFrame, candidate_spans: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the segments within the candidate spans."""

    def extract_passages(spans: Column) -> dict[str, Column]:
        def slice_passage(data: Column, span: Column) -> Column:
            start = span["start"].cast("int")
            end = span["end"].cast("int")
            text = F.substring(data, start + 1, end - start)
            return F.struct(span["start"].alias("start"), text.alias("text"))

        passages = bind_once(
            _text_bytes(),
            lambda data: F.transform(spans, lambda span: slice_passage(data, span)),
        )
        return {"passages": passages}

    candidate_docs = with_span_results(docs, candidate_spans, extract_passages, "inner")
    segment_fn = partial(_segment_passages, min_bytes=min_bytes)
    return candidate_docs.select("doc_id", F.inline("passages")).mapInArrow(
        segment_fn, _SEGMENT_SCHEMA
    )


def _segment_passages(batches: Batches, min_bytes: int) -> Batches:
    """Split passages into segments. Only the first two copies per chunk keep their anchor and text."""
    for batch in batches:
        for rows in chunk_by_bytes(batch["text"], _CUT_BYTES):
            texts = Texts(batch["text"][rows])
            data, segments = texts.data.tobytes(), _collect_anchored_segments(
                texts, min_bytes
            )
            shifts = batch["start"][rows].to_numpy() - texts.starts
            for offset in range(0, len(segments["key"]), _SEGMENTS_AT_ONCE):
                chunk = {
                    name: segments[name][offset : offset + _SEGMENTS_AT_ONCE]
                    for name in segments
                }
                slices = map(slice, chunk["start"].tolist(), chunk["end"].tolist())
                segment_texts = pa.array(
                    list(map(data.__getitem__, slices)), pa.binary()
                )
                should_index = _among_first_two(segment_texts)
                columns = {
                    "doc_id": batch["doc_id"][rows].take(chunk["owner"]),
                    "start": chunk["start"] + shifts[chunk["owner"]],
                    "end": chunk["end"] + shifts[chunk["owner"]],
                    "anchor": pa.array(chunk["key"].view(np.int64), mask=~should_index),
                    "text": pc.if_else(should_index, segment_texts, None),
                }
                yield pa.record_batch(columns)


def _among_first_two(texts: pa.Array) -> np.ndarray:
    """Return a mask selecting the first two occurrences of each value."""
    codes = texts.dictionary_encode().indices.to_numpy()
    mask = np.empty(len(codes), bool)
    mask[np.argsort(codes, kind="stable")] = concat_ranges(0, np.bincount(codes)) < 2
    return mask


def _split_hot_anchors(
    segments: DataFrame, min_bytes: int, max_segments: int
) -> DataFrame:
    """Reduce skew by splitting hot-anchor segments into windows keyed by their full content.

    Among identical windows, only the first and last keep their anchor and text for indexing.
    """
    anchored = segments.filter(_has_anchor())
    hot_anchors, n_hot = materialize_with_count(
        find_hot_keys(anchored, ["anchor"], max_segments)
    )
    if not n_hot:
        return segments
    start, shift = F.col("start"), F.col("shift")
    windows = (
        segments.join(F.broadcast(hot_anchors), "anchor", "left_semi")
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.length("text") - min_bytes))
        )
        .select("doc_id", start + shift, F.substring("text", shift + 1, min_bytes))
        .toDF("doc_id", "start", "text")
    )
    position = F.struct("doc_id", "start")
    first_and_last = F.array(F.min(position), F.max(position)).alias("ends")
    frequent_windows = (
        windows.groupBy("text")
        .agg(first_and_last, F.count("*").alias("n"))
        .filter(F.col("n") > 2)
    )
    should_index = F.coalesce(F.array_contains("ends", position), F.lit(True))
    split_segments = salted_join(
        windows, materialize(frequent_windows), ["text"], "left"
    ).select(
        "doc_id",
        "start",
        (start + min_bytes).alias("end"),
        F.when(should_index, F.xxhash64("text")).alias("anchor"),
        F.when(should_index, F.col("text")).alias("text"),
    )
    return materialize(split_segments).unionByName(
        segments.join(F.broadcast(hot_anchors), "anchor", "left_anti")
    )


def _in_shards(segments: DataFrame, segments_per_shard: int) -> DataFrame:
    """Repartition segments into one shard per task, sorted by anchor within each shard."""
    n_shards = n_parts(segments.count(), segments_per_shard)
    sharded = segments.drop("end").withColumn(
        "shard", F.pmod("anchor", F.lit(n_shards))
    )
    return repartition_by_id(sharded, n_shards, "shard").sortWithinPartitions("anchor")


def _has_anchor() -> Column:
    return F.col("anchor").isNotNull()


def _search_shard(batches: Batches, min_bytes: int, suffixes_per_batch: int) -> Batches:
    """Yield the spans of a shard's duplicate windows. A window's label is its index in the shard."""
    index = IndexFamily(min_bytes)
    segment_metadata = []
    is_duplicate = bytearray()
    for segments in batches:
        counts = pc.binary_length(segments["text"]).to_numpy() - min_bytes + 1
        segment_metadata.append(
            np.stack([segments["doc_id"], segments["start"], counts])
        )
        for rows in chunk_by_weight(counts, suffixes_per_batch):
            data, offsets = from_binary_array(segments["text"][rows])
            suffixes = concat_ranges(offsets[:-1], counts[rows])
            labels = len(is_duplicate) + np.arange(len(suffixes))
            is_duplicate += bytes(len(labels))
            np.frombuffer(is_duplicate, bool)[
                index.add(data.tobytes(), suffixes, labels)
            ] = True
    if segment_metadata:
        doc_ids, starts, counts = np.concatenate(segment_metadata, axis=1)
        flags = np.frombuffer(is_duplicate, bool)
        label_offsets = lengths_to_offsets(counts)
        boundaries = np.union1d(run_offsets(flags), label_offsets)
        run_starts = boundaries[:-1][flags[boundaries[:-1]]]
        n_windows = np.diff(boundaries)[flags[boundaries[:-1]]]
        segment_indices = np.searchsorted(label_offsets, run_starts, side="right") - 1
        starts = starts[segment_indices] + run_starts - label_offsets[segment_indices]
        yield _merge_overlapping_spans(
            doc_ids[segment_indices], starts, starts + n_windows - 1 + min_bytes
        )


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def _remove_spans(spans: Column) -> dict[str, Column]:
    def concat_gaps(data: Column, align_utf8: bool) -> Column:
        def slice_gap(start: Column, end: Column) -> Column:
            if align_utf8:
                start = _utf8_boundary(data, start, 1)
                end = _utf8_boundary(data, end, -1)
            return F.substring(data, start + 1, F.greatest(end - start, F.lit(0))).cast(
                "string"
            )

        return F.array_join(map_span_gaps(spans, F.length(data), slice_gap), "")

    deduplicated_text = bind_once(_text_bytes(), lambda data: concat_gaps(data, True))
    return {
        "text": F.when(F.size(spans) > 0, deduplicated_text).otherwise(F.col("text")),
        "n_bytes": F.length(_text_bytes()).cast("bigint"),
        "n_removed": covered(spans),
        "removed_spans": spans,
        "kept_bytes": bind_once(
            _text_bytes(), lambda data: concat_gaps(data, False)
        ).cast("binary"),
    }


def _utf8_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction."""
    boundary = position + 3 * direction
    for distance in (2, 1, 0):
        candidate = position + distance * direction
        is_continuation = F.substring(data, candidate + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        boundary = F.when(is_continuation, boundary).otherwise(candidate)
    return boundary
