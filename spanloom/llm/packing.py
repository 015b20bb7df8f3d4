"""Pack tokenized documents into as few training sequences as possible.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). The pieces are hash-partitioned into shards of bounded size, and each shard is
packed by bin completion. A shard is an unbiased sample of the lengths, so sharding costs about one
partly filled sequence per shard, regardless of the sources and duplicates in the corpus.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from spanloom.llm.bin_completion import complete_bins
from spanloom.llm.byte_pairs import BatchTokenizer
from spanloom.llm.documents import deduplicate_by_id
from spanloom.llm.tasks import (
    BATCH_BYTES,
    Batches,
    iter_document_chunks,
    coalesce_batches,
    limit_arrow_batch_size,
    n_parts,
    repartition_by_id,
)

PIECES_PER_SHARD = 12_000
STEPS_PER_PIECE = 50

_AVG_BYTES_PER_TOKEN = 4
_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    payload: Column | str = "ids",
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Tokenize, split and pack all documents, returning one row per piece as in ``place_pieces``.

    ``payload`` is the column shuffled with each piece: its ``ids``, or a column derived from them.
    A null or empty text yields one piece with only ``eos_id``, and duplicate texts are all packed.
    ``deduplicate_by_id`` reduces the input to one row per ``doc_id``. Other columns are ignored.
    """
    corpus = deduplicate_by_id(docs)
    n_pieces = corpus.n_docs + corpus.n_bytes / (_AVG_BYTES_PER_TOKEN * capacity)
    pieces = tokenize_into_pieces(
        corpus.texts(), BatchTokenizer(tokenizer_path), capacity, eos_id
    )
    with_payload = pieces.select("doc_id", "piece", "start", "length", payload)
    return place_pieces(with_payload, capacity, n_parts(n_pieces, pieces_per_shard))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: BatchTokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of ``capacity`` tokens.

    The first piece may be shorter. Each row has the ``piece`` index, its ``start`` and ``length``
    in the document's tokens, and the token ``ids`` as little-endian unsigned 32-bit integers.
    """

    def tokenize_and_split(batches: Batches) -> Batches:
        # Encode large chunks to take advantage of repeated words.
        for doc_ids, texts in iter_document_chunks(batches, BATCH_BYTES):
            ids, offsets = tokenizer.encode(texts)
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            n_full, remainder = np.divmod(np.diff(offsets), capacity)
            doc_idx = parent_indices(n_full + 1)
            piece_idx = concat_ranges(0, n_full + 1)
            ends = remainder[doc_idx] + 1 + piece_idx * capacity
            lengths = np.minimum(ends, capacity)
            columns = {
                "doc_id": doc_ids[doc_idx],
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }
            yield pa.record_batch(columns)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def place_pieces(
    pieces: DataFrame,
    capacity: int,
    n_shards: int,
    steps_per_piece: float = STEPS_PER_PIECE,
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are contiguous from offset 0. Those of equal length are assigned in id order, so the
    result does not depend on row order. ``steps_per_piece`` is the search budget for improving on
    best-fit packing; every piece is placed even if the budget runs out.
    """

    def pack_shard(batches: Batches) -> Batches:
        for shard in coalesce_batches(batches):
            order = np.lexsort([shard["piece"].to_numpy(), shard["doc_id"].to_numpy()])
            bin_ids, offsets = _assign_positions(
                shard["length"].to_numpy(), order, capacity, steps_per_piece
            )
            sequence_ids = bin_ids * n_shards + shard["shard"].to_numpy()
            placed = shard.drop_columns("shard").append_column(
                "sequence_id", sequence_ids
            )
            yield placed.append_column("offset", offsets)

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards))
    )
    return repartition_by_id(sharded, n_shards, "shard").mapInArrow(pack_shard, schema)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _assign_positions(
    lengths: np.ndarray, order: np.ndarray, capacity: int, steps_per_piece: float
) -> tuple[np.ndarray, np.ndarray]:
    rows_by_length = defaultdict(list)
    for row, length in zip(order[::-1].tolist(), lengths[order[::-1]].tolist()):
        rows_by_length[length].append(row)
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    bins = complete_bins(lengths.tolist(), capacity, steps_per_piece * len(lengths))
    for bin_id, items in enumerate(bins):
        offset = 0
        for length in items:
            row = rows_by_length[length].pop()
            bin_ids[row], offsets[row] = bin_id, offset
            offset += length
    return bin_ids, offsets
