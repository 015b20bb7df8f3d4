"""Batching and partitioning helpers that bound the size of inputs to Python tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanloom.llm.arrays import lengths_to_offsets, run_offsets

Batches = Iterator[pa.RecordBatch]

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
BATCH_BYTES = 6 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit.

    By default a batch can hold 10,000 documents, and both the JVM and Python keep several copies.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def n_parts(total_size: float, part_size: int) -> int:
    """Return ``total_size / part_size`` rounded up, with a minimum of one."""
    return max(1, int(-(-total_size // part_size)))


def chunk_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Return slices of consecutive rows whose weights sum to about ``target_weight``."""
    chunk_ids = lengths_to_offsets(weights)[:-1] // target_weight
    return (
        slice(start, end) for start, end in pairwise(run_offsets(chunk_ids).tolist())
    )


def chunk_by_bytes(column: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices that each cover about ``n_bytes`` of a string or binary column."""
    return chunk_by_weight(
        pc.binary_length(column).fill_null(0).to_numpy() + 1, n_bytes
    )


def iter_document_chunks(
    batches: Batches, n_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield a task's ``doc_id`` and ``text`` columns in chunks of about ``n_bytes``."""
    for batch in batches:
        for rows in chunk_by_bytes(batch["text"], n_bytes):
            yield batch["doc_id"][rows].to_numpy().astype(np.int64), batch["text"][rows]


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    schema: str,
    n_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``text`` and add the resulting struct fields as columns, without a shuffle.

    Only the text is sent to Python. Existing columns with the same names are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return_type = StructType.fromDDL(schema)

    @F.arrow_udf(return_type)
    def text_results(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for rows in chunk_by_bytes(column, n_bytes):
                yield func(column[rows])

    results = text_results(F.col("text").cast("string"))
    return docs.withColumns({name: results[name] for name in return_type.names})


def repartition_by_id(
    df: DataFrame, n_partitions: int, partition_col: str
) -> DataFrame:
    """Repartition rows using the value of ``partition_col`` as the partition ID."""
    return df.repartitionById(n_partitions, F.col(partition_col).cast("int"))


def iter_sorted_groups(batches: Batches, *keys: str) -> Iterator[tuple[tuple, Batches]]:
    """Yield the key and batches of each group in sorted input, without buffering whole groups."""

    def split_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            for start, end in pairwise(run_offsets(*columns).tolist()):
                yield tuple(column[start].item() for column in columns), batch[
                    start:end
                ]

    for key, group in groupby(split_by_key(), lambda item: item[0]):
        yield key, (rows for _, rows in group)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: float = np.inf
) -> Batches:
    """Concatenate batches so all but the last have at least ``n_bytes``. Defaults to one batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= n_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        combined, buffer = pa.concat_batches(buffer), []
        yield combined
