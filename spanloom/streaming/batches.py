"""Run streaming queries that write each micro-batch to each output table exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spanloom import scratch
from spanloom.sources.data_root import DataRoot

FILES_PER_BATCH = 10_000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    stream: DataFrame,
    root: DataRoot,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
    interval: str,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` with each micro-batch and its idempotency tag.

    With a trigger ``interval`` such as "1 minute", the query runs until it is stopped. Without
    one, it terminates after processing all available input.

    On restart, Spark replays the unfinished batch with the same tag, and tables that have already
    committed that tag skip the write. A stateful query's batch must still be evaluated, or its
    state is not saved. Scratch tables are released at the end of each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(root.spark):
            write_batch(batch_df, f"{name}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_rocksdb_state_store(root.spark):
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", root.output_path(f"progress/{name}"))
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a provider is set. State grows with the corpus and must stay off-heap."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
