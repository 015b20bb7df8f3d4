"""Test helpers for building inputs, comparing results, and reading tables without Spark."""

import io
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanloom.sources import folders
from spanloom.sources.data_root import INPUT_SCHEMAS

# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def bag(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, with floats rounded and timestamps as timezone-naive UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual, expected = bag(actual), bag(expected)
    extra_rows = actual - expected
    missing_rows = expected - actual
    assert not extra_rows and not missing_rows, (
        f"{extra_rows.total()} rows too many, such as {list(extra_rows)[:3]}; "
        f"{missing_rows.total()} rows missing, such as {list(missing_rows)[:3]}"
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so it runs without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def row_counts(spark: SparkSession) -> Iterator[Counter]:
    """Yield counts of rows ``read`` from files and ``shuffled`` by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    counts = Counter()
    sc.addJobTag(tag)
    try:
        yield counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        # In a long session, Spark quickly evicts skipped stages from the status store.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            counts.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def fail_before_commit(table: str, job: Callable[[], object]) -> None:
    """Run a job and inject a failure after it writes to ``table`` but before it commits."""
    original_create_file = folders.create_file

    def create_file_or_fail(spark: SparkSession, path: str, text: str = "") -> None:
        if f"/{table}/commits/" in path:
            raise InterruptedError("stopped on purpose")
        original_create_file(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "create_file", create_file_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            job()


def read_table(data_dir: str, name: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir) / f"{name}.parquet")
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value
