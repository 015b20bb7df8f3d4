"""Scratch storage for intermediate results that survive executor loss.

All data is written to the shared folder set by ``spark.checkpoint.dir``. The setting is optional
only in local mode, which falls back to a temporary folder that is deleted on exit.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spanloom.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors."""
    context = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir():
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    file_system, temp_path = folders.resolve(
        spark, tempfile.mkdtemp(prefix="spanloom-")
    )
    file_system.deleteOnExit(temp_path)
    context.setCheckpointDir(temp_path.toString())
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is deleted on ``scope`` exit, or on application exit if unscoped."""
    folder = new_folder_path(spark, purpose)
    file_system, temp_path = folders.resolve(spark, folder)
    file_system.mkdirs(temp_path)
    if (temp_folders := _scoped_folders.get()) is None:
        file_system.deleteOnExit(temp_path)
    else:
        temp_folders.append(folder)
    return folder


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's temporary folders and tables on exit. Streams need this per micro-batch."""
    temp_folders = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            file_system, temp_path = folders.resolve(spark, folder)
            file_system.delete(temp_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, preserving partitions and row order."""
    spark = df.sparkSession
    folder = folders.qualify_path(spark, get_shared_folder(spark))
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(folder):
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table and read it back, so it is computed only once.

    Unlike a checkpoint, the table is compressed, supports column pruning and has size
    statistics, which Spark uses to choose downstream join strategies. It is stored in a
    ``temporary_folder``.
    """
    spark = df.sparkSession
    folder = temporary_folder(spark, "table")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, taken from Parquet metadata."""
    table = materialize(df)
    return table, table.count()


def materialize_with_sum(df: DataFrame, column: str) -> tuple[DataFrame, float]:
    """Materialize ``df`` and return it with a column sum, observed on write to save a job."""
    observation = Observation()
    table = materialize(df.observe(observation, F.sum(column).alias("total")))
    return table, float(observation.get["total"] or 0)
