"""Plain file I/O: key lists, per-document files, and one Parquet folder per annotation set."""

import errno
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.functions.caret import set_for_folder
from spanloom.functions.properties import percent_encode
from spanloom.model import FOLDERS, STORED_COLUMNS
from spanloom.operators.layout import spread
from spanloom.sources import folders
from spanloom.sources.folders import resolve_filesystem

# A key is used as the file name unless a file system or Spark's listing would treat it specially.
_SAFE_NAME_PATTERN = r"\A(?![._])[ -~&&[^%/\\:*?\[\]{}]]+\z"
_ESCAPE_PREFIX = "%"
# Other tools may leave a key unescaped if it names a non-hidden file directly inside the folder.
_VISIBLE_NAME_PATTERN = r"\A(?![._])[^/\x00]+\z"

BYTES_PER_BATCH = 8 * 2**20


def read_key_list(spark: SparkSession, folder: str) -> DataFrame:
    """Read one ``doc_id`` per line, verbatim, from the files in a folder."""
    return spark.read.text(folder).toDF("doc_id")


def key_to_file_name(key: Column) -> Column:
    """Return the key if it is a safe file name, otherwise ``%`` plus the percent-encoded key."""
    escaped = F.concat(F.lit(_ESCAPE_PREFIX), percent_encode(key))
    return F.when(key.rlike(_SAFE_NAME_PATTERN), key).otherwise(escaped)


def file_name_to_key(name: Column) -> Column:
    """Decode a file name into its document key."""
    unescaped = F.when(
        name.startswith(_ESCAPE_PREFIX), F.try_url_decode(F.substr(name, F.lit(2)))
    )
    return F.coalesce(unescaped, name)


def read_document_files(
    spark: SparkSession, folder: str, keys: DataFrame | None
) -> DataFrame:
    """Read each file as a row of ``doc_id`` (its key), ``modified_at`` and UTF-8 ``content``.

    Spark skips zero-byte files. To distinguish empty files from missing ones, executors check
    the file system for any of ``keys`` that produced no row.
    """
    files = spark.read.load(folder, "binaryFile").select(
        file_name_to_key(F.substring_index("path", "/", -1)).alias("doc_id"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string"),
    )
    if keys is None:
        return files
    uri = folders.qualify_path(spark, folder)

    def find_empty_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_system, path = resolve_filesystem(uri)
            file_infos = file_system.get_file_info(
                [f"{path}/{name}" for name in batch["name"]]
            )
            mtimes = pa.array(
                [info.mtime for info in file_infos], pa.timestamp("us", "UTC")
            )
            output_batch = pa.record_batch(
                {"doc_id": batch["doc_id"], "modified_at": mtimes}
            )
            yield output_batch.filter(
                pa.array([info.size == 0 for info in file_infos], pa.bool_())
            )

    unmatched_keys = keys.select("doc_id").distinct().join(files, "doc_id", "left_anti")
    candidate_files = unmatched_keys.withColumn(
        "name", key_to_file_name(F.col("doc_id"))
    )
    empty_files = candidate_files.mapInArrow(
        find_empty_files, "doc_id STRING, modified_at TIMESTAMP"
    )
    return files.unionByName(empty_files.withColumn("content", F.lit("")))


def read_listed_files(file_keys: DataFrame, root: str) -> DataFrame:
    """Read ``root/folder/KEY`` as UTF-8 ``content`` per ``doc_id`` and ``folder``; null if missing.

    Tasks open files directly by name. Avoiding a folder listing means no per-file metadata is
    collected, and the number of tasks does not depend on the number of files.
    """
    uri = folders.qualify_path(file_keys.sparkSession, root)

    def read_first_existing(
        file_system: FileSystem, folder: str, names: list[str]
    ) -> bytes | None:
        for name in names:
            try:
                if file_system.get_file_info(path := f"{folder}/{name}").is_file:
                    with file_system.open_input_file(path) as file:
                        return file.read()
            except OSError as error:
                if error.errno != errno.ENAMETOOLONG:
                    raise
        return None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_system, path = resolve_filesystem(uri)
            contents, n_bytes = [], 0
            for n_read, row in enumerate(batch.to_pylist(), 1):
                contents.append(
                    read_first_existing(
                        file_system, f"{path}/{row['folder']}", row["names"]
                    )
                )
                n_bytes += len(contents[-1] or b"")
                if n_bytes >= BYTES_PER_BATCH or n_read == len(batch):
                    output_batch = batch.select(["doc_id", "folder"])[
                        n_read - len(contents) : n_read
                    ]
                    yield output_batch.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    key = F.col("doc_id")
    unescaped = F.when(
        key.rlike(_VISIBLE_NAME_PATTERN) & (file_name_to_key(key) == key), key
    )
    names = F.array_distinct(F.array_compact(F.array(key_to_file_name(key), unescaped)))
    candidate_files = spread(file_keys, "doc_id", "folder").select(
        "doc_id", "folder", names.alias("names")
    )
    files = candidate_files.mapInArrow(
        read_partition, "doc_id STRING, folder STRING, content BINARY"
    )
    return files.withColumn("content", F.col("content").cast("string"))


def write_document_files(files: DataFrame, root: str) -> int:
    """Write each row's ``content`` to ``root/folder/KEY`` and return the number of files written.

    Each file is written to a temporary path and renamed once complete, so task retries are safe.
    """
    uri = folders.qualify_path(files.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_system, path = resolve_filesystem(uri)
            for folder in batch["folder"].unique():
                file_system.create_dir(f"{path}/{folder}")
            for folder, name, content in zip(*batch.columns):
                temp_path = f"{path}/{folder}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as file:
                    file.write(content.as_buffer())
                file_system.move(temp_path, f"{path}/{folder}/{name}")
            yield batch.select(["folder"])

    output_files = files.select(
        "folder", key_to_file_name(F.col("doc_id")).alias("name"), "content"
    )
    return output_files.mapInArrow(write_partition, "folder STRING").count()


def read_set_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read one Parquet folder per annotation set, accepting columns like ``doc_id``/``docId``."""
    df = spark.read.parquet(f"{folder}/*")
    source_columns = {name.replace("_", "").lower(): name for name in df.columns}
    return df.select(
        *(source_columns[name.replace("_", "")] for name in STORED_COLUMNS)
    ).toDF(*STORED_COLUMNS)


def write_set_folders(annotations: DataFrame, folder: str) -> None:
    """Publish the three annotation sets as plain Parquet folders, excluding rows of other sets.

    The sets are staged next to ``folder`` and published with a single rename, so readers never
    see a mix of versions. Any previous version is kept as a backup at ``folder.until-TIME``.
    """
    spark = annotations.sparkSession
    timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    staging_path = f"{folder}.unfinished-{timestamp}"
    for name in FOLDERS:
        set_df = annotations.filter(F.col("annot_set") == set_for_folder(F.lit(name)))
        set_df.select(*STORED_COLUMNS).write.parquet(f"{staging_path}/{name}")
    if folders.exists(spark, folder):
        folders.rename(spark, folder, f"{folder}.until-{timestamp}")
    folders.rename(spark, staging_path, folder)
