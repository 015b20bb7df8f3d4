"""File utilities that work on any file system Spark can access."""

import re
import sys
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle ``resolve_filesystem`` by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def has_partitions(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has partition subfolders, i.e. a partitioned write produced rows."""
    file_system, hadoop_path = resolve(spark, folder)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if "=" in entries.next().getPath().getName():
            return True
    return False


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small file. Not atomic: an interruption can leave a partial file."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically via a rename, failing if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_file(spark, temp_path, text)
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if ``target`` already exists."""
    file_system, target_path = resolve(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"there is something at {target} already")
    if not file_system.rename(resolve(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``qualify_path`` URI to a PyArrow file system and path, for Python tasks."""
    return FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@"))
