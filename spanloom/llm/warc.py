"""Read and write WARC files (ISO 28500) with one gzip member per record, as crawlers produce them.

Tasks stream the files through PyArrow's file systems, so no file or record has to fit in memory.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.llm.tasks import Batches
from spanloom.scratch import materialize
from spanloom.sources import folders
from spanloom.sources.folders import resolve_filesystem

SUFFIX = ".warc.gz"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 12
_BUFFER_BYTES = 1 << 22
_HEADER_BYTES = 1 << 16
_HEADER_FIELD_PATTERN = re.compile(
    rb"\r\n(WARC-Record-ID|WARC-Target-URI):[ \t]*([^\r]*)", re.IGNORECASE
)


@dataclass(frozen=True)
class Archive:
    """A folder of WARC files at a fully qualified URI. Files are identified by relative path."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Archive":
        """Return the archive at ``folder``, resolving the path as Spark does."""
        return cls(folders.qualify_path(spark, folder))

    def files(self, spark: SparkSession) -> DataFrame:
        """List each non-empty ``file``. The result is empty if the folder does not exist."""
        if not folders.exists(spark, self.uri):
            return spark.range(0).select(F.lit("").alias("file"))
        options = {"recursiveFileLookup": True, "pathGlobFilter": f"*{SUFFIX}"}
        listing = spark.read.load(self.uri, "binaryFile", **options)
        return listing.select(F.substr("path", F.lit(len(self.uri) + 2)).alias("file"))


class WarcSpan(NamedTuple):
    """The byte range of a record or of corrupt data. ``digest`` is a hash of the stored bytes."""

    offset: int
    length: int
    digest: bytes
    is_sound: bool
    record_id: str | None
    target_uri: str | None


def read_warc_spans(uri: str) -> Iterator[WarcSpan]:
    """Split a whole file into byte ranges, resuming at the next valid record after corrupt data."""
    file_system, path = resolve_filesystem(uri)
    with io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES) as file:
        offset, size = 0, file.raw.size()
        while offset < size:
            end, fields = _read_record_at(file, offset) or (
                _find_next_record(file, offset + 1, size),
                None,
            )
            digest = hashlib.sha256(b"\x00")
            file.seek(offset)
            for start in range(offset, end, _BUFFER_BYTES):
                digest.update(file.read(min(_BUFFER_BYTES, end - start)))
            header_values = [
                (fields or {}).get(name)
                for name in (b"warc-record-id", b"warc-target-uri")
            ]
            yield WarcSpan(
                offset,
                end - offset,
                digest.digest(),
                fields is not None,
                *header_values,
            )
            offset = end


def _read_record_at(file: BinaryIO, offset: int) -> tuple[int, dict[bytes, str]] | None:
    """Return a record's end offset and identifying headers, or None if it is invalid or corrupt."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    head = b""
    try:
        while not decompressor.eof and (chunk := file.read(_READ_BYTES)):
            head += decompressor.decompress(chunk)[: _HEADER_BYTES - len(head)]
            offset += len(chunk)
    except zlib.error:
        return None
    if not (decompressor.eof and head.startswith(b"WARC/")):
        return None
    fields = _HEADER_FIELD_PATTERN.findall(head.partition(b"\r\n\r\n")[0])
    headers = {name.lower(): value.decode(errors="replace") for name, value in fields}
    return offset - len(decompressor.unused_data), headers


def _find_next_record(file: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _READ_BYTES):
        file.seek(start)
        for magic in re.finditer(
            _GZIP_MAGIC, file.read(_READ_BYTES + len(_GZIP_MAGIC) - 1)
        ):
            if _read_record_at(file, start + magic.start()):
                return start + magic.start()
    return size


def build_page_record(
    page_id: int | None, url: str | None, html: str | None, date: datetime
) -> bytes:
    """Serialize a page as a compressed ``resource`` record. The output is deterministic."""
    block = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    uri = re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url or "about:blank")
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {uri} {digest}').urn}>",
        f"WARC-Date: {date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Block-Digest: sha1:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    record = b"\r\n\r\n".join(["\r\n".join(header).encode(), block, b""])
    return zlib.compress(record, level=1, wbits=_GZIP_FORMAT)


def write_archive(
    pages: DataFrame, folder: str, date: datetime | None = None
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new folder, one file per partition.

    Returns each ``file`` with ``n_records`` and ``n_bytes``. Every row becomes a record, including
    duplicates; null HTML is an empty block, and a null URL is ``about:blank``. Empty input writes
    no files. Each file is written to a temporary path and renamed when complete, and a retried
    task uses the same final name.
    """
    spark, date = pages.sparkSession, date or datetime.now(UTC)
    if folders.exists(spark, folder):
        raise FileExistsError(f"there is something at {folder} already")
    uri = Archive.at(spark, folder).uri

    def write_partition(batches: Batches) -> Batches:
        chunks = (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        )
        records = (
            build_page_record(**page, date=date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        if first_record := next(records, None):
            task, (file_system, path) = TaskContext.get(), resolve_filesystem(uri)
            name = f"pages-{task.partitionId():06d}{SUFFIX}"
            temp_path = f"{path}/.{name}.{task.taskAttemptId()}"
            file_system.create_dir(path)
            with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
                for n_records, record in enumerate(chain([first_record], records), 1):
                    file.write(record)
                n_bytes = file.tell()
            file_system.move(temp_path, f"{path}/{name}")
            yield pa.record_batch(
                {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    pages = pages.select("page_id", "url", "html")
    return materialize(
        pages.mapInArrow(
            write_partition, "file STRING, n_records BIGINT, n_bytes BIGINT"
        )
    )
