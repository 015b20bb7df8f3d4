"""Fetch document XML from a remote tagging service."""

import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_PLACEHOLDER = "{doc_id}"
RESPONSES_PER_BATCH = 100

# HTTP status codes that indicate a transient failure.
RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch_responses(
    keys: DataFrame,
    url_template: str,
    max_connections: int = 4,
    attempts: int = 3,
    timeout_seconds: float = 30.0,
) -> DataFrame:
    """Fetch one response per distinct ``doc_id``, with a null ``raw_xml`` on failure.

    ``max_connections`` sets the number of tasks, which caps concurrent requests. Tasks are
    read-only, so retries are safe. Write out the result before reusing it to avoid refetching.
    """
    if KEY_PLACEHOLDER not in url_template:
        raise ValueError(f"the URL must have {KEY_PLACEHOLDER} in the place of the key")

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), RESPONSES_PER_BATCH):
                chunk = batch.slice(offset, RESPONSES_PER_BATCH)
                urls = (
                    url_template.replace(
                        KEY_PLACEHOLDER, urllib.parse.quote(key, safe="")
                    )
                    for key in chunk["doc_id"].to_pylist()
                )
                bodies = [fetch_body(url, attempts, timeout_seconds) for url in urls]
                yield chunk.append_column("raw_xml", pa.array(bodies, pa.string()))

    doc_ids = keys.select("doc_id").distinct().repartition(max_connections)
    now = F.current_timestamp()
    return doc_ids.mapInArrow(fetch_partition, "doc_id STRING, raw_xml STRING").select(
        F.xxhash64("doc_id", now).alias("response_id"),
        "doc_id",
        now.alias("fetched_at"),
        "raw_xml",
    )


def fetch_body(url: str, attempts: int, timeout_seconds: float) -> str | None:
    """Return the response body or None, retrying transient errors with exponential backoff."""
    for attempt in range(attempts):
        time.sleep(2**attempt - 1)
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
                return response.read().decode(
                    response.headers.get_content_charset("utf-8")
                )
        except urllib.error.HTTPError as error:
            if error.code not in RETRYABLE_STATUS_CODES:
                return None
        except (UnicodeDecodeError, LookupError):
            return None
        except (OSError, http.client.HTTPException):
            continue
    return None
