"""Raw XML ingestion: fetch responses, deduplicate them by key and quarantine invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.jobs.extraction import latest_responses_for_keys
from spanloom.jobs.outcomes import record_outcomes, status
from spanloom.model import RESPONSE_SCHEMA
from spanloom.operators.articles import parse_articles
from spanloom.operators.layout import ensure_min_partitions
from spanloom.scratch import materialize_with_count
from spanloom.sources.data_root import DataRoot
from spanloom.sources.remote import fetch_responses


def fetch_remote_xml(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    url_template: str,
    connections: int = 4,
    attempts: int = 3,
    keys_per_commit: int = 100_000,
    resume: bool = False,
) -> DataFrame:
    """Fetch each listed key from the tagging service, log the responses and return the outcomes.

    ``url_template`` is the service URL with a ``{doc_id}`` placeholder. Responses are committed in
    batches of about ``keys_per_commit`` keys. ``resume`` skips keys that already have a body.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    keys = root.keys("extract")
    fetch_log = root.fetch_log()
    existing = _filter_non_null_bodies(fetch_log.read())
    pending, n_pending = materialize_with_count(
        keys.join(existing, "doc_id", "left_anti") if resume else keys
    )
    n_batches = -(-n_pending // keys_per_commit)
    for batch_index in range(n_batches):
        batch_keys = pending.filter(
            F.pmod(F.hash("doc_id"), F.lit(n_batches)) == batch_index
        )
        fetch_log.append(
            fetch_responses(batch_keys, url_template, connections, attempts)
        )
    bodies = _filter_non_null_bodies(fetch_log.read())
    bodies = bodies if resume else bodies.join(existing, "response_id", "left_anti")
    latest_id = F.max_by("response_id", "fetched_at").alias("response_id")
    outcomes = keys.join(
        bodies.groupBy("doc_id").agg(latest_id), "doc_id", "left"
    ).select(
        "doc_id", "n_lines", status(F.col("response_id").isNotNull()), "response_id"
    )
    return record_outcomes(root, "fetch", outcomes)


def land_xml_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest raw response body for each listed key, and report keys without one.

    A rerun writes only the keys whose latest response differs from the stored one.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    keys = root.keys("extract")
    responses = root.responses()
    table = root.output("landed", RESPONSE_SCHEMA, key=("doc_id",))
    changed = latest_responses_for_keys(responses, keys).join(
        table.read(), ["doc_id", "response_id"], "left_anti"
    )
    landed = table.upsert(changed.sortWithinPartitions("doc_id")).read()
    sizes = landed.select(
        "doc_id",
        "response_id",
        F.octet_length("raw_xml").cast("bigint").alias("n_bytes"),
    )
    outcomes = (
        keys.join(responses.groupBy("doc_id").count(), "doc_id", "left")
        .join(sizes, "doc_id", "left")
        .select(
            "doc_id",
            "n_lines",
            F.coalesce("count", F.lit(0)).alias("n_fetches"),
            status(F.col("response_id").isNotNull()),
            "response_id",
            "n_bytes",
        )
    )
    return record_outcomes(root, "land", outcomes)


def xml_rejected_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every response that cannot be extracted, with its body and failure reason."""
    root = DataRoot.for_job(spark, data_dir, out_dir)
    rejected = rejected_responses(parse_keeping_failed_bodies(root.responses()))
    return root.save("quarantine/responses", rejected).drop("body")


def parse_keeping_failed_bodies(responses: DataFrame) -> DataFrame:
    """Parse a scan of responses, retaining the raw XML of failed ones in ``body``."""
    with_body = ensure_min_partitions(responses, "response_id").withColumn(
        "body", F.col("raw_xml")
    )
    return parse_articles(with_body).withColumn(
        "body", F.when(F.col("status") == "F", F.col("body"))
    )


def rejected_responses(parsed: DataFrame) -> DataFrame:
    """Select the rows to quarantine from the output of ``parse_keeping_failed_bodies``."""
    return parsed.filter(F.col("status") == "F").select(
        "response_id", "doc_id", "reason", "body"
    )


def _filter_non_null_bodies(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("raw_xml").isNotNull()).drop("raw_xml")
