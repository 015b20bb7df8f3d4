"""Streaming jobs over the XML response log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.jobs.extraction import article_annotations, sound
from spanloom.jobs.landing import parse_keeping_failed_bodies, rejected_responses
from spanloom.model import (
    ANNOTATION_SCHEMA,
    MENTION_FOLDER,
    SENTENCE_FOLDER,
    STRING_SCHEMA,
)
from spanloom.operators.articles import parse_articles
from spanloom.operators.layout import ensure_min_partitions
from spanloom.operators.segments import sentence_annotations
from spanloom.scratch import materialize
from spanloom.sources.data_root import DataRoot, apply_store_layout
from spanloom.streaming.batches import FILES_PER_BATCH, run_stream


def stream_xml_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str = "",
) -> DataFrame:
    """Parse incoming responses into document strings and all three annotation sets.

    Every output row carries its ``response_id``, and failed responses are quarantined. Return a
    report with the status and output counts of each response.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    strings = root.output("ingest/strings", f"response_id BIGINT, {STRING_SCHEMA}")
    annotations = root.output(
        "ingest/annotations",
        f"folder STRING, response_id BIGINT, {ANNOTATION_SCHEMA}",
        partition_by=("folder",),
    )
    quarantine = root.output(
        "ingest/quarantine",
        "response_id BIGINT, doc_id STRING, reason STRING, body STRING",
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        parsed = materialize(parse_keeping_failed_bodies(batch_df))
        articles = sound(parsed)
        new_annotations = article_annotations(articles, ["response_id"]).unionByName(
            sentence_annotations(articles, ["response_id"])
        )
        strings.append(articles, tag)
        annotations.append(apply_store_layout(new_annotations), tag)
        quarantine.append(rejected_responses(parsed), tag)

    stream = root.stream("xml_responses", files_per_batch)
    run_stream(stream, root, "xml_ingest", write_batch, interval)
    return _build_ingest_report(strings.read(), annotations.read(), quarantine.read())


def stream_current_strings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str = "",
) -> DataFrame:
    """Upsert each document's latest valid text. Stale responses only increment ``n_versions``."""
    root = DataRoot.for_job(spark, data_dir, out_dir)
    table = root.output(
        "current_strings",
        "doc_id STRING, response_id BIGINT, text STRING, n_versions BIGINT, fetched_at TIMESTAMP",
        key=("doc_id",),
        bucketed=True,
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        articles = sound(parse_articles(ensure_min_partitions(batch_df, "response_id")))
        versions = articles.withColumn("n_versions", F.lit(1))
        updates = materialize(versions.select(table.schema.names))
        merged = (
            table.look_up(updates)
            .unionByName(updates)
            .groupBy("doc_id")
            .agg(
                F.max(F.struct("fetched_at", "response_id", "text")).alias("newest"),
                F.sum("n_versions").alias("n_versions"),
            )
        )
        table.upsert(merged.select("doc_id", "newest.*", "n_versions"), tag)

    stream = root.stream("xml_responses", files_per_batch)
    run_stream(stream, root, "current_strings", write_batch, interval)
    return table.read().drop("fetched_at")


def stream_fetch_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str = "",
) -> DataFrame:
    """Maintain fetch metrics aggregated by the UTC hour of ``fetched_at``.

    Responses can be logged arbitrarily late, so there is no watermark. State is one row per hour.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    hourly_metrics = (
        root.stream("xml_responses", files_per_batch)
        .groupBy(F.window("fetched_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("n_processed"),
            F.count("raw_xml").alias("n_success"),
            F.count_if(F.col("raw_xml").isNull()).alias("n_failed"),
            F.coalesce(F.sum(F.octet_length("raw_xml")), F.lit(0)).alias("n_bytes"),
        )
    )
    table = root.output("fetch_outcomes", hourly_metrics.schema, key=("hour_start",))

    def write_batch(updated_metrics: DataFrame, tag: str) -> None:
        table.upsert(materialize(updated_metrics), tag)

    run_stream(hourly_metrics, root, "fetch_outcomes", write_batch, interval, "update")
    return table.read()


def _build_ingest_report(
    strings: DataFrame, annotations: DataFrame, quarantine: DataFrame
) -> DataFrame:
    counts = annotations.groupBy("response_id").agg(
        F.count_if(F.col("folder") == MENTION_FOLDER).alias("n_entities"),
        F.count_if(F.col("folder") == SENTENCE_FOLDER).alias("n_sentences"),
    )
    succeeded = strings.select(
        "response_id",
        "doc_id",
        F.lit("S").alias("status"),
        F.length("text").cast("bigint").alias("n_chars"),
    ).join(counts, "response_id")
    failed = quarantine.select("response_id", "doc_id", F.lit("F").alias("status"))
    return succeeded.unionByName(failed, allowMissingColumns=True)
