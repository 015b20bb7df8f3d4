"""Stage one: extract document strings, section annotations and entity annotations from XML."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.jobs.outcomes import record_outcomes
from spanloom.model import (
    MENTION_FOLDER,
    MENTION_SET,
    SECTION_SET,
    SENTENCE_SET,
    STORED_COLUMNS,
)
from spanloom.operators.articles import (
    extract_entity_annotations,
    latest_responses,
    parse_articles,
    extract_section_annotations,
)
from spanloom.operators.layout import apply_bloom_filter, ensure_min_partitions
from spanloom.operators.segments import sentence_annotations
from spanloom.scratch import materialize
from spanloom.sources.caret_text import with_caret_lines, empty_records, to_records
from spanloom.sources.data_root import DataRoot, apply_store_layout
from spanloom.sources.output_table import OutputTable

log = logging.getLogger(__name__)

FIRST_RUN_UNTIL = datetime(2024, 3, 15, tzinfo=UTC)
LEDGER_SCHEMA = (
    "doc_id STRING, response_id BIGINT, last_run BIGINT, n_runs BIGINT, status STRING, "
    "n_entities BIGINT, reason STRING, fetched_at TIMESTAMP"
)


def extract_xml_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract a document string and two sets of caret text from each listed key's latest XML.

    Keys with missing or invalid XML are recorded as failed without stopping the run.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    return extract_keys(root, root.keys("extract"))


def extract_keys(root: DataRoot, keys: DataFrame) -> DataFrame:
    """Write strings, caret text and outcomes for ``keys``, and return the outcomes with text."""
    parsed = materialize(parse_latest_responses(root.responses(), keys))
    articles = sound(parsed)
    strings = root.string_table().replace(articles).read()
    root.caret_table("extract").replace(article_records(articles))
    outcomes = key_outcomes(keys, parsed).select(
        "doc_id",
        "n_lines",
        "status",
        "reason",
        "pub_year",
        "abstract.end_offset",
        entity_count(),
    )
    return (
        record_outcomes(root, "extract", outcomes)
        .join(strings, "doc_id", "left")
        .select(
            "doc_id",
            "n_lines",
            "status",
            "text",
            "pub_year",
            "end_offset",
            "n_entities",
        )
    )


def resume_xml_extraction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_run_until: datetime = FIRST_RUN_UNTIL,
) -> DataFrame:
    """Extract responses fetched before a cutoff, then process the rest in an incremental run.

    The result shows each document's current response and the run that processed it.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    responses = root.responses()
    extract_pending(
        root, responses.filter(F.col("fetched_at") < F.lit(first_run_until)), run=1
    )
    extract_pending(root, responses, run=2)
    return _ledger_table(root).read().drop("reason", "fetched_at")


def extract_new_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally extract and list the documents added or refetched since the last run."""
    root = DataRoot.for_job(spark, data_dir, out_dir)
    run = (_ledger_table(root).read().agg(F.max("last_run")).first()[0] or 0) + 1
    extract_pending(root, root.responses(), run)
    return _ledger_table(root).read().filter(F.col("last_run") == run)


def extract_pending(root: DataRoot, responses: DataFrame, run: int) -> int:
    """Extract the documents whose latest response is not in the ledger, and return their count.

    Each document's string and all three annotation sets are replaced, or deleted if the new XML is
    invalid. Sentences are recomputed because the old offsets refer to the old string. The ledger is
    written last, so an interrupted run is safe to retry.
    """
    ledger = _ledger_table(root)
    version = F.struct("fetched_at", "response_id")
    latest_versions = (
        responses.filter(F.col("raw_xml").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(version).alias("newest"))
    )
    pending = materialize(
        latest_versions.join(
            ledger.read().withColumn("done", version), "doc_id", "left"
        )
        .filter(F.col("done").isNull() | (F.col("newest") > F.col("done")))
        .select(
            "newest.response_id", (F.coalesce("n_runs", F.lit(0)) + 1).alias("n_runs")
        )
    )
    n_pending = pending.count()
    log.info("extraction run %d: %d documents to do", run, n_pending)
    if n_pending:
        bodies = ensure_min_partitions(responses, "response_id").join(
            pending, "response_id"
        )
        parsed = materialize(parse_articles(bodies))
        articles = sound(parsed)
        all_sets = F.explode(F.lit([SECTION_SET, MENTION_SET, SENTENCE_SET]))
        store_keys = parsed.withColumn("annot_set", all_sets)
        root.hide_given(root.string_table(), parsed.filter(F.col("status") == "F"))
        root.hide_given(root.store(), store_keys)
        root.string_table().upsert(articles, keys=parsed)
        annotations = article_annotations(articles).unionByName(
            sentence_annotations(articles)
        )
        root.store().upsert(apply_store_layout(annotations), keys=store_keys)
        last_run = F.lit(run).cast("bigint").alias("last_run")
        ledger.upsert(parsed.select("*", last_run, entity_count()))
    return n_pending


def parse_latest_responses(
    responses: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Parse the latest response for each document, optionally restricted to ``keys``."""
    latest = (
        latest_responses(responses)
        if keys is None
        else latest_responses_for_keys(responses, keys)
    )
    return parse_articles(
        ensure_min_partitions(latest.drop("fetched_at"), "doc_id", scan=responses)
    )


def latest_responses_for_keys(responses: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the latest response per key, filtering out other documents before the shuffle."""
    return latest_responses(apply_bloom_filter(responses, keys, "doc_id")).join(
        keys, "doc_id", "left_semi"
    )


def key_outcomes(keys: DataFrame, parsed: DataFrame) -> DataFrame:
    """Join each key to its parsed response, marking unmatched keys as failed."""
    reason = F.when(F.col("status").isNull(), "no_body").otherwise(F.col("reason"))
    return (
        keys.join(parsed, "doc_id", "left")
        .withColumn("reason", reason)
        .fillna("F", "status")
    )


def article_annotations(
    articles: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the articles' section and mention annotations in the store schema."""
    mentions = extract_entity_annotations(articles, passthrough_cols).select(
        *passthrough_cols, *STORED_COLUMNS
    )
    return extract_section_annotations(articles, passthrough_cols).unionByName(mentions)


def article_records(articles: DataFrame) -> DataFrame:
    """Build section and mention caret records, with an empty one if an article has no mentions."""
    return (
        to_records(
            with_caret_lines(extract_section_annotations(articles)), F.col("annot_id")
        )
        .union(
            to_records(
                with_caret_lines(extract_entity_annotations(articles)),
                F.col("seq_no") + 1,
            )
        )
        .union(empty_records(articles.filter(entity_count() == 0), MENTION_FOLDER))
    )


def sound(parsed: DataFrame) -> DataFrame:
    """Return the responses that were successfully parsed into an article."""
    return parsed.filter(F.col("status") == "S")


def entity_count() -> Column:
    """Count the mentions across all passages of a response. Return null if parsing failed."""
    return F.array_size("mentions").cast("bigint").alias("n_entities")


def _ledger_table(root: DataRoot) -> OutputTable:
    return root.output("extracted", LEDGER_SCHEMA, key=("doc_id",))
