"""Refresh an existing store from the latest XML of each document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.jobs.annotators import sentence_records
from spanloom.jobs.extraction import article_records, parse_latest_responses, sound
from spanloom.jobs.outcomes import record_outcomes, outcomes_table
from spanloom.model import MENTION_SET, SECTION_SET, SENTENCE_SET
from spanloom.operators.caret_files import parse_caret_lines, filter_valid_lines
from spanloom.sources.caret_text import from_records
from spanloom.sources.data_root import DataRoot, apply_store_layout
from spanloom.sources.output_table import OutputTable

COUNTED_SETS = {
    "n_sections": SECTION_SET,
    "n_mentions": MENTION_SET,
    "n_sentences": SENTENCE_SET,
}


def refresh_store_from_xml(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace each document's text and all its annotations from its latest XML, if valid.

    Parsed articles are written to a staging table before merging. An interrupted refresh is
    resumed from that table first, so a document's text and annotation sets always end up on the
    same version. Returns one summary row per document in the refreshed store.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    strings = root.whole_strings()
    store = root.whole_store()
    existing_ids = (
        strings.read().select("doc_id").union(store.read().select("doc_id")).distinct()
    )
    parsed = (
        parse_latest_responses(root.responses())
        .join(
            existing_ids.withColumn("merge_action", F.lit("replaced")), "doc_id", "left"
        )
        .fillna("inserted", "merge_action")
    )
    staging_table = root.output("staged_articles", parsed.schema)
    if staging_table.exists():
        _merge_if_pending(root, staging_table)
    _merge_if_pending(root, staging_table.replace(parsed))

    annot_set = F.col("annot_set")
    counts = (
        F.count_if(annot_set == set_name).alias(col_name)
        for col_name, set_name in COUNTED_SETS.items()
    )
    return (
        strings.read()
        .select("doc_id", F.length("text").cast("bigint").alias("n_chars"))
        .join(store.read().groupBy("doc_id").agg(*counts), "doc_id", "full")
        .join(sound(staging_table.read()), "doc_id", "left")
        .select("doc_id", "response_id", "merge_action", "n_chars", *COUNTED_SETS)
        .fillna({"merge_action": "kept", **dict.fromkeys(COUNTED_SETS, 0)})
    )


def _merge_if_pending(root: DataRoot, staging_table: OutputTable) -> None:
    """Merge the staged articles unless their outcomes, which are written last, already exist."""
    tag = f"refresh-{staging_table.last_commit().number}"
    if outcomes_table(root, "refresh").has(tag):
        return
    parsed, store = staging_table.read(), root.store()
    articles = sound(parsed)
    records = article_records(articles).union(sentence_records(articles))
    lines = from_records(root.caret_table("refresh").replace(records, tag).read())
    stale_keys = (
        store.read().select(*store.key).distinct().join(articles, "doc_id", "left_semi")
    )
    store.upsert(
        apply_store_layout(filter_valid_lines(parse_caret_lines(lines))),
        tag,
        keys=stale_keys,
    )
    root.string_table().upsert(articles, tag)
    n_lines = F.lit(1).cast("bigint").alias("n_lines")
    record_outcomes(
        root, "refresh", parsed.select("doc_id", n_lines, "status", "reason"), tag
    )
