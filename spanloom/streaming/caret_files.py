"""Streaming jobs over the caret files written by the annotators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.functions.caret import ABORT_MARKER, set_for_folder
from spanloom.model import (
    CARET_FILE_SCHEMA,
    MENTION_FOLDER,
    SENTENCE_FOLDER,
    STORED_COLUMNS,
    TARGET_GENES,
)
from spanloom.operators.caret_files import (
    ISSUE_SCHEMA,
    get_parse_issues,
    parse_caret_files,
    filter_valid_lines,
    nullify_clean_caret_lines,
)
from spanloom.operators.layout import ensure_min_partitions
from spanloom.operators.selection import with_properties
from spanloom.plans.searches import find_mentions_in_target_sentences
from spanloom.scratch import materialize
from spanloom.sources.data_root import DataRoot, apply_store_layout
from spanloom.streaming.batches import FILES_PER_BATCH, run_stream

MATCH_SCHEMA = (
    "doc_id STRING, start_offset BIGINT, end_offset BIGINT, annot_id BIGINT, "
    "identifier STRING, orig STRING"
)


def stream_caret_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str = "",
) -> DataFrame:
    """Append valid lines from incoming caret files to the store, and quarantine the rest."""
    root = DataRoot.for_job(spark, data_dir, out_dir)
    store = root.store()
    quarantine = root.output("quarantine/caret", ISSUE_SCHEMA)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        parsed = materialize(
            nullify_clean_caret_lines(
                parse_caret_files(ensure_min_partitions(batch_df, "doc_id"))
            )
        )
        store.append(apply_store_layout(filter_valid_lines(parsed)), tag)
        quarantine.append(get_parse_issues(parsed), tag)

    stream = root.stream("caret_files", files_per_batch)
    run_stream(stream, root, "caret_load", write_batch, interval)
    return store.read()


def stream_target_sentence_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    targets: Sequence[str] = TARGET_GENES,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str = "",
) -> DataFrame:
    """Find cell line mentions that occur in the same sentence as a target gene.

    A document is processed once both its mention and sentence files have arrived. The delay between
    them is unbounded, so a stream-stream join would have to keep every file in state forever.
    Instead, a table buffers only the unpaired files. It is updated after the matches are written,
    so a replayed batch finds the same pairs.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    pending_table = root.output(
        "target_matches/waiting", CARET_FILE_SCHEMA, key=("doc_id",), bucketed=True
    )
    matches_table = root.output("target_matches/found", MATCH_SCHEMA)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        doc_window = Window.partitionBy("doc_id")
        has_both = F.min("folder").over(doc_window) != F.max("folder").over(doc_window)
        pending_files = pending_table.look_up(batch_df)
        files = materialize(
            pending_files.unionByName(batch_df).withColumn("has_both", has_both)
        )
        lines = filter_valid_lines(
            parse_caret_files(ensure_min_partitions(files.filter("has_both"), "doc_id"))
        )
        annotations = lines.withColumn(
            "annot_set", set_for_folder(F.col("folder"))
        ).select(*STORED_COLUMNS)
        mentions = find_mentions_in_target_sentences(
            Corpus(materialize(annotations)), "cellline", targets
        )
        decoded = with_properties(mentions, "identifier", "orig")
        matches_table.append(decoded.select(matches_table.schema.names).distinct(), tag)
        pending_table.upsert(files.filter(~F.col("has_both")), tag, keys=files)

    stream = root.stream("caret_files", files_per_batch).filter(
        F.col("folder").isin(MENTION_FOLDER, SENTENCE_FOLDER)
        & ~F.col("caret_text").startswith(ABORT_MARKER)
    )
    run_stream(stream, root, "target_matches", write_batch, interval)
    return matches_table.read()
