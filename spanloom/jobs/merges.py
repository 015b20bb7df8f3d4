"""Upsert new and revised documents into the annotation store and the string table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.functions.caret import set_for_folder
from spanloom.jobs.extraction import parse_latest_responses, sound
from spanloom.operators.caret_files import FILE_KEY_COLUMNS, parse_caret_files
from spanloom.operators.layout import salted_join, ensure_min_partitions
from spanloom.scratch import materialize
from spanloom.sources.data_root import DataRoot, apply_store_layout


def upsert_annotation_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert valid caret files, each replacing its document's annotation set, and return the store.

    A file must be non-empty and contain only valid lines, so that a corrupt file cannot overwrite
    good rows. Other files are quarantined with a reason. The ``origin`` column distinguishes
    upserted rows from existing ones.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    upserted_keys = merge_caret_files(root).withColumn("origin", F.lit("file"))
    with_origin = salted_join(
        root.annotations(), upserted_keys, root.store().key, "left"
    )
    return with_origin.fillna("stored", "origin")


def merge_caret_files(root: DataRoot) -> DataFrame:
    """Upsert the valid caret files into the full store and return the upserted keys."""
    store = root.whole_store()
    files = root.caret_files()
    lines = materialize(
        parse_caret_files(ensure_min_partitions(files, *FILE_KEY_COLUMNS)).drop(
            "caret_line"
        )
    )
    invalidates_file = F.col("fatal") | (F.col("line_no") == 0)
    first_error = F.min_by("reason", F.when(invalidates_file, F.col("line_no")))
    file_stats = lines.groupBy(*FILE_KEY_COLUMNS).agg(
        first_error.alias("fault"), F.count("*").alias("n_lines")
    )
    reason = F.when(F.col("n_lines").isNull(), "no_lines").otherwise(F.col("fault"))
    invalid_files = root.save(
        "quarantine/unusable_files",
        files.join(file_stats, FILE_KEY_COLUMNS, "left")
        .select(*FILE_KEY_COLUMNS, reason.alias("reason"))
        .dropna(),
    )
    valid_lines = lines.join(invalid_files, FILE_KEY_COLUMNS, "left_anti")
    incoming = valid_lines.withColumn("annot_set", set_for_folder(F.col("folder")))
    keys = materialize(incoming.select(*store.key).distinct())
    store.upsert(apply_store_layout(incoming), keys=keys)
    return keys


def upsert_document_strings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the text of each document's latest XML, if valid, into the string table.

    Only documents whose ``merge_action`` is inserted or updated are written. These documents need
    new annotations.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    table = root.whole_strings()
    incoming = sound(parse_latest_responses(root.responses())).select("doc_id", "text")
    existing = table.read().select("doc_id", F.struct("text").alias("stored"))
    merge_action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored.text") == F.col("text"), "unchanged")
        .otherwise("updated")
    )
    with_action = materialize(
        incoming.join(existing, "doc_id", "left")
        .withColumn("merge_action", merge_action)
        .drop("stored")
    )
    table.upsert(with_action.filter(F.col("merge_action") != "unchanged"))
    return (
        table.read()
        .join(with_action.drop("text"), "doc_id", "left")
        .fillna("kept", "merge_action")
    )
