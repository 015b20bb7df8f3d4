"""End-to-end jobs that run several pipeline stages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.jobs.annotators import annotate_keys, sentence_outcomes
from spanloom.jobs.extraction import (
    article_annotations,
    extract_keys,
    key_outcomes,
    parse_latest_responses,
    sound,
)
from spanloom.jobs.outcomes import record_outcomes, outcomes_table, status
from spanloom.jobs.store import lookup_caret_files, load_listed_files
from spanloom.model import FOLDERS, TARGET_GENES
from spanloom.operators.caret_files import FILE_KEY_COLUMNS
from spanloom.operators.ranking import concat_distinct
from spanloom.operators.segments import sentence_annotations
from spanloom.operators.selection import with_properties
from spanloom.plans.searches import find_mentions_in_target_sentences
from spanloom.scratch import materialize
from spanloom.sources.caret_text import from_records
from spanloom.sources.data_root import DataRoot, apply_store_layout


def process_stage_backlogs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run extraction, sentence splitting and the store build once for each key in any key list.

    An annotation set's ``origin`` is ``made`` if a stage generated it, otherwise ``given`` if an
    input caret file exists, otherwise ``missing``. ``n_rows`` is its final row count in the store.
    Every stage overwrites its own output, so an interrupted job is safe to rerun.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    keys = materialize(root.keys())
    extract_keys(root, keys)
    annotate_keys(root, keys, sentence_annotations)
    files = lookup_caret_files(root, keys)
    stored = (
        root.store().replace(apply_store_layout(load_listed_files(root, files))).read()
    )
    generated = from_records(root.made_caret_records()).select(
        *FILE_KEY_COLUMNS, F.lit("made").alias("made")
    )
    return (
        files.filter(F.col("folder").isin(list(FOLDERS)))
        .select(*FILE_KEY_COLUMNS, F.when(F.col("found"), "given").alias("given"))
        .join(generated.distinct(), FILE_KEY_COLUMNS, "left")
        .join(stored.groupBy(*FILE_KEY_COLUMNS).count(), FILE_KEY_COLUMNS, "left")
        .select(
            *FILE_KEY_COLUMNS,
            F.coalesce("made", "given", F.lit("missing")).alias("origin"),
            F.coalesce("count", F.lit(0)).alias("n_rows"),
        )
    )


def xml_to_cell_line_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    targets: Sequence[str] = TARGET_GENES,
    run_id: str = "",
) -> DataFrame:
    """Build a store from the listed XML and report cell lines that share a sentence with a target.

    Annotations are written directly to Parquet, with no intermediate caret text. A restart reruns
    all stages unless it reuses the interrupted run's ``run_id``, which skips the completed ones.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    stages = {
        "extract": lambda: _run_extraction(root),
        "sentences": lambda: _add_sentences(root, run_id),
        "build": lambda: _store_outcomes(root),
    }
    for name, run_stage in stages.items():
        if not outcomes_table(root, name).has(run_id):
            record_outcomes(root, name, run_stage(), run_id)
    mentions = find_mentions_in_target_sentences(
        Corpus(root.store().read()), "cellline", targets
    )
    return (
        with_properties(mentions, "identifier", "orig")
        .groupBy("identifier")
        .agg(
            concat_distinct(F.col("orig")).alias("labels"),
            F.count("*").alias("n_mentions"),
            F.count_distinct("doc_id").alias("n_documents"),
        )
    )


def _run_extraction(root: DataRoot) -> DataFrame:
    keys = root.keys("extract")
    parsed = materialize(parse_latest_responses(root.responses(), keys))
    root.string_table().replace(sound(parsed))
    root.store().replace(apply_store_layout(article_annotations(sound(parsed))))
    return key_outcomes(keys, parsed).select("doc_id", "n_lines", "status", "reason")


def _add_sentences(root: DataRoot, run_id: str) -> DataFrame:
    strings = root.string_table().read()
    root.store().append(apply_store_layout(sentence_annotations(strings)), run_id)
    return sentence_outcomes(root.keys("extract"), strings)


def _store_outcomes(root: DataRoot) -> DataFrame:
    """Return each key's outcome. A key succeeds if its document row can be read from the store."""
    stored = (
        Corpus(root.store().read()).sections("document").select("doc_id", "annot_id")
    )
    return (
        root.keys("extract")
        .join(stored, "doc_id", "left")
        .select("doc_id", "n_lines", status(F.col("annot_id").isNotNull()))
    )
