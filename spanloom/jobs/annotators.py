"""Stage two: annotators that work on document strings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.jobs.outcomes import record_outcomes, status
from spanloom.model import SENTENCE_FOLDER, STORED_COLUMNS
from spanloom.operators.articles import plain_articles, extract_section_annotations
from spanloom.operators.caret_files import parse_caret_lines, filter_valid_lines
from spanloom.operators.dictionary import as_mention_annotations, dictionary_mentions
from spanloom.operators.layout import ensure_min_partitions
from spanloom.operators.prose import prose_sentences
from spanloom.operators.segments import NOT_SPACE, sentence_annotations
from spanloom.operators.selection import with_properties
from spanloom.scratch import materialize
from spanloom.sources.caret_text import (
    with_caret_lines,
    empty_records,
    from_records,
    to_records,
)
from spanloom.sources.data_root import DataRoot, apply_store_layout

Splitter = Callable[[DataFrame], DataFrame]


def annotate_sentences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split listed documents at terminal punctuation before whitespace, and write caret text."""
    root = DataRoot.for_job(spark, data_dir, out_dir)
    return annotate_keys(root, root.keys("sentences"), sentence_annotations)


def linguistic_sentence_spans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split listed documents into sentences, handling abbreviations, quotes and brackets."""
    root = DataRoot.for_job(spark, data_dir, out_dir)
    return annotate_keys(root, root.keys("sentences"), prose_sentences)


def annotate_plain_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest plain-text documents into a store, with section and sentence annotations."""
    root = DataRoot.for_job(spark, data_dir, out_dir)
    docs = root.table("documents").withColumn("doc_id", F.col("doc_id").cast("string"))
    docs = ensure_min_partitions(docs.filter(F.col("text").isNotNull()), "doc_id")
    strings = root.string_table().replace(docs).read()
    annotations = extract_section_annotations(plain_articles(strings)).unionByName(
        sentence_annotations(strings)
    )
    return (
        root.store()
        .replace(apply_store_layout(annotations))
        .read()
        .select(*STORED_COLUMNS)
    )


def dictionary_entity_annotations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match every document string against the lexicon and write the matches as a mention set."""
    root = DataRoot.for_job(spark, data_dir, out_dir)
    matches = dictionary_mentions(
        ensure_min_partitions(root.strings(), "doc_id"), root.table("lexicon")
    )
    mentions = root.save("dictionary_mentions", as_mention_annotations(matches))
    return with_properties(mentions, "orig", "identifier").drop(
        "annot_set", "annot_id", "other"
    )


def sentence_outcomes(keys: DataFrame, strings: DataFrame) -> DataFrame:
    """Return each key's outcome. A key succeeds if it has a non-null string, even a blank one."""
    readable_flags = strings.select(
        "doc_id", F.col("text").isNotNull().alias("readable")
    )
    reason = F.when(F.col("readable").isNull(), "missing_string").when(
        ~F.col("readable"), "unreadable_string"
    )
    return keys.join(readable_flags, "doc_id", "left").select(
        "doc_id", "n_lines", status(reason.isNull()), reason.alias("reason")
    )


def annotate_keys(root: DataRoot, keys: DataFrame, splitter: Splitter) -> DataFrame:
    """Write sentence caret text and outcomes for ``keys``, then read the sentences back."""
    strings = root.strings()
    selected = ensure_min_partitions(strings, "doc_id").join(
        keys, "doc_id", "left_semi"
    )
    if root.string_table().exists():
        # Overlaying generated strings on the input takes a join; materialize so it only runs once.
        strings = selected = materialize(selected)
    table = root.caret_table("sentences").replace(sentence_records(selected, splitter))
    record_outcomes(root, "sentences", sentence_outcomes(keys, strings))
    return filter_valid_lines(parse_caret_lines(from_records(table.read()))).select(
        *STORED_COLUMNS
    )


def sentence_records(
    strings: DataFrame, splitter: Splitter = sentence_annotations
) -> DataFrame:
    """Build caret text records for sentences, with an empty record for each blank string."""
    blank_strings = strings.filter(~F.col("text").rlike(NOT_SPACE))
    records = to_records(with_caret_lines(splitter(strings)), F.col("annot_id") + 1)
    return records.union(empty_records(blank_strings, SENTENCE_FOLDER))
