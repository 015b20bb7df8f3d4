"""Data quality checks for the inputs and the annotation store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus, annotated_strings
from spanloom.functions.caret import file_problem
from spanloom.model import (
    FOLDERS,
    ANNOTATION_KEY,
    MENTION_KEY,
    MENTION_FOLDER,
    MENTION_SET,
    SECTION_SET,
    SENTENCE_SET,
    SPAN_COLUMNS,
    TYPED_SPAN_COLUMNS,
)
from spanloom.operators.caret_files import parse_caret_files, filter_valid_lines
from spanloom.operators.dictionary import dictionary_mentions
from spanloom.operators.layout import salted_join, ensure_min_partitions
from spanloom.operators.operands import (
    agreement_counts,
    membership,
    select_spans,
    union_by_name,
)
from spanloom.operators.overlaps import count_overlaps
from spanloom.operators.prose import prose_sentences
from spanloom.operators.repairs import find_nearest_occurrences
from spanloom.operators.segments import sentence_annotations
from spanloom.operators.selection import with_properties
from spanloom.operators.text import with_text
from spanloom.scratch import materialize
from spanloom.sources.data_root import DataRoot

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000


def key_list_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each stage, count key lines with and without input, and inputs not in the key list.

    If ``out_dir`` is given, output written there by earlier stages also counts as input.
    """
    root = DataRoot(spark, data_dir, out_dir)
    folders_per_document = (
        root.caret_files().groupBy("doc_id").agg(F.count_distinct("folder"))
    )
    inputs_by_stage = {
        "extract": root.responses().filter(F.col("raw_xml").isNotNull()),
        "sentences": root.strings().filter(F.col("text").isNotNull()),
        "build": folders_per_document.toDF("doc_id", "n").filter(
            F.col("n") == len(FOLDERS)
        ),
    }
    return union_by_name(
        _reconcile_keys(root.key_lines(stage), inputs).select(
            F.lit(stage).alias("stage"), "*"
        )
        for stage, inputs in inputs_by_stage.items()
    )


def mention_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct mentions whose offsets do not match their surface text, with the reason."""
    root = DataRoot(spark, data_dir)
    mentions = with_text(Corpus(root.annotations()).mentions(), root.strings())
    in_range = F.col("end_offset") <= F.col("n_chars")
    reason = (
        F.when(F.col("n_chars").isNull(), "no_string")
        .when(~in_range, "out_of_range")
        .when(F.col("orig").isNull(), "no_orig")
        .when(F.col("orig") != F.col("text"), "mismatch")
    )
    covered_text = F.when(in_range, F.col("text"))
    return (
        with_properties(mentions, "orig")
        .select(
            *MENTION_KEY, reason.alias("reason"), "orig", covered_text.alias("covered")
        )
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def propose_offset_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct misaligned mention, propose the nearest span matching its surface text.

    Offsets drift when an annotator counts bytes or a string is edited. The whole string is
    searched, and ties go to the earlier match. Mentions that cannot be repaired are kept, with
    null proposed offsets and a ``reason`` of ``no_string`` or ``not_found``.
    """
    root = DataRoot(spark, data_dir)
    mentions = with_properties(Corpus(root.annotations()).mentions(), "orig")
    mentions_with_orig = mentions.filter(F.col("orig") != "").select(
        *MENTION_KEY, "orig"
    )
    new_start = F.col("new_start")
    reason = F.when(F.col("n_chars").isNull(), "no_string").when(
        new_start.isNull(), "not_found"
    )
    return find_nearest_occurrences(mentions_with_orig, root.strings()).select(
        *mentions_with_orig.columns,
        new_start,
        (new_start + F.length("orig")).alias("new_end"),
        (new_start - F.col("start_offset")).alias("shift"),
        reason.alias("reason"),
    )


def store_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report string length, annotation counts by set, and duplicate counts per document.

    Also counts the mentions outside any section or sentence, which searches would miss.
    """
    root = DataRoot(spark, data_dir)
    corpus = Corpus(root.annotations())
    annot_set = F.col("annot_set")
    annotation_counts = (
        corpus.annotations.groupBy(*ANNOTATION_KEY)
        .count()
        .groupBy("doc_id")
        .agg(
            F.sum(F.col("count") - 1).alias("n_repeats"),
            F.count_if(annot_set == SECTION_SET).alias("n_sections"),
            F.count_if(annot_set == MENTION_SET).alias("n_mentions"),
            F.count_if(annot_set == SENTENCE_SET).alias("n_sentences"),
        )
    )
    orphan_counts = (
        corpus.placed(corpus.mentions().select(*MENTION_KEY))
        .groupBy("doc_id")
        .agg(
            F.count_if(F.col("section_type").isNull()).alias("n_outside_sections"),
            F.count_if(F.col("sentence_id").isNull()).alias("n_outside_sentences"),
        )
    )
    counts = annotation_counts.join(orphan_counts, "doc_id", "left")
    lengths = root.strings().select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars")
    )
    return lengths.join(counts, "doc_id", "full").fillna(0, counts.columns[1:])


def overlapping_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mentions that overlap others, classifying overlaps as equal, nested or crossing."""
    return count_overlaps(Corpus.read(spark, data_dir).mentions().select(*MENTION_KEY))


def dictionary_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-type precision and recall of the dictionary annotator against stored mentions."""
    root = DataRoot(spark, data_dir)
    corpus = Corpus(root.annotations())
    strings = root.strings().filter(F.col("text").isNotNull())
    eval_strings = annotated_strings(
        ensure_min_partitions(strings, "doc_id"), corpus.annotations
    )
    predicted_mentions = dictionary_mentions(eval_strings, root.table("lexicon"))
    counts_per_document = (
        membership(predicted_mentions, corpus.mentions(), TYPED_SPAN_COLUMNS)
        .groupBy("doc_id", "annot_type")
        .agg(*agreement_counts("n_dictionary", "n_stored"))
    )
    return (
        counts_per_document.join(strings, "doc_id", "left_semi")
        .groupBy("annot_type")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_dictionary", "n_stored", "n_both")
            )
        )
        .withColumn("dictionary_precision", F.try_divide("n_both", "n_dictionary"))
        .withColumn("dictionary_recall", F.try_divide("n_both", "n_stored"))
    )


def sentence_splitter_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored sentence spans each of the two splitters finds, to help choose between them.

    Documents without a string or without stored sentences are excluded. Stored sentences past the
    end of a truncated string are still counted, although no splitter can find them.
    """
    root = DataRoot(spark, data_dir)
    sentences = Corpus(root.annotations()).sentences()
    strings = materialize(annotated_strings(root.strings(), sentences))
    stored_spans = salted_join(
        select_spans(sentences), strings, ["doc_id"], "left_semi"
    )
    return union_by_name(
        membership(splitter(strings), stored_spans, SPAN_COLUMNS).agg(
            F.lit(name).alias("splitter"), *agreement_counts("n_split", "n_stored")
        )
        for name, splitter in (
            ("plain", sentence_annotations),
            ("linguistic", prose_sentences),
        )
    )


def annotation_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the mentions that merging the pending files would add to or remove from the store."""
    root = DataRoot(spark, data_dir)
    stored_mentions = Corpus(root.annotations()).mentions()
    valid_files = root.caret_files().filter(
        (F.col("folder") == MENTION_FOLDER) & file_problem(F.col("caret_text")).isNull()
    )
    stored_doc_ids = stored_mentions.select("doc_id").distinct()
    revision_files = ensure_min_partitions(valid_files, "doc_id").join(
        stored_doc_ids, "doc_id", "left_semi"
    )
    affected_mentions = salted_join(
        stored_mentions, valid_files.select("doc_id"), ["doc_id"], "left_semi"
    )
    new_mentions, old_mentions = (
        with_properties(mentions, "identifier").fillna("", "identifier")
        for mentions in (
            filter_valid_lines(parse_caret_files(revision_files)),
            affected_mentions,
        )
    )
    change_type = F.when(F.col("in_first"), "added").otherwise("removed")
    return (
        membership(new_mentions, old_mentions, [*TYPED_SPAN_COLUMNS, "identifier"])
        .filter(F.col("in_first") != F.col("in_second"))
        .select(*TYPED_SPAN_COLUMNS, "identifier", change_type.alias("change_type"))
    )


def approx_span_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute span length statistics per set and type, with at most 0.05% quantile rank error."""
    length = F.col("end_offset") - F.col("start_offset")
    quantiles = F.percentile_approx(length, list(QUANTILES.values()), QUANTILE_ACCURACY)
    # The sketch stores doubles, which lose precision on lengths above 2**53 (corrupt end offsets).
    oversized_lengths = F.collect_set(F.when(length > 2**53, length))

    def restore_exact_length(quantile: Column) -> Column:
        matches = F.filter(
            oversized_lengths,
            lambda exact: exact.cast("double") == quantile.cast("double"),
        )
        return F.coalesce(F.array_min(matches), quantile)

    return (
        Corpus.read(spark, data_dir)
        .annotations.groupBy("annot_set", "annot_type")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(length).alias("min_length"),
            *(
                restore_exact_length(quantiles[index]).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
            F.max(length).alias("max_length"),
        )
    )


def _reconcile_keys(key_lines: DataFrame, inputs: DataFrame) -> DataFrame:
    documents = (
        key_lines.select("doc_id", F.lit(1).alias("lines"), F.lit(False).alias("ready"))
        .union(inputs.select("doc_id", F.lit(0), F.lit(True)))
        .groupBy("doc_id")
        .agg(F.sum("lines").alias("lines"), F.bool_or("ready").alias("ready"))
    )
    line_count = F.col("lines")
    has_input = F.col("ready")
    return documents.agg(
        F.sum(line_count).alias("n_lines"),
        F.count_if(line_count > 0).alias("n_keys"),
        F.sum(F.when(has_input, line_count)).alias("n_ready"),
        F.sum(F.when(~has_input, line_count)).alias("n_missing"),
        F.count_if(line_count == 0).alias("n_unlisted"),
    ).fillna(0)
