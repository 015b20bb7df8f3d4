"""Build keyword-in-context (KWIC) concordances for annotations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.model import SPAN_COLUMNS
from spanloom.operators.containment import join_containers
from spanloom.operators.text import with_context
from spanloom.scratch import checkpoint

CONTEXT_WIDTH = 60
CONTEXT_COLUMNS = ("left_text", "match_text", "right_text")
READING_ORDER = ("doc_id", "start_offset", "end_offset", "annot_id")


def get_first_rows(df: DataFrame, limit: int) -> tuple[DataFrame, Column]:
    """Return the first ``limit`` rows in reading order and a predicate matching their documents.

    The predicate has at most ``limit`` keys and is pushed down to the scan, so showing a few rows
    does not shuffle the text of the whole corpus.
    """
    first_rows = checkpoint(df.orderBy(*READING_ORDER).limit(limit))
    doc_ids = sorted({row.doc_id for row in first_rows.select("doc_id").collect()})
    return first_rows, F.col("doc_id").isin(doc_ids)


def build_concordance(
    df: DataFrame, strings: DataFrame, width: int = CONTEXT_WIDTH
) -> DataFrame:
    """Add the keyword-in-context columns ``left_text``, ``match_text`` and ``right_text``."""
    return with_context(df, strings, width).drop("n_chars")


def build_marked_concordance(
    df: DataFrame, strings: DataFrame, marks: DataFrame, width: int = CONTEXT_WIDTH
) -> DataFrame:
    """Add ``marked``: each row's context with its ``marks`` wrapped in tags named after their type.

    Tags must nest. Marks are processed by start offset, longest first, and one that starts inside
    an accepted mark and ends after it is dropped. Empty marks are also dropped.
    """
    context_start = F.greatest(F.col("start_offset") - width, F.lit(0))
    concordance = checkpoint(
        with_context(df, strings, width)
        .withColumn("context", F.concat(*CONTEXT_COLUMNS))
        .withColumn("outer_start_offset", context_start)
        .withColumn("outer_end_offset", context_start + F.length("context"))
    )
    context_key = ["doc_id", "outer_start_offset", "outer_end_offset"]
    contexts = concordance.select(*context_key).toDF(*SPAN_COLUMNS)
    mark = F.struct(
        (F.col("start_offset") - F.col("outer_start_offset")).alias("start"),
        (F.col("start_offset") - F.col("end_offset")).alias("longer_first"),
        (F.col("end_offset") - F.col("outer_start_offset")).alias("end"),
        F.col("annot_type").alias("name"),
    )
    marks_in_context = (
        join_containers(
            marks.filter(F.col("start_offset") < F.col("end_offset")), contexts
        )
        .groupBy(*context_key)
        .agg(F.sort_array(F.collect_set(mark)).alias("marks"))
    )
    marked = F.coalesce(
        _insert_tags(F.col("context"), _drop_crossing_marks(F.col("marks"))), "context"
    )
    return concordance.join(marks_in_context, context_key, "left").select(
        *df.columns, marked.alias("marked")
    )


def _drop_crossing_marks(marks: Column) -> Column:
    def append_unless_crossing(acc: Column, mark: Column) -> Column:
        is_crossing = F.exists(
            acc,
            lambda previous: (mark["start"] < previous["end"])
            & (previous["end"] < mark["end"]),
        )
        return F.when(is_crossing, acc).otherwise(F.array_append(acc, mark))

    return F.aggregate(marks, F.slice(marks, 1, 0), append_unless_crossing)


def _insert_tags(text: Column, marks: Column) -> Column:
    """Insert tags from right to left. At equal offsets, end tags come first, innermost to outermost."""

    def build_tag(offset: Column, order: Column, prefix: str, name: Column) -> Column:
        tag_text = F.concat(F.lit(prefix), name, F.lit(">"))
        return F.struct(
            offset.cast("int").alias("at"), order.alias("order"), tag_text.alias("tag")
        )

    def build_tag_pair(mark: Column, index: Column) -> Column:
        return F.array(
            build_tag(mark["start"], index, "<", mark["name"]),
            build_tag(mark["end"], -index - 1, "</", mark["name"]),
        )

    tags = F.sort_array(F.flatten(F.transform(marks, build_tag_pair)), asc=False)
    return F.aggregate(
        tags, text, lambda acc, tag: F.overlay(acc, tag["tag"], tag["at"] + 1, 0)
    )
