"""Segmentation of document text into sentences, tokens and words, with their offsets.

A regular expression splits each text into contiguous segments, and a segment's offset in code
points is the total length of the preceding segments. This is computed per row, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spanloom.functions.properties import format_properties
from spanloom.model import SENTENCE_SET
from spanloom.operators.layout import with_columns_evaluated_once

WHITE_SPACE = " \t\r\n"
SPACE = r"[ \t\r\n]"
NOT_SPACE = r"[^ \t\r\n]"
WORD_CHARACTER = "[A-Za-z0-9]"
NOT_WORD_CHARACTER = "[^A-Za-z0-9]"


def sentence_annotations(strings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return sentence annotations, splitting after ``.``, ``!`` or ``?`` followed by whitespace.

    ``carry`` lists additional columns to pass through.
    """
    segments = split_into_segments(
        strings, F.split("text", rf"(?={SPACE})(?<=[.!?])"), carry
    )
    return as_sentence_annotations(
        segments.withColumnRenamed("piece_no", "annot_id"), carry
    )


def as_sentence_annotations(spans: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Convert spans numbered by ``annot_id`` to sentence annotations in the storage schema."""
    return spans.select(
        *carry,
        "doc_id",
        F.lit(SENTENCE_SET).alias("annot_set"),
        F.lit("sentence").alias("annot_type"),
        "start_offset",
        "end_offset",
        "annot_id",
        format_properties(origAnnotID=F.col("annot_id")).alias("other"),
    )


def tokenize(strings: DataFrame) -> DataFrame:
    """Split text on whitespace into one row per ``token``, numbered by ``annot_id``."""
    return _split_on_separators(strings, r"[\t\r\n]", "token")


def words(strings: DataFrame) -> DataFrame:
    """Extract each run of ASCII letters and digits as a ``word``, numbered by ``annot_id``."""
    return _split_on_separators(strings, "[^A-Za-z0-9 ]", "word")


def split_into_segments(
    strings: DataFrame, segment_array: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Return a trimmed ``piece`` with its offsets for each non-blank item of ``segment_array``."""
    segments = explode_segments(strings, segment_array, carry)
    start = F.col("piece_end") - F.length(F.ltrim("piece", F.lit(WHITE_SPACE)))
    trimmed = F.btrim("piece", F.lit(WHITE_SPACE))
    return segments.select(
        *carry,
        "doc_id",
        "piece_no",
        start.alias("start_offset"),
        (start + F.length(trimmed)).alias("end_offset"),
        trimmed.alias("piece"),
    ).filter(F.col("piece") != "")


def merge_segments(segments: DataFrame, is_boundary: Column) -> DataFrame:
    """Merge consecutive segments into spans ending at ``is_boundary``, numbered by ``annot_id``."""
    window = segment_window()
    flagged = segments.select(
        "doc_id",
        "piece_no",
        "end_offset",
        is_boundary.alias("closes"),
        F.first("start_offset").over(window).alias("text_start"),
        F.lead("start_offset").over(window).alias("next_start"),
    )
    return flagged.filter(F.col("closes") | F.col("next_start").isNull()).select(
        "doc_id",
        (F.row_number().over(window) - 1).cast("bigint").alias("annot_id"),
        F.coalesce(F.lag("next_start").over(window), "text_start").alias(
            "start_offset"
        ),
        "end_offset",
    )


def segment_window() -> WindowSpec:
    """Return a window over a document's segments in text order. Assumes one text per ``doc_id``."""
    return Window.partitionBy("doc_id").orderBy("piece_no")


def explode_segments(
    strings: DataFrame, segment_array: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Explode ``segment_array`` to one row per ``piece``, with ``piece_no`` and ``piece_end``.

    Recomputing the length of all preceding segments for each offset would take quadratic time on
    long texts. The array is instead exploded in three stages of equal fan-out, each of which
    computes offsets only within its parent chunk.
    """
    zero = F.lit(0).cast("bigint")
    index = F.col("first")
    n_segments = F.array_size("pieces")
    segment_number = (F.col("piece_no") + index).alias("piece_no")
    start = F.col("piece_start") + F.length(
        F.concat_ws("", F.slice("pieces", 1, index))
    )
    rows = with_columns_evaluated_once(
        strings, pieces=segment_array, piece_no=zero, piece_start=zero
    )
    for exponent in (2 / 3, 1 / 2):
        chunk_size = F.col("part_size")
        chunk_starts = F.when(
            n_segments > 0, F.sequence(F.lit(0), n_segments - 1, chunk_size)
        )
        chunk = F.slice("pieces", index + 1, chunk_size).alias("pieces")
        rows = (
            rows.withColumn(
                "part_size", F.ceil(F.pow(n_segments, exponent)).cast("int")
            )
            .withColumn("first", F.explode(chunk_starts))
            .select(*carry, "doc_id", chunk, segment_number, start.alias("piece_start"))
        )
    return rows.select("*", F.posexplode("pieces").alias("first", "piece")).select(
        *carry,
        "doc_id",
        segment_number,
        "piece",
        (start + F.length("piece")).alias("piece_end"),
    )


def _split_on_separators(
    strings: DataFrame, separator_pattern: str, output_column: str
) -> DataFrame:
    """Split on spaces and ``separator_pattern``. A segment is a token plus its leading spaces."""
    normalized_text = F.regexp_replace("text", separator_pattern, " ")
    token = F.ltrim("piece")
    return explode_segments(
        strings, F.regexp_extract_all(normalized_text, F.lit(r"\G *+[^ ]++"), 0)
    ).select(
        "doc_id",
        F.col("piece_no").alias("annot_id"),
        (F.col("piece_end") - F.length(token)).alias("start_offset"),
        F.col("piece_end").alias("end_offset"),
        token.alias(output_column),
    )
