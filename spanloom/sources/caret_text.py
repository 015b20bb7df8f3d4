"""Serialization of caret lines as plain UTF-8 text, with one folder per annotation set.

Documents share files to avoid creating billions of small files. Each record has three
tab-separated fields: document ID, line number and caret line. A document with empty caret text
is stored as a single placeholder record with line number 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions.caret import folder_for_set, format_caret_line

RECORD_SCHEMA = "value STRING, folder STRING"

# Escape sequences for the backslash and the record and field delimiters.
_ESCAPES = (("\\", r"\e"), ("\n", r"\n"), ("\t", r"\t"))


def with_caret_lines(annotations: DataFrame) -> DataFrame:
    """Add ``folder`` and ``caret_line`` columns to stored annotations."""
    return annotations.withColumns(
        {
            "folder": folder_for_set(F.col("annot_set")),
            "caret_line": format_caret_line(),
        }
    )


def to_records(lines: DataFrame, line_no: Column) -> DataFrame:
    """Serialize rows with ``folder``, ``doc_id`` and ``caret_line`` into text records."""
    line = F.col("caret_line")
    for char, escaped in _ESCAPES:
        line = F.replace(line, F.lit(char), F.lit(escaped))
    record = F.concat_ws("\t", F.url_encode("doc_id"), line_no, line)
    return lines.select(record.alias("value"), "folder")


def empty_records(documents: DataFrame, folder: str) -> DataFrame:
    """Build placeholder records for documents that were processed but have no annotations."""
    lines = documents.withColumns({"folder": F.lit(folder), "caret_line": F.lit("")})
    return to_records(lines, F.lit(0))


def from_records(records: DataFrame) -> DataFrame:
    """Parse records into ``folder``, ``doc_id``, ``line_no``, ``caret_line`` (null for line 0)."""
    line_no = F.substring_index(F.substring_index("value", "\t", 2), "\t", -1).cast(
        "bigint"
    )
    line = F.substring_index("value", "\t", -1)
    for char, escaped in reversed(_ESCAPES):
        line = F.replace(line, F.lit(escaped), F.lit(char))
    return records.select(
        "folder",
        F.url_decode(F.substring_index("value", "\t", 1)).alias("doc_id"),
        line_no.alias("line_no"),
        F.when(line_no > 0, line).alias("caret_line"),
    )


def records_to_file_rows(records: DataFrame) -> DataFrame:
    """Aggregate annotator records into caret file rows, each from a single string or article."""
    lines = F.sort_array(F.collect_list(F.struct("line_no", "caret_line")))[
        "caret_line"
    ]
    return (
        from_records(records)
        .groupBy("doc_id", "folder")
        .agg(F.array_join(lines, "\n").alias("caret_text"))
        .select(
            "doc_id", "folder", F.current_timestamp().alias("written_at"), "caret_text"
        )
    )
