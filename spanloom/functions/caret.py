"""Caret-delimited lines: ``annot_id^annot_set^annot_type^start_offset^end_offset^other``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanloom.functions.integers import parse_int64
from spanloom.model import SECTION_FOLDER, SECTION_SET

# The fields of a line, in order; the last is optional.
FIELDS = ("annot_id", "annot_set", "annot_type", "start_offset", "end_offset", "other")
NUMBER_FIELDS = ("annot_id", "start_offset", "end_offset")

# Written at the start of a file when the annotator aborted or skipped the document.
ABORT_MARKER = "***"


def format_caret_line() -> Column:
    """Serialize a stored row as a caret line, omitting a null ``other`` and its delimiter."""
    return F.concat_ws("^", *FIELDS)


def split_lines(caret_text: Column) -> Column:
    """Split a file into lines, dropping trailing empty lines. Return null if none remain."""
    return F.split(F.nullif(F.rtrim(caret_text, F.lit("\n")), F.lit("")), "\n")


def split_fields(caret_line: Column) -> Column:
    """Split a line into fields, dropping trailing empty fields."""
    return F.split(F.rtrim(caret_line, F.lit("^")), r"\^")


def typed_fields(fields: Column) -> dict[str, Column]:
    """Convert split fields to stored columns, with null for missing fields and invalid numbers."""
    columns = {name: F.get(fields, index) for index, name in enumerate(FIELDS)}
    columns.update({name: parse_int64(columns[name]) for name in NUMBER_FIELDS})
    columns["other"] = F.when(F.size(fields) == len(FIELDS), columns["other"])
    return columns


def file_problem(caret_text: Column) -> Column:
    """Return the failure reason for a missing, empty or aborted file, otherwise null."""
    return (
        F.when(caret_text.isNull(), "missing_file")
        .when(caret_text == "", "empty_file")
        .when(caret_text.startswith(ABORT_MARKER), "aborted")
    )


def passes_fast_validation(caret_text: Column) -> Column:
    """Run a fast check on a whole file that is true only if parsing would report no errors.

    Each line must have five or six fields, and numbers that are too short to overflow.
    """
    number_re, text_re = "[0-9]{1,18}", r"[^^\n]*+"
    line_re = r"\^".join(
        number_re if name in NUMBER_FIELDS else text_re for name in FIELDS[:-1]
    )
    has_unmatched_line = caret_text.rlike(rf"(?dm)^(?!{line_re}(?:\^{text_re})?$)")
    return file_problem(caret_text).isNull() & ~has_unmatched_line


def folder_for_set(annot_set: Column) -> Column:
    """Map an annotation set to its folder name."""
    return F.when(annot_set == SECTION_SET, SECTION_FOLDER).otherwise(annot_set)


def set_for_folder(folder: Column) -> Column:
    """Map a folder name to its annotation set."""
    return F.when(folder == SECTION_FOLDER, SECTION_SET).otherwise(folder)
