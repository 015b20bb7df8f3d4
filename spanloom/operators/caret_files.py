"""Parse caret files into typed, validated rows."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions import caret
from spanloom.model import FOLDERS
from spanloom.operators.layout import with_columns_evaluated_once, ensure_min_partitions

FILE_KEY_COLUMNS = ["doc_id", "folder"]

# Issues that cause annotations to be lost. These fail a strict load.
FATAL_REASONS = ("missing_file", "too_few_fields", "bad_number")
ISSUE_COLUMNS = ("doc_id", "folder", "line_no", "caret_line", "reason", "fatal")
ISSUE_SCHEMA = "doc_id STRING, folder STRING, line_no BIGINT, caret_line STRING, reason STRING, fatal BOOLEAN"


def get_files_for_keys(keys: DataFrame, files: DataFrame) -> DataFrame:
    """Return the three files (or their lines) for each of the distinct ``keys``; nulls if missing."""
    expected_files = keys.withColumn("folder", F.explode(F.lit(list(FOLDERS))))
    existing_files = ensure_min_partitions(files, *FILE_KEY_COLUMNS).join(
        keys, "doc_id"
    )
    return existing_files.unionByName(
        expected_files.join(files, FILE_KEY_COLUMNS, "left_anti"),
        allowMissingColumns=True,
    )


def parse_caret_files(files: DataFrame) -> DataFrame:
    """Split files into lines and parse them like ``parse_caret_lines``, with a 1-based ``line_no``.

    A missing, empty or aborted file produces one row with ``line_no`` 0 and the matching reason.
    """
    text = F.col("caret_text")
    file_error = F.col("file_problem")
    lines = F.when(file_error.isNull(), caret.split_lines(text)).otherwise(
        F.array(F.lit(None))
    )
    exploded = (
        with_columns_evaluated_once(files, file_problem=caret.file_problem(text))
        .select("*", F.posexplode(lines).alias("line_no", "caret_line"))
        .withColumn(
            "line_no", F.when(file_error.isNull(), F.col("line_no") + 1).otherwise(0)
        )
        .withColumn("line_no", F.col("line_no").cast("bigint"))
    )
    return _parse(exploded, file_error).drop("caret_text", "file_problem")


def parse_caret_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``caret_line`` into the stored columns, recording any issue in ``reason``."""
    line_no = F.col("line_no")
    file_error = F.when(line_no.isNull(), "missing_file").when(
        line_no == 0, "empty_file"
    )
    return _parse(lines, file_error).fillna(0, "line_no")


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid annotation lines. Lines with extra fields are kept but lose ``other``."""
    return parsed.filter((F.col("line_no") > 0) & ~F.col("fatal"))


def get_parse_issues(parsed: DataFrame) -> DataFrame:
    """Return the files and lines that are skipped or lose data during a load."""
    return parsed.filter(F.col("reason").isNotNull()).select(*ISSUE_COLUMNS)


def nullify_clean_caret_lines(parsed: DataFrame) -> DataFrame:
    """Set ``caret_line`` to null on rows without issues, which halves their size when written."""
    return parsed.withColumn(
        "caret_line", F.when(F.col("reason").isNotNull(), F.col("caret_line"))
    )


def _parse(lines: DataFrame, file_error: Column) -> DataFrame:
    split = with_columns_evaluated_once(
        lines, fields=caret.split_fields(F.col("caret_line"))
    )
    typed = with_columns_evaluated_once(split, **caret.typed_fields(F.col("fields")))
    n_fields = F.array_size("fields")
    has_valid_numbers = reduce(
        operator.and_, (F.col(name).isNotNull() for name in caret.NUMBER_FIELDS)
    )
    line_error = (
        F.when(n_fields < len(caret.FIELDS) - 1, "too_few_fields")
        .when(~has_valid_numbers, "bad_number")
        .when(n_fields > len(caret.FIELDS), "extra_fields")
    )
    return (
        typed.withColumn("reason", F.coalesce(file_error, line_error))
        .withColumn(
            "fatal", F.coalesce(F.col("reason").isin(list(FATAL_REASONS)), F.lit(False))
        )
        .drop("fields")
    )
