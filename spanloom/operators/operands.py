"""Shared helpers for binary operators, including unions and set comparison."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.model import ANNOTATION_KEY, SPAN_COLUMNS
from spanloom.operators.selection import is_loaded


def union_distinct(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union the operands and deduplicate the annotations."""
    rows = union_by_name([first, *others])
    return (
        rows.dropDuplicates(list(ANNOTATION_KEY))
        if is_loaded(rows)
        else rows.distinct()
    )


def membership(
    first: DataFrame, second: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct value of ``columns`` with ``in_first`` and ``in_second`` flags."""
    combined = first.select(*columns, F.lit(True).alias("is_first")).union(
        second.select(*columns, F.lit(False))
    )
    return combined.groupBy(*columns).agg(
        F.bool_or("is_first").alias("in_first"),
        F.bool_or(~F.col("is_first")).alias("in_second"),
    )


def agreement_counts(first_alias: str, second_alias: str) -> list[Column]:
    """Return aggregates over ``membership`` counting each set and their intersection, ``n_both``."""
    return [
        F.count_if("in_first").alias(first_alias),
        F.count_if("in_second").alias(second_alias),
        F.count_if(F.col("in_first") & F.col("in_second")).alias("n_both"),
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def select_spans(rows: DataFrame) -> DataFrame:
    """Select only the span columns, for an operand that cannot share rows with the other one."""
    return rows.select(*SPAN_COLUMNS)


def get_comparison_columns(first: DataFrame, second: DataFrame) -> tuple[str, ...]:
    """Return the annotation key if both operands are annotations, otherwise the span columns."""
    common_columns = set(first.columns) & set(second.columns)
    return ANNOTATION_KEY if common_columns.issuperset(ANNOTATION_KEY) else SPAN_COLUMNS
