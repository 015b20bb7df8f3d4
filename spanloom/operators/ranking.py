"""Mention counts per concept, and distributed ranking that avoids a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanloom.operators.selection import is_loaded, with_properties
from spanloom.scratch import checkpoint

# ``monotonically_increasing_id`` stores a row's position in its partition in this many low bits.
_POSITION_BITS = 33


def with_row_number(
    rows: DataFrame,
    output_column: str,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
    *,
    n_tasks: int | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add a 1-based row number per ``within`` group. ``order_by`` must define a total order.

    Unlike a window function, this scales to groups of any size. The sort is distributed, and only
    the partition sizes are collected to the driver. The ``within`` columns must not be null.
    The sort uses ``n_tasks`` partitions, or the session default. With ``few_groups``, the group
    start positions are broadcast to avoid reshuffling the sorted rows.
    """
    row_id = F.col("serial")
    sort_columns = [*within, *order_by]
    if n_tasks:
        sorted_rows = rows.repartitionByRange(
            n_tasks, *sort_columns
        ).sortWithinPartitions(*sort_columns)
    else:
        sorted_rows = rows.orderBy(*sort_columns)
    indexed = checkpoint(
        sorted_rows.withColumn("serial", F.monotonically_increasing_id())
    ).withColumn("part", F.shiftright(row_id, _POSITION_BITS).cast("int"))
    sizes = dict(indexed.groupBy("part").count().collect())
    partition_starts = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=1
    )
    partition_start = F.get(
        F.from_json(F.lit(str(list(partition_starts))), "ARRAY<BIGINT>"), F.col("part")
    )
    numbered = indexed.withColumn(
        output_column, partition_start + row_id.bitwiseAND(2**_POSITION_BITS - 1)
    )
    if within:
        join_keys = [*within, "part"]
        group_starts = numbered.groupBy(*join_keys).agg(
            F.min(F.min(output_column))
            .over(Window.partitionBy(*within))
            .alias("group_start")
        )
        group_starts = F.broadcast(group_starts) if few_groups else group_starts
        numbered = numbered.join(group_starts, join_keys).withColumn(
            output_column, F.col(output_column) - F.col("group_start") + 1
        )
    return numbered.select(output_column, *rows.columns)


def get_top_n_per_group(
    rows: DataFrame, n: int, order_by: Sequence[str | Column], within: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank as ``place``.

    Spark limits each group to ``n`` rows per partition before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    ranked = rows.withColumn("place", rank).filter(F.col("place") <= n)
    return ranked.withColumn("place", F.col("place").cast("bigint"))


def count_surface_forms(mentions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count mentions by their properties, so that each distinct value is decoded only once."""
    return mentions.groupBy(
        *by, "properties" if is_loaded(mentions) else "other"
    ).count()


def count_identifiers(
    surface_form_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``count_surface_forms`` per decoded ``identifier``, listing surface forms in ``labels``.

    ``n_rows`` counts every mention. ``n_mentions`` is the same, but 0 for the null identifier.
    """
    return (
        with_properties(surface_form_counts, "identifier", "orig")
        .groupBy(*by, "identifier")
        .agg(
            concat_distinct(F.col("orig")).alias("labels"),
            F.sum("count").alias("n_rows"),
        )
        .withColumn("n_mentions", F.nvl2("identifier", "n_rows", F.lit(0)))
    )


def rank_identifiers(mentions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank identifiers by mention count, with the rank as ``place`` and the total as ``n_total``."""
    counts = count_identifiers(count_surface_forms(mentions, by), by)
    ranked = with_row_number(counts, "place", mention_count_order(), by)
    return with_total(ranked, by).select(
        *by, "place", "identifier", "labels", "n_mentions", "n_total"
    )


def with_total(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``n_total``, the sum of ``n_rows`` per group. ``by`` must have low cardinality."""
    totals = counts.groupBy(*by).agg(F.sum("n_rows").alias("n_total"))
    if by:
        return counts.join(F.broadcast(totals), list(by))
    return counts.withColumn("n_total", totals.scalar())


def mention_count_order() -> list[Column]:
    """Return the sort order shared by all identifier rankings."""
    return [F.desc("n_mentions"), F.asc("identifier")]


def concat_distinct(value: Column) -> Column:
    """Aggregate distinct non-null values into a ``|``-delimited string in code point order."""
    return F.array_join(F.sort_array(F.collect_set(value)), "|")
