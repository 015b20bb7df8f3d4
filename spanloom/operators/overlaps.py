"""Detection and classification of overlapping annotations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanloom.model import SPAN_COLUMNS
from spanloom.operators import grid
from spanloom.operators.containment import join_containers
from spanloom.scratch import materialize

COUNT_COLUMNS = ("n_equal", "n_outer", "n_inner", "n_crossing")


def count_overlaps(rows: DataFrame) -> DataFrame:
    """Return the distinct rows that share a character with another, with counts by overlap type.

    ``n_equal`` counts other rows with the same span, ``n_outer`` longer rows that contain it,
    ``n_inner`` shorter rows within it, and ``n_crossing`` partial overlaps. Rows with the same span
    are aggregated rather than paired, and two different spans are joined only if one starts within
    the other.
    """
    start = F.col("start_offset")
    end = F.col("end_offset")
    overlapping = materialize(_filter_overlapping(rows.filter(start < end).distinct()))
    spans = overlapping.groupBy(*SPAN_COLUMNS).agg(F.count("*").alias("n_rows"))
    first_characters = spans.withColumns({"end": end, "end_offset": start + 1})
    outer_start = F.col("outer_start_offset")
    outer_end = F.col("outer_end_offset")
    overlap_pairs = join_containers(first_characters, spans).filter(
        (outer_start < start) | (F.col("end") < outer_end)
    )

    is_nested = F.col("end") <= outer_end
    later_span_count = F.struct(
        start,
        "end",
        F.when(is_nested, "n_outer").otherwise("n_crossing"),
        "outer_n_rows",
    )
    earlier_span_count = F.struct(
        outer_start,
        outer_end,
        F.when(is_nested, "n_inner").otherwise("n_crossing"),
        "n_rows",
    )
    count_schema = (
        "STRUCT<start_offset BIGINT, end_offset BIGINT, kind STRING, n BIGINT>"
    )
    unequal_counts = overlap_pairs.select(
        "doc_id",
        F.inline(
            F.array(
                later_span_count.cast(count_schema),
                earlier_span_count.cast(count_schema),
            )
        ),
    )
    equal_counts = spans.filter(F.col("n_rows") > 1).select(
        *SPAN_COLUMNS, F.lit("n_equal"), F.col("n_rows") - 1
    )
    sums = [
        F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
        for kind in COUNT_COLUMNS
    ]
    counts = (
        unequal_counts.union(equal_counts)
        .groupBy(*SPAN_COLUMNS)
        .agg(*sums)
        .toDF(*SPAN_COLUMNS, *COUNT_COLUMNS)
    )
    return overlapping.join(counts, list(SPAN_COLUMNS)).select(
        *rows.columns, *COUNT_COLUMNS
    )


def _filter_overlapping(rows: DataFrame) -> DataFrame:
    """Find the rows that overlap another row with a single sort. The result is usually small."""
    start = F.col("start_offset")
    end = F.col("end_offset")
    lane_window = Window.partitionBy(
        "doc_id", grid.cell_to_lane(F.col("cell"))
    ).orderBy(start)
    max_previous_end = F.max(end).over(
        lane_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("cell", F.explode(grid.range_cells(start, end)))
        .withColumn(
            "collides",
            (start < max_previous_end) | (F.lead(start).over(lane_window) < end),
        )
        .filter("collides")
        .select(*rows.columns)
        .distinct()
    )
