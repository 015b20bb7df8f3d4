"""Nearest-neighbour join within a document, with no distance limit or pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 20


def with_nearest(
    rows: DataFrame, candidates: DataFrame, label_column: str
) -> DataFrame:
    """Return the distinct ``rows`` with their ``nearest`` candidate and its ``gap``, or nulls.

    The gap is 0 for adjacent or overlapping spans. Ties are broken by the smallest start, then
    end, then ``label_column`` value of the candidates; ``nearest`` is a struct of these three.

    Only two candidates can be nearest: the last to end before the row starts, and the first of
    the rest in sort order. Both are running minimums over the document. They are computed within
    blocks of about a million characters and propagated through one summary row per block.
    """
    span = F.struct("start_offset", "end_offset", label_column)
    events = (
        rows.select(
            "doc_id", F.col("start_offset").alias("at"), F.struct("*").alias("row")
        )
        .unionByName(
            candidates.select(
                "doc_id", F.col("end_offset").alias("at"), span.alias("ahead")
            ),
            allowMissingColumns=True,
        )
        .distinct()
        .withColumn("block", F.shiftright("at", BLOCK_BITS))
        .withColumn("is_candidate", F.col("ahead").isNotNull())
        .withColumn(
            "behind", F.when(F.col("is_candidate"), F.struct(-F.col("at"), "ahead"))
        )
    )
    doc_window = Window.partitionBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cross_block_candidates = (
        events.groupBy("doc_id", "block")
        .agg(F.min("behind").alias("behind"), F.min("ahead").alias("ahead"))
        .select(
            "doc_id",
            "block",
            F.min("behind").over(doc_window.orderBy("block")).alias("far_behind"),
            F.min("ahead").over(doc_window.orderBy(F.desc("block"))).alias("far_ahead"),
        )
        .filter(F.col("far_behind").isNotNull() | F.col("far_ahead").isNotNull())
    )
    block_window = Window.partitionBy("doc_id", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_window = block_window.orderBy("at", "is_candidate")
    backward_window = block_window.orderBy(F.desc("at"), F.desc("is_candidate"))
    with_candidates = (
        events.join(cross_block_candidates, ["doc_id", "block"], "left")
        .select(
            "row",
            F.least(F.min("behind").over(forward_window), "far_behind")["ahead"].alias(
                "behind"
            ),
            F.least(F.min("ahead").over(backward_window), "far_ahead").alias("ahead"),
        )
        .filter(F.col("row").isNotNull())
    )
    best_match = F.least(_with_gap(F.col("behind")), _with_gap(F.col("ahead")))
    return with_candidates.select(
        "row.*", best_match["nearest"].alias("nearest"), best_match["gap"].alias("gap")
    )


def _with_gap(candidate: Column) -> Column:
    gap = F.greatest(
        candidate["start_offset"] - F.col("row.end_offset"),
        F.col("row.start_offset") - candidate["end_offset"],
        F.lit(0),
    )
    return F.when(
        candidate.isNotNull(), F.struct(gap.alias("gap"), candidate.alias("nearest"))
    )
