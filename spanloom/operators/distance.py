"""Proximity operators that match spans within a maximum distance of each other.

The distance between two spans of a document is the number of characters between their nearest
boundaries. Adjacent spans have distance 0; overlapping spans are neither before nor after each
other. As with containment, rows of the first operand are returned unchanged, and self-matches are
excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions.integers import MAX_INT64
from spanloom.model import ANNOTATION_KEY, SPAN_COLUMNS
from spanloom.operators.grid import CELL_BITS
from spanloom.operators.operands import union_distinct, select_spans

SIDES = ("before", "after")


def before(rows: DataFrame, anchors: DataFrame, max_gap: int) -> DataFrame:
    """Return the ``rows`` that end 0 to ``max_gap`` characters before an anchor starts."""
    return _filter_near_anchors(rows, anchors, ["before"], ["end_offset"], max_gap)


def after(rows: DataFrame, anchors: DataFrame, max_gap: int) -> DataFrame:
    """Return the ``rows`` that start 0 to ``max_gap`` characters after an anchor ends."""
    return _filter_near_anchors(rows, anchors, ["after"], ["start_offset"], max_gap)


def near(rows: DataFrame, anchors: DataFrame, max_gap: int) -> DataFrame:
    """Return the distinct union of ``before`` and ``after``, in one pass over each operand."""
    return union_distinct(
        _filter_near_anchors(rows, anchors, SIDES, SPAN_COLUMNS[1:], max_gap)
    )


def followed_by(first: DataFrame, second: DataFrame, max_gap: int) -> DataFrame:
    """Pair distinct spans where the second starts 0 to ``max_gap`` characters after the first ends.

    Each result span covers the pair, and ``gap_start`` and ``gap_end`` delimit the gap within it.
    """
    bits = cell_bits(F.lit(max_gap))
    gap_start = F.col("gap_start")
    gap_end = F.col("gap_end")
    search_cells = F.sequence(
        _shift_right(gap_end - max(max_gap, 0), bits), _shift_right(gap_end, bits)
    )
    first_spans = (
        select_spans(first).distinct().withColumnRenamed("end_offset", "gap_start")
    )
    second_spans = (
        select_spans(second).distinct().withColumnRenamed("start_offset", "gap_end")
    )
    return (
        first_spans.withColumn("cell", _shift_right(gap_start, bits))
        .join(
            second_spans.withColumn("cell", F.explode(search_cells)), ["doc_id", "cell"]
        )
        .filter((gap_end - gap_start).between(0, max_gap))
        .select(*SPAN_COLUMNS, "gap_start", "gap_end")
    )


def build_anchor_zones(anchors: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build the offset ranges (zones) in which a row's boundary must fall to match an anchor.

    ``anchors`` must have ``side`` and ``max_gap`` columns.

    Anchors that are closer together than the gap have contiguous zones, which are merged before
    the shuffle. Regardless of anchor count and gap size, a boundary then falls in at most three
    zones, and a zone covers at most four cells. A zero-length anchor could match itself, so it
    gets a separate zone and is recorded as that zone's ``owner``.
    """
    is_before = F.col("side") == "before"
    gap = F.col("max_gap")
    boundary = F.when(is_before, F.col("start_offset")).otherwise(F.col("end_offset"))
    owner = F.when(F.col("start_offset") == F.col("end_offset"), _identity_key(anchors))
    bucket = _shift_right(boundary, _log2(gap))
    merged = (
        anchors.filter(gap >= 0)
        .groupBy(*carry, "doc_id", "side", "max_gap", bucket, owner.alias("owner"))
        .agg(F.min(boundary).alias("first"), F.max(boundary).alias("last"))
    )
    first, last = F.col("first"), F.col("last")
    start = F.when(is_before, first - gap).otherwise(first)
    end = F.when(is_before, last).otherwise(
        F.coalesce(F.try_add(last, gap), F.lit(MAX_INT64))
    )
    bits = cell_bits(gap)
    return merged.select(
        *carry,
        F.col("doc_id").alias("zone_doc_id"),
        is_before.alias("zone_is_before"),
        F.col("owner").alias("zone_owner"),
        start.alias("zone_start"),
        end.alias("zone_end"),
        bits.alias("zone_cell_bits"),
        F.explode(F.sequence(_shift_right(start, bits), _shift_right(end, bits))).alias(
            "zone_cell"
        ),
    )


def join_zones(
    rows: DataFrame,
    zones: DataFrame,
    how: str,
    boundary_columns: Sequence[str] = SPAN_COLUMNS[1:],
    also: Column | bool = True,
) -> DataFrame:
    """Join ``rows`` to the zones that contain them, with ``also`` as an extra join condition.

    ``rows`` must have a ``cell_bits`` column. A row probes the cell of each of its
    ``boundary_columns``, so with two columns it may match the same zone twice.
    """
    first_cell, last_cell = (
        _shift_right(F.col(boundary_columns[i]), F.col("cell_bits")) for i in (0, -1)
    )
    cells = F.when(first_cell < last_cell, F.array(first_cell, last_cell)).otherwise(
        F.array(first_cell)
    )
    boundary = F.when(F.col("zone_is_before"), F.col("end_offset")).otherwise(
        F.col("start_offset")
    )
    in_zone = (
        (F.col("doc_id") == F.col("zone_doc_id"))
        & (F.col("cell_bits") == F.col("zone_cell_bits"))
        & (F.col("cell") == F.col("zone_cell"))
        & boundary.between(F.col("zone_start"), F.col("zone_end"))
        & (
            F.col("zone_owner").isNull()
            | ~F.col("zone_owner").eqNullSafe(_identity_key(rows))
        )
    )
    return rows.withColumn("cell", F.explode(cells)).join(zones, in_zone & also, how)


def cell_bits(max_gap: Column) -> Column:
    """Return log2 of the cell width used to search within ``max_gap``."""
    return F.greatest(_log2(max_gap), F.lit(CELL_BITS))


def _filter_near_anchors(
    rows: DataFrame,
    anchors: DataFrame,
    sides: Sequence[str],
    boundary_columns: Sequence[str],
    max_gap: int,
) -> DataFrame:
    anchors_by_side = anchors.withColumn("side", F.explode(F.lit(list(sides))))
    zones = build_anchor_zones(anchors_by_side.withColumn("max_gap", F.lit(max_gap)))
    probes = rows.withColumn("cell_bits", cell_bits(F.lit(max_gap)))
    return join_zones(probes, zones, "left_semi", boundary_columns).select(
        *rows.columns
    )


def _identity_key(rows: DataFrame) -> Column:
    """Return a key that identifies an annotation within its document, or null for bare spans."""
    if set(rows.columns).issuperset(ANNOTATION_KEY):
        return F.concat_ws("^", F.length("annot_set"), *ANNOTATION_KEY[1:])
    return F.lit(None).cast("string")


def _log2(number: Column) -> Column:
    return F.length(F.bin(number)) - 1


def _shift_right(offset: Column, bits: Column) -> Column:
    return F.call_function("shiftright", offset, bits)
