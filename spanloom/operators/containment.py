"""Span containment filters and range joins.

A span is *contained* in another if it is in the same document, starts no earlier and ends no later.
``contained_in`` and ``containing`` have semi-join semantics: they return rows of their first operand
unchanged, preserve duplicates and never fan out on multiple matches, so they can be composed.

An annotation never matches itself or a duplicate of itself. Either operand may also be plain spans
(``doc_id``, ``start_offset``, ``end_offset``); these have no identity, so that rule does not apply.

``by`` lists additional equi-join keys, which allows many searches to run in one join.

Among lookup spans with the same start offset, only the longest container or shortest part affects
the result. The lookup side is therefore deduplicated to one span per offset in each grid cell.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanloom.model import SPAN_COLUMNS
from spanloom.operators import grid
from spanloom.operators.layout import salted_join
from spanloom.operators.operands import get_comparison_columns, select_spans


def contained_in(
    df: DataFrame, containers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``df`` that are contained in at least one of ``containers``."""
    columns = get_comparison_columns(df, containers)
    lane_keys = [f"outer_{name}" for name in ("doc_id", *by, "lane")]
    exploded = _explode_and_clip_to_cells(containers, [*by, *columns])
    partitioned = exploded.withColumn(
        "outer_lane", grid.cell_to_lane(_outer_col("cell"))
    ).repartition(*lane_keys)
    # Each row joins on both its cell and its lane, and matching on both would duplicate it. So if
    # a lane has an oversized container, re-key the regular containers in its cells to the lane too.
    has_oversized = F.bool_or("outer_is_vast").over(Window.partitionBy(*lane_keys))
    rekeyed = _deduplicate_by_length(
        partitioned, "outer_", columns, longest=True
    ).withColumn(
        "outer_cell",
        F.when(has_oversized, _outer_col("lane")).otherwise(_outer_col("cell")),
    )
    return (
        _add_start_cell_key(df)
        .join(rekeyed, _containment_condition(by, columns), "left_semi")
        .drop("inner_cell")
    )


def containing(df: DataFrame, parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows of ``df`` that contain at least one of ``parts``."""
    columns = get_comparison_columns(df, parts)
    # A row matches once per cell in which it contains a part, so keep only the first cell. Adding
    # the source partition ID to the window key avoids skew from heavily duplicated rows.
    with_partition_id = df.withColumn("from_task", F.spark_partition_id())
    matched = _filter_containers_with_parts(with_partition_id, parts, by, columns)
    dedup_window = Window.partitionBy(
        *map(_outer_col, (*by, *columns, "from_task"))
    ).orderBy("outer_cell")
    first_matches = matched.withColumn("rank", F.rank().over(dedup_window)).filter(
        F.col("rank") == 1
    )
    return first_matches.select(*map(_outer_col, df.columns)).toDF(*df.columns)


def get_containing_spans(containers: DataFrame, parts: DataFrame) -> DataFrame:
    """Return the span columns of ``containing(containers, parts)``, possibly with duplicates.

    This is sufficient for the second operand of another operator and saves one shuffle.
    """
    return (
        _filter_containers_with_parts(select_spans(containers), parts, (), SPAN_COLUMNS)
        .select(*map(_outer_col, SPAN_COLUMNS))
        .toDF(*SPAN_COLUMNS)
    )


def get_contained_spans(parts: DataFrame, containers: DataFrame) -> DataFrame:
    """Return the span columns of ``contained_in(parts, containers)``, possibly with duplicates."""
    longest_containers = _deduplicate_by_length(
        _explode_and_clip_to_cells(containers, SPAN_COLUMNS),
        "outer_",
        SPAN_COLUMNS,
        longest=True,
    )
    return select_spans(
        _add_start_cell_key(select_spans(parts)).join(
            longest_containers, _containment_condition((), SPAN_COLUMNS), "left_semi"
        )
    )


def join_containers(
    df: DataFrame,
    containers: DataFrame,
    how: str = "inner",
    by: Sequence[str] = (),
    documents: DataFrame | None = None,
) -> DataFrame:
    """Join each row to every distinct enclosing container, prefixing its columns with ``outer_``.

    With ``how="left"`` every row is returned at least once. A matched row may also appear with
    null container columns, which aggregates such as ``min`` ignore.

    Each row of ``documents`` acts as an extra container, without offsets, that matches all rows
    with its ``doc_id``. This attaches document-level values without shuffling ``df`` again.
    """
    outer = _explode_to_cells(
        _add_outer_prefix(containers, containers.columns).distinct()
    )
    join_condition = _containment_condition(by, SPAN_COLUMNS)
    if documents is not None:
        join_keys = ["doc_id", *by]
        outer = outer.unionByName(
            _explode_to_lanes(documents, df, join_keys), allowMissingColumns=True
        )
        # A row with a null start offset has a null cell, but must still match its document.
        keys_match = _equi_join_condition(join_keys) & F.col("inner_cell").eqNullSafe(
            _outer_col("cell")
        )
        join_condition = keys_match & (
            _outer_col("start_offset").isNull() | join_condition
        )
    joined = _add_start_cell_key(df).join(outer, join_condition, how)
    return joined.drop(
        "inner_cell", *(f"outer_{name}" for name in ("cell", "doc_id", *by))
    )


def _filter_containers_with_parts(
    containers: DataFrame, parts: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each container once per cell in which one of its parts starts."""
    exploded = _explode_to_cells(_add_outer_prefix(containers, containers.columns))
    shortest_parts = _deduplicate_by_length(
        parts.select(*by, *columns), "", columns, longest=False
    )
    return exploded.join(
        _add_start_cell_key(shortest_parts),
        _containment_condition(by, columns),
        "left_semi",
    )


def _explode_and_clip_to_cells(
    containers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Explode to one row per cell. Starts before a cell are equivalent, so clip them to one offset."""
    start = _outer_col("start_offset")
    is_oversized = grid.is_oversized_range(start, _outer_col("end_offset"))
    should_clip = ~is_oversized & (grid.cell(start) < _outer_col("cell"))
    clipped_start = F.when(
        should_clip, F.shiftleft("outer_cell", grid.CELL_BITS) - 1
    ).otherwise(start)
    exploded = _explode_to_cells(_add_outer_prefix(containers, columns))
    return exploded.withColumns(
        {"outer_start_offset": clipped_start, "outer_is_vast": is_oversized}
    )


def _deduplicate_by_length(
    spans: DataFrame, prefix: str, columns: Sequence[str], longest: bool
) -> DataFrame:
    """Keep the longest or shortest of the spans that differ only in end offset and identity.

    If distinct annotations tie, the identity is set to null, since each can match one of the others.
    """
    end = f"{prefix}end_offset"
    identity_columns = [prefix + name for name in columns if name not in SPAN_COLUMNS]
    group_keys = [
        name for name in spans.columns if name not in (end, *identity_columns)
    ]
    agg_fn, opposite_agg_fn = (F.max, F.min) if longest else (F.min, F.max)
    if not identity_columns:
        return spans.groupBy(*group_keys).agg(agg_fn(end).alias(end))
    identity = F.struct(*identity_columns).alias("identity")
    first_identity = agg_fn(F.struct(end, identity))["identity"]
    last_identity = opposite_agg_fn(F.struct(F.bitwise_not(end), identity))["identity"]
    identity_if_unique = (
        F.when(first_identity == last_identity, first_identity[name]).alias(name)
        for name in identity_columns
    )
    return spans.groupBy(*group_keys).agg(agg_fn(end).alias(end), *identity_if_unique)


def _add_outer_prefix(containers: DataFrame, columns: Sequence[str]) -> DataFrame:
    return containers.select(*columns).toDF(*(f"outer_{name}" for name in columns))


def _outer_col(name: str) -> Column:
    return F.col(f"outer_{name}")


def _equi_join_condition(join_keys: Sequence[str]) -> Column:
    return reduce(
        operator.and_, (F.col(name) == _outer_col(name) for name in join_keys)
    )


def _containment_condition(by: Sequence[str], columns: Sequence[str]) -> Column:
    is_contained = (
        _equi_join_condition(["doc_id", *by])
        & (F.col("inner_cell") == _outer_col("cell"))
        & (_outer_col("start_offset") <= F.col("start_offset"))
        & (F.col("end_offset") <= _outer_col("end_offset"))
    )
    return (
        is_contained
        if columns == SPAN_COLUMNS
        else is_contained & ~_equi_join_condition(columns).eqNullSafe(True)
    )


def _explode_to_cells(outer: DataFrame) -> DataFrame:
    cells = grid.range_cells(_outer_col("start_offset"), _outer_col("end_offset"))
    return outer.withColumn("outer_cell", F.explode(cells))


def _explode_to_lanes(
    documents: DataFrame, df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Replicate each document once per lane in which any of its rows in ``df`` starts."""
    lane = grid.cell_to_lane(grid.cell(F.col("start_offset")))
    lanes = (
        df.dropna(subset=join_keys).select(*join_keys, lane.alias("cell")).distinct()
    )
    replicated = salted_join(lanes, documents, join_keys)
    return _add_outer_prefix(replicated, replicated.columns)


def _add_start_cell_key(inner: DataFrame) -> DataFrame:
    return inner.withColumn(
        "inner_cell", F.explode(grid.point_cells(F.col("start_offset")))
    )
