"""Range join keys that bucket a document by offset.

Spans only match within a document, but joining on ``doc_id`` alone would send a very large
document to one task and compare all of its rows pairwise. Each document is therefore bucketed
into *cells*. A range is replicated to the cells it covers, a point probes its own cell, and the
join key is ``(doc_id, cell)``.

An *oversized* range, one that covers more than ``LANES`` cells, would need unbounded replication.
It is replicated to the first ``LANES`` cells instead, and a point probes for it in its *lane*,
which is its cell number modulo ``LANES``. A range has at most ``LANES`` copies, a point has at
most two keys, and a point matches each range that contains it exactly once.

A single cell can still be a hot key if many rows start in it. The lookup side is therefore
reduced first, and the other side goes straight into the join, where adaptive query execution
splits skewed partitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_BITS = 10
LANES = 2**14


def cell(offset: Column) -> Column:
    """Return the cell that contains ``offset``."""
    return F.shiftright(offset, CELL_BITS)


def cell_to_lane(cell_index: Column) -> Column:
    """Return a cell's lane, the join key on which its points match oversized ranges."""
    return cell_index.bitwiseAND(LANES - 1)


def is_oversized_range(start: Column, end: Column) -> Column:
    """Return whether a range covers too many cells to be replicated to each."""
    return cell(end) - cell(start) >= LANES


def range_cells(start: Column, end: Column) -> Column:
    """Return the join keys of the inclusive range ``[start, end]``, or null if ``start > end``."""
    is_oversized = is_oversized_range(start, end)
    first_cell = F.when(is_oversized, 0).otherwise(cell(start))
    last_cell = F.when(is_oversized, LANES - 1).otherwise(cell(end))
    return F.when(start <= end, F.sequence(first_cell, last_cell))


def point_cells(offset: Column) -> Column:
    """Return the join keys needed to match every range that contains ``offset``."""
    point_cell = cell(offset)
    lane = cell_to_lane(cell(offset))
    return F.when(point_cell == lane, F.array(point_cell)).otherwise(
        F.array(point_cell, lane)
    )
