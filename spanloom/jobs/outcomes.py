"""Per-key outcomes of a stage: S for success, or F for failure with a reason."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.sources.data_root import DataRoot
from spanloom.sources.output_table import OutputTable

log = logging.getLogger(__name__)


class OutcomeTotals(NamedTuple):
    processed: int
    succeeded: int
    failed: int


def status(succeeded: Column) -> Column:
    """Build the ``status`` column: S where ``succeeded`` is true, otherwise F."""
    return F.when(succeeded, "S").otherwise("F").alias("status")


def count_outcomes(outcomes: DataFrame) -> OutcomeTotals:
    """Count processed, succeeded and failed keys, including duplicates in the key list."""
    counts = dict(outcomes.groupBy("status").sum("n_lines").collect())
    return OutcomeTotals(sum(counts.values()), counts.get("S", 0), counts.get("F", 0))


def record_outcomes(
    root: DataRoot, stage: str, outcomes: DataFrame, tag: str = ""
) -> DataFrame:
    """Write a stage's outcomes, log the totals and read them back. This is a stage's last step."""
    recorded = (
        root.output(f"outcomes/{stage}", outcomes.schema).replace(outcomes, tag).read()
    )
    log.info("%s: %d processed, %d S, %d F", stage, *count_outcomes(recorded))
    return recorded


def outcomes_table(root: DataRoot, stage: str) -> OutputTable:
    """Return a stage's outcomes table, using only the columns common to all stages."""
    return root.output(
        f"outcomes/{stage}", "doc_id STRING, n_lines BIGINT, status STRING"
    )
