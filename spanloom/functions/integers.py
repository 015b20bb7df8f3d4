"""Strict integer parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_INT64 = 2**63 - 1


def parse_int64(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a BIGINT. Return null on invalid input or overflow.

    A plain cast is too lenient: it trims, so a stray carriage return would go unnoticed.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
