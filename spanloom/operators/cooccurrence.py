"""Sentence-level co-occurrence.

A sentence is identified by its span, and its *members* are the distinct values it contains.
Members are deduplicated before pairing and are only paired within the same sentence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.model import SPAN_COLUMNS
from spanloom.operators.containment import join_containers
from spanloom.operators.layout import MAX_HOT_KEYS

SENTENCE_KEY_COLUMNS = ("doc_id", "sentence_start", "sentence_end")
MEMBERS_PER_BLOCK = 500


def get_sentence_members(
    df: DataFrame, sentences: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each sentence with the distinct values of ``columns`` among the rows it contains."""
    joined = join_containers(df, sentences.select(*SPAN_COLUMNS))
    return (
        joined.select("doc_id", "outer_start_offset", "outer_end_offset", *columns)
        .toDF(*SENTENCE_KEY_COLUMNS, *columns)
        .distinct()
    )


def pair_members(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str] = SENTENCE_KEY_COLUMNS,
    members_per_block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Join two member tables on ``join_keys``, salting hot keys to avoid skew.

    Text without sentence-ending punctuation, such as a gene list, can form one sentence with very
    many members. The members of a hot key are hashed into blocks, and each pair of blocks gets its
    own join key, so no key produces much more than ``members_per_block`` squared pairs.
    """
    join_keys = list(join_keys)
    keys_by_side = left.select(*join_keys, F.lit(0).alias("side")).union(
        right.select(*join_keys, F.lit(1))
    )
    n_blocks = [
        F.ceil(F.count_if(F.col("side") == side) / members_per_block) for side in (0, 1)
    ]
    hot_keys = (
        keys_by_side.groupBy(*join_keys)
        .agg(n_blocks[0].alias("n_0"), n_blocks[1].alias("n_1"))
        .filter(F.col("n_0") * F.col("n_1") > 1)
    )
    hot_keys = F.broadcast(
        hot_keys.orderBy(F.desc(F.col("n_0") * F.col("n_1")), *join_keys).limit(
            MAX_HOT_KEYS
        )
    )

    def add_block_keys(
        members: DataFrame, this_side: int, other_side: int
    ) -> DataFrame:
        n_this, n_other = (
            F.coalesce(f"n_{side}", F.lit(1)) for side in (this_side, other_side)
        )
        return members.join(hot_keys, join_keys, "left").select(
            *members.columns,
            F.pmod(F.hash(*members.columns), n_this).alias(f"block_{this_side}"),
            F.explode(F.sequence(F.lit(0), n_other - 1)).alias(f"block_{other_side}"),
        )

    block_keys = ["block_0", "block_1"]
    return (
        add_block_keys(left, 0, 1)
        .join(add_block_keys(right, 1, 0), [*join_keys, *block_keys])
        .drop(*block_keys)
    )
