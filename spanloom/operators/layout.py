"""Execution helpers for single evaluation, repartitioning, Bloom filtering and skewed joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SALT = 5_000
MAX_SALTS = 10_000
MAX_HOT_KEYS = 10_000
SCREEN_WORD_BITS = 18


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    The optimizer inlines a plain projection's expression into each filter that it pushes down,
    but does not inline the output of a generator.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before heavy per-row work, without coalescing small partitions."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return rows.repartition(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return a task count that uses every core and limits tasks to about ``rows_per_task`` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


def ensure_min_partitions(
    rows: DataFrame, *keys: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition ``rows`` only if they, or their source ``scan``, have fewer partitions than cores.

    Shuffled input is returned unchanged, since counting its partitions would execute the shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    scan = rows if scan is None else scan
    is_shuffled = (
        scan._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan"
    )
    if is_shuffled or scan.rdd.getNumPartitions() >= cores:
        return rows
    return rows.repartition(cores, *keys)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast join threshold."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def apply_bloom_filter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` by the keys in ``lookup``. An exact join must remove false positives."""
    return split_by_bloom_filter(rows, lookup, key)[0]


def split_by_bloom_filter(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Column,
    word_bits: int = SCREEN_WORD_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, without shuffling them.

    The keys of ``lookup`` populate a Bloom filter of ``2 ** word_bits`` words, which can be
    broadcast regardless of the number of keys. The key must have the same type on both sides.
    """
    word_index = F.shiftrightunsigned(F.xxhash64(key), 64 - word_bits)
    bit_index = F.xxhash64(key).bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bloom = lookup.groupBy(word_index.alias("screen_word")).agg(
        F.bit_or(bit_mask).alias("screen_bits")
    )
    might_match = (word_index == bloom["screen_word"]) & (
        F.getbit(bloom["screen_bits"], bit_index) == 1
    )
    bloom = F.broadcast(bloom)
    return rows.join(bloom, might_match, "left_semi"), rows.join(
        bloom, might_match, "left_anti"
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the keys with too many rows for one task, and the ``n_salts`` that each needs.

    The result is capped at ``MAX_HOT_KEYS`` so that it can be broadcast. Any key excluded by the
    cap accounts for less than 0.01% of the rows.
    """
    n_salts = F.least(F.ceil(F.col("n_rows") / rows_per_salt), F.lit(MAX_SALTS))
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > rows_per_salt)
        .orderBy(F.desc("n_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, n_salts.alias("n_salts"))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    A small enough lookup is broadcast to avoid shuffling ``rows``. Otherwise, the rows of each hot
    key are distributed over as many salts as needed, and only the lookup rows of hot keys are
    replicated. Hot keys are computed unless passed as ``hot``. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*keys)
    columns = [*rows.columns, *(name for name in lookup.columns if name not in keys)]
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), keys, how).select(*columns)

    hot = F.broadcast(find_hot_keys(rows, keys) if hot is None else hot)
    # The partition ID spreads duplicate rows. Unlike a random number, it is stable across retries.
    hashable_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_columns), F.col("n_salts"))
    salted_rows = rows.join(hot, keys, "left").withColumn(
        "salt", F.nvl2("n_salts", salt, F.lit(0))
    )
    all_salts = F.sequence(F.lit(0), F.coalesce("n_salts", F.lit(1)) - 1)
    replicated_lookup = lookup.join(hot, keys, "left").withColumn(
        "salt", F.explode(all_salts)
    )
    return salted_rows.join(replicated_lookup, [*keys, "salt"], how).select(*columns)
