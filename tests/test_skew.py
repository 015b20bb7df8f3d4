"""Test that skewed keys are distributed across partitions without dropping or duplicating rows."""

from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.operators.containment import contained_in, join_containers
from spanloom.operators.cooccurrence import pair_members
from spanloom.operators.distance import before
from spanloom.operators.layout import find_hot_keys, salted_join
from spanloom.operators.nearest import with_nearest
from spanloom.operators.ranking import with_row_number, get_top_n_per_group
from spanloom.operators.text import with_text
from tests.support import assert_same_rows, create_df, get_query_plan


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition (1/3 for three balanced partitions)."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def volume(spark, step: int, length: int):
    """Generate evenly spaced spans for a single document.

    Uses two partitions because Spark skips the shuffle for single-partition input.
    """
    start = F.col("id") * step
    return spark.range(0, 30_000, 1, 2).select(
        F.concat(F.lit("volume"), F.col("id") < 0).alias("doc_id"),
        start.alias("start_offset"),
        (start + length).alias("end_offset"),
    )


def test_large_document_is_distributed_across_partitions(spark, as_on_a_cluster):
    mentions_df = volume(spark, 3000, 5)
    sentences_df = volume(spark, 3000, 80)
    strings_df = sentences_df.limit(1).select(
        "doc_id", F.repeat(F.lit("word "), 5000).alias("text")
    )
    for result_df in (
        contained_in(mentions_df, sentences_df),
        join_containers(mentions_df, sentences_df),
        before(mentions_df, sentences_df, 4000),
        with_text(mentions_df, strings_df),
        with_nearest(
            mentions_df, sentences_df.withColumn("label", F.lit("a")), "label"
        ),
    ):
        assert get_max_partition_fraction(result_df) < 0.5


def test_adaptive_skew_join_splits_duplicate_spans_in_one_bin(
    spark, as_on_a_cluster, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    sentences_df = volume(spark, 100, 80).filter("start_offset < 1000")
    start = F.when(F.col("id") < 5, F.col("id") * 100).otherwise(90)
    duplicates_df = spark.range(0, 600_000, 1, 12).select(
        F.concat(F.lit("volume"), F.col("id") < 0).alias("doc_id"),
        (start + 20).alias("start_offset"),
        (start + 25).alias("end_offset"),
    )
    for result_df in (
        contained_in(duplicates_df, sentences_df),
        join_containers(duplicates_df, sentences_df),
        join_containers(
            duplicates_df,
            sentences_df,
            "left",
            documents=sentences_df.select("doc_id").limit(1),
        ),
        before(duplicates_df, sentences_df, 100),
    ):
        assert get_max_partition_fraction(result_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster, how):
    keys = ["hot"] * 200 + ["unmatched"] * 100 + ["a", "b"] + [None] * 50
    df = create_df(
        spark, [(key, i % 70) for i, key in enumerate(keys)], "key STRING, n INT"
    )
    lookup_df = create_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key STRING, value INT"
    )
    result_df = salted_join(
        df, lookup_df, ["key"], how, find_hot_keys(df, ["key"], rows_per_salt=10)
    )
    assert_same_rows(result_df, df.join(lookup_df, "key", how))


def test_salted_join_distributes_duplicate_rows(spark, as_on_a_cluster):
    duplicates_df = spark.range(0, 300_000, 1, 60).select(
        (F.col("id") < 0).alias("key")
    )
    lookup_df = create_df(spark, [(False, 1)], "key BOOLEAN, value INT")
    assert (
        get_max_partition_fraction(
            salted_join(duplicates_df, lookup_df, ["key"], "left")
        )
        < 0.6
    )


def test_skewed_group_is_paired_in_blocks(spark, as_on_a_cluster):
    left_rows = [("crowded", n) for n in range(60)] + [("small", 0), ("alone", 0)]
    right_rows = [("crowded", n) for n in range(35)] + [("small", 1), ("small", 2)]
    pairs_df = pair_members(
        create_df(spark, left_rows, "key STRING, a INT"),
        create_df(spark, right_rows, "key STRING, b INT"),
        ["key"],
        members_per_block=5,
    )
    assert_same_rows(
        pairs_df,
        [(*a, b[1]) for a, b in product(left_rows, right_rows) if a[0] == b[0]],
    )
    assert get_max_partition_fraction(pairs_df) < 0.5


@pytest.mark.parametrize("within", [[], ["key"]])
def test_rows_are_numbered_across_partitions(spark, as_on_a_cluster, within):
    key = F.when(F.col("id") % 10 < 8, 50).otherwise(F.col("id") % 97)
    df = spark.range(5000).select(key.alias("key"), F.xxhash64("id").alias("value"))
    numbered_df = with_row_number(df, "place", [F.desc("value")], within)
    window = Window.partitionBy(*within).orderBy(F.desc("value"))
    assert_same_rows(numbered_df, df.select(F.row_number().over(window), "*"))
    assert "SinglePartition" not in get_query_plan(numbered_df)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    assert "Partial" in get_query_plan(get_top_n_per_group(df, 5, ["id"], ["key"]))


def test_set_and_type_filters_are_pushed_down(spark, data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(
        Corpus.read(spark, data_dir).linked_mentions("gene").select("identifier")
    )
    assert "EqualTo(annot_type,gene)" in plan
    assert "start_offset" not in plan
