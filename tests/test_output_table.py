"""Tests for output tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spanloom import scratch
from spanloom.corpus import Corpus
from spanloom.sources import output_table
from spanloom.sources.data_root import DataRoot
from tests.support import assert_same_rows, create_df

SCHEMA = "key STRING, kind STRING, n INT"


@pytest.fixture
def table(spark, tmp_path):
    root = DataRoot(spark, str(tmp_path))
    return root.output("table", SCHEMA, key=("key",), partition_by=("kind",))


def test_replace_upsert_and_append_apply_in_order(spark, table):
    assert_same_rows(table.read(), [])
    table.replace(create_df(spark, [("gone", "x", 0)], SCHEMA))
    table.replace(
        create_df(
            spark, [("a", "x", 1), ("a", "", 2), ("b", "", 3), ("c", "y", 4)], SCHEMA
        )
    )
    snapshot_df = table.read()
    table.upsert(create_df(spark, [("a", "y", 5)], SCHEMA))
    table.upsert(
        create_df(spark, [], SCHEMA), keys=create_df(spark, [("c",)], "key STRING")
    )
    table.append(create_df(spark, [("a", "y", 5)], SCHEMA))
    expected = [("a", "y", 5), ("a", "y", 5), ("b", "", 3)]
    assert_same_rows(table.read(), expected)
    assert snapshot_df.count() == 4
    assert len(table.unused_folders()) == 1
    assert_same_rows(table.compact().read(), expected)
    assert len(table.unused_folders()) == 7


def test_write_with_duplicate_tag_is_skipped(spark, table):
    for n in (1, 2):
        table.append(create_df(spark, [("a", "x", n)], SCHEMA), "load 2024.03/1")
    assert_same_rows(table.read(), [("a", "x", 1)])


def test_failed_write_leaves_table_unchanged(spark, table):
    df = create_df(spark, [("a", "x", 1)], SCHEMA)
    table.replace(df)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            df, keys=df.withColumn("key", F.raise_error("stopped").cast("string"))
        )
    assert_same_rows(table.read(), df)


def test_tiered_compaction_and_lookup_bucket_pruning(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(output_table, "LAYERS_PER_MERGE", 2)
    table = DataRoot(spark, str(tmp_path)).output(
        "table", SCHEMA, key=("key",), bucketed=True
    )
    expected = {}
    for n in range(6):
        rows = {str(key): (str(key), "x", n) for key in range(4 * n, 4 * n + 6)}
        keys_df = create_df(
            spark, [(key,) for key in (*rows, str(n - 1))], "key STRING"
        )
        table.upsert(
            create_df(spark, list(rows.values()), SCHEMA), f"load-{n}", keys_df
        )
        expected = {
            key: row for key, row in expected.items() if key != str(n - 1)
        } | rows
    assert [layer.tier for layer in table.last_commit().layers] == [0, 2, 0]
    assert_same_rows(table.read(), expected.values())
    assert table.has("load-1")

    lookup_keys_df = create_df(spark, [("2",), ("9",), ("9",), ("21",)], "key STRING")
    buckets = {
        f"bucket={n}"
        for (n,) in lookup_keys_df.selectExpr("pmod(xxhash64(key), 64)").collect()
    }
    compacted_dir = (
        tmp_path / "table/rows" / f"layer={table.last_commit().layers[1].name}"
    )
    pruned_files = [
        file
        for file in compacted_dir.glob("*/*.parquet")
        if file.parent.name not in buckets
    ]
    for file in pruned_files:
        file.write_text("spoiled on purpose")
    assert len(pruned_files) > 5
    assert_same_rows(table.look_up(lookup_keys_df), [expected["9"], expected["21"]])


def test_tolerates_truncated_latest_commit_pointer(spark, table):
    df = create_df(spark, [("a", "x", 1)], SCHEMA)
    table.append(df).append(df)
    Path(table.path, "latest").write_text("")
    assert table.append(df).read().count() == 3


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        uri.startswith(checkpoint_uri)
        for uri in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_persisted_corpus_returns_same_results(spark, odd_dir):
    corpus = Corpus.read(spark, odd_dir)
    expected = corpus.mentions_of(["672"]).collect()
    persisted = corpus.persisted()
    try:
        assert persisted.annotations.storageLevel.useDisk
        assert_same_rows(persisted.mentions_of(["672"]), expected)
    finally:
        persisted.annotations.unpersist()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
