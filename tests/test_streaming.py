"""Test that streaming results match batch results across micro-batch splits and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from spanloom import scratch
from spanloom.catalog import discover_queries
from spanloom.equivalent_sql import load_equivalent_sql
from spanloom.sources import folders, output_table
from spanloom.sources.data_root import DataRoot
from spanloom.streaming.responses import stream_current_strings, stream_fetch_outcomes
from tests.odd_corpus import (
    BASE_TIMESTAMP,
    article_xml,
    make_edge_case_tables,
    write_table,
)
from tests.plain.queries import REFERENCE_QUERIES
from tests.support import assert_same_rows, run_sql, fail_before_commit


@pytest.mark.parametrize(
    ("name", "source", "last_table"),
    [
        ("stream_xml_ingest", "xml_responses", "ingest/quarantine"),
        ("stream_current_strings", "xml_responses", "current_strings"),
        ("stream_fetch_outcomes", "xml_responses", "fetch_outcomes"),
        ("stream_caret_load", "caret_files", "quarantine/caret"),
        ("stream_target_sentence_matches", "caret_files", "target_matches/waiting"),
        ("stream_concept_counts", "annotations", "concept_counts"),
    ],
)
def test_recovers_from_interrupted_batches(
    spark, tmp_path, odd_dir, name, source, last_table
):
    rows = make_edge_case_tables()[source]
    out_dir = tmp_path / "out"
    run = partial(
        discover_queries()[name], spark, str(tmp_path), str(out_dir), files_per_batch=1
    )

    def write_input_file(part: int) -> None:
        write_table(
            tmp_path / f"{source}.parquet" / f"{part}.parquet", source, rows[part::3]
        )

    # The first batch is written to all tables, but its checkpoint commit log entry is lost.
    write_input_file(0)
    run()
    for commit_file in out_dir.glob("progress/*/commits/*"):
        commit_file.unlink()

    # The second batch fails before committing to its last table.
    write_input_file(1)
    fail_before_commit(last_table, run)

    write_input_file(2)
    if name in REFERENCE_QUERIES:
        assert_same_rows(run(), REFERENCE_QUERIES[name](odd_dir))
    else:
        assert_same_rows(run(), run_sql(odd_dir, load_equivalent_sql()[name]))


def test_stream_with_trigger_interval_waits_for_new_files(spark, tmp_path):
    source = tmp_path / "xml_responses.parquet"
    write_table(
        source / "first.parquet", "xml_responses", [(1, "a", BASE_TIMESTAMP, "<a/>")]
    )
    write_table(
        tmp_path / "late.parquet", "xml_responses", [(2, "a", BASE_TIMESTAMP, None)]
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_fetch_outcomes, spark, str(tmp_path), interval="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                (tmp_path / "late.parquet").rename(source / "late.parquet")
                query.processAllAvailable()
            finally:
                query.stop()
    assert_same_rows(future.result(), [(BASE_TIMESTAMP, 2, 1, 1, 4)])


def test_per_batch_cost_does_not_grow_over_time(spark, tmp_path, monkeypatch):
    for n in range(18):
        response = (n, str(n % 5), BASE_TIMESTAMP, article_xml(f"Title {n}.", "Text."))
        write_table(
            tmp_path / f"xml_responses.parquet/{n}.parquet", "xml_responses", [response]
        )
    calls_per_batch = [0]
    original_scope = scratch.scope
    original_resolve = folders.resolve

    def begin_batch(session):
        calls_per_batch.append(0)
        return original_scope(session)

    def counting_resolve(session, path):
        calls_per_batch[-1] += 1
        return original_resolve(session, path)

    monkeypatch.setattr(output_table, "LAYERS_PER_MERGE", 3)
    monkeypatch.setattr(scratch, "scope", begin_batch)
    monkeypatch.setattr(folders, "resolve", counting_resolve)
    scratch_dir = Path(scratch.get_shared_folder(spark))
    out_dir = str(tmp_path / "out")
    initial_scratch_paths = set(scratch_dir.iterdir())
    result = stream_current_strings(spark, str(tmp_path), out_dir, files_per_batch=1)

    expected = [(str(n % 5), n, f"Title {n}. Text.", n // 5 + 1) for n in range(13, 18)]
    assert_same_rows(result, expected)
    assert set(scratch_dir.iterdir()) == initial_scratch_paths
    assert calls_per_batch[2:5] == calls_per_batch[14:17]
    layers = (
        DataRoot(spark, out_dir)
        .output("current_strings", result.schema)
        .last_commit()
        .layers
    )
    assert [layer.tier for layer in layers] == [0, 2, 1, 1, 0, 0]
