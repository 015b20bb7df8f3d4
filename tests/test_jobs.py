"""Tests for batch job outputs, idempotency and recovery from interrupted runs.

All articles and caret lines are synthetic test data.
"""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from spanloom.cli import main
from spanloom.jobs.annotators import annotate_sentences
from spanloom.jobs.end_to_end import process_stage_backlogs, xml_to_cell_line_report
from spanloom.jobs.extraction import (
    extract_new_responses,
    extract_xml_corpus,
    resume_xml_extraction,
)
from spanloom.jobs.landing import (
    fetch_remote_xml,
    land_xml_responses,
    xml_rejected_responses,
)
from spanloom.jobs.merges import upsert_annotation_store, upsert_document_strings
from spanloom.jobs.outcomes import outcomes_table, count_outcomes
from spanloom.jobs.refresh import refresh_store_from_xml
from spanloom.jobs.store import (
    CaretLoadError,
    build_annotation_store,
    caret_load_rejects,
)
from spanloom.model import ANNOTATION_SCHEMA, RESPONSE_SCHEMA
from spanloom.operators.caret_files import ISSUE_SCHEMA
from spanloom.plans.quality import key_list_reconciliation, propose_offset_repairs
from spanloom.plans.scenarios import run_query_scenarios
from spanloom.sources.data_root import DataRoot
from tests.odd_corpus import (
    BASE_TIMESTAMP,
    SCHEMAS,
    annotation_xml,
    article_xml,
    caret_line,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    bag,
    create_df,
    read_table,
    fail_before_commit,
)

EARLY = BASE_TIMESTAMP - timedelta(days=1)
LATE = BASE_TIMESTAMP + timedelta(days=1)
ARTICLE_XML = article_xml(
    rest=annotation_xml() + annotation_xml(2, 7, 2, "CellLine", "L:1", "XY")
)
ARTICLE_ROWS = [
    ("section", "document", 0, 19, 1, "year=&origAnnotID=1"),
    ("section", "title", 0, 10, 2, "parentId=1&origAnnotID=2"),
    ("section", "abstract", 11, 19, 3, "parentId=1&origAnnotID=3"),
    ("pubtator", "gene", 0, 3, 1, "orig=AB1&identifier=672"),
    ("pubtator", "cellline", 7, 9, 2, "orig=XY&identifier=L%3A1"),
    ("scnlp", "sentence", 0, 10, 0, "origAnnotID=0"),
    ("scnlp", "sentence", 11, 19, 1, "origAnnotID=1"),
]


def expected_article_rows(doc_id: str) -> list[tuple]:
    return [(doc_id, *row) for row in ARTICLE_ROWS]


@pytest.fixture
def root(spark, tmp_path) -> DataRoot:
    input_dir = write_tables(
        tmp_path / "in",
        doc_keys=[
            (key, stage)
            for key in "abcc"
            for stage in ("extract", "sentences", "build")
        ],
        xml_responses=[
            (1, "a", EARLY, article_xml("Old title.")),
            (2, "a", LATE, ARTICLE_XML),
            (3, "a", LATE, None),
            (4, "b", EARLY, ARTICLE_XML),
            (5, "b", LATE, "<cut"),
        ],
        doc_strings=[("a", "Stored."), ("z", None)],
        annotations=expected_article_rows("a") + expected_article_rows("b"),
        caret_files=[
            ("a", "scnlp", EARLY, "5^scnlp^sentence^0^19"),
            ("b", "scnlp", EARLY, "5^scnlp^sentence^0^19\nbroken"),
            ("b", "om", EARLY, "\n"),
        ],
    )
    return DataRoot(spark, input_dir, str(tmp_path / "out"))


def run(job, root: DataRoot, **options):
    return job(root.spark, root.path, root.out_dir, **options)


def changed(root: DataRoot, folder, **overrides: list[tuple]) -> DataRoot:
    """Return a DataRoot with the given input tables replaced and the same output directory."""
    tables = {name: read_table(root.path, name) for name in SCHEMAS}
    return DataRoot(
        root.spark,
        write_tables(folder / "changed", **(tables | overrides)),
        root.out_dir,
    )


def test_stages_consume_upstream_output(root):
    for job in (
        extract_xml_corpus,
        extract_xml_corpus,
        annotate_sentences,
        build_annotation_store,
    ):
        run(job, root)
    caret_row = ("b", "scnlp", "sentence", 0, 19, 5, None)
    assert_same_rows(
        root.store().read().drop("folder"), [*expected_article_rows("a"), caret_row]
    )
    assert_same_rows(
        root.annotations(),
        [*expected_article_rows("a"), *expected_article_rows("b")[:5], caret_row],
    )
    assert_same_rows(root.strings(), [("a", "AB1 in XY. It grew."), ("z", None)])
    for stage in ("extract", "sentences"):
        assert count_outcomes(outcomes_table(root, stage).read()) == (4, 1, 3)


def test_upstream_output_does_not_shadow_input_documents(spark, data_dir, tmp_path):
    extract_xml_corpus(spark, data_dir, str(tmp_path))
    for job in (annotate_sentences, build_annotation_store):
        standalone_df, chained_df = (
            job(spark, data_dir, out_dir) for out_dir in (None, str(tmp_path))
        )
        key_sets = [
            set(bag(df.select("doc_id", "annot_set")))
            for df in (standalone_df, chained_df)
        ]
        assert set() < key_sets[0] <= key_sets[1]


def test_upsert_and_reconciliation_read_generated_caret_text(root):
    for job in (extract_xml_corpus, annotate_sentences):
        run(job, root)
    assert (
        run(key_list_reconciliation, root).filter("stage = 'build'").first().n_ready
        == 1
    )
    merged_df = run(upsert_annotation_store, root).filter("origin = 'file'")
    assert_same_rows(merged_df.drop("origin"), expected_article_rows("a"))


def test_landing_rerun_writes_only_changed_bodies(root, tmp_path):
    def read_written_response_ids():
        return root.spark.read.parquet(root.output_path("landed/rows")).select(
            "response_id"
        )

    for _ in range(2):
        run(land_xml_responses, root)
    landing_table = root.output("landed", RESPONSE_SCHEMA, key=("doc_id",))
    assert_same_rows(
        landing_table.read().select("doc_id", "raw_xml"),
        [("a", ARTICLE_XML), ("b", "<cut")],
    )
    assert_same_rows(read_written_response_ids(), [(2,), (5,)])

    run(
        land_xml_responses,
        changed(root, tmp_path, xml_responses=[(7, "b", LATE, ARTICLE_XML)]),
    )
    assert_same_rows(landing_table.read().select("response_id"), [(2,), (7,)])
    assert_same_rows(read_written_response_ids(), [(2,), (5,), (7,)])


def test_rejected_responses_are_quarantined_with_body(root):
    run(xml_rejected_responses, root)
    quarantine = root.output("quarantine/responses", "reason STRING, body STRING")
    assert_same_rows(quarantine.read(), [("no_body", None), ("malformed", "<cut")])


def test_build_supports_strict_mode_and_refuses_to_overwrite(root):
    with pytest.raises(CaretLoadError):
        run(build_annotation_store, root, strict=True)
    assert run(build_annotation_store, root).count() == 2
    issues_df = (
        root.output("quarantine/caret", ISSUE_SCHEMA).read().filter("line_no > 0")
    )
    assert_same_rows(issues_df, [("b", "scnlp", 2, "broken", "too_few_fields", True)])
    with pytest.raises(FileExistsError):
        run(build_annotation_store, root)


def test_extraction_rerun_replaces_all_previous_output(root):
    fail_before_commit("extracted", partial(run, resume_xml_extraction, root))
    run(resume_xml_extraction, root)
    assert_same_rows(root.annotations(), expected_article_rows("a"))
    assert_same_rows(root.strings(), [("a", "AB1 in XY. It grew."), ("z", None)])

    files = sorted(root.annotations().inputFiles())
    assert run(extract_new_responses, root).count() == 0
    assert sorted(root.annotations().inputFiles()) == files


def test_incremental_run_extracts_only_new_responses(root, tmp_path):
    assert run(extract_new_responses, root).count() == 2
    responses = [
        *read_table(root.path, "xml_responses"),
        (6, "a", EARLY, ""),
        (7, "b", LATE, ARTICLE_XML),
    ]
    updated_root = DataRoot(
        root.spark,
        write_tables(tmp_path / "later", xml_responses=responses),
        root.out_dir,
    )
    extracted_df = run(extract_new_responses, updated_root).select(
        "doc_id", "response_id", "last_run", "n_runs"
    )
    assert_same_rows(extracted_df, [("b", 7, 2, 2)])
    assert_same_rows(
        root.annotations(), expected_article_rows("a") + expected_article_rows("b")
    )


def test_store_upsert_is_idempotent_across_failures_and_reruns(root):
    unchanged_rows = [
        (*row, "stored")
        for row in expected_article_rows("a")[:5] + expected_article_rows("b")
    ]
    expected = [*unchanged_rows, ("a", "scnlp", "sentence", 0, 19, 5, None, "file")]
    assert_same_rows(run(upsert_annotation_store, root), expected)
    fail_before_commit("store", partial(run, upsert_annotation_store, root))
    assert_same_rows(run(upsert_annotation_store, root), expected)
    quarantine = root.output(
        "quarantine/unusable_files", "folder STRING, reason STRING"
    )
    assert_same_rows(
        quarantine.read(), [("scnlp", "too_few_fields"), ("om", "no_lines")]
    )


def test_previously_upserted_rows_have_stored_origin(root, tmp_path):
    run(upsert_annotation_store, root)
    updated_root = changed(
        root, tmp_path, caret_files=[("b", "om", LATE, "1^section^title^0^4")]
    )
    merged_df = run(upsert_annotation_store, updated_root).filter("other IS NULL")
    assert_same_rows(
        merged_df.select("doc_id", "origin"), [("a", "stored"), ("b", "file")]
    )


def test_backlog_processing_restarts_after_failure(root):
    fail_before_commit("store", partial(run, process_stage_backlogs, root))
    present_df = run(process_stage_backlogs, root).filter("origin <> 'missing'")
    generated_rows = [
        ("a", "om", "made", 3),
        ("a", "pubtator", "made", 2),
        ("a", "scnlp", "made", 2),
    ]
    assert_same_rows(
        present_df,
        [*generated_rows, ("b", "om", "given", 0), ("b", "scnlp", "given", 1)],
    )


def test_interrupted_refresh_completes_without_original_xml(root, tmp_path):
    updated_root = changed(
        root, tmp_path, xml_responses=[(8, "a", LATE, article_xml("New.", ""))]
    )
    root.whole_strings()
    fail_before_commit("strings", partial(run, refresh_store_from_xml, updated_root))
    run(
        refresh_store_from_xml,
        changed(root, tmp_path, xml_responses=[(9, "a", LATE, "<cut")]),
    )
    assert_same_rows(root.strings(), [("a", "New. "), ("z", None)])
    set_counts_df = (
        root.annotations().filter("doc_id = 'a'").groupBy("annot_set").count()
    )
    assert_same_rows(set_counts_df, [("section", 3), ("scnlp", 1)])
    assert count_outcomes(outcomes_table(root, "refresh").read()) == (1, 0, 1)


def test_query_scenarios_log_counts_and_write_all_years(root, tmp_path, caplog):
    document_rows = [
        (str(n), "section", "document", 0, 1, 1, f"year={n}") for n in range(1420, 2021)
    ]
    with caplog.at_level("INFO", "spanloom"):
        run(
            run_query_scenarios,
            changed(
                root,
                tmp_path,
                annotations=document_rows + expected_article_rows("a")[3:6],
            ),
        )
    assert (
        "'n_documents': 601, 'n_section': 601, 'n_entity': 2, 'n_sentence': 1"
        in caplog.text
    )
    year_counts_df = root.output(
        "documents_per_year", "pub_year STRING, n_documents BIGINT"
    ).read()
    assert_same_rows(year_counts_df, [(str(year), 1) for year in range(1420, 2021)])


def test_offsets_are_repaired_regardless_of_shift_size(root, tmp_path):
    mentions = [
        *(("a", start, "AB1") for start in (0, 500, 2**40)),
        ("a", 9, "XY2"),
        ("z", 0, "AB1"),
    ]
    rows = [
        (key, "pubtator", "gene", start, start + 3, 0, f"orig={orig}")
        for key, start, orig in mentions
    ]
    strings = [("a", "é" * 500 + "AB1" + " " * 900 + "AB1")]
    folder = changed(root, tmp_path, annotations=rows, doc_strings=strings).path
    repairs_df = propose_offset_repairs(root.spark, folder).select(
        "new_start", "shift", "reason"
    )
    unrepaired = [(None, None, "not_found"), (None, None, "no_string")]
    assert_same_rows(
        repairs_df, [(500, 500, None), (1403, 1403 - 2**40, None), *unrepaired]
    )


def test_document_string_upsert_is_idempotent(root):
    for action in ("updated", "unchanged"):
        expected = [("a", "AB1 in XY. It grew.", action), ("z", None, "kept")]
        assert_same_rows(run(upsert_document_strings, root), expected)


@pytest.mark.parametrize("run_id", ["", "night-1"])
def test_end_to_end_pipeline_restarts_after_failure(root, run_id):
    run_report = partial(run, xml_to_cell_line_report, root, run_id=run_id)
    fail_before_commit("outcomes/sentences", run_report)
    assert_same_rows(run_report(), [("L:1", "XY", 1, 1)])
    assert_same_rows(root.store().read().drop("folder"), expected_article_rows("a"))
    assert len(root.string_table().unused_folders()) == (0 if run_id else 1)


def write_files(folder, contents: dict[str, str]) -> None:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")


def test_extraction_reads_fetched_responses(spark, tmp_path):
    write_files(
        tmp_path, {"keys/list": "a b\na b\nabsent\n", "service/a b": ARTICLE_XML}
    )
    root = DataRoot(spark, str(tmp_path), str(tmp_path / "out"))
    url_template = (tmp_path / "service").as_uri() + "/{doc_id}"
    assert count_outcomes(
        run(fetch_remote_xml, root, url_template=url_template, attempts=1)
    ) == (3, 2, 1)
    extracted_df = run(extract_xml_corpus, root).select("doc_id", "n_entities")
    assert_same_rows(extracted_df, [("a b", 2), ("absent", None)])


def test_resumed_fetch_requests_only_keys_without_a_body(spark, tmp_path):
    write_files(tmp_path, {"keys/list": "a\nb\n", "service/a": ARTICLE_XML})
    root = DataRoot(spark, str(tmp_path), str(tmp_path / "out"))
    url_template = (tmp_path / "service").as_uri() + "/{doc_id}"
    fetch = partial(run, fetch_remote_xml, root, url_template=url_template, attempts=1)
    assert count_outcomes(fetch(keys_per_commit=1)) == (2, 1, 1)
    write_files(tmp_path, {"service/b": ARTICLE_XML})
    assert count_outcomes(fetch(resume=True)) == (2, 2, 0)
    assert_same_rows(root.responses().select("doc_id"), [("a",), ("b",), ("b",)])


def test_build_combines_input_sets_with_generated_sentences_and_accepts_empty_files(
    spark, tmp_path
):
    lines = "\n".join(caret_line(*row) for row in ARTICLE_ROWS[:3])
    files = {"keys/list": "a\nb\n", "str/a": "AB1 in XY. It grew.", "om/a": lines}
    write_files(
        tmp_path,
        files | dict.fromkeys(["pubtator/a", "str/b", "om/b", "pubtator/b"], ""),
    )
    root = DataRoot(spark, str(tmp_path), str(tmp_path / "out"))
    run(annotate_sentences, root)
    assert count_outcomes(outcomes_table(root, "sentences").read()) == (2, 2, 0)
    assert_same_rows(
        run(caret_load_rejects, root).select("reason"), [("empty_file",)] * 4
    )
    store_df = run(build_annotation_store, root, strict=True)
    assert_same_rows(
        store_df.drop("folder"),
        expected_article_rows("a")[:3] + expected_article_rows("a")[5:],
    )


def test_cli_runs_stages_on_plain_files(spark, tmp_path):
    files = {
        "keys/list": "a+b c\nbare\n",
        "xml/a+b c": ARTICLE_XML,
        "xml/bare": article_xml(),
    }
    write_files(tmp_path, files)
    out_dir = str(tmp_path / "out")
    result_dir = str(tmp_path / "result")
    for job in (
        "extract_xml_corpus",
        "annotate_sentences",
        "build_annotation_store --strict",
    ):
        main([*job.split(), str(tmp_path), "--out-dir", out_dir], spark)
    main(
        [
            "cell_lines_near_targets",
            out_dir,
            "--targets",
            "672",
            "--result",
            result_dir,
        ],
        spark,
    )
    assert_same_rows(spark.read.parquet(result_dir), [(1, "L:1", "XY", 1)])


def test_reads_strings_caret_files_and_annotation_sets_from_plain_directories(
    spark, tmp_path
):
    lines = "\n".join(caret_line(*row) for row in ARTICLE_ROWS[:3])
    write_files(tmp_path, {"str/a": "Two\r\nlines 𝛾\n", "om/a": lines})
    for folder, rows in (
        ("om", expected_article_rows("a")[:3]),
        ("scnlp", expected_article_rows("a")[5:]),
    ):
        annotations_df = create_df(spark, rows, ANNOTATION_SCHEMA)
        column_names = (
            "docId annotSet annotType startOffset endOffset annotId other".split()
        )
        annotations_df.toDF(*column_names).write.parquet(
            str(tmp_path / "parquet" / folder)
        )
    root = DataRoot(spark, str(tmp_path))
    assert_same_rows(root.strings(), [("a", "Two\r\nlines 𝛾\n")])
    assert_same_rows(root.caret_files().drop("written_at"), [("a", "om", lines)])
    assert_same_rows(
        root.annotations(),
        expected_article_rows("a")[:3] + expected_article_rows("a")[5:],
    )
