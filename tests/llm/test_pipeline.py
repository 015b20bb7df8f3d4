"""Pipeline tests on a synthetic corpus with one injected test case per stage."""

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spanloom.llm.queries import BYTE_PAIR_FILE, tokenizer_file
from spanloom.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dirty_documents,
    documents,
    random_prose,
)
from tests.support import create_df


def write_folder(root, docs_df, labels: list[tuple]) -> str:
    docs_df.write.parquet(str(root / "documents.parquet"))
    labels_df = create_df(docs_df.sparkSession, labels, "doc_id BIGINT, quality INT")
    labels_df.write.parquet(str(root / "labels.parquet"))
    return str(root)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: random_prose(rng, 200) for doc_id in range(100)} | {
        100: random_prose(rng, 50_000)
    }
    junk = {
        doc_id: random_prose(rng, 200).replace(" ", "$$$ ")
        for doc_id in range(200, 240)
    }
    footer = "\nall\nrights\nreserved"
    passage = random_prose(rng, 60)
    injected = {0: clean[0] + footer, 1: clean[1] + footer, 150: clean[2] + " again"}
    injected |= {3: f"{clean[3]} ({passage})", 4: f"{clean[4]} [{passage}]"}
    docs_df = make_dirty_documents(
        spark, clean | junk | dict(enumerate(EDGE_CASE_TEXTS, 300)) | injected
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("bigint"))
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *junk]]
    input_dir = write_folder(tmp_path, docs_df, labels)

    expected, df = clean | injected, docs_df
    changes = [
        {},
        {1: clean[1]},
        {150: None},
        {3: f"{clean[3]} ()", 4: f"{clean[4]} []"},
    ]
    for (_, stage), change in zip(corpus_pipeline.STAGES, changes):
        df = materialize(stage(spark, df, input_dir))
        expected = {
            doc_id: text for doc_id, text in (expected | change).items() if text
        }
        rows = df.filter("doc_id < 300 AND text IS NOT NULL").collect()
        assert {row.doc_id: row.text for row in rows} == expected
        assert df.dtypes == docs_df.dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )

    tokens_by_doc = {}
    for row in sorted(corpus_pipeline.pack_sequences(spark, df, input_dir).collect()):
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_PAIR_FILE))
    decoded = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded == dict(df.select("doc_id", "text").collect())


def test_single_line_duplicated_across_documents_is_packed_once(spark, tmp_path):
    # The footer, passage and garbled documents are synthetic test data.
    rng = random.Random(2)
    footer = "all rights reserved"
    passage = random_prose(rng, 60)
    halves = {
        doc_id: (random_prose(rng, 100), random_prose(rng, 100)) for doc_id in range(60)
    }
    clean = {doc_id: "\n".join(lines) for doc_id, lines in halves.items()}
    junk = {
        doc_id: random_prose(rng, 200).replace(" ", "$$$ ")
        for doc_id in range(200, 240)
    }
    injected = {
        doc_id: f"\n{passage}\n".join(halves[doc_id]) + f"\n{footer}"
        for doc_id in range(5)
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *junk]]
    input_dir = write_folder(
        tmp_path, documents(spark, clean | junk | injected), labels
    )

    tokens_by_doc = {}
    for row in sorted(corpus_pipeline.run(spark, input_dir).collect()):
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_PAIR_FILE))
    decoded = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded == clean | {0: injected[0]}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_folder(tmp_path, documents(spark, {}), [])
    )
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
