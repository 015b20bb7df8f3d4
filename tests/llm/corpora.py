"""Synthetic test documents and edge-case rows that every operator must handle."""

import random
import re
import shutil
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, read_table

# Intermediate and output column names that may also legitimately appear in the input.
CONFLICTING_COLUMNS = "spans row start end count label score predicted ids shard n_bytes passages kept".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\n\n\n",
    "x",
    "é 𝛾\u00a0日本語 \u2003İ",
    "a\x00b \x00",
]


def words(rng: random.Random, n_words: int, n_kinds: int = 5_000) -> list[str]:
    return [f"{'wéZ'[n % 3]}{n}" for n in rng.choices(range(n_kinds), k=n_words)]


def random_prose(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return create_df(spark, list(texts.items()), "doc_id BIGINT, text STRING").coalesce(
        2
    )


def make_dirty_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Build documents with duplicate rows and IDs, a null ID, and conflicting column names."""
    rows = list(texts.items())
    rows += [
        *rows[::3],
        *((doc_id, None) for doc_id, _ in rows[::4]),
        (None, rows[-1][1]),
    ]
    df = create_df(spark, rows, "doc_id BIGINT, text STRING").coalesce(2)
    return df.withColumns(
        {name: F.lit(None).cast("date") for name in CONFLICTING_COLUMNS}
    )


def read_sample_texts(data_dir: str) -> dict[int, str]:
    return {row[0]: row[1] for row in read_table(data_dir, "documents")}


def copy_with_flipped_labels(data_dir: str, out_dir: Path, doc_ids: set[int]) -> str:
    """Copy the sample documents and labels to ``out_dir``, flipping the labels of ``doc_ids``."""
    shutil.copyfile(f"{data_dir}/documents.parquet", out_dir / "documents.parquet")
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    labels.loc[labels["doc_id"].isin(doc_ids), ["quality", "toxic"]] ^= 1
    labels.to_parquet(out_dir / "labels.parquet")
    return str(out_dir)
