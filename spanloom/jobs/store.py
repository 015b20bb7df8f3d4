"""Stage three: build the Parquet store from caret text, along with its derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.corpus import Corpus
from spanloom.functions.caret import passes_fast_validation, set_for_folder
from spanloom.model import MENTION_KEY
from spanloom.operators.caret_files import (
    get_parse_issues,
    get_files_for_keys,
    parse_caret_files,
    filter_valid_lines,
    nullify_clean_caret_lines,
)
from spanloom.operators.layout import salted_join
from spanloom.operators.selection import with_properties
from spanloom.scratch import materialize
from spanloom.sources import folders
from spanloom.sources.data_root import DataRoot, apply_store_layout


class CaretLoadError(ValueError):
    """Raised when a strict build encounters an invalid line or a missing file."""


def build_annotation_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the caret files for the listed keys into a new store, partitioned by annotation set.

    A key listed twice is loaded twice. Files and lines that are skipped or lose data are written to
    a quarantine table with a reason. With ``strict``, an invalid line or a missing file then fails
    the build before the store is created.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    store = root.store()
    if folders.exists(spark, store.path):
        raise FileExistsError(f"there is a store at {store.path} already")
    lines = load_listed_files(
        root, lookup_caret_files(root, root.keys("build")), strict
    )
    is_unique_key = F.col("n_lines") == 1
    repeated_lines = salted_join(
        root.key_lines("build"), lines.filter(~is_unique_key), ["doc_id"]
    )
    return store.replace(
        apply_store_layout(lines.filter(is_unique_key).unionByName(repeated_lines))
    ).read()


def lookup_caret_files(root: DataRoot, keys: DataFrame) -> DataFrame:
    """Look up and materialize the caret files for ``keys``. Missing files have a null ``found``."""
    files = get_files_for_keys(
        keys, root.caret_files().withColumn("found", F.lit(True))
    )
    return materialize(
        files.withColumn("plainly_sound", passes_fast_validation(F.col("caret_text")))
    )


def load_listed_files(
    root: DataRoot, files: DataFrame, strict: bool = False
) -> DataFrame:
    """Parse the output of ``lookup_caret_files``, quarantine issues and return the valid lines.

    Only files that fail fast validation feed both outputs, so only their lines are materialized.
    """
    clean_files = files.filter("plainly_sound")
    suspect_files = files.filter(~F.col("plainly_sound"))
    suspect_lines = materialize(
        nullify_clean_caret_lines(parse_caret_files(suspect_files))
    )
    quarantine = root.save("quarantine/caret", get_parse_issues(suspect_lines))
    if strict and (error := quarantine.filter("fatal").first()):
        raise CaretLoadError(
            f"{error.reason} in {error.folder}/{error.doc_id}, line {error.line_no}"
        )
    empty_files = quarantine.filter(F.col("reason") == "empty_file")
    root.hide_given(
        root.store(),
        empty_files.withColumn("annot_set", set_for_folder(F.col("folder"))),
    )
    return filter_valid_lines(parse_caret_files(clean_files).unionByName(suspect_lines))


def caret_load_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run a build and return every listed file or line that would be skipped or lose data.

    If ``out_dir`` is given, caret text written there by earlier stages is also validated.
    """
    root = DataRoot(spark, data_dir, out_dir)
    return get_parse_issues(
        parse_caret_files(get_files_for_keys(root.keys("build"), root.caret_files()))
    )


def build_mention_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write distinct mentions with properties, section, sentence and year, partitioned by type.

    Properties are flattened into columns so that filters on them push down to the Parquet scan.
    """
    root = DataRoot.for_job(spark, data_dir, out_dir)
    mentions = mention_table(Corpus(root.annotations()))
    return root.save("mentions", mentions, partition_by=("annot_type",))


def mention_table(corpus: Corpus) -> DataFrame:
    """Return the DataFrame written by ``build_mention_table``."""
    enriched = corpus.placed(
        corpus.mentions().select(*MENTION_KEY, "other"), corpus.years()
    )
    return with_properties(enriched, "orig", "identifier").select(
        *MENTION_KEY, "orig", "identifier", "section_type", "sentence_id", "pub_year"
    )
