"""Access to a data root: a corpus's input folder and the output folder its jobs write to.

A *given* (user-supplied) input is either a Parquet file or folder such as ``doc_strings.parquet``,
or plain files: key lists in ``keys/``; one file per document in ``xml/``, ``str/`` and the three
annotation set folders; one Parquet folder per set in ``parquet/``.

Output from earlier stages overrides the input per document and annotation set. This allows stages
to be chained, and lets users supply some annotation sets and generate the others.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanloom import model
from spanloom.functions.caret import folder_for_set
from spanloom.operators.layout import salted_join
from spanloom.operators.operands import union_by_name
from spanloom.scratch import new_folder_path
from spanloom.sources import caret_text, folders
from spanloom.sources.loose_files import (
    read_document_files,
    read_key_list,
    read_set_folders,
)
from spanloom.sources.output_table import OutputTable

INPUT_SCHEMAS = {
    "doc_keys": "doc_id STRING, stage STRING",
    "xml_responses": model.RESPONSE_SCHEMA,
    "doc_strings": model.STRING_SCHEMA,
    "caret_files": model.CARET_FILE_SCHEMA,
    "annotations": model.ANNOTATION_SCHEMA,
    "lexicon": "term STRING, annot_type STRING, identifier STRING",
    "saved_searches": (
        "search_id BIGINT, target_type STRING, span_op STRING, scope_type STRING, "
        "anchor_ids ARRAY<STRING>, max_gap BIGINT"
    ),
    "documents": "doc_id BIGINT, text STRING",
}


@dataclass(frozen=True)
class DataRoot:
    """Reads inputs from ``path`` and writes outputs to ``out_dir``, which defaults to ``path``."""

    spark: SparkSession
    path: str
    out_dir: str | None = None

    @classmethod
    def for_job(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> "DataRoot":
        """Create a root that writes to ``out_dir``, or to a new shared scratch folder if unset."""
        return cls(spark, data_dir, out_dir or new_folder_path(spark, "output"))

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            self._table_path(name)
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read an input table as a stream of existing and newly arriving Parquet files."""
        path = self._table_path(name)
        if not folders.is_folder(self.spark, path):
            # The file source requires a folder or a glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def key_lines(self, stage: str | None = None) -> DataFrame:
        """Read every listed ``doc_id``, optionally by stage. Plain lists apply to all stages."""
        if self._only_loose("doc_keys", "keys"):
            return read_key_list(self.spark, f"{self.path}/keys")
        lines = self.table("doc_keys")
        return (lines.filter(F.col("stage") == stage) if stage else lines).select(
            "doc_id"
        )

    def keys(self, stage: str | None = None) -> DataFrame:
        """Return the distinct keys of ``key_lines`` with their occurrence count as ``n_lines``."""
        return (
            self.key_lines(stage).groupBy("doc_id").agg(F.count("*").alias("n_lines"))
        )

    def responses(self) -> DataFrame:
        """Return the union of the input and fetched tagging service responses."""
        if not self.fetch_log().exists():
            return self._given_responses()
        input_dfs = (
            [self._given_responses()] if self._is_given("xml_responses", "xml") else []
        )
        return union_by_name([self.fetch_log().read(), *input_dfs])

    def strings(self) -> DataFrame:
        """Read the document strings."""
        return self._laid_over(
            self.string_table(), self._given_strings, "doc_strings", "str"
        )

    def annotations(self) -> DataFrame:
        """Read the stored annotations of all sets."""
        df = self._laid_over(
            self.store(), self._given_annotations, "annotations", "parquet"
        )
        return df.select(*model.STORED_COLUMNS)

    def caret_files(self) -> DataFrame:
        """Return the caret files to load. Generated files override input files, even if empty."""
        records = self.made_caret_records()
        if records is None:
            return self._given_caret_files()
        generated = caret_text.records_to_file_rows(records)
        if not self._is_given("caret_files", *model.FOLDERS):
            return generated
        join_keys = ["doc_id", "folder"]
        return generated.unionByName(
            self._given_caret_files().join(generated, join_keys, "left_anti")
        )

    def made_caret_records(self) -> DataFrame | None:
        """Return caret records from the extraction and sentence stages, or None if neither ran."""
        tables = [self.caret_table(stage) for stage in ("extract", "sentences")]
        output_dfs = [table.read() for table in tables if table.exists()]
        return union_by_name(output_dfs) if output_dfs else None

    def whole_strings(self) -> OutputTable:
        """Return the string table, backfilled with the input strings for use as a merge target."""
        return self._made_whole(self.string_table(), self.strings)

    def whole_store(self) -> OutputTable:
        """Return the store, backfilled with the input annotations for use as a merge target."""
        return self._made_whole(
            self.store(), lambda: apply_store_layout(self.annotations())
        )

    def hide_given(self, table: OutputTable, keys: DataFrame) -> None:
        """Write tombstones that hide input rows for ``keys``, even if absent from ``table``."""
        self._hidden(table).append(keys.select(*table.key).distinct())

    def output(
        self, name: str, schema: str | StructType, **table_options
    ) -> OutputTable:
        """Return a table in the output folder, passing ``table_options`` to ``OutputTable``."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return OutputTable(self.spark, self.output_path(name), schema, **table_options)

    def output_path(self, name: str) -> str:
        """Return the path of ``name`` in the output folder."""
        return f"{self.out_dir or self.path}/{name}"

    def save(self, name: str, df: DataFrame, **table_options) -> DataFrame:
        """Overwrite an output table with ``df`` and read it back."""
        return self.output(name, df.schema, **table_options).replace(df).read()

    def fetch_log(self) -> OutputTable:
        """Return the output table for tagging service responses."""
        return self.output("fetched", model.RESPONSE_SCHEMA)

    def string_table(self) -> OutputTable:
        """Return the output table for document strings."""
        return self.output("strings", model.STRING_SCHEMA, key=("doc_id",))

    def caret_table(self, stage: str) -> OutputTable:
        """Return the output table for a stage's caret text."""
        return self.output(
            f"caret/{stage}",
            caret_text.RECORD_SCHEMA,
            partition_by=("folder",),
            file_format="text",
        )

    def store(self) -> OutputTable:
        """Return the annotation store, partitioned by set. A document's set is replaced in full."""
        schema = f"folder STRING, {model.ANNOTATION_SCHEMA}"
        key = ("doc_id", "annot_set")
        return self.output(
            "store", schema, key=key, many_rows_per_key=True, partition_by=("folder",)
        )

    def document_files(self, folder: str) -> DataFrame:
        """Read the per-document files in a folder, including empty files for listed keys."""
        keys = self.key_lines() if self._is_given("doc_keys", "keys") else None
        return read_document_files(self.spark, f"{self.path}/{folder}", keys)

    def _given_responses(self) -> DataFrame:
        if not self._only_loose("xml_responses", "xml"):
            return self.table("xml_responses")
        files = self.document_files("xml").select(
            F.xxhash64("doc_id", "modified_at"), "*"
        )
        return files.toDF("response_id", "doc_id", "fetched_at", "raw_xml")

    def _given_strings(self) -> DataFrame:
        if not self._only_loose("doc_strings", "str"):
            return self.table("doc_strings")
        return self.document_files("str").select(
            "doc_id", F.col("content").alias("text")
        )

    def _given_caret_files(self) -> DataFrame:
        input_folders = [
            folder
            for folder in model.FOLDERS
            if self._only_loose("caret_files", folder)
        ]
        if not input_folders:
            return self.table("caret_files")
        return union_by_name(
            self.document_files(folder)
            .select("doc_id", F.lit(folder), "modified_at", "content")
            .toDF("doc_id", "folder", "written_at", "caret_text")
            for folder in input_folders
        )

    def _given_annotations(self) -> DataFrame:
        if not self._only_loose("annotations", "parquet"):
            return self.table("annotations")
        return read_set_folders(self.spark, f"{self.path}/parquet")

    def _laid_over(
        self, table: OutputTable, read_input: Callable[[], DataFrame], *input_names
    ) -> DataFrame:
        if not table.exists():
            return read_input()
        output_df = table.read()
        if self._is_whole(table) or not self._is_given(*input_names):
            return output_df
        overridden_keys = (
            output_df.select(*table.key).union(self._hidden(table).read()).distinct()
        )
        join = salted_join if table.many_rows_per_key else DataFrame.join
        unmatched_df = join(read_input(), overridden_keys, list(table.key), "left_anti")
        return unmatched_df.unionByName(output_df.select(*unmatched_df.columns))

    def _made_whole(
        self, table: OutputTable, read_all_rows: Callable[[], DataFrame]
    ) -> OutputTable:
        if not self._is_whole(table):
            table.replace(read_all_rows())
            folders.create_file(self.spark, f"{table.path}/whole")
        return table

    def _is_whole(self, table: OutputTable) -> bool:
        return folders.exists(self.spark, f"{table.path}/whole")

    def _hidden(self, table: OutputTable) -> OutputTable:
        schema = StructType([table.schema[name] for name in table.key])
        return OutputTable(self.spark, f"{table.path}/hidden", schema)

    def _table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _is_given(self, table: str, *input_folders: str) -> bool:
        paths = [
            self._table_path(table),
            *(f"{self.path}/{folder}" for folder in input_folders),
        ]
        return any(folders.exists(self.spark, path) for path in paths)

    def _only_loose(self, table: str, folder: str) -> bool:
        return not self._is_given(table) and folders.exists(
            self.spark, f"{self.path}/{folder}"
        )


def apply_store_layout(df: DataFrame) -> DataFrame:
    """Add the ``folder`` partition column if missing and sort for data skipping by type."""
    if "folder" not in df.columns:
        df = df.withColumn("folder", folder_for_set(F.col("annot_set")))
    return df.sortWithinPartitions("folder", "annot_type", *model.SPAN_COLUMNS)
