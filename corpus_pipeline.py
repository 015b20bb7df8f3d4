"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.llm.jaccard_join import JaccardJoin
from spanloom.llm.line_dedup import delete_repeated_lines
from spanloom.llm.packing import pack_documents
from spanloom.llm.quality_classifier import score_quality, train_quality_model
from spanloom.llm.queries import BYTE_PAIR_FILE, in_fold, read_table, tokenizer_file
from spanloom.llm.suffix_dedup import remove_repeated_strings
from spanloom.scratch import scope, temporary_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    model = train_quality_model(read_table(spark, sf_dir, "documents"), labels)
    return (
        score_quality(_nest_input_rows(docs), model)
        .filter(F.col("predicted") == 1)
        .select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines, keeping the first, and drop documents left blank."""
    return _apply_cleaned_text(
        delete_repeated_lines(_nest_input_rows(docs), short_repeats=True)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin(docs, n_words=5, threshold=0.8).without_near_duplicates()


def drop_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 200-byte substrings that occur more than once, and drop documents left blank."""
    return _apply_cleaned_text(remove_repeated_strings(_nest_input_rows(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_documents(docs, tokenizer_file(BYTE_PAIR_FILE))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_strings),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = temporary_folder(spark, name)
        with scope(spark):
            stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def _nest_input_rows(docs: DataFrame) -> DataFrame:
    """Copy each input row into a struct so that operator output cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _apply_cleaned_text(cleaned: DataFrame) -> DataFrame:
    """Unnest the non-blank rows, updating ``text`` and, if present, ``n_chars``."""
    row = F.col("row").withField("text", F.col("text"))
    row_schema = cleaned.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", F.length("text").cast(row_schema["n_chars"].dataType)
        )
    return (
        cleaned.filter(F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )
